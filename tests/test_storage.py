"""Tests for sources, sinks and batch jobs that write to storage."""

import csv
import logging
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamReader

from tests import brute_force, samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import timestamp_at, make_record
from tests.test_plans import get_executed_plan
from tonesift.jobs import collect, results, score_cache, summaries
from tonesift.models import release
from tonesift.plans.corpus import union_comments
from tonesift.sources import exports, filesystem, outbox, scratch, tables, topics
from tonesift.sources.keyed_table import KeyedTable
from tonesift.sources.topics import FolderTopic, KafkaTopic, to_messages

# Synthetic strings that CSV writers and readers often corrupt.
CSV_EDGE_CASES = [
    "",
    " ",
    "\n",
    "\r",
    "a\rb",
    "\t",
    '"',
    '""',
    "\\",
    '\\"',
    ",",
    "#a",
    "\0a",
    "\ufeffa",
    "NA",
]
CSV_EDGE_CASES += samples.TEXTS


def create_sample_df(spark, name, rows):
    return spark.createDataFrame(samples.table(name, rows))


@pytest.mark.parametrize("schema", ["comment string", "n bigint, comment string"])
def test_csv_round_trips_with_spark_and_python_readers(spark, tmp_path, schema):
    columns = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(
        {"n": range(len(CSV_EDGE_CASES)), "comment": CSV_EDGE_CASES}
    ).select(columns)
    exports.write_csv(
        spark.createDataFrame(table).repartition(3), str(tmp_path / "out")
    )
    assert_same_rows(
        exports.read_csv(spark, str(tmp_path / "out"), schema), collect_rows(table)
    )

    comments = []
    for part_path in (tmp_path / "out").glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == columns
        comments += [row[-1] for row in rows]
    assert sorted(comments) == sorted(CSV_EDGE_CASES)


def test_ingest_overwrites_the_snapshot_unless_there_are_no_reviews(spark, tmp_path):
    snapshot_path = str(tmp_path / "snapshot")
    topic = FolderTopic(str(tmp_path / "topic"))
    batches = [
        [("pos/1.txt", timestamp_at(), b"old")],
        [("neg/1.txt", timestamp_at(), b"new!")],
        [("notes/1.txt", timestamp_at(), b"x")],
    ]
    counts = [
        collect.ingest_reviews(
            create_sample_df(spark, "review_files", files), snapshot_path, topic
        )
        for files in batches
    ]
    assert counts == [1, 1, 0]
    assert collect_rows(
        exports.read_csv(spark, snapshot_path, collect.SNAPSHOT_SCHEMA)
    ) == [("new",)]
    assert_same_rows(
        topic.read(spark).select("msg_value"),
        [(b'{"comment":"old"}',), (b'{"comment":"new"}',)],
    )


def test_compaction_includes_all_review_files_and_skips_missing_folder(
    spark, tmp_path, awkward_dir, caplog
):
    root = tmp_path / "a tree"
    for path, _, content in samples.EDGE_CASE_TABLES["review_files"]:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    (root / "pos" / "folder.txt").mkdir()
    reviews = brute_force.reviews(awkward_dir)
    folders = [review["file_path"].rpartition("/")[0] for review in reviews] + [
        "pos/",
        "gone/neg",
    ]

    with caplog.at_level(logging.WARNING):
        folders_df = spark.createDataFrame(pa.table({"folder": folders}))
        compacted_df = collect.compact_files(
            str(root), folders_df, str(tmp_path / "table")
        )
    expected = [
        (review["file_path"], len(review["file_bytes"]), review["comment"])
        for review in reviews
    ]
    assert_same_rows(compacted_df.select("file_path", "n_bytes", "comment"), expected)
    assert "gone/neg" in caplog.text
    assert len(compacted_df.inputFiles()) == 1


def test_folder_topic_assigns_unique_offsets_and_deduplicates_by_delivery_id(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    other_topic = FolderTopic(str(tmp_path), "other")
    messages_df = to_messages(
        spark.range(0, 6, 1, 2).withColumn("comment", lit("x")), headers=["id"]
    )
    topic.publish(messages_df, "first")
    topic.publish(messages_df, "first")
    topic.publish(messages_df)
    other_topic.publish(messages_df)
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count() == 12
    )
    assert_same_rows(
        topic.read(spark).select(topics.header("id", "bigint")),
        [(n,) for n in range(6)] * 2,
    )


def test_kafka_subscribe_options_and_schema(spark):
    connector_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>"
    )
    topic = topics.open_topic(
        "kafka://a:1,b:2", "comments", starting_offsets="latest", records_per_batch=40
    )
    with (
        mock.patch.object(
            DataStreamReader,
            "options",
            autospec=True,
            side_effect=lambda self, **_: self,
        ) as options,
        mock.patch.object(
            DataStreamReader,
            "load",
            return_value=tables.create_small_df(spark, connector_schema),
        ),
    ):
        records_df = topic.subscribe(spark)
    assert (
        records_df.schema == tables.create_small_df(spark, topics.RECORD_SCHEMA).schema
    )
    expected = {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "comments",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "40",
    }
    assert expected.items() <= options.call_args.kwargs.items()


def test_kafka_publish_options_and_columns(spark):
    with (
        mock.patch.object(
            DataFrameWriter,
            "options",
            autospec=True,
            side_effect=lambda self, **_: self,
        ) as options,
        mock.patch.object(DataFrameWriter, "save", autospec=True) as save,
    ):
        KafkaTopic("a:1").publish(
            to_messages(tables.create_small_df(spark, "comment string"))
        )
    assert save.call_args.args[0]._df.columns == ["key", "value", "headers"]
    assert {
        "topic": "incoming-order",
        "kafka.bootstrap.servers": "a:1",
    }.items() <= options.call_args.kwargs.items()


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), "key string, n bigint", ["key"], fold_after=2
    )


def upsert(table, rows, change_id=None):
    table.upsert(tables.create_small_df(table.spark, table.schema, rows), change_id)


def test_upsert_replaces_rows_and_ignores_replayed_change_after_compaction(table):
    assert collect_rows(table.read()) == []
    for i in range(5):
        upsert(table, [("shared", i), (None, i), (f"own{i}", i)], f"batch-{i}")
    upsert(table, [("shared", -1)], "batch-0")
    assert_same_rows(
        table.read(), [("shared", 4), (None, 4), *((f"own{i}", i) for i in range(5))]
    )
    assert all("snapshot" in path for path in table.read().inputFiles())


@pytest.mark.parametrize(
    "newest_by, current", [((), [5, 7, None]), (("n",), [5, 7, 7])]
)
def test_attach_uses_latest_value_even_if_null(spark, tmp_path, newest_by, current):
    table = KeyedTable(spark, str(tmp_path), "key string, n bigint", ["key"], newest_by)
    input_df = tables.create_small_df(
        spark, "own int, key string", [(None, "a"), (1, "absent"), (2, None)]
    )
    for value, expected in zip([5, 7, None], current):
        upsert(table, [("a", value), ("other", 0)])
        joined_df = table.attach(input_df, "found", col("n"))
        assert_same_rows(
            joined_df, [(None, "a", expected), (1, "absent", None), (2, None, None)]
        )


def test_failed_upsert_leaves_table_unchanged(spark, table):
    upsert(table, [("0", 0)])
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS key", "if(id = 3, raise_error('lost'), id + 7) AS n"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "second")
    assert collect_rows(table.read()) == [("0", 0)]
    upsert(table, [("0", 1)], "second")
    assert collect_rows(table.read()) == [("0", 1)]


def test_shared_scratch_folder_is_used_when_set_and_required_on_cluster(
    spark, tmp_path
):
    session = mock.Mock(conf={scratch.SHARED_FOLDER_SETTING: str(tmp_path)})
    assert scratch.work_folder(session, "a").startswith(f"{tmp_path}/")
    session.conf, session.sparkContext.master = {}, "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.work_folder(session, "a")


def test_rerun_overwrites_only_affected_date_partitions(spark, tmp_path, model):
    initial_df = create_sample_df(
        spark,
        "topic_messages",
        [
            make_record(0, "good"),
            make_record(1, "good", days=1),
            make_record(2, "good", days=1),
        ],
    )
    rerun_df = create_sample_df(
        spark, "topic_messages", [make_record(1, "bad", days=1)]
    )
    for records_df in initial_df, rerun_df, rerun_df:
        scores_df = results.write_daily_scores(
            records_df, model, str(tmp_path / "scores")
        )
        sketches_df = summaries.write_daily_sketches(
            records_df, str(tmp_path / "sketches")
        )
    assert_same_rows(scores_df.select("msg_offset", "prediction"), [(0, 1), (1, 0)])
    assert ("total", None, 2, 2, 1) in collect_rows(
        summaries.distinct_counts(sketches_df)
    )


def test_rescoring_is_idempotent(spark, tmp_path, awkward_dir):
    models = release.load_models(spark, awkward_dir)
    table = results.results_table(spark, str(tmp_path))
    records_df = create_sample_df(
        spark,
        "topic_messages",
        [make_record(day, "good", days=day) for day in range(3)],
    )
    results.load_results(table, records_df.filter("msg_offset < 2"), models["v1"])
    for _ in range(2):
        results.rescore_since(table, records_df, models["v2"], timestamp_at(days=1))
        assert_same_rows(
            table.read().select(
                "msg_offset", "outcome", "model_name", "old_prediction"
            ),
            [
                (0, "kept", "v1", None),
                (1, "updated", "v2", 1),
                (2, "inserted", "v2", None),
            ],
        )


def test_cache_scores_only_new_comments_and_skips_loaded_weeks(
    spark, tmp_path, awkward_dir
):
    models = release.load_models(spark, awkward_dir)
    cache = score_cache.cache_table(spark, str(tmp_path))
    records_df = create_sample_df(
        spark,
        "topic_messages",
        [
            make_record(0, "good"),
            make_record(1, "good", days=7),
            make_record(2, "bad", days=7),
        ],
    )
    assert score_cache.merge_weekly_batches(
        cache, records_df.filter("msg_offset = 0"), models["v1"]
    ) == [timestamp_at().date()]
    assert score_cache.merge_weekly_batches(cache, records_df, models["v2"]) == [
        timestamp_at(days=7).date()
    ]
    assert score_cache.merge_weekly_batches(cache, records_df, models["v2"]) == []
    v1_reference, v2_reference = (
        brute_force.PlainModel(awkward_dir, name) for name in ("v1", "v2")
    )
    expected = [
        ("good", v1_reference.score("good")[1], 2),
        ("bad", v2_reference.score("bad")[1], 1),
    ]
    assert_same_rows(cache.read().select("comment", "p1", "n_seen"), expected)


def test_cache_counts_late_message_once_after_failed_load(spark, tmp_path, model):
    cache = score_cache.cache_table(spark, str(tmp_path))
    records_df = create_sample_df(
        spark,
        "topic_messages",
        [make_record(0, "good", days=7, seconds=-1), make_record(1, "good")] * 2,
    )
    score_cache.merge_weekly_batches(cache, records_df.filter("msg_offset = 0"), model)
    with (
        mock.patch.object(KeyedTable, "upsert", side_effect=OSError),
        pytest.raises(OSError),
    ):
        score_cache.merge_weekly_batches(cache, records_df, model)
    assert [
        score_cache.merge_weekly_batches(cache, records_df, model) for _ in range(2)
    ] == [[timestamp_at().date()], []]
    assert collect_rows(cache.read().select("n_seen", "first_seen", "scored_week")) == [
        (2, timestamp_at(), timestamp_at().date())
    ]


def capture_load_plan(cache, records_df, model) -> str:
    plans = []
    with mock.patch.object(
        KeyedTable,
        "upsert",
        side_effect=lambda df, _: plans.append(get_executed_plan(df)),
    ):
        score_cache.merge_weekly_batches(cache, records_df, model)
    return plans[0]


def test_weekly_batch_is_scanned_and_shuffled_once_with_multiple_cache_layers(
    spark, tmp_path, model
):
    cache = score_cache.cache_table(spark, str(tmp_path))
    records_df = create_sample_df(
        spark,
        "topic_messages",
        [make_record(week, "good", days=7 * week) for week in range(3)],
    )
    score_cache.merge_weekly_batches(cache, records_df.filter("msg_offset < 2"), model)
    with scratch.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = capture_load_plan(cache, records_df, model)
    assert [plan.count(node) for node in ("FileScan", "Exchange", "Join")] == [3, 2, 1]


@pytest.mark.parametrize("n_others", [0, 5_000])
def test_cache_counts_edge_case_records_consistently_across_load_sizes(
    spark, tmp_path, model, n_others
):
    cache = score_cache.cache_table(spark, str(tmp_path))
    initial_rows = [make_record(0, "good"), make_record(1, "good", days=7)]
    initial_rows += [make_record(i, f"x{i}", partition=1) for i in range(n_others)]
    score_cache.merge_weekly_batches(
        cache, create_sample_df(spark, "topic_messages", initial_rows), model
    )
    payloads = [
        (2, "good"),
        (2, "bad"),
        (3, b"good"),
        (4, None),
        (5, b""),
        (6, ""),
        (None, "good "),
    ]
    incremental_df = create_sample_df(
        spark,
        "topic_messages",
        [make_record(offset, value, days=14) for offset, value in payloads] * 2,
    )
    assert (
        "LeftSemi, BuildRight" in capture_load_plan(cache, incremental_df, model)
    ) == (n_others > 0)
    score_cache.merge_weekly_batches(cache, incremental_df, model)
    start, end = timestamp_at(), timestamp_at(days=14)
    expected = [
        ("good", 1, 4, start, end, start.date()),
        ("bad", 0, 1, end, end, end.date()),
        ("good ", 1, 1, end, end, end.date()),
    ]
    assert_same_rows(
        cache.read().filter("comment NOT LIKE 'x%'").drop("digest", "p1"), expected
    )


def test_small_upserts_do_not_list_files_or_rewrite_large_layer(table):
    upsert(table, [(str(i), i) for i in range(20_000)], "large")
    with mock.patch.object(filesystem, "list_names", side_effect=AssertionError):
        for i in range(4):
            upsert(table, [(str(i), -1)])
    assert any("change-large" in path for path in table.read().inputFiles())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert collect_rows(table.read().agg(count("*"), count_if(col("n") < 0))) == [
        (20_000, 4)
    ]


def test_outbox_retries_failed_delivery_with_same_id(spark, tmp_path):
    send = mock.Mock(side_effect=[OSError, None, None])
    outbox_dir = str(tmp_path / "outbox")
    with pytest.raises(OSError):
        outbox.send_new(spark.range(2), ["id"], outbox_dir, send)
    assert [
        outbox.send_new(spark.range(3), ["id"], outbox_dir, send) for _ in range(2)
    ] == [1, 0]
    (_, failed_id), (retry_df, retry_id), (new_df, new_id) = (
        call.args for call in send.call_args_list
    )
    assert failed_id == retry_id != new_id
    assert (sorted(collect_rows(retry_df)), collect_rows(new_df)) == (
        [(0,), (1,)],
        [(2,)],
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with scratch.workspace(spark, "test") as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        retained_df = scratch.materialize(temp_df, "test")
    assert not any(filesystem.exists(spark, path) for path in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_union_preserves_comments_and_provenance_and_partitions_by_source(
    spark, data_dir
):
    topic_comments = (
        (key, row["comment"])
        for key, row in brute_force.messages_by_key(data_dir).items()
        if row["comment"]
    )
    expected = [
        *(
            ("corpus", review["file_path"], review["cleaned"])
            for review in brute_force.reviews(data_dir)
        ),
        *(
            ("forum", f"{thread}/{page}/{pos}", comment)
            for thread, page, pos, comment in brute_force.harvest(data_dir)
        ),
        *(
            ("topic", f"{partition}/{offset}", brute_force.clean(comment))
            for (partition, offset), comment in topic_comments
        ),
    ]
    union_df = union_comments(spark, data_dir)
    assert_same_rows(union_df, expected)
    assert {path.split("/")[-2] for path in union_df.inputFiles()} == {
        f"source={row[0]}" for row in expected
    }
