"""Tests that streaming results are independent of arrival order, batch boundaries, restarts and replays."""

import json
import math
import os
import random
from collections import Counter
from collections.abc import Callable, Sequence
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests import brute_force, samples
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.samples import (
    EDGE_CASE_TABLES,
    TOPIC,
    timestamp_at,
    comment_div,
    make_record,
)
from tests.test_plans import get_executed_plan
from tests.test_scoring import FailingModel
from tonesift.functions.payloads import decode_sent_comment
from tonesift.plans import sql, streams
from tonesift.sources import exports, parts, tables
from tonesift.sources.topics import FolderTopic, header
from tonesift.streaming import answers, collect, monitors, runs, scorer, throttle
from tonesift.streaming.repeats import (
    deduplicate_by_offset,
    deduplicate_producer_retries,
)
from tonesift.streaming.runs import Run

RECORDS = [row for row in EDGE_CASE_TABLES["topic_messages"] if row[2] == TOPIC]


class InputFolder:
    """A streaming source directory that receives one table's rows as Parquet files."""

    def __init__(self, spark, parent: Path, name: str):
        self.spark = spark
        self.folder = parent / name
        self.name = name
        self.folder.mkdir()

    def deliver(self, rows: Sequence[tuple]) -> None:
        pq.write_table(samples.table(self.name, rows), self.folder / "_arriving")
        (self.folder / "_arriving").rename(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def stream(self):
        return tables.stream_parquet(
            self.spark, str(self.folder), tables.SCHEMAS[self.name]
        )


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def inbox(spark, tmp_path) -> InputFolder:
    return InputFolder(spark, tmp_path, "topic_messages")


def simulate_crash_before_commit(run: Run) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the last batch was written."""
    commits_dir = Path(run.checkpoint, "commits")
    latest_commit = max(
        (path for path in commits_dir.iterdir() if path.name.isdigit()),
        key=lambda path: int(path.name),
    )
    for path in latest_commit, commits_dir / f".{latest_commit.name}.crc":
        path.unlink(missing_ok=True)


def run_with_restarts(
    job: Callable[[], object],
    run: Run,
    rows_by_source: dict[InputFolder, Sequence[tuple]],
) -> None:
    """Run the job on three shuffled input batches, with restarts, one replay and a final run without new input."""
    shuffled = {
        source: random.Random(7).sample(rows, len(rows))
        for source, rows in rows_by_source.items()
    }
    for batch_index in range(3):
        for source, rows in shuffled.items():
            source.deliver(rows[batch_index::3])
        job()
        if batch_index == 1:
            simulate_crash_before_commit(run)
    assert sum(progress.numInputRows for progress in job().recentProgress) == 0


def test_score_stream(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    expected = []
    for row in brute_force.records(data_dir):
        label, p1 = model.score(row["comment"])
        expected.append(
            (row["value"], None)
            if p1 is None
            else (row["value"], float(label), 1 - p1, p1)
        )
    results = collect_rows(streams.score_stream(spark, data_dir))
    assert_same_rows(
        [
            (value, label, *json.loads(probabilities))
            for value, label, probabilities in results
        ],
        expected,
    )


def test_scorer_writes_each_row_exactly_once(
    spark, inbox, run, output, model, plain_model, awkward_dir
):
    run_with_restarts(
        lambda: scorer.write_scores(inbox.stream(), model, run, output),
        run,
        {inbox: RECORDS},
    )
    expected = [
        (*row["key"], *plain_model.score(row["comment"]))
        for row in brute_force.records(awkward_dir)
    ]
    assert_same_rows(spark.read.parquet(output), expected)


def test_json_lines_keep_null_fields_and_reader_skips_uncommitted_files(
    spark, inbox, run, output, model
):
    inbox.deliver([make_record(0, None)])
    scorer.write_results(inbox.stream(), model, run, output)
    (part_file,) = Path(output).glob("*.json")
    assert json.loads(part_file.read_text()) == {
        "value": None,
        "prediction": None,
        "probabilities": "[]",
    }
    Path(output, "left-by-a-crash.json").write_text('{"value": "half')
    assert collect_rows(
        exports.read_json_lines(spark, output, scorer.RESULT_SCHEMA)
    ) == [(None, None, "[]")]


def test_follow_mode_prints_records_as_they_arrive(inbox, run, model):
    query = scorer.write_results(
        inbox.stream(), model, Run(run.checkpoint, follow=True)
    )
    try:
        for offset in range(2):
            inbox.deliver([make_record(offset, "good")])
            query.processAllAvailable()
        sink_progress = [
            progress.sink for progress in query.recentProgress if progress.numInputRows
        ]
        assert query.isActive
        assert [
            (sink.numOutputRows, "Console" in sink.description)
            for sink in sink_progress
        ] == [(1, True), (1, True)]
    finally:
        query.stop()


def test_console_sink_shows_requested_rows_without_truncation(spark, inbox, run, model):
    inbox.deliver(
        [make_record(offset, f"good {'x' * 30} {offset}") for offset in range(25)]
    )
    console = spark._jvm.scala.Console
    captured = spark._jvm.java.io.ByteArrayOutputStream()
    redirect = getattr(getattr(spark._jvm.scala, "Console$"), "MODULE$").setOutDirect
    original_stdout = console.out()
    redirect(spark._jvm.java.io.PrintStream(captured, True))
    try:
        scorer.write_results(inbox.stream(), model, run, rows_shown=25)
    finally:
        redirect(original_stdout)
    assert all(
        f'{{"comment": "good {"x" * 30} {offset}"}}' in captured.toString()
        for offset in range(25)
    )


def test_publishes_exactly_one_result_per_record(spark, inbox, run, output, model):
    topic = FolderTopic(output, "results")
    run_with_restarts(
        lambda: scorer.publish_results(inbox.stream(), model, run, topic),
        run,
        {inbox: RECORDS},
    )
    published_df = topic.read(spark).select(
        header("msg_offset", "bigint"), header("msg_partition", "int"), "msg_key"
    )
    assert_same_rows(
        published_df,
        [(offset, partition, key) for offset, partition, _, key, *_ in RECORDS],
    )


def test_routing_is_idempotent_on_replay(spark, inbox, run, output, model, awkward_dir):
    outputs = {route: f"{output}/{route}" for route in scorer.ROUTE_SCHEMAS}
    run_with_restarts(
        lambda: scorer.route_results(inbox.stream(), model, run, outputs),
        run,
        {inbox: RECORDS},
    )
    actual = [
        (route, *row[:2])
        for route, path in outputs.items()
        for row in read_route(spark, path, route)
    ]
    expected = run_sql(sql.render_sql("stream_route_results"), awkward_dir)
    assert_same_rows(actual, [row[:3] for row in collect_rows(expected)])


def test_quarantines_record_on_model_error(spark, inbox, run, output, model):
    outputs = {route: f"{output}/{route}" for route in scorer.ROUTE_SCHEMAS}
    inbox.deliver([make_record(0, "good"), make_record(1, "bad bad")])
    scorer.route_results(
        inbox.stream(), FailingModel(model, fatal_length=2), run, outputs
    )
    assert read_route(spark, outputs["quarantine"], "quarantine") == [
        (0, 1, "model_error", samples.make_payload("bad bad"))
    ]
    assert len(read_route(spark, outputs["class_1"], "class_1")) == 1


def read_route(spark, path: str, route: str) -> list[tuple]:
    return collect_rows(parts.read_parts(spark, path, scorer.ROUTE_SCHEMAS[route]))


def test_deduplicates_producer_retries_across_restarts(
    spark, inbox, run, output, model, awkward_dir
):
    records_with_retries = RECORDS + [
        (offset + 10**6, *rest) for offset, *rest in RECORDS
    ]
    run_with_restarts(
        lambda: scorer.write_deduplicated_scores(inbox.stream(), model, run, output),
        run,
        {inbox: records_with_retries},
    )
    assert_matches_sql(
        spark.read.parquet(output), sql.render_sql("stream_drop_resends"), awkward_dir
    )


@pytest.mark.parametrize(
    "monitor, name",
    [
        (monitors.hourly_counts(), "stream_hourly_counts"),
        (monitors.share_alerts(), "stream_share_alerts"),
        (monitors.thread_bursts(), "stream_thread_bursts"),
    ],
    ids=["hourly", "alerts", "bursts"],
)
def test_monitors_count_each_message_once(
    spark, inbox, run, output, model, awkward_dir, monitor, name
):
    run_with_restarts(
        lambda: monitor.start(inbox.stream(), model, run, output),
        run,
        {inbox: RECORDS * 2},
    )
    assert not monitor.report(spark, output).isEmpty()
    assert_matches_sql(monitor.report(spark, output), sql.render_sql(name), awkward_dir)


def test_deduplication_stores_one_state_row_per_offset_and_preserves_values(
    spark, tmp_path, run, output
):
    session = session_with_state_metrics(spark)
    # Daylight saving time ends in this time zone partway through these records.
    session.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    offsets = [*range(-40_000, 40_000), -(2**63), 2**63 - 1]
    rows = [
        make_record(offset, None, b"k" if n % 2 else None, days=33, seconds=n)
        for n, offset in enumerate(offsets)
    ]
    source = InputFolder(session, tmp_path, "topic_messages")
    columns = ["msg_partition", "msg_offset", "msg_time", "msg_key"]
    for batch in rows[::2] + rows[:1] * 40_000, rows:
        source.deliver(batch)
        query = runs.write_to_files(
            deduplicate_by_offset(source.stream().select(*columns)), output, run
        )
    assert_same_rows(
        spark.read.parquet(output),
        collect_rows(samples.table("topic_messages", rows).select(columns)),
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == len(offsets)


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, inbox, run, output
):
    inbox.deliver(RECORDS)
    query = runs.write_to_files(
        deduplicate_producer_retries(inbox.stream()), output, run
    )
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in runs.STATE_STORE_DEFAULTS)


def session_with_state_metrics(spark):
    """Return a new session with state store row count tracking enabled."""
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    return session


def collect_reports_per_delivery(
    batches, monitor, source, model, run, output, *columns, **monitor_kwargs
) -> list[list[tuple]]:
    reports = []
    for rows in batches:
        source.deliver(rows)
        monitor.start(source.stream(), model, run, output, **monitor_kwargs)
        reports.append(
            sorted(collect_rows(monitor.report(source.spark, output).select(*columns)))
        )
    return reports


def test_late_message_updates_totals_but_not_latest_prediction(
    inbox, run, output, model
):
    first_batch = [
        make_record(1, "bad", hours=5),
        make_record(2, "good", hours=5),
        make_record(3, None, hours=6),
        make_record(4, "bad", None),
    ]
    batches = [first_batch, [make_record(5, "bad"), first_batch[1]]]
    columns = "n_scored", "n_class1", "last_time", "last_prediction"
    reports = collect_reports_per_delivery(
        batches, monitors.thread_totals(), inbox, model, run, output, *columns
    )
    assert reports == [
        [(2, 1, timestamp_at(hours=5), 1)],
        [(3, 1, timestamp_at(hours=5), 1)],
    ]


def test_late_message_merges_two_bursts(inbox, run, output, model):
    batches = [
        [make_record(0, "good"), make_record(1, "good", minutes=60)],
        [make_record(2, None, minutes=30)],
    ]
    reports = collect_reports_per_delivery(
        batches, monitors.thread_bursts(), inbox, model, run, output, "n_messages"
    )
    assert reports == [[(1,), (1,)], [(3,)]]


def test_subsequent_messages_clear_alert(inbox, run, output, model):
    batches = [
        [make_record(n, "bad") for n in range(10)],
        [make_record(10 + n, "good") for n in range(4)],
    ]
    reports = collect_reports_per_delivery(
        batches, monitors.share_alerts(), inbox, model, run, output, "n_scored"
    )
    assert reports == [[(10,)] * 4, []]


def test_max_lateness_drops_only_records_behind_watermark(inbox, run, output, model):
    batches = [
        [make_record(0, "good"), make_record(1, "good", days=3)],
        [make_record(2, "good"), make_record(3, "good", days=3)],
    ]
    monitor = monitors.hourly_counts()
    columns = ("hour_start", "n_class1")
    reports = collect_reports_per_delivery(
        batches, monitor, inbox, model, run, output, *columns, max_lateness="1 day"
    )
    assert reports[-1] == [(timestamp_at(), 1), (timestamp_at(days=3), 2)]


def test_answer_join_is_independent_of_arrival_order(
    spark, tmp_path, inbox, run, output, awkward_dir
):
    logits_source = InputFolder(spark, tmp_path, "raw_logits")
    rows_by_source = {
        inbox: RECORDS * 2,
        logits_source: EDGE_CASE_TABLES["raw_logits"] * 2,
    }
    run_with_restarts(
        lambda: answers.log_answers(
            inbox.stream(), logits_source.stream(), run, output
        ),
        run,
        rows_by_source,
    )
    assert_matches_sql(
        answers.read_message_answer_pairs(spark, output),
        sql.render_sql("stream_join_answers"),
        awkward_dir,
    )


def test_answer_join_is_stateless_and_keeps_late_answers(
    spark, tmp_path, inbox, run, output
):
    logits_source = InputFolder(spark, tmp_path, "raw_logits")
    for day, answer_day in enumerate([2, 1, 0]):
        inbox.deliver([make_record(day, "good", days=day)])
        logits_source.deliver(
            [
                (
                    answer_day,
                    0,
                    answer_day,
                    timestamp_at(days=answer_day, seconds=1),
                    [0.0, 0.0],
                )
            ]
        )
        assert not answers.log_answers(
            inbox.stream(), logits_source.stream(), run, output
        ).lastProgress.stateOperators
    assert_same_rows(
        answers.read_message_answer_pairs(spark, output),
        [(0, day, day, 1000, 1) for day in range(3)],
    )


def test_new_files_are_published_exactly_once(
    spark, tmp_path, run, output, awkward_dir
):
    files_source = InputFolder(spark, tmp_path, "review_files")
    topic = FolderTopic(output)
    run_with_restarts(
        lambda: collect.publish_reviews(files_source.stream(), topic, run),
        run,
        {files_source: EDGE_CASE_TABLES["review_files"]},
    )
    expected = [
        (review["file_path"], review["cleaned"])
        for review in brute_force.reviews(awkward_dir)
    ]
    assert_same_rows(
        topic.read(spark).select(
            header("file_path"), decode_sent_comment(col("msg_value"))
        ),
        expected,
    )


def test_watch_corpus_publishes_old_empty_and_hidden_files_once(
    spark, tmp_path, run, output
):
    root = tmp_path / "a corpus"
    topic = FolderTopic(output)
    first_batch = {
        "pos/new (1).txt": "good!\n",
        "pos/.dot.txt": "dot",
        "pos/notes.md": "x",
        "old/1.txt": "x",
    }
    for batch in first_batch, {"pos/empty.txt": "", "_late/neg/_under.txt": "under"}:
        for path, content in batch.items():
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_text(content)
            os.utime(
                root / path, (1_000, 1_700_000_000 if batch is first_batch else 1_000)
            )
        collect.watch_corpus(spark, str(root), topic, run)
    expected = {
        "pos/new (1).txt": "good",
        "pos/.dot.txt": "dot",
        "pos/empty.txt": "",
        "_late/neg/_under.txt": "under",
    }
    assert_same_rows(
        topic.read(spark).select(
            header("file_path"), decode_sent_comment(col("msg_value"))
        ),
        expected.items(),
    )


def test_batches_from_separate_streams_are_not_treated_as_replays(
    spark, tmp_path, output
):
    files_source = InputFolder(spark, tmp_path, "review_files")
    topic = FolderTopic(output)
    files_source.deliver([("pos/1.txt", timestamp_at(), b"good")])
    for name in "ab":
        collect.publish_reviews(files_source.stream(), topic, Run(str(tmp_path / name)))
    assert topic.read(spark).count() == 2


def test_track_pages_uses_latest_successful_fetch(
    spark, tmp_path, run, output, awkward_dir
):
    pages_source = InputFolder(spark, tmp_path, "forum_pages")
    run_with_restarts(
        lambda: collect.track_pages(pages_source.stream(), output, run),
        run,
        {pages_source: EDGE_CASE_TABLES["forum_pages"]},
    )
    latest_by_url = {
        page["url"]: page for page in brute_force.successful_fetches(awkward_dir)
    }
    expected = [
        (url, element["pos"], page["page_id"], element["comment"])
        for url, page in latest_by_url.items()
        for element in brute_force.kept(page["html"])
    ]
    assert_same_rows(collect.current_comments(spark, output), expected)


def test_stale_fetch_does_not_restore_comments_on_emptied_page(
    spark, tmp_path, run, output
):
    pages_source = InputFolder(spark, tmp_path, "forum_pages")
    snapshots = []
    for page_id, hour, html in (
        (1, 1, comment_div("old")),
        (2, 3, "<p>all deleted"),
        (3, 2, comment_div("stale")),
    ):
        pages_source.deliver([(page_id, "u", timestamp_at(hours=hour), 200, html)])
        collect.track_pages(pages_source.stream(), output, run)
        snapshots.append(collect_rows(collect.current_comments(spark, output)))
    assert snapshots == [[("u", 0, 1, "old")], [], []]


def assert_throttled(rows: list[tuple], max_per_partition: int) -> None:
    batch_numbers = {batch_no for *_, batch_no in rows}
    assert batch_numbers == set(range(len(batch_numbers)))
    assert (
        max(Counter((row[0], row[-1]) for row in rows).values(), default=0)
        <= max_per_partition
    )
    in_offset_order = [(row[0], row[-1]) for row in sorted(rows)]
    assert in_offset_order == sorted(in_offset_order)


def test_throttling_limits_batch_size_and_scores_each_message_once(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    backlog = brute_force.messages_by_key(data_dir)
    rows = collect_rows(streams.score_stream_throttled(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        [(*key, *model.score(row["comment"])) for key, row in backlog.items()],
    )
    max_partition_size = max(
        Counter(partition for partition, _ in backlog).values(), default=0
    )
    assert_throttled(rows, max(40, math.ceil(max_partition_size / 5)))


def test_per_partition_limit_is_enforced_as_topic_grows_and_after_crash(
    spark, inbox, run, output, model
):
    topic = FolderTopic(str(inbox.folder))

    def iter_batch_counts(classifier):
        batches = throttle.write_throttled_batches(
            spark, topic, classifier, run.checkpoint, output, intake=3
        )
        return (
            {
                partition: allocation.n_messages
                for partition, allocation in batch.items()
            }
            for batch in batches
        )

    inbox.deliver(
        [make_record(i * 50_000, "good") for i in range(7)] * 2
        + [make_record(-5, None, partition=1)]
    )
    batch_counts = iter_batch_counts(model)
    assert next(batch_counts) == {0: 3, 1: 1}
    inbox.deliver(
        [
            make_record(10**6, "bad"),
            *(make_record(offset, "bad", partition=2) for offset in range(4)),
        ]
    )
    assert next(batch_counts) == {0: 3, 2: 3}
    with pytest.raises(PySparkException, match="cannot score this"):
        next(iter_batch_counts(FailingModel(model, fatal_length=0)))

    inbox.deliver([make_record(10**7, "good"), make_record(0, "good", partition=1)])
    throttle.score_throttled(
        spark,
        topic,
        model,
        Run(run.checkpoint, interval="100 milliseconds"),
        output,
        intake=3,
    )
    rows = collect_rows(parts.read_parts(spark, output, throttle.OUTPUT_SCHEMA))
    assert_throttled(rows, 3)
    assert Counter((row[-1], row[0]) for row in rows if row[-1] > 1) == {
        (2, 0): 2,
        (2, 2): 1,
        (3, 0): 1,
        (3, 1): 1,
    }
    assert len(rows) == len({row[:2] for row in rows}) == 15


def batch_message_counts(spark, topic, model, run, output, max_per_partition: int):
    batches = throttle.write_throttled_batches(
        spark, topic, model, run.checkpoint, output, max_per_partition
    )
    return (
        {partition: allocation.n_messages for partition, allocation in batch.items()}
        for batch in batches
    )


def test_throttled_batch_reads_only_files_containing_its_messages(
    spark, inbox, run, output, model
):
    for offsets in (0, 1), (2, 3), (4,):
        inbox.deliver(
            [
                make_record(100 * partition + offset, "good", partition=partition)
                for offset in offsets
                for partition in (0, 1)
            ]
        )
    first_file, second_file, third_file = sorted(inbox.folder.iterdir())
    batch_counts = batch_message_counts(
        spark, FolderTopic(str(inbox.folder)), model, run, output, 2
    )
    original_bytes = third_file.read_bytes()
    assert next(batch_counts) == {0: 2, 1: 2}

    # Deliberately corrupt these files so the batch fails if it opens either one.
    for file in first_file, third_file:
        file.write_bytes(b"not Parquet")
    assert next(batch_counts) == {0: 2, 1: 2}
    second_file.write_bytes(b"not Parquet")
    third_file.write_bytes(original_bytes)
    inbox.deliver([make_record(5, "bad"), make_record(6, "bad")])
    assert [next(batch_counts) for _ in range(3)] == [{0: 2, 1: 1}, {0: 1}, {}]
    assert parts.read_parts(spark, output, throttle.OUTPUT_SCHEMA).count() == 12


@pytest.mark.parametrize("is_folder", [True, False])
def test_throttling_handles_special_file_names_and_edge_case_records(
    spark, tmp_path, run, output, model, is_folder
):
    topic = FolderTopic(str(tmp_path / "a topic"))

    def write_records(name: str, rows: Sequence[tuple]) -> None:
        (path := Path(topic.path, name)).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(samples.table("topic_messages", rows), path)

    batch_counts = batch_message_counts(
        spark, topic if is_folder else mock.Mock(read=topic.read), model, run, output, 2
    )
    assert next(batch_counts) == {}
    write_records(
        "a/50% + more.parquet",
        [make_record(0, "good"), make_record(1, None), make_record(2, "bad")],
    )
    write_records("a/no-offsets.parquet", [make_record(None, "good", partition=1)])
    write_records("a/no-rows.parquet", [])
    assert next(batch_counts) == {0: 2, 1: 1}
    write_records(
        "b/50% + more.parquet",
        [
            make_record(0, "good"),
            make_record(2, "bad"),
            make_record(3, "good"),
            make_record(4, "good"),
        ],
    )
    write_records("b/no-partition.parquet", [make_record(9, "good", partition=None)])
    assert [next(batch_counts) for _ in range(3)] == [{0: 2}, {0: 1}, {}]
    output_df = parts.read_parts(spark, output, throttle.OUTPUT_SCHEMA).select(
        "msg_offset", "prediction", "batch_no"
    )
    assert_same_rows(
        output_df, [(0, 1, 0), (1, None, 0), (2, 0, 1), (3, 1, 1), (4, 1, 2)]
    )


def test_throttled_batch_shuffles_scores_but_not_payloads(
    spark, inbox, run, output, model
):
    inbox.deliver([make_record(0, "good")])
    with mock.patch.object(parts, "write_once") as mock_write:
        next(
            batch_message_counts(
                spark, FolderTopic(str(inbox.folder)), model, run, output, 2
            )
        )
    after_scoring, before_scoring = get_executed_plan(
        mock_write.call_args.args[0]
    ).split("ArrowEvalPython")
    assert after_scoring.count("Exchange") == 1 and "Exchange" not in before_scoring
    assert not any(term in after_scoring for term in ("msg_value", "comment", "Sort"))


def test_throttled_batch_deduplicates_but_keeps_distinct_payloads_at_same_offset(
    spark, inbox, run, output, model
):
    for _ in range(2):
        inbox.deliver(
            [
                make_record(0, "good"),
                make_record(0, b"good"),
                make_record(1, None),
                make_record(1, b""),
                *[make_record(2, "bad")] * 9,
            ]
        )
    assert next(
        batch_message_counts(
            spark, FolderTopic(str(inbox.folder)), model, run, output, 3
        )
    ) == {0: 3}
    output_df = parts.read_parts(spark, output, throttle.OUTPUT_SCHEMA).select(
        "msg_offset", "prediction"
    )
    assert_same_rows(output_df, [(0, 1), (0, 1), (1, None), (1, None), (2, 0)])


def test_step_exception_fails_streaming_query(spark, run):
    with pytest.raises(PySparkException, match="division by zero"):
        run.repeat(spark, (1 / divisor for divisor in (1, 0)))
