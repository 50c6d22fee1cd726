"""End-to-end tests for each CLI command."""

import json
import re
import shlex
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import brute_force, samples
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import timestamp_at, comment_div
from tonesift import cli
from tonesift.functions.payloads import decode_sent_comment
from tonesift.jobs.score_cache import cache_table
from tonesift.learning.bayes import WordModel
from tonesift.models.base import ModelError
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.plans import sql
from tonesift.plans.catalog import named_queries
from tonesift.sources import exports
from tonesift.sources.topics import FolderTopic
from tonesift.streaming import scorer
from tonesift.streaming.answers import read_message_answer_pairs
from tonesift.streaming.collect import current_comments


@pytest.fixture
def tonesift(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands {data} to the edge-case tables directory and {here} to a temp directory."""
    return lambda line: cli.main(
        shlex.split(line.format(data=awkward_dir, here=tmp_path))
    )


@pytest.fixture
def corpus_tree(tmp_path):
    for path, content in {
        "test/neg/1.txt": "bad!\n",
        "test/pos/1.txt": "good 10\n",
        "test/pos/a.md": "x",
    }.items():
        (tmp_path / "corpus" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "corpus" / path).write_text(content)


@pytest.mark.usefixtures("corpus_tree")
def test_ingest_and_score_labels_review_files(spark, tmp_path, tonesift):
    tonesift(
        "ingest-and-score --corpus {here}/corpus --folders test/neg test/pos gone/pos --snapshot {here}/csv "
        "--topic {here}/topic --model {data} --checkpoint {here}/checkpoint --output {here}/results"
    )
    results = exports.read_json_lines(
        spark, f"{tmp_path}/results", scorer.RESULT_SCHEMA
    )
    assert_same_rows(
        results.select("value", "prediction"),
        [('{"comment":"bad"}', 0.0), ('{"comment":"good "}', 1.0)],
    )
    assert_same_rows(
        exports.read_csv(spark, f"{tmp_path}/csv", "comment string"),
        [("bad",), ("good ",)],
    )


def test_harvest_with_custom_extraction_rules(spark, tmp_path, tonesift):
    tonesift(
        "harvest --threads {data}/forum_threads.parquet --pages {data}/forum_pages.parquet --topic {here} "
        "--topic-name forum --selector div class old --marker-word none --max-chars 5"
    )
    published = FolderTopic(str(tmp_path), "forum").read(spark)
    assert collect_rows(published.select("msg_value")) == [(b'{"comment":"upper"}',)]


def test_scoring_does_not_start_without_a_model(tmp_path, tonesift):
    with pytest.raises(ModelError):
        tonesift(
            "score --topic {data}/topic_messages.parquet --model {here}/nothing --checkpoint {here}/checkpoint"
        )
    assert not (tmp_path / "checkpoint").exists()


ARCHIVE_ARGS = "--topic {data}/topic_messages.parquet"
SCORING_ARGS = ARCHIVE_ARGS + " --model {data} --threshold 0.5 --output {here}/out"
STREAM_ARGS = "--checkpoint {here}/checkpoint"


def read_output(spark, output_dir: Path, *columns):
    return (
        spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        .parquet(str(output_dir))
        .select(*columns)
    )


def read_published_comments(spark, topic_dir: Path):
    return read_output(spark, topic_dir, decode_sent_comment(col("msg_value")))


@pytest.fixture
def scored(awkward_dir, plain_model) -> list[dict]:
    """Return the topic records with their expected scores and labels at the ``SCORING_ARGS`` threshold."""
    rows = [
        row | {"p1": plain_model.score(row["comment"])[1]}
        for row in brute_force.records(awkward_dir)
    ]
    return [
        row | {"label": None if row["p1"] is None else int(row["p1"] > 0.5)}
        for row in rows
    ]


@pytest.mark.usefixtures("corpus_tree")
def test_compact_and_watch_corpus_read_directory_tree(spark, tmp_path, tonesift):
    (tmp_path / "corpus/test/pos/_empty.txt").touch()
    tonesift("compact --corpus {here}/corpus --folders test/pos --output {here}/table")
    assert_same_rows(
        read_output(spark, tmp_path / "table", "comment"), [("good 10",), ("",)]
    )
    tonesift("watch-corpus --corpus {here}/corpus --topic {here}/topic " + STREAM_ARGS)
    assert_same_rows(
        read_published_comments(spark, tmp_path / "topic"),
        [("bad",), ("good ",), ("",)],
    )


def test_publish_classify_and_query_read_parquet_tables(
    spark, tmp_path, tonesift, awkward_dir
):
    tonesift("publish --input {data}/conversations.parquet --topic {here}/topic")
    turns = [(turn["text"],) for turn in brute_force.read(awkward_dir, "conversations")]
    assert_same_rows(read_published_comments(spark, tmp_path / "topic"), turns)
    tonesift(
        "classify --input {data}/documents.parquet --model {data} --model-name v2 --output {here}/scores"
    )
    v2_model = brute_force.PlainModel(awkward_dir, "v2")
    expected = [
        (doc["doc_id"], *v2_model.score(doc["text"]))
        for doc in brute_force.read(awkward_dir, "documents")
    ]
    assert_same_rows(
        read_output(spark, tmp_path / "scores", "doc_id", "prediction", "p1"), expected
    )
    tonesift("query --name offset_audit --data {data} --output {here}/audit")
    assert_matches_sql(
        read_output(spark, tmp_path / "audit", "*"),
        sql.render_sql("offset_audit"),
        awkward_dir,
    )


def test_page_commands_extract_comments(spark, tmp_path, tonesift, capsys):
    snapshots = [(1, 10, "ab"), (2, 10, "bc"), (3, 9, "d"), (4, 17, "e")]
    fetches = [
        (
            day,
            f"t/page-{page}",
            timestamp_at(days=day),
            200,
            "".join(map(comment_div, comments)),
        )
        for day, page, comments in snapshots
    ]
    pq.write_table(samples.table("forum_pages", fetches), tmp_path / "pages")
    tonesift("harvest-thread --pages {here}/pages --address t")
    assert capsys.readouterr().out.splitlines() == [
        f'{{"comment": "{comment}"}}' for comment in "dbc"
    ]
    tonesift("harvest-new --pages {here}/pages --sent {here}/sent --topic {here}/topic")
    assert_same_rows(read_published_comments(spark, tmp_path / "topic"), zip("abcde"))
    tonesift("watch-pages --pages {here}/pages --output {here}/table " + STREAM_ARGS)
    assert_same_rows(
        current_comments(spark, f"{tmp_path}/table").select("comment"), zip("bcde")
    )


@pytest.mark.parametrize(
    "command, first_day",
    [
        ("score-archive", -9_000),
        ("update-results", -9_000),
        ("update-results --since 2024-03-10T00:00Z", 6),
        (f"score-throttled --intake 1000 {STREAM_ARGS}", -9_000),
    ],
)
def test_scoring_commands_label_each_message(
    spark, tmp_path, tonesift, scored, command, first_day
):
    tonesift(f"{command} {SCORING_ARGS}")
    expected = {
        (*row["key"], row["label"], row["p1"])
        for row in scored
        if row["msg_time"] >= timestamp_at(days=first_day)
    }
    assert_same_rows(
        read_output(spark, tmp_path / "out", *scorer.SCORE_COLUMNS), expected
    )


def test_score_to_topic(spark, tmp_path, tonesift, scored):
    tonesift(f"score-to-topic {SCORING_ARGS} {STREAM_ARGS}")
    labels = [
        json.loads(value)["prediction"]
        for (value,) in collect_rows(read_output(spark, tmp_path / "out", "msg_value"))
    ]
    assert Counter(labels) == Counter(row["label"] for row in scored)


def test_route(spark, tmp_path, tonesift, scored):
    tonesift(f"route {SCORING_ARGS} {STREAM_ARGS}")
    for label, route in (0, "class_0"), (1, "class_1"), (None, "quarantine"):
        expected = [row["key"] for row in scored if row["label"] == label]
        assert_same_rows(
            read_output(spark, tmp_path / "out" / route, *MESSAGE_KEY), expected
        )


def test_update_cache(spark, tmp_path, tonesift, scored):
    tonesift(f"update-cache {SCORING_ARGS}")
    counts = Counter(
        entry[1:]
        for entry in {
            (row["key"], row["comment"], row["label"])
            for row in scored
            if row["comment"]
        }
    )
    cache = (
        cache_table(spark, f"{tmp_path}/out")
        .read()
        .select("comment", "prediction", "n_seen")
    )
    assert_same_rows(cache, [(*entry, count) for entry, count in counts.items()])


def test_monitor(spark, tmp_path, tonesift, scored):
    tonesift(f"monitor --figures totals {SCORING_ARGS} {STREAM_ARGS}")
    positives = {
        row["key"]: row["msg_key"]
        for row in scored
        if row["label"] == 1 and row["msg_key"] is not None
    }
    totals = read_output(spark, tmp_path / "out", "thread", "n_class1").filter(
        "n_class1 > 0"
    )
    assert_same_rows(
        totals,
        Counter(key.decode(errors="replace") for key in positives.values()).items(),
    )


@pytest.mark.parametrize(
    "command, name",
    [
        ("score-once --max-lateness '7 days'", "stream_drop_resends"),
        ("score-by-release", "stream_model_rollover"),
    ],
)
def test_streaming_command_output_matches_reference_sql(
    spark, tmp_path, tonesift, awkward_dir, command, name
):
    tonesift(f"{command} {SCORING_ARGS} --threshold 0.3 {STREAM_ARGS}")
    assert_matches_sql(
        read_output(spark, tmp_path / "out", "*"), sql.render_sql(name), awkward_dir
    )


def test_pair_answers(spark, tmp_path, tonesift, awkward_dir):
    tonesift(
        "pair-answers --answers {data}/raw_logits.parquet --output {here}/out "
        + f"{ARCHIVE_ARGS} {STREAM_ARGS}"
    )
    assert_matches_sql(
        read_message_answer_pairs(spark, f"{tmp_path}/out"),
        sql.render_sql("stream_join_answers"),
        awkward_dir,
    )


def test_analysis_commands_process_every_comment(spark, tmp_path, tonesift, scored):
    comment_keys = {row["key"] for row in scored if row["comment"]}
    tonesift(
        "cluster --model {data} --clusters 3 --output {here}/clusters " + ARCHIVE_ARGS
    )
    tonesift(
        "distill --answers {data}/raw_logits.parquet --cutoff 2024-03-25 --output {here}/distilled "
        + ARCHIVE_ARGS
    )
    tonesift(
        "learn-compounds --corpus {data}/review_files.parquet --output {here}/compounds"
    )
    tonesift(
        "segment --compounds {here}/compounds --output {here}/segmented " + ARCHIVE_ARGS
    )
    for subdir, column in (
        ("clusters/members", "cluster_no"),
        ("distilled/scores", "p1"),
        ("segmented", "segmented"),
    ):
        assert_same_rows(
            read_output(spark, tmp_path / subdir, *MESSAGE_KEY, column)
            .dropna()
            .drop(column),
            comment_keys,
        )
    assert_same_rows(
        read_output(spark, tmp_path / "clusters/means", "cluster_no"), zip(range(3))
    )
    tonesift("count-distinct --output {here}/sketches " + ARCHIVE_ARGS)
    assert collect_rows(
        read_output(spark, tmp_path / "sketches", F.sum("n_messages"))
    ) == [(len(comment_keys),)]


def test_export_csv(spark, tmp_path, tonesift, awkward_dir):
    tonesift(f"export-csv {SCORING_ARGS}")
    exported = exports.read_csv(
        spark, f"{tmp_path}/out", "p int, o bigint, comment string, prediction int"
    )
    comments = [
        (row["comment"],)
        for row in brute_force.messages_by_key(awkward_dir).values()
        if row["comment"]
    ]
    assert_same_rows(exported.select("comment"), comments)


def test_train(spark, tmp_path, tonesift):
    tonesift(
        "train --corpus {data}/review_files.parquet --letters ü --output {here}/model"
    )
    assert WordModel.load(spark, f"{tmp_path}/model").letters == "ü"


@pytest.mark.parametrize(
    "line",
    [
        "train",
        f"self-train {ARCHIVE_ARGS}",
        "refit-output --model {data}",
        "calibrate --model {data}",
    ],
    ids=lambda line: line.split()[0],
)
def test_saved_model_can_score_topic(spark, tmp_path, tonesift, awkward_dir, line):
    tonesift(line + " --corpus {data}/review_files.parquet --output {here}/model")
    tonesift(
        "score --model {here}/model --output {here}/out "
        + f"{ARCHIVE_ARGS} {STREAM_ARGS}"
    )
    results = exports.read_json_lines(spark, f"{tmp_path}/out", scorer.RESULT_SCHEMA)
    expected = [
        (row["value"],) for row in brute_force.records(awkward_dir) if row["comment"]
    ]
    assert_same_rows(results.dropna(subset="prediction").select("value"), expected)


def test_query_prints_to_stdout_without_output_path(tonesift, capsys):
    tonesift("query --name offset_audit --data {data}")
    assert "smoke-test" in capsys.readouterr().out


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    commands = re.findall(r"^    (\S+)", cli.build_parser().format_help(), re.MULTILINE)
    for doc_path, names in ("README.md", commands), (
        "docs/queries.md",
        named_queries(),
    ):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert names and [name for name in names if f"`{name}`" not in text] == []
