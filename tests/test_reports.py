"""Tests for evaluation, traffic reports and audits, using small inputs and hand-computed expected values."""

import math

import pytest

from tests import samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import TOPIC, timestamp_at, make_record
from tonesift.models import release
from tonesift.operators import (
    audits,
    corpus,
    evaluation,
    harvest,
    inference,
    traffic,
    wording,
)
from tonesift.sources.tables import create_small_df

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    timestamp_at(days=day).date() for day in range(4)
)


def create_sample_df(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(samples.table(name, rows))


def predict_label(p1: float | None) -> int | None:
    return None if p1 is None else int(p1 > 0.3)


def create_daily_scores_df(spark, scores_by_day: dict):
    rows = [
        (day, p1, predict_label(p1))
        for day, scores in scores_by_day.items()
        for p1 in scores
    ]
    return create_small_df(spark, "msg_day date, p1 double, prediction int", rows)


@pytest.fixture
def files(spark):
    """Scored files covering a tie across labels, a null score, a threshold score, and a null split without class 1."""
    scores = [
        ("train", 1, 1.0),
        ("train", 1, 0.6),
        ("train", 0, 0.6),
        ("train", 0, 0.2),
        ("train", 1, None),
    ]
    scores += [("test", 1, 0.25), ("test", 0, 0.6), (None, 0, 0.3)]
    rows = [
        ("m", f"file{i}", *row, predict_label(row[-1])) for i, row in enumerate(scores)
    ]
    schema = "model_name string, file_path string, split string, label int, p1 double, prediction int"
    return create_small_df(spark, schema, rows)


def test_classification_metrics(files):
    expected = [
        ("m", "train", 1, 2, 1, 0, 1, 3 / 4, 2 / 3, 1.0, 4 / 5),
        ("m", "test", 0, 0, 1, 1, 0, 0.0, 0.0, 0.0, 0.0),
        ("m", None, 0, 0, 0, 0, 1, 1.0, None, None, None),
    ]
    assert_same_rows(evaluation.classification_metrics(files), expected)


def test_threshold_sweep(files):
    sweep = {
        row[:2]: row[2:]
        for row in collect_rows(evaluation.threshold_sweep(files, ["m", "idle"]))
    }
    assert len(sweep) == 202
    assert sweep["m", 0] == (3, 4, 0, 0, 3 / 7, 1, 1)
    assert sweep["m", 29] == (2, 3, 1, 1, 2 / 5, 2 / 3, 3 / 4)
    assert sweep["m", 30] == (2, 2, 1, 2, 1 / 2, 2 / 3, 1 / 2)
    assert sweep["m", 100] == (0, 0, 3, 4, None, 0, 0)
    assert sweep["idle", 50] == (0, 0, 0, 0, None, None, None)


def test_tune_threshold(files):
    expected = [("m", 0.2, 4 / 5, 2 / 3, 0.0), ("idle", 0.0, 0.0, 0.0, 0.0)]
    assert_same_rows(evaluation.tune_threshold(files, ["m", "idle"]), expected)


def test_ranking_metrics(files):
    expected = [
        ("m", "train", 2, 2, 3.5 / 4, (1 + 2 / 3) / 2),
        ("m", "test", 1, 1, 0.0, 0.5),
        ("m", None, 0, 1, None, None),
    ]
    assert_same_rows(evaluation.ranking_metrics(files), expected)


def test_calibration_bins(files):
    expected = [
        ("m", 2, 2, 0.225, 1 / 2, (0.04 + 0.5625) / 2),
        ("m", 3, 1, 0.3, 0.0, 0.09),
        ("m", 6, 3, 0.6, 1 / 3, (0.16 + 0.36 + 0.36) / 3),
        ("m", 9, 1, 1.0, 1.0, 0.0),
    ]
    assert_same_rows(evaluation.calibration_bins(files), expected)


def test_worst_errors(files):
    errors_df = evaluation.worst_errors(files, k=1).select(
        "label", "place", "file_path"
    )
    assert_same_rows(errors_df, [(0, 1, "file2"), (1, 1, "file5")])


def test_label_flips(spark):
    rows = [(1, 0.3, 0.5), (1, 0.1, 0.7), (0, 0.9, None)]
    scores_df = create_small_df(
        spark, "label int, raw_p1 double, cleaned_p1 double", rows
    )
    assert_same_rows(
        evaluation.label_flips(scores_df), [(1, 0, 1, 2, 0.4), (0, 1, None, 1, None)]
    )


def test_model_disagreement(spark):
    rows = [
        (MONDAY, 0.3, 0.4),
        (MONDAY, 0.2, 0.5),
        (MONDAY, 0.9, 0.1),
        (MONDAY, 0.5, 0.5),
        (TUESDAY, None, None),
    ]
    scores_df = create_small_df(
        spark, "msg_day date, old_p1 double, new_p1 double", rows
    )
    assert_same_rows(
        traffic.model_disagreement(scores_df), [(MONDAY, 4, 2, 1, 0.3, 0.8, 0.25)]
    )


def test_borderline_messages(spark):
    scores = [(1, 0, 0.2), (0, 7, 0.4), (0, 7, 0.4), (0, 9, 0.31), (0, 1, 0.9)]
    schema = "msg_day date, comment string, msg_partition int, msg_offset bigint, p1 double, prediction int"
    rows = [(MONDAY, "c", *row, predict_label(row[-1])) for row in scores]
    borderline_df = traffic.borderline_messages(
        create_small_df(spark, schema, rows), k=3
    )
    assert_same_rows(
        borderline_df.select("place", "msg_partition", "msg_offset"),
        [(1, 0, 9), (2, 0, 7), (3, 1, 0)],
    )


def test_score_drift(spark):
    baseline_df = create_daily_scores_df(spark, {None: [0.0, 0.0, None]})
    drift_df = traffic.score_drift(
        create_daily_scores_df(spark, {MONDAY: [0.0, 0.05], TUESDAY: [0.9, 1.0]}),
        baseline_df,
    )
    assert_same_rows(
        drift_df,
        [(MONDAY, 2, 0.0, 0.0), (TUESDAY, 2, 1.0, 2 * (3 / 12 - 1 / 12) * math.log(3))],
    )


def test_estimate_prevalence(spark):
    # After smoothing, each label has probability 3/12 in its end bin (first for 0, last for 1) and 1/12 in the others.
    labelled_df = create_small_df(
        spark,
        "label int, p1 double",
        [(0, 0.0), (0, 0.0), (1, 0.9), (1, 1.0), (1, None)],
    )
    scores = {
        MONDAY: [0.0, 0.9, 1.0, 0.5],
        TUESDAY: [0.0],
        WEDNESDAY: [0.0, 1.0, 1.0, 1.0],
        THURSDAY: [0.5],
    }
    scored_df = create_daily_scores_df(spark, scores)
    expected = [
        (MONDAY, 4, 0.75, pytest.approx(5 / 6)),
        (TUESDAY, 1, 0, 0),
        (WEDNESDAY, 4, 0.75, 1),
        (THURSDAY, 1, 1, None),
    ]
    assert (
        sorted(collect_rows(traffic.estimate_prevalence(scored_df, labelled_df)))
        == expected
    )


def test_board_rollup(spark):
    threads_df = create_sample_df(
        spark,
        "forum_threads",
        [(2, "t", 1, "late"), (1, "t", 1, "food"), (3, "u", 1, None)],
    )
    rows = [("t", MONDAY, 1, 0.8), ("t", MONDAY, 0, 0.2), ("t", TUESDAY, 1, 0.5)]
    rows += [("u", MONDAY, None, None), (None, MONDAY, None, None)]
    messages_df = create_small_df(
        spark, "thread string, msg_day date, prediction int, p1 double", rows
    )
    expected = [
        ("day", "food", MONDAY, 2, 0, 1, 0.5, 0.5),
        ("day", "food", TUESDAY, 1, 0, 1, 1.0, 0.5),
        ("day", "(none)", MONDAY, 2, 2, 0, None, None),
        ("board", "food", None, 3, 0, 2, 2 / 3, 0.5),
        ("board", "(none)", None, 2, 2, 0, None, None),
        ("total", None, None, 5, 2, 2, 2 / 3, 0.5),
    ]
    assert_same_rows(traffic.board_rollup(messages_df, threads_df), expected)


def test_class_words_and_frequent_phrases(spark):
    scored_df = create_small_df(
        spark,
        "prediction int, comment string",
        [(1, "a b a\nb"), (1, "a b Z"), (0, "b c"), (0, "d")],
    )
    expected = [
        (1, 1, "a", 2, 0, 1.2),
        (1, 2, "Z", 1, 0, 1.1),
        (0, 1, "c", 1, 0, 1.1),
        (0, 2, "d", 1, 0, 1.1),
    ]
    assert_same_rows(wording.class_words(scored_df, k=2), expected)
    assert_same_rows(
        wording.frequent_phrases(scored_df, min_share=0.6),
        [(1, "a b", 5, 3), (0, "b c", 1, 1)],
    )


def test_token_budget(spark):
    lengths_df = create_small_df(spark, "n_tokens int", [(0,), (2,), (5,)])
    assert_same_rows(
        wording.token_budget(lengths_df, [4, 8]),
        [(4, 3, 1, 4, 3, 2 / 12), (8, 3, 0, 7, 0, 11 / 24)],
    )
    assert_same_rows(
        wording.token_budget(lengths_df.limit(0), [4]), [(4, 0, 0, 0, 0, None)]
    )


def test_vocabulary_gaps(spark, model):
    comments_df = create_small_df(
        spark, "comment string", [("good 漢字 漢字 乙",), ("漢字 甲",), (None,)]
    )
    assert collect_rows(wording.vocabulary_gaps(comments_df, model.tokenizer, k=2)) == [
        ("漢字", 2, 2, 2),
        ("乙", 1, 1, 1),
    ]


def test_model_live_from_timestamp_is_inclusive(spark, awkward_dir):
    models = release.load_models(spark, awkward_dir)
    released_at = models["v2"].live_from
    expected = [
        (timestamp_at(days=-9_000), "v1"),
        (released_at - (timestamp_at(microseconds=1) - timestamp_at()), "v1"),
        (released_at, "v2"),
    ]
    messages_df = create_small_df(
        spark,
        "sent timestamp, text string",
        [(sent_at, None) for sent_at, _ in expected],
    )
    scored_df = inference.classify_with_live_model(
        messages_df, "text", "sent", [models["v2"], models["v1"]]
    )
    assert_same_rows(scored_df.select("sent", "model_name"), expected)


def test_payload_stats(spark):
    rows = [make_record(0, b"hi")] * 2 + [
        make_record(1, b"\xff", None),
        make_record(2, None),
        make_record(0, b"1", topic="other"),
    ]
    expected = [
        (TOPIC, MONDAY, "plain", 2, 1, 1, 3, 2 / 3),
        (TOPIC, MONDAY, "null", 1, 0, 0, 0, 1 / 3),
        ("other", MONDAY, "not_object", 1, 0, 0, 1, 1.0),
    ]
    assert_same_rows(
        audits.payload_stats(create_sample_df(spark, "topic_messages", rows)), expected
    )


def test_offset_gaps(spark):
    rows = [make_record(offset, None) for offset in (3, 4, 4, 6, 10, 11)] + [
        make_record(5, None, partition=1)
    ]
    gaps_df = audits.offset_gaps(
        create_sample_df(spark, "topic_messages", rows), offsets_per_block=4
    )
    assert_same_rows(
        gaps_df, [(TOPIC, 0, 3, 11, 5, 1, 2, 4, 3), (TOPIC, 1, 5, 5, 1, 0, 0, 0, 0)]
    )


def test_lateness_profile(spark):
    delays = [0, 60, 61, 61, 3_601, 86_400]
    rows = [make_record(seconds, None, seconds=-seconds) for seconds in delays] + [
        make_record(0, None, partition=1)
    ]
    lateness_df = audits.lateness_profile(
        create_sample_df(spark, "topic_messages", rows)
    )
    assert_same_rows(lateness_df, [(0, 5, 3, 2, 0, 86_400_000), (1, 1, 0, 0, 0, 0)])


def test_inventory(spark):
    contents = {
        "a/pos/1.txt": " é!\n",
        "a/pos/2.txt": "",
        "a/pos/3.md": "skip",
        "loose.txt": "x",
    }
    files_df = create_sample_df(
        spark,
        "review_files",
        [
            (path, timestamp_at(), content.encode())
            for path, content in contents.items()
        ],
    )
    assert_same_rows(
        corpus.inventory(files_df),
        [("a/pos", 3, 9, 2, 1, 0, 1.0, 2), ("", 1, 1, 0, 0, None, None, None)],
    )


def test_deleted_char_stats(spark):
    reviews_df = create_small_df(
        spark, "label int, comment string", [(1, "đa!!😍"), (0, "Đa!"), (0, "Đa!")]
    )
    assert_same_rows(
        corpus.deleted_char_stats(reviews_df),
        [(ord("!"), 4, 3, 1), (ord("😍"), 1, 1, 1), (ord("Đ"), 2, 2, 0)],
    )


def test_find_pending_urls(spark):
    threads_df = create_sample_df(
        spark, "forum_threads", [(5, "t", 3, None), (4, "t", 2, None)]
    )
    fetches = [
        (1, "t/page-1", timestamp_at(), None, None),
        (2, "t/page-1", timestamp_at(), 200, "x"),
        (3, "t/page-2", timestamp_at(), 200, "x"),
    ]
    fetches += [(4, "t/page-2", timestamp_at(hours=1), 200, "")] * 2
    expected = [
        ("t/page-2", 4, "failed", 2, timestamp_at(hours=1)),
        ("t/page-3", 5, "missing", 0, None),
    ]
    assert_same_rows(
        harvest.find_pending_urls(
            threads_df, create_sample_df(spark, "forum_pages", fetches)
        ),
        expected,
    )
