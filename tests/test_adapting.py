"""Tests for compound word segmentation and distillation from an external model server."""

import logging
import re

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests import brute_force, samples
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import timestamp_at
from tonesift.learning import compounds, distillation
from tonesift.plans import scoring, training
from tonesift.sources.tables import create_small_df


def reference_segment(
    comment: str, lexicon: set[tuple[str, ...]], max_words: int
) -> tuple[str, int]:
    pieces, start, n_joined = re.split(r"(\S+)", comment), 0, 0
    words = pieces[1::2]
    while start < len(words):
        stops = range(start + 2, min(start + max_words, len(words)) + 1)
        stop = max(
            (stop for stop in stops if tuple(words[start:stop]) in lexicon),
            default=start + 1,
        )
        for word_index in range(start + 1, stop):
            pieces[2 * word_index] = "_"
        start, n_joined = stop, n_joined + (stop > start + 1)
    return "".join(pieces), n_joined


def test_segment_and_score(spark, data_dir):
    word_parts = {
        tuple(word.split("_"))
        for review in brute_force.reviews(data_dir)
        for word in review["comment"].split()
    }
    lexicon = {parts for parts in word_parts if len(parts) > 1 and all(parts)}
    model = brute_force.PlainModel(data_dir)
    expected = []
    max_words = max(map(len, lexicon), default=0)
    for key, row in brute_force.messages_by_key(data_dir).items():
        if row["comment"]:
            segmented, n_joined = reference_segment(row["comment"], lexicon, max_words)
            expected.append(
                (
                    *key,
                    segmented,
                    n_joined,
                    *model.score(segmented)[::-1],
                    model.score(row["comment"])[0],
                )
            )
    assert_same_rows(training.segment_and_score(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_segment_uses_leftmost_longest_match_and_preserves_other_text(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(compounds, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_compound = [f"w{i}" for i in range(300)]
    reviews = create_small_df(
        spark,
        "comment string",
        [(f"a_b a_b_c b_c_d_e c_d x_x _p_q r__s t_ {'_'.join(long_compound)}",)],
    )
    compounds.learn_compounds(reviews, str(tmp_path / "compounds"))
    cases = {
        " a \n b c d e\t": (" a_b_c d e\t", 1),
        "c d  a b": ("c_d  a_b", 2),
        "x x x": ("x_x x", 1),
        "A b a_b c p q r s": ("A b a_b c p q r s", 0),
        " ": (" ", 0),
        " ".join(long_compound): ("_".join(long_compound), 1),
    }
    comments = create_small_df(spark, "id int, comment string", list(enumerate(cases)))
    actual = compounds.segment(
        comments, ["id"], compounds.load_compounds(spark, str(tmp_path / "compounds"))
    )
    assert_same_rows(
        actual.drop("id"), [(comment, *result) for comment, result in cases.items()]
    )


def test_distill_uses_latest_response_and_scores_identical_comments_equally(
    spark, data_dir
):
    p1_by_request = {
        request_id: p1
        for request_id, _, _, p1 in collect_rows(scoring.label_logits(spark, data_dir))
    }
    responses = sorted(
        brute_force.read(data_dir, "raw_logits"),
        key=lambda row: (row["answered_at"], row["request_id"]),
    )
    latest_p1 = {
        (row["msg_partition"], row["msg_offset"]): p1_by_request[row["request_id"]]
        for row in responses
    }
    messages = {
        key: row
        for key, row in brute_force.messages_by_key(data_dir).items()
        if row["comment"]
    }
    rows = collect_rows(training.distill_outside_model(spark, data_dir))
    expected = [
        (*key, row["msg_time"] >= training.HELD_OUT_FROM, latest_p1.get(key))
        for key, row in messages.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= p1 <= 1 and label == (p1 > 0.3) for *_, p1, label in rows)
    assert len({(messages[row[:2]]["comment"], row[4]) for row in rows}) == len(
        {row["comment"] for row in messages.values()}
    )


def test_distilled_model_has_lower_held_out_mse_than_naive_bayes(spark, larger_dir):
    messages = brute_force.messages_by_key(larger_dir)
    rows = collect_rows(training.distill_outside_model(spark, larger_dir))
    examples = [
        (messages[row[:2]]["comment"], *row[2:5]) for row in rows if row[3] is not None
    ]
    train_rows = [
        {"cleaned": text, "label": int(target > 0.5)}
        for text, held_out, target, _ in examples
        if not held_out
    ]
    bayes = brute_force.train_naive_bayes(train_rows)
    errors = np.square(
        [
            (p1 - target, bayes(text) - target)
            for text, held_out, target, p1 in examples
            if held_out
        ]
    )
    assert len(errors) > 300
    assert errors[:, 0].mean() < errors[:, 1].mean()


def test_held_out_responses_are_used_only_for_evaluation(spark, tmp_path, caplog):
    schema = "msg_partition int, msg_offset bigint, msg_time timestamp, comment string"
    messages = create_small_df(
        spark,
        schema,
        [(0, day, timestamp_at(days=day), "same words") for day in range(2)],
    )
    logit_rows = [
        (0, 0, 0, timestamp_at(), [0.0, 0.0]),
        (1, 0, 1, timestamp_at(), [0.0, 99.0]),
    ]
    responses = spark.createDataFrame(samples.table("raw_logits", logit_rows))
    with caplog.at_level(logging.INFO, "tonesift"):
        scored = distillation.distill(
            messages, responses, timestamp_at(days=1), str(tmp_path / "model")
        )
    assert_same_rows(scored.select("held_out", "p1"), [(False, 0.5), (True, 0.5)])
    assert "held-out answers is 0.25" in caplog.text
    assert (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(messages)
        .first()
        .probability[1]
        == 0.5
    )
    assert (
        collect_rows(
            distillation.distill(
                messages, responses, timestamp_at(), str(tmp_path / "none")
            ).select("p1")
        )
        == [(None,)] * 2
    )
