"""Tests for model loading, classification, and queries that have no SQL equivalent."""

import json
import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import rand

from tests import brute_force, samples
from tests.comparing import assert_same_rows, collect_rows
from tonesift.models import release
from tonesift.models.base import ModelError, TextModel
from tonesift.models.pooled import PooledModel
from tonesift.models.subwords import SPECIAL_PIECES, SubwordTokenizer
from tonesift.operators import evaluation, inference
from tonesift.operators.traffic import stratified_sample
from tonesift.plans import corpus, scoring, traffic
from tonesift.plans.evaluation import accuracy_interval


@dataclass(eq=False)
class FailingModel(TextModel):
    """Model wrapper that raises ``error`` for any batch containing a text of exactly ``fatal_length`` tokens."""

    inner: PooledModel
    fatal_length: int
    error: type[Exception] = RuntimeError

    def __post_init__(self):
        self.name, self.tokenizer, self.width = (
            "fussy",
            self.inner.tokenizer,
            self.inner.width,
        )

    def logits(self, tokens):
        if self.fatal_length in tokens.value_lengths().to_pylist():
            raise self.error("cannot score this")
        return self.inner.logits(tokens)


def create_texts_df(spark, texts):
    return spark.createDataFrame(
        pa.table({"text": pa.array(texts, pa.string())})
    ).coalesce(1)


def test_merges_apply_to_all_occurrences_before_the_next_rank(model):
    id_to_piece = {
        token_id: piece for piece, token_id in model.tokenizer.vocabulary.items()
    }
    encoded = model.tokenizer.encode(
        pa.array(["aaaab", "aaab", "übe", "xy", " good\u2003\x1cbad\n"])
    ).to_pylist()
    assert [[id_to_piece[token] for token in tokens] for tokens in encoded] == [
        ["aa", "aa", "b</w>"],
        ["aaa", "b</w>"],
        ["üb", "e</w>"],
        ["<unk>"],
        ["good</w>", "bad</w>"],
    ]


_STEMS = st.text("ab😍", min_size=1, max_size=2)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(_STEMS, _STEMS | _STEMS.map("{}</w>".format)),
        unique=True,
        max_size=60,
    ),
    st.lists(st.text("aaab😍? ", max_size=30)),
)
def test_tokenizer_matches_reference_for_arbitrary_merge_rules(rules, texts):
    known_pieces = {
        *SPECIAL_PIECES,
        "a",
        "a</w>",
        "b",
        *(left + right for left, right in rules[::2]),
    }
    vocab = {piece: token_id for token_id, piece in enumerate(sorted(known_pieces))}
    ranks = {rule: -3 * i for i, rule in enumerate(rules)}
    expected = [
        [
            vocab.get(piece, vocab["<unk>"])
            for word in text.split()
            for piece in brute_force.word_pieces(word, ranks)
        ]
        for text in texts
    ]
    assert (
        SubwordTokenizer(vocab, ranks).encode(pa.array(["cut", *texts])[1:]).to_pylist()
        == expected
    )


def test_tokenizer_does_not_truncate_long_words(spark, generated_dir):
    word = "".join(
        "".join(review["comment"].split())
        for review in brute_force.reviews(generated_dir)[:30]
    )
    encoded = release.load_tokenizer(spark, generated_dir).encode(pa.array([word]))
    assert encoded.to_pylist() == [brute_force.PlainModel(generated_dir).tokens(word)]


def test_tokenizer_whitespace_splitting_matches_reference(model, plain_model):
    texts = [f"a{chr(code_point)}b" for code_point in (*range(0x3100), 0xFEFF)]
    assert model.tokenizer.encode(pa.array(texts)).to_pylist() == [
        plain_model.tokens(text) for text in texts
    ]


@pytest.mark.parametrize("text", ["good ", "good  ", "good\xa0"])
def test_tokenizer_ignores_trailing_bytes_in_arrow_buffer(model, plain_model, text):
    offsets = pa.array([0, len(text.encode())], pa.int32()).buffers()[1]
    batch = pa.StringArray.from_buffers(
        1, offsets, pa.py_buffer(text.encode() + b"\xff")
    )
    assert model.tokenizer.encode(batch).to_pylist() == [plain_model.tokens(text)]


def test_batched_and_unbatched_logits_are_identical(spark, generated_dir):
    model = release.load_model(spark, generated_dir)
    texts = pa.array(review["comment"] for review in brute_force.reviews(generated_dir))
    unbatched_logits = [
        model.logits(model.tokenizer.encode(texts[i : i + 1]))[0]
        for i in range(len(texts))
    ]
    assert np.array_equal(model.logits(model.tokenizer.encode(texts)), unbatched_logits)


def test_scoring_error_affects_only_the_failing_row(spark, model, plain_model):
    texts = ["good", "bad bad bad", "bad", None, "", "good good good", "good bad"]
    classified_df = inference.classify(
        create_texts_df(spark, texts), "text", FailingModel(model, fatal_length=3)
    )
    expected = [
        (text, *plain_model.score(None if text and len(text.split()) == 3 else text))
        for text in texts
    ]
    assert_same_rows(classified_df.select("text", "prediction", "p1"), expected)


def test_broken_model_fails_the_job(spark, model):
    with pytest.raises(PythonException, match="cannot score this"):
        inference.classify(
            create_texts_df(spark, ["good"]),
            "text",
            FailingModel(model, fatal_length=0),
        ).collect()


@pytest.mark.parametrize("error", [MemoryError, OSError])
def test_resource_errors_fail_the_task(spark, model, error):
    with pytest.raises(PythonException, match=error.__name__):
        inference.classify(
            create_texts_df(spark, ["good"]), "text", FailingModel(model, 1, error)
        ).collect()


def test_threshold_is_configurable(spark, model):
    df = create_texts_df(spark, ["good", "bad"])
    labels = [
        collect_rows(
            inference.classify(df, "text", model, threshold).select("prediction")
        )
        for threshold in (0, 0.3, 1)
    ]
    assert labels == [[(1,), (1,)], [(1,), (0,)], [(0,), (0,)]]


_HEAD, *_OTHER_HEADS = samples.RELEASE["model_heads"]
_EMBEDDING, *_OTHER_EMBEDDINGS = samples.RELEASE["model_embeddings"]


@pytest.mark.parametrize(
    "damage, complaint",
    [
        ({"model_heads": []}, "holds no model"),
        ({"model_heads": [(*_HEAD[:2], _HEAD[2][:2], *_HEAD[3:])]}, "dense_weights"),
        ({"model_heads": [(*_HEAD[:5], [0.0, 0.0, 0.0])]}, "out_bias"),
        ({"model_heads": [(*_HEAD[:5], [0.0, math.nan])]}, "not finite"),
        ({"model_embeddings": _OTHER_EMBEDDINGS}, "lacks an embedding"),
        (
            {"model_embeddings": [(*_EMBEDDING[:2], [1.0]), *_OTHER_EMBEDDINGS]},
            "embedding",
        ),
        ({"subword_vocab": samples.RELEASE["subword_vocab"][1:]}, "<unk>"),
    ],
)
def test_rejects_corrupt_release(spark, tmp_path, damage, complaint):
    with pytest.raises(ModelError, match=complaint):
        release.load_models(
            spark, samples.write_tables(tmp_path, samples.RELEASE | damage)
        )


def test_rejects_missing_or_oversized_release(
    spark, tmp_path, awkward_dir, monkeypatch
):
    with pytest.raises(ModelError, match="missing"):
        release.load_model(spark, str(tmp_path))
    with pytest.raises(ModelError, match="not v9"):
        release.load_model(spark, awkward_dir, "v9")
    monkeypatch.setattr(release, "MAX_RELEASE_BYTES", 100)
    with pytest.raises(ModelError, match="too many to broadcast"):
        release.load_model(spark, awkward_dir)


def test_word_attribution(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    expected = []
    for review in brute_force.reviews(data_dir):
        if words := review["cleaned"].split():
            word_tokens = [model.tokens(word) for word in words]
            p1 = model.score(review["cleaned"])[1]
            ablations = (
                list(chain(*word_tokens[:i], *word_tokens[i + 1 :]))
                for i in range(len(words))
            )
            effects = [
                p1 - brute_force.sigmoid(model.margin(tokens)) for tokens in ablations
            ]
            top_index = max(
                range(len(words)), key=lambda i: (round(abs(effects[i]), 9), -i)
            )
            expected.append(
                (
                    review["file_path"],
                    p1,
                    top_index,
                    words[top_index],
                    effects[top_index],
                )
            )
    assert_same_rows(scoring.word_attribution(spark, data_dir), expected)


def test_publish_comments(spark, data_dir):
    texts = [turn["text"] for turn in brute_force.read(data_dir, "conversations")]
    published = collect_rows(corpus.publish_comments(spark, data_dir))
    parsed = [(key, json.loads(value), comment) for key, value, comment in published]
    assert_same_rows(parsed, [(None, {"comment": text}, text) for text in texts])


def test_json_results_preserve_predictions_and_probabilities(spark, data_dir):
    expected = []
    for request_id, prediction, p0, p1 in collect_rows(
        scoring.label_logits(spark, data_dir)
    ):
        probs = [] if p1 is None else [p0, p1]
        label = None if prediction is None else float(prediction)
        expected.append(
            (
                request_id,
                {"prediction": prediction, "probabilities": probs},
                label,
                probs,
                p1,
            )
        )
    stored = collect_rows(scoring.exchange_results_json(spark, data_dir))
    parsed = [
        (key, json.loads(result), label, json.loads(probs), p1)
        for key, result, label, probs, p1 in stored
    ]
    assert sorted(parsed) == sorted(expected)


def scored_messages(data_dir: str) -> list[dict]:
    model = brute_force.PlainModel(data_dir)
    with_comments = (
        message
        for message in brute_force.messages_by_key(data_dir).values()
        if message["comment"]
    )
    return [
        message
        | dict(
            zip(("prediction", "p1"), model.score(message["comment"])),
            day=message["msg_time"].date(),
        )
        for message in with_comments
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    messages_by_period = defaultdict(list, {("total", None): []})
    for message in scored_messages(data_dir):
        day = message["day"]
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("total", None),
        ):
            messages_by_period[period].append(message)
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(traffic.approx_distinct_comments(spark, data_dir))
    }
    assert estimates.keys() == messages_by_period.keys()
    for period, messages in messages_by_period.items():
        exact_counts = [
            len({message[column] for message in messages} - {None})
            for column in ("comment", "msg_key")
        ]
        assert estimates[period][0] == len(messages)
        assert list(estimates[period][1:]) == pytest.approx(exact_counts, rel=0.02)


def test_approx_quantiles_match_nearest_rank(spark, data_dir):
    scores_by_day = defaultdict(list)
    for message in scored_messages(data_dir):
        scores_by_day[message["day"]].append(message["p1"])
    expected = [
        (day, pct, len(scores), sorted(scores)[math.ceil(pct * len(scores) / 100) - 1])
        for day, scores in scores_by_day.items()
        for pct in (5, 25, 50, 75, 95)
    ]
    assert_same_rows(traffic.approx_score_quantiles(spark, data_dir), expected)


def test_audit_sample_draws_from_each_stratum(spark, data_dir):
    strata = defaultdict(set)
    sampled = defaultdict(list)
    for message in scored_messages(data_dir):
        strata[message["day"], message["prediction"]].add(
            (*message["key"], message["comment"])
        )
    for row in collect_rows(traffic.audit_sample(spark, data_dir)):
        sampled[row[:2]].append(row[2:])
    assert sampled.keys() == strata.keys()
    for stratum, members in strata.items():
        size = min(len(members), 20)
        assert sorted(row[:2] for row in sampled[stratum]) == [
            (n + 1, len(members) / size) for n in range(size)
        ]
        assert len({row[2:] for row in sampled[stratum]} & members) == size


def test_audit_sample_is_uniform_and_depends_only_on_the_seed(spark):
    scored_df = spark.range(100_000).selectExpr(
        "id % 100 AS msg_day",
        "0 AS prediction",
        "0 AS msg_partition",
        "id AS msg_offset",
        "'x' AS comment",
    )

    def sample_offsets(df, seed):
        return sorted(
            offset
            for (offset,) in collect_rows(
                stratified_sample(df, seed=seed).select("msg_offset")
            )
        )

    sample = sample_offsets(scored_df, seed=1)
    assert (
        sample
        == sample_offsets(scored_df.repartition(3, rand(1)), seed=1)
        != sample_offsets(scored_df, seed=2)
    )
    assert np.histogram(sample, bins=4, range=(0, 100_000))[0] == pytest.approx(
        [500] * 4, abs=70
    )


def test_accuracy_estimates_are_exact(spark, data_dir):
    files = [
        review
        for review in brute_force.reviews(data_dir)
        if review["split"] == "test" and review["cleaned"]
    ]
    expected = []
    if files:
        models = [brute_force.PlainModel(data_dir, name) for name in ("v1", "v2")]
        v1_acc, v2_acc = (
            sum(m.score(file["cleaned"])[0] == file["label"] for file in files)
            / len(files)
            for m in models
        )
        expected = [
            ("v1", len(files), v1_acc),
            ("v2", len(files), v2_acc),
            ("v2_minus_v1", len(files), v2_acc - v1_acc),
        ]
    assert_same_rows(
        accuracy_interval(spark, data_dir).select("measure", "n_files", "estimate"),
        expected,
    )


def test_accuracy_intervals_match_row_level_bootstrap(spark):
    rng = np.random.default_rng(0)
    old_preds = (rng.random(400) < 0.7).astype(int)
    new_preds = np.where(rng.random(400) < 0.2, 1 - old_preds, old_preds)
    predictions_df = spark.createDataFrame(
        pa.table({"label": np.ones(400, int), "old": old_preds, "new": new_preds})
    )
    intervals = {
        row[0]: row[3:]
        for row in collect_rows(
            evaluation.accuracy_interval(predictions_df, "old", "new")
        )
    }
    for measure, values in {
        "old": old_preds,
        "new": new_preds,
        "new_minus_old": new_preds - old_preds,
    }.items():
        means = rng.choice(values, (10_000, 400)).mean(axis=1)
        assert intervals[measure] == pytest.approx(
            np.quantile(means, [0.025, 0.975]), abs=2 / 400
        )


def test_prevalence_estimate_maximises_daily_likelihood(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    bin_counts = np.ones((2, 10))
    scores_by_day = defaultdict(list)
    for review in brute_force.reviews(data_dir):
        if review["split"] == "test" and review["cleaned"]:
            bin_counts[
                review["label"], min(int(10 * model.score(review["cleaned"])[1]), 9)
            ] += 1
    for row in brute_force.messages_by_key(data_dir).values():
        if row["comment"]:
            scores_by_day[row["msg_time"].date()].append(model.score(row["comment"])[1])
    rows = collect_rows(traffic.estimate_true_share(spark, data_dir))
    grid = np.linspace(0, 1, 1_001)[:, None]
    assert sorted(row[0] for row in rows) == sorted(scores_by_day)
    for day, n_scored, class1_share, prevalence in rows:
        neg_probs, pos_probs = (bin_counts / bin_counts.sum(axis=1, keepdims=True))[
            :, [min(int(10 * p1), 9) for p1 in scores_by_day[day]]
        ]
        mle = grid[
            np.log(grid * pos_probs + (1 - grid) * neg_probs).sum(axis=1).argmax(), 0
        ]
        assert (n_scored, class1_share) == (
            len(scores_by_day[day]),
            pytest.approx(np.mean(np.array(scores_by_day[day]) > 0.3)),
        )
        assert prevalence == (
            None if (pos_probs == neg_probs).all() else pytest.approx(mle, abs=1e-3)
        )
