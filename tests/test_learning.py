"""Test model training against closed-form solutions, optimality conditions and held-out accuracy."""

import logging
import tracemalloc
from collections import Counter, defaultdict
from itertools import islice, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tonesift.learning import bayes, clusters, refit, self_training, themes
from tonesift.learning.logistic import fit_logistic
from tonesift.models import release
from tonesift.models.base import ModelError
from tonesift.operators.inference import classify
from tonesift.plans import training
from tonesift.plans.inputs import Inputs
from tonesift.sources.tables import create_small_df


def usable_reviews(data_dir: str, split: str | None = None) -> list[dict]:
    return [
        review
        for review in brute_force.reviews(data_dir)
        if review["cleaned"] and split in (None, review["split"])
    ]


def test_trained_classifier_matches_reference_naive_bayes(spark, data_dir):
    predict = brute_force.train_naive_bayes(usable_reviews(data_dir, "train"))
    expected = []
    for review in usable_reviews(data_dir, "test"):
        p1 = predict(review["cleaned"])
        expected.append((review["file_path"], review["label"], p1, int(p1 > 0.3)))
    assert_same_rows(
        training.train_classifier(spark, data_dir), expected, tolerance=1e-6
    )


def test_served_classifier_matches_reference_naive_bayes(spark, data_dir):
    predict = brute_force.train_naive_bayes(usable_reviews(data_dir, "train"))
    expected = []
    for row in brute_force.records(data_dir):
        p1 = row["comment"] and predict(brute_force.clean(row["comment"]))
        expected.append((*row["key"], None if p1 is None else int(p1 > 0.3), p1))
    assert_same_rows(
        training.serve_trained_classifier(spark, data_dir), expected, tolerance=1e-6
    )


def test_serving_rejects_single_class_and_oversized_models(spark, monkeypatch):
    train_df = create_small_df(
        spark, "label int, comment string", [(1, "good"), (0, "bad")]
    )
    with pytest.raises(ModelError, match="both labels"):
        bayes.train(train_df.filter("label = 1")).for_serving("half")
    monkeypatch.setattr(bayes, "MAX_BROADCAST_BYTES", 0)
    with pytest.raises(ModelError, match="too many to broadcast"):
        bayes.train(train_df).for_serving("large")


def test_cross_validation_predictions_are_out_of_fold(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "tonesift"):
        rows = collect_rows(training.cross_validate_classifier(spark, data_dir))
    reviews = usable_reviews(data_dir)
    fold_by_path = {row[0]: row[2] for row in rows}
    expected = []
    for fold in range(5):
        predict = brute_force.train_naive_bayes(
            [review for review in reviews if fold_by_path[review["file_path"]] != fold]
        )
        held_out = (
            review for review in reviews if fold_by_path[review["file_path"]] == fold
        )
        expected += [
            (review["file_path"], review["label"], fold, predict(review["cleaned"]))
            for review in held_out
        ]
    assert_same_rows(rows, expected, tolerance=1e-6)
    text_fold_pairs = {
        (review["cleaned"], fold_by_path[review["file_path"]]) for review in reviews
    }
    assert len(text_fold_pairs) == len({review["cleaned"] for review in reviews})
    assert caplog.text.count("has accuracy") == len(set(fold_by_path.values()))


def test_folds_are_balanced_and_held_out_accuracy_exceeds_threshold(spark, larger_dir):
    rows = collect_rows(training.cross_validate_classifier(spark, larger_dir))
    assert all(
        0.15 < size / len(rows) < 0.25
        for size in Counter(row[2] for row in rows).values()
    )
    assert np.mean([(p1 > 0.5) == label for _, label, _, p1 in rows]) > 0.7


def test_single_class_model_predicts_null(spark):
    train_df = create_small_df(spark, "label int, comment string", [(1, "good")])
    assert collect_rows(bayes.train(train_df).predict(train_df)) == [(1, None)]


def test_saved_model_preserves_text_preprocessing(spark, tmp_path):
    train_df = create_small_df(
        spark, "label int, comment string", [(1, "ü!"), (0, "ö?")]
    )
    bayes.train(train_df, letters="öü").save(str(tmp_path))
    assert_same_rows(
        bayes.WordModel.load(spark, str(tmp_path)).predict(train_df),
        [(1, 2 / 3), (0, 1 / 3)],
        1e-6,
    )


def test_shuffle_join_fallback_matches_broadcast_scores(
    spark, generated_dir, monkeypatch
):
    broadcast_rows = collect_rows(training.train_classifier(spark, generated_dir))
    monkeypatch.setattr(bayes, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_df = training.train_classifier(session, generated_dir)
    assert sorted(collect_rows(shuffled_df)) == sorted(broadcast_rows)
    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )


def test_self_training_learns_new_words_from_unlabelled_comments(spark):
    labelled_df = create_small_df(
        spark, "label int, comment string", [(1, "good " * 50), (0, "bad " * 50)]
    )
    unlabelled_df = create_small_df(
        spark,
        "comment string",
        [("good tasty",), ("bad stale",), ("bad stale!",), ("hm",)],
    )
    first, *_, last = self_training.self_train(
        labelled_df, unlabelled_df, adopted_weight=1.0
    )
    test_df = create_small_df(
        spark, "label int, comment string", [(1, "tasty"), (0, "stale")]
    )
    assert_same_rows(first.model.predict(test_df), [(1, 0.5), (0, 0.5)])
    assert_same_rows(last.model.predict(test_df), [(1, 2 / 3), (0, 1 / 3)], 1e-6)
    assert (last.n_adopted_class0, last.n_adopted_class1) == (1, 1)


def test_self_training_maintains_held_out_accuracy(spark, larger_dir, empty_dir):
    first, *_, last = sorted(
        collect_rows(training.self_train_classifier(spark, larger_dir))
    )
    assert first[:3] == (0, 0, 0) and min(last[1:3]) > 1_000
    assert last[3] > max(0.7, first[3] - 0.02)
    assert collect_rows(training.self_train_classifier(spark, empty_dir)) == [
        (0, 0, 0, None, True)
    ]


def test_first_self_training_iteration_pseudo_labels_distinct_high_confidence_comments(
    spark, data_dir
):
    predict = brute_force.train_naive_bayes(usable_reviews(data_dir, "train"))
    unlabelled = {
        brute_force.clean(row["comment"])
        for row in brute_force.records(data_dir)
        if row["comment"]
    }
    label_counts = Counter(
        p1 > 0.5 for p1 in map(predict, unlabelled) if max(p1, 1 - p1) >= 0.95
    )
    report_df = (
        training.self_train_classifier(spark, data_dir)
        .filter("generation = 1")
        .drop("test_accuracy", "saved")
    )
    assert collect_rows(report_df) == (
        [(1, label_counts[False], label_counts[True])] if label_counts else []
    )


def penalised_gradient(features, labels, weights, penalty: float) -> np.ndarray:
    """Return the gradient of the L2-regularised log loss, which is zero only at this convex objective's minimum."""
    x = np.column_stack(
        [np.reshape(features, (len(labels), len(weights) - 1)), np.ones(len(labels))]
    )
    errors = np.exp(-np.logaddexp(0, -x @ weights)) - labels
    return errors @ x / max(len(labels), 1) + 2 * penalty * np.asarray(weights)


def test_fit_logistic_converges_on_separable_data(spark):
    features = [[-30.0], [-0.1], [0.2], [50.0]]
    labels = [0, 0, 1, 1]
    fit = fit_logistic(
        spark.createDataFrame(
            pa.table({"features": features, "label": labels})
        ).coalesce(2),
        1,
        1e-6,
    )
    assert fit.converged and fit.n_examples == 4
    assert penalised_gradient(
        features, labels, [*fit.weights, fit.bias], 1e-6
    ) == pytest.approx([0, 0], abs=1e-12)


def test_calibration_minimises_training_loss(spark, data_dir):
    rows = collect_rows(training.fit_calibration(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(
        h["model_name"] for h in brute_force.read(data_dir, "model_heads")
    )
    train = usable_reviews(data_dir, "train")
    test = usable_reviews(data_dir, "test")
    for name, n_train, slope, intercept, *losses in rows:
        model = brute_force.PlainModel(data_dir, name)
        z_train, z_test = (
            np.array([model.margin(model.tokens(r["cleaned"])) for r in split])
            for split in (train, test)
        )
        gradient = penalised_gradient(
            z_train, [review["label"] for review in train], [slope, intercept], 1e-6
        )
        assert n_train == len(train) and gradient == pytest.approx([0, 0], abs=1e-10)
        signs = np.array([1 - 2 * review["label"] for review in test])
        expected = [
            np.logaddexp(0, signs * z).mean() if test else None
            for z in (z_test, slope * z_test + intercept)
        ]
        assert losses == pytest.approx(expected)


def test_calibrated_model_returns_calibrated_probabilities(spark, model, plain_model):
    texts_df = create_small_df(spark, "text string", [("good",), ("bad",)])
    scored_df = classify(
        texts_df, "text", refit.with_calibration(model, slope=0.5, intercept=-1.0)
    )
    margins = {
        text: plain_model.margin(plain_model.tokens(text)) for text in ("good", "bad")
    }
    expected = [
        (text, brute_force.sigmoid(0.5 * margin - 1))
        for text, margin in margins.items()
    ]
    assert_same_rows(scored_df.select("text", "p1"), expected)


def test_refit_output_layer_matches_gradient_descent(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    reviews = usable_reviews(data_dir)
    activations = {
        review["file_path"]: model.hidden(model.tokens(review["cleaned"]))
        for review in reviews
    }
    train = usable_reviews(data_dir, "train")
    features = np.array([activations[review["file_path"]] for review in train])
    labels = np.array([r["label"] for r in train])
    weights = np.zeros(len(model.head["dense_bias"]) + 1)
    for _ in range(10_000):
        weights -= 0.25 * penalised_gradient(features, labels, weights, 0.005)
    expected = [
        (
            *(review[column] for column in ("file_path", "split", "label")),
            model.score(review["cleaned"])[1],
            brute_force.sigmoid(weights @ [*activations[review["file_path"]], 1]),
        )
        for review in reviews
    ]
    assert_same_rows(
        training.refit_output_layer(spark, data_dir), expected, tolerance=1e-7
    )


def test_refitted_model_scores_match_after_save_and_load(
    spark, tmp_path, generated_dir
):
    inputs = Inputs(spark, generated_dir)
    model, comparison_df = refit.refit_output_layer(
        inputs.reviews(), inputs.model, "refitted"
    )
    release.save_model(spark, model, str(tmp_path))
    scored_df = classify(
        inputs.reviews(),
        "cleaned",
        release.load_model(spark, str(tmp_path), "refitted"),
    )
    expected = collect_rows(comparison_df.select("file_path", "new_p1"))
    assert_same_rows(
        scored_df.select("file_path", "p1").dropna(), expected, tolerance=1e-5
    )


def lloyd_cost(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    prev_assignments = None
    while True:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = squared_distances.argmin(axis=1)
        if np.array_equal(assignments, prev_assignments):
            return squared_distances.min(axis=1).sum()
        centroids = np.array(
            [points[assignments == n].mean(axis=0) for n in np.unique(assignments)]
        )
        prev_assignments = assignments


def test_clustering_cost_is_comparable_to_k_means_with_restarts(spark, data_dir):
    model = brute_force.PlainModel(data_dir)
    comments = {
        key: row["comment"]
        for key, row in brute_force.messages_by_key(data_dir).items()
        if row["comment"]
    }
    rows = collect_rows(training.cluster_comments(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(comments)
    if rows:
        points = np.array(
            [model.pooled(model.tokens(comments[row[:2]])) for row in rows]
        )
        assignments = np.array([row[2] for row in rows])
        actual_distances = np.array([row[3] for row in rows])
        assert set(assignments) == set(range(8))
        distances = np.linalg.norm(
            points[:, None] - [points[assignments == n].mean(axis=0) for n in range(8)],
            axis=2,
        )
        assert actual_distances == pytest.approx(
            distances[np.arange(len(rows)), assignments], abs=1e-9
        )
        assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
        assert (actual_distances**2).sum() <= 1.15 * min(
            lloyd_cost(points, 8, seed) for seed in range(5)
        )


@pytest.mark.parametrize("n_distinct", [1, 3, 8, 9])
def test_clustering_handles_skewed_low_cardinality_vectors(spark, n_distinct):
    vectors = [[0.1, 0.7]] * 5_000 + [[0.1 + n * 1e-4, 0.7] for n in range(n_distinct)]
    assignments_df, centroids_df = clusters.cluster(
        spark.createDataFrame(pa.table({"vector": vectors}))
    )
    assert assignments_df.count() == len(vectors)
    assert (
        {row[0] for row in collect_rows(assignments_df)}
        == {row[0] for row in collect_rows(centroids_df)}
        == set(range(min(n_distinct, 8)))
    )


def test_find_themes_recovers_synthetic_topics(spark):
    # Synthetic complaints about three topics, each prefixed with a stop word.
    topic_words = [
        ["late", "courier", "wait", "lost"],
        ["cold", "stale", "salty", "raw"],
        ["price", "fee", "bill", "tip"],
    ]
    rng = np.random.default_rng(0)
    synthetic_rows = [
        (n % 3, " ".join(["the", *rng.choice(topic_words[n % 3], 6)]))
        for n in range(900)
    ]
    comments_df = create_small_df(
        spark, "subject int, comment string", [*synthetic_rows, (None, "10/10")]
    )
    assignments_df, themes_df = themes.find_themes(
        comments_df, n_themes=3, n_typical_words=4
    )
    words_by_theme = dict(
        collect_rows(themes_df.filter("converged").select("theme_no", "typical_words"))
    )
    pair_counts = Counter(collect_rows(assignments_df))
    assert (
        pair_counts.pop((None, None)) == 1 and sorted(pair_counts.values()) == [300] * 3
    )
    assert all(
        sorted(words_by_theme[theme]) == sorted(topic_words[topic])
        for topic, theme in pair_counts
    )


def test_find_themes_recovers_topic_with_rare_words_in_large_vocabulary(spark):
    common_words = [
        "".join(letters)
        for letters in islice(product("abcdefghijklm", repeat=4), 21_000)
    ]
    background_rows = [
        (0, " ".join(common_words[shift:] + common_words[:shift]))
        for shift in range(30)
    ]
    rare_rows = [
        (1, " ".join(words))
        for words in permutations(["soggy", "stale", "salty", "raw"])
    ]
    assignments_df, themes_df = themes.find_themes(
        create_small_df(
            spark, "subject int, comment string", background_rows + rare_rows
        ),
        2,
        4,
    )
    theme_by_topic = dict(pairs := set(collect_rows(assignments_df)))
    assert len(pairs) == len(set(theme_by_topic.values())) == 2
    assert set(
        themes_df.filter(col("theme_no") == theme_by_topic[1]).first().typical_words
    ) == set(rare_rows[0][1].split())


def test_task_memory_is_limited_to_one_theme_model_and_one_aggregation_buffer(
    spark, monkeypatch
):
    buckets = np.arange(themes.WORD_BUCKETS, dtype=np.int32)
    log_odds = np.zeros((10, themes.WORD_BUCKETS + 1))
    all_bucket_batches = [
        pa.record_batch({"buckets": list(texts)})
        for texts in buckets.reshape(4, -1, 64)
    ]
    encoded_df = create_small_df(spark, "buckets array<int>", [([3, 3, 200_000],)])
    measurements = []
    original_map_in_arrow = type(encoded_df).mapInArrow

    def profile_map_in_arrow(df, func, schema):
        tracemalloc.start()
        total = sum(
            batch["value"].to_numpy().sum() for batch in func(iter(all_bucket_batches))
        )
        measurements.append((total, tracemalloc.get_traced_memory()[1]))
        tracemalloc.stop()
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(encoded_df), "mapInArrow", profile_map_in_arrow)
    sums = themes._expected_counts(encoded_df, buckets, log_odds)
    assert sums[:, [3, 200_000, -2]] == pytest.approx(np.tile([0.2, 0.1, 0.1], (10, 1)))
    [(total, peak_bytes)] = measurements
    assert total == pytest.approx(len(buckets) * (1 + (1 + np.log(10)) / 64))
    assert peak_bytes < 2.5 * log_odds.nbytes


def test_theme_shares_cover_all_negative_comments(spark, data_dir):
    report = collect_rows(training.discover_themes(spark, data_dir))
    shares = defaultdict(float)
    for board, _, _, share, *_ in report:
        shares[board] += share
    assert list(shares.values()) == pytest.approx([1] * len(shares))
    negative_df = (
        Inputs(spark, data_dir).scored_messages().filter(col("prediction") == 0)
    )
    assert sum(row[2] for row in report) == negative_df.count()
