"""Linear toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012). Each feature is log(1 + n-gram count) with no length normalization,
so a few abusive words carry the same weight in a long document as in a short one.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonesift.learning.batch_sums import sum_over_batches
from tonesift.llm.batches import (
    ROW_BYTES,
    map_text_slices,
    prepare_workers,
    iter_text_slices,
    utf8,
)
from tonesift.llm.count_shards import sum_by_key
from tonesift.sources.scratch import workspace

NGRAM_LENGTHS = range(3, 8)

# Bit width of an n-gram hash. The remaining bits of a 32-bit key hold the text's index within its slice.
_FEATURE_BITS = 21
_SLICE_BYTES = ROW_BYTES * 2 ** (31 - _FEATURE_BITS)

_TRAINING_SCHEMA = StructType().add("label", "double").add("features", VectorUDT())
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over the hashed n-grams in ``features``: log-odds = intercept + sum(weight * log(1 + count))."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def train(
    examples: DataFrame, n_features: int = 2048, penalty: float = 1.0
) -> ToxicityModel:
    """Fit a model on ``examples`` (``text, label``). Label 1 is toxic, 0 is clean, and other labels are skipped.

    A single pass computes each n-gram's document frequency per class. The ``n_features`` most discriminative
    n-grams are scaled by their log-count ratios and used to fit a logistic regression with an L2 ``penalty``.
    If either class has no examples, the model predicts the smoothed toxic class prior for every text.
    """
    prepare_workers(examples.sparkSession)
    labelled = examples.where(col("label").isin(0, 1)).select(
        utf8("text").alias("text"), col("label").cast("int")
    )
    n_clean, n_toxic = labelled.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    prior_model = ToxicityModel(
        np.zeros(0, np.int64), np.zeros(0), math.log((n_toxic + 1) / (n_clean + 2))
    )
    if not (n_clean and n_toxic):
        return prior_model

    counts = sum_over_batches(labelled, _class_counts, (2, 2**_FEATURE_BITS))
    features, ratios = _select_features(
        counts, np.array([[n_clean], [n_toxic]]), n_features
    )
    if not features.size:
        return prior_model
    with workspace(examples.sparkSession, "toxicity") as store:
        vectors = store(
            labelled.mapInArrow(
                partial(_scaled_vectors, features, ratios), _TRAINING_SCHEMA
            )
        )
        reg_param = penalty / (n_clean + n_toxic)
        lr_model = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4
        ).fit(vectors)
    return ToxicityModel(
        features, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the full text is toxic) and ``predicted`` (1 if score >= 0.5, else 0).

    Reads only the ``text`` column and scores rows independently, without a shuffle. Null or empty texts
    have no n-grams and are scored from the intercept alone. Very long texts are processed in chunks.
    """

    def score_texts(texts: list[bytes]) -> np.ndarray:
        text_indices, feature_indices, counts = _count_features(texts, model.features)
        log_odds = (
            np.bincount(
                text_indices,
                model.weights[feature_indices] * np.log1p(counts),
                len(texts),
            )
            + model.intercept
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    scored = docs.withColumn(
        "score",
        map_text_slices(
            docs.sparkSession, "text", score_texts, pa.float64(), _SLICE_BYTES
        ),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _select_features(
    counts: np.ndarray, class_sizes: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose rates differ most between classes, along with their log-count ratios."""
    observed = np.flatnonzero(counts.any(axis=0))
    # Smooth with one pseudocount split in proportion to class size, so rare n-grams favour neither class.
    clean_rate, toxic_rate = counts[:, observed] / class_sizes + 1 / class_sizes.sum()
    ratios = np.log(toxic_rate / clean_rate)
    top_indices = np.sort(
        np.argsort((clean_rate - toxic_rate) * ratios, kind="stable")[:n_features]
    )
    return observed[top_indices], ratios[top_indices]


def _class_counts(batch: pa.RecordBatch) -> np.ndarray:
    counts = np.zeros(2 << _FEATURE_BITS, np.int32)
    for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
        text_indices, features, _ = _count_features(texts)
        np.add.at(
            counts,
            batch["label"][rows].to_numpy()[text_indices] << _FEATURE_BITS | features,
            np.int32(1),
        )
    return counts.reshape(2, -1)


def _scaled_vectors(
    features: np.ndarray, ratios: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = []
        for _, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            text_indices, feature_indices, counts = _count_features(texts, features)
            values = ratios[feature_indices] * np.log1p(counts)
            for span in starmap(
                slice,
                pairwise(np.searchsorted(text_indices, np.arange(len(texts) + 1))),
            ):
                vectors.append(
                    {
                        "type": _SPARSE_VECTOR_TYPE,
                        "size": len(features),
                        "indices": feature_indices[span],
                        "values": values[span],
                    }
                )
        yield pa.record_batch(
            {"label": batch["label"].cast("double"), "features": vectors},
            to_arrow_schema(_TRAINING_SCHEMA),
        )


def _count_features(
    texts: Sequence[bytes], vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices, feature hashes and counts, sorted by text and feature.

    If a sorted ``vocabulary`` is given, count only its features and return indices into it instead of hashes.
    """
    feature_mask = np.zeros(2**_FEATURE_BITS, bool)
    feature_mask[... if vocabulary is None else vocabulary] = True
    keys = counts = None
    for text_indices, features in _hash_ngrams(texts):
        selected = np.flatnonzero(feature_mask.take(features))
        chunk_keys, chunk_counts = np.unique(
            text_indices[selected] << _FEATURE_BITS | features[selected],
            return_counts=True,
        )
        keys, counts = (
            (chunk_keys, chunk_counts)
            if keys is None
            else sum_by_key(np.r_[keys, chunk_keys], np.r_[counts, chunk_counts])
        )
    features = keys & 2**_FEATURE_BITS - 1
    return (
        keys >> _FEATURE_BITS,
        features if vocabulary is None else np.searchsorted(vocabulary, features),
        counts,
    )


def _hash_ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and n-gram hashes per chunk, after lowercasing and padding words with single spaces."""
    padded = [
        b" ".join([b"", *text.split(), b""]).decode(errors="replace").lower()
        for text in texts
    ]
    joined = "".join(padded)
    ends = np.cumsum([len(text) for text in padded])
    for start in range(0, len(joined), _SLICE_BYTES):
        code_points = np.frombuffer(
            joined[start : start + _SLICE_BYTES + NGRAM_LENGTHS[-1]].encode(
                "utf-32-le"
            ),
            "<u4",
        )
        lengths = np.diff(np.clip(ends - start, 0, len(code_points)), prepend=0)
        char_to_text = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        text_indices = []
        features = []
        for length in range(1, NGRAM_LENGTHS.stop):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * 0x9E3779B1
            if length in NGRAM_LENGTHS:
                # An n-gram must not cross a text boundary, and is counted only in the chunk where it starts.
                is_valid = char_to_text[: len(hashes)] == char_to_text[length - 1 :]
                is_valid[_SLICE_BYTES:] = False
                text_indices.append(char_to_text[: len(hashes)][is_valid])
                features.append(hashes[is_valid] >> 32 - _FEATURE_BITS)
        yield np.concatenate(text_indices), np.concatenate(features)
