"""Tokenizing and classifying a text column, in batch or on a stream.

Each operator keeps the caller's columns and rows and adds no shuffle. Only the text crosses into
Python, in Arrow batches; probabilities and labels are computed in the JVM.
"""

import logging
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tonesift.functions import scores, tokens
from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.models.base import NetworkTokenizer, TextModel, Tokenizer
from tonesift.models.pooled import PooledModel
from tonesift.workers import apply_in_slices, prepare_workers

log = logging.getLogger(__name__)

_VECTOR_TYPE = pa.list_(pa.float64())
_MODEL_OUTPUT_TYPE = pa.struct([("n_tokens", pa.int32()), ("logits", _VECTOR_TYPE)])


def with_token_ids(rows: DataFrame, text: str, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``: every token of the text, without start and end tokens."""
    shared = share(rows, tokenizer)
    encode = _text_udf("tokenize", pa.list_(pa.int64()), lambda: shared.value.encode)
    return rows.withColumn("token_ids", encode(text))


def with_model_inputs(
    rows: DataFrame,
    text: str,
    tokenizer: NetworkTokenizer,
    width: int = tokens.INPUT_WIDTH,
) -> DataFrame:
    """Add the fixed-width ``input_ids`` and ``attention_mask``, and whether they are ``truncated``."""
    ids = col("token_ids")
    n_tokens = array_size("token_ids")
    inputs = {
        "input_ids": tokens.input_ids(
            ids, tokenizer.start_id, tokenizer.end_id, tokenizer.pad_id, width
        ),
        "attention_mask": tokens.attention_mask(n_tokens, width),
        "truncated": tokens.is_truncated(n_tokens, width),
    }
    return with_token_ids(rows, text, tokenizer).withColumns(inputs).drop("token_ids")


def with_vector(
    rows: DataFrame,
    text: str,
    model: PooledModel,
    layer: Callable[[PooledModel, pa.ListArray], np.ndarray] = PooledModel.pooled,
) -> DataFrame:
    """Add ``vector``, the text's values in one ``layer`` of the model; null without text."""
    shared = share(rows, model)

    def embed(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            layer(shared.value, shared.value.tokenizer.encode(texts))
        )

    return rows.withColumn(
        "vector", _text_udf("embed", _VECTOR_TYPE, lambda: embed, skip_empty=True)(text)
    )


def with_labels(rows: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``p0``, ``p1`` and ``prediction`` from the column ``logits``.

    Anything but two numbers is a failure, with all three null. Two numbers without a softmax,
    such as a NaN, have no probabilities and get label 0, since nothing exceeds the threshold.
    """
    logits = col("logits")
    label = coalesce(scores.threshold_label(col("p1"), threshold), lit(0))
    softmax = {
        "p0": scores.class_probability(logits, 0),
        "p1": scores.class_probability(logits, 1),
    }
    return rows.withColumns(softmax).withColumn(
        "prediction", when(scores.is_logit_pair(logits), label)
    )


def classify(
    rows: DataFrame,
    text: str | Column,
    model: TextModel,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add ``logits``, ``p0``, ``p1``, ``prediction`` and ``truncated``.

    A null or empty text, or one that the model fails on, keeps its row with all of these null.
    """
    columns = {
        "logits": col("_output.logits"),
        "truncated": tokens.is_truncated(col("_output.n_tokens"), model.width),
    }
    outputs = rows.withColumn("_output", _model_udf(rows, [model])(text))
    return with_labels(outputs.withColumns(columns).drop("_output"), threshold)


def classify_with_models(
    rows: DataFrame,
    text: str,
    models: Sequence[TextModel],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """One row per input row and model, with ``model_name`` and that model's scores."""
    answers = [
        struct(
            lit(model.name).alias("model_name"),
            _slice_model_logits(position).alias("logits"),
        )
        for position, model in enumerate(models)
    ]
    outputs = rows.withColumn("_output", _model_udf(rows, models)(text))
    return with_labels(
        outputs.select("*", inline(array(*answers))).drop("_output"), threshold
    )


def with_p1_per_model(rows: DataFrame, text: str, **models: TextModel) -> DataFrame:
    """Add one class-1 probability column per keyword, from the model that it names."""
    columns = {
        column: scores.class_probability(_slice_model_logits(position), 1)
        for position, column in enumerate(models)
    }
    outputs = rows.withColumn("_output", _model_udf(rows, list(models.values()))(text))
    return outputs.withColumns(columns).drop("_output")


def with_p1_per_text_column(
    rows: DataFrame, model: TextModel, **texts: str
) -> DataFrame:
    """Add one class-1 probability column per keyword, for the text column that it names."""
    run = _model_udf(rows, [model])
    outputs = rows.withColumns(
        {column: run(text)["logits"] for column, text in texts.items()}
    )
    return outputs.withColumns(
        {column: scores.class_probability(col(column), 1) for column in texts}
    )


def classify_with_live_model(
    rows: DataFrame,
    text: str,
    time: str,
    models: Sequence[PooledModel],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score each row with the model that was live at its ``time``, named in ``model_name``.

    A row older than every release takes the earliest model. Each text is run through one model.
    """
    earliest, *later = sorted(models, key=lambda model: model.live_from)
    live = lit(earliest.name)
    for model in later:
        live = when(col(time) >= lit(model.live_from), model.name).otherwise(live)
    answers = {
        f"_answer_{position}": _model_udf(rows, [model])(
            when(col("model_name") == model.name, col(text))
        )
        for position, model in enumerate(models)
    }
    outputs = rows.withColumn("model_name", live).withColumns(answers)
    return with_labels(
        outputs.withColumn("logits", coalesce(*answers)["logits"]).drop(*answers),
        threshold,
    )


def share(rows: DataFrame, model_part):
    """Broadcast a tokenizer or models, whose size was checked on loading. Workers unpack it once."""
    prepare_workers(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(model_part)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _slice_model_logits(position: int) -> Column:
    return F.slice("_output.logits", 2 * position + 1, 2)


def _model_udf(
    rows: DataFrame, models: Sequence[TextModel]
) -> Callable[[str | Column], Column]:
    """Text to the first model's token count and the logits of all models, end to end."""
    shared = share(rows, list(models))

    def load() -> Callable[[pa.Array], pa.Array]:
        for model in shared.value:
            model.check()
        return lambda texts: _run_models(shared.value, texts)

    return _text_udf("classify", _MODEL_OUTPUT_TYPE, load, skip_empty=True)


def _run_models(models: Sequence[TextModel], texts: pa.Array) -> pa.StructArray:
    encoded = {
        tokenizer: tokenizer.encode(texts)
        for tokenizer in {model.tokenizer for model in models}
    }
    logits = np.hstack(
        [model.logits(encoded[model.tokenizer]) for model in models], dtype=np.float64
    )
    n_tokens = encoded[models[0].tokenizer].value_lengths()
    return pa.StructArray.from_arrays(
        [n_tokens, matrix_to_list_array(logits)], fields=list(_MODEL_OUTPUT_TYPE)
    )


def _text_udf(
    name: str,
    result_type: pa.DataType,
    load: Callable[[], Callable[[pa.Array], pa.Array]],
    skip_empty: bool = False,
) -> Callable[[str | Column], Column]:
    """A UDF that applies the function returned by ``load`` to each batch's distinct texts, a slice at a time.

    An error in ``load``, which runs once per task, fails the task. An error in the function costs only
    the text behind it.
    """
    function = None

    def run(texts: pa.Array) -> pa.Array:
        nonlocal function
        if skip_empty:
            texts = pc.if_else(pc.equal(texts, ""), None, texts)
        distinct = texts.dictionary_encode()
        if len(distinct.dictionary) == 0:
            return pa.nulls(len(texts), result_type)
        function = function or load()
        results = apply_in_slices(
            lambda part: _apply_with_error_isolation(function, load, part, result_type),
            distinct.dictionary,
        )
        return results.take(distinct.indices)

    run.__name__ = name
    # Otherwise the optimizer copies the call into filters on its result and runs the model twice.
    return arrow_udf(run, from_arrow_type(result_type)).asNondeterministic()


def _apply_with_error_isolation(
    function: Callable[[pa.Array], pa.Array],
    check: Callable[[], object],
    texts: pa.Array,
    result_type: pa.DataType,
) -> pa.Array:
    """Apply ``function``; on an error, halve the batch until the bad text stands alone.

    A text is blamed only if ``check`` still passes, and never for a lack of memory or a failing disk.
    Those fail the task, which Spark then retries.
    """
    try:
        return function(texts)
    except (MemoryError, OSError):
        raise
    except Exception as error:
        if len(texts) == 1:
            check()
            log.warning(
                "A text could not be processed and gets a null result: %r", error
            )
            return pa.nulls(1, result_type)
    middle = len(texts) // 2
    halves = (texts[:middle], texts[middle:])
    return pa.concat_arrays(
        [
            _apply_with_error_isolation(function, check, half, result_type)
            for half in halves
        ]
    )
