"""Jobs that store, export and update classification results."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from tonesift.functions import scores
from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.models.base import TextModel
from tonesift.operators import messages
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.sources import exports, tables
from tonesift.sources.keyed_table import KeyedTable

CSV_EXPORT_SCHEMA = (
    "msg_partition int, msg_offset bigint, comment string, prediction int"
)
RESULT_RECORD_SCHEMA = "request_id bigint, result string"
RESCORE_PERIOD = timedelta(days=7)

# Each message has one timestamp. Including it in the key lets time filters be pushed down to the file scan.
_RESULT_KEY = [*MESSAGE_KEY, "msg_time"]


def write_daily_scores(
    records_df: DataFrame,
    model: TextModel,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Classify an archive, write the results to a table partitioned by ``msg_day`` and return that table.

    A rerun overwrites only the partitions for days present in the input.
    """
    scored_df = messages.score(records_df, model, threshold)
    results_df = messages.deduplicate_messages(
        scored_df, "msg_day", "thread", "prediction", "p0", "p1"
    )
    # Rebalance to avoid small files and to split skewed days across tasks.
    return tables.replace_partitions(
        results_df.hint("rebalance", "msg_day"), output_path, "msg_day"
    )


def export_csv(
    records_df: DataFrame,
    model: TextModel,
    output_path: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Overwrite the CSV export with each scored message's raw comment and prediction."""
    scored_df = messages.score(
        messages.deduplicate_messages(records_df, "msg_value"), model, threshold
    )
    exports.write_csv(
        scored_df.filter(isnotnull("prediction")).select(
            *MESSAGE_KEY, "comment", "prediction"
        ),
        output_path,
    )


def write_result_records(predictions_df: DataFrame, output_path: str) -> None:
    """Write each request's prediction and probabilities to a new folder as a JSON ``result``."""
    result = scores.encode_result(col("prediction"), col("p0"), col("p1"))
    predictions_df.select("request_id", result.alias("result")).write.json(output_path)


def read_result_records(spark: SparkSession, path: str) -> DataFrame:
    """Read stored result records and parse ``prediction``, ``probabilities`` and ``p1`` from them."""
    return (
        exports.read_json_lines(spark, path, RESULT_RECORD_SCHEMA)
        .withColumn("parsed", scores.parse_result(col("result")))
        .select("request_id", "result", "parsed.*")
        .withColumn("p1", scores.parse_probability(col("probabilities"), 1))
    )


def results_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding each message's latest result, model name and merge outcome."""
    schema = (
        "msg_partition int, msg_offset bigint, msg_time timestamp, outcome string, model_name string, "
        "prediction int, p1 double, old_prediction int"
    )
    return KeyedTable(spark, path, schema, _RESULT_KEY)


def load_results(
    table: KeyedTable,
    records_df: DataFrame,
    model: TextModel,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Score records and upsert them into the results table. Their outcome is ``kept`` until they are rescored."""
    audit_columns = {"outcome": lit("kept"), "old_prediction": lit(None).cast("int")}
    table.upsert(_results(records_df, model, threshold).withColumns(audit_columns))


def rescore_since(
    table: KeyedTable,
    records_df: DataFrame,
    model: TextModel,
    since: datetime,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Score messages at or after ``since`` with a new model and upsert them into the results table.

    Existing messages are marked ``updated`` and keep their previous label in ``old_prediction``; new ones are
    marked ``inserted``. Rows already scored by this model are left unchanged, so the merge is idempotent.
    """
    is_recent = col("msg_time") >= lit(since)
    old_result_columns = col("model_name").alias("old_model"), col("prediction").alias(
        "old_prediction"
    )
    table.upsert(
        _results(records_df.filter(is_recent), model, threshold)
        .join(
            table.read().filter(is_recent).select(*_RESULT_KEY, *old_result_columns),
            _RESULT_KEY,
            "left",
        )
        .filter(~col("old_model").eqNullSafe(model.name))
        .withColumn(
            "outcome", when(isnull("old_model"), "inserted").otherwise("updated")
        )
        .drop("old_model")
    )


def _results(records_df: DataFrame, model: TextModel, threshold: float) -> DataFrame:
    scored_df = messages.score(records_df, model, threshold).dropDuplicates(_RESULT_KEY)
    return scored_df.select(
        *_RESULT_KEY, lit(model.name).alias("model_name"), "prediction", "p1"
    )
