"""CSV and JSON Lines I/O that preserves text across a write/read round trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180: embedded quotes are doubled and backslashes are literal. Setting the line separator
# explicitly stops the reader from normalizing line breaks inside quoted fields.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path``. Every file starts with a header row."""
    df.write.mode("overwrite").options(**CSV_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export. CSV cannot represent null strings, so empty text fields are read as empty strings."""
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path).fillna("")


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a directory of JSON Lines files. For streaming output, only committed batches are read."""
    return (
        spark.read.schema(schema).options(mode="FAILFAST", encoding="UTF-8").json(path)
    )
