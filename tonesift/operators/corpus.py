"""Transforms for the review corpus: one file per review, labelled by its parent folder name."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    median,
    posexplode,
    regexp_extract,
    size,
    try_element_at,
    when,
)

from tonesift.functions import text
from tonesift.functions.text import VIETNAMESE_LETTERS

# Folder names for class 0 and class 1, and the file extension of reviews.
CLASS_FOLDERS = ("neg", "pos")
REVIEW_SUFFIX = ".txt"

# Names of the dataset split folders, which contain the class folders.
TRAIN_SPLIT, TEST_SPLIT = "train", "test"


def is_review(path: Column) -> Column:
    """Return whether a file has the review suffix and is directly inside a class folder."""
    return path.endswith(REVIEW_SUFFIX) & _folder_name(path, levels_up=1).isin(
        *CLASS_FOLDERS
    )


def reviews(files: DataFrame, letters: str = VIETNAMESE_LETTERS) -> DataFrame:
    """Parse ``files`` (``file_path``, ``file_bytes``) into one row per review.

    Returns ``file_path``, ``split``, ``label``, the stripped ``comment`` and its ``cleaned`` form.
    """
    path = col("file_path")
    return (
        files.filter(is_review(path))
        .select(
            path,
            _folder_name(path, levels_up=2).alias("split"),
            (_folder_name(path, levels_up=1) == CLASS_FOLDERS[1])
            .cast("int")
            .alias("label"),
            text.decode_file_text(col("file_bytes")).alias("comment"),
        )
        .withColumn("cleaned", text.clean_text(col("comment"), letters))
    )


def examples(
    df: DataFrame, split: str | None = None, letters: str = VIETNAMESE_LETTERS
) -> DataFrame:
    """Return ``file_path``, ``label`` and ``comment`` for reviews that are non-empty after cleaning.

    If ``split`` is given, only that split is included.
    """
    if split is not None:
        df = df.filter(col("split") == split)
    return df.filter(text.survives_cleaning(col("comment"), letters)).select(
        "file_path", "label", "comment"
    )


def inventory(files: DataFrame) -> DataFrame:
    """Compute file, byte and review counts and review length statistics per folder.

    The exact median's aggregation state holds one count per distinct length, not one entry per file.
    """
    path = col("file_path")
    file_sizes = files.select(
        regexp_extract(path, r"(?s)\A(.*)/", 1).alias("folder"),
        length("file_bytes").alias("n_bytes"),
        when(is_review(path), length(text.decode_file_text(col("file_bytes")))).alias(
            "n_chars"
        ),
    )
    return file_sizes.groupBy("folder").agg(
        count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        count("n_chars").alias("n_loaded"),
        count_if(col("n_chars") == 0).alias("n_empty"),
        F.min("n_chars").alias("min_chars"),
        median("n_chars").alias("median_chars"),
        F.max("n_chars").alias("max_chars"),
    )


def deleted_char_stats(df: DataFrame, letters: str = VIETNAMESE_LETTERS) -> DataFrame:
    """Count occurrences and affected files for each code point that cleaning removes from ``comment``."""
    # Each file's distinct deleted characters come first (for file counts), followed by every occurrence.
    exploded_chars = posexplode(concat("kinds", "deleted")).alias("place", "character")
    is_distinct_entry = col("place") < col("n_kinds")
    return (
        df.select(
            "label", text.deleted_characters(col("comment"), letters).alias("deleted")
        )
        .withColumn("kinds", array_distinct("deleted"))
        .withColumn("n_kinds", size("kinds"))
        .select("label", "n_kinds", exploded_chars)
        .groupBy(F.ascii("character").alias("code_point"))
        .agg(
            count_if(~is_distinct_entry).alias("n_deleted"),
            count_if(is_distinct_entry).alias("n_files"),
            count_if(is_distinct_entry & (col("label") == 1)).alias("n_pos_files"),
        )
    )


def union_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named ``sources`` into ``source``, ``origin`` and ``comment`` columns.

    ``origin`` is a row's other columns joined by slashes. Comments are not deduplicated.
    """

    def tag_source(name: str, df: DataFrame) -> DataFrame:
        origin = concat_ws("/", *df.drop("comment").columns)
        return df.select(lit(name).alias("source"), origin.alias("origin"), "comment")

    return reduce(
        DataFrame.unionByName, (tag_source(name, df) for name, df in sources.items())
    )


def _folder_name(path: Column, levels_up: int) -> Column:
    """Return the folder name ``levels_up`` levels above a file, or null if the path is too shallow."""
    return try_element_at(F.split(path, "/"), lit(-1 - levels_up))
