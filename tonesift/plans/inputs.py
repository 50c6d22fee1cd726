"""Access to the input tables and the derived views shared by multiple queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tonesift.models import release
from tonesift.models.pooled import PooledModel
from tonesift.models.subwords import SubwordTokenizer
from tonesift.operators import corpus, inference, messages
from tonesift.sources import tables
from tonesift.sources.topics import COMMENT_TOPIC

CURRENT_MODEL = release.DEFAULT_MODEL
SUCCESSOR_MODEL = "v2"


@dataclass
class Inputs:
    """Reader for the ``<name>.parquet`` tables in ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return tables.read_table(
            self.spark, tables.table_path(self.data_dir, name), name
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table and distribute it across all cores, for expensive per-row processing."""
        return tables.spread(self.table(name))

    def stream(self, name: str) -> DataFrame:
        return tables.stream_parquet(
            self.spark, tables.table_path(self.data_dir, name), tables.SCHEMAS[name]
        )

    @cached_property
    def tokenizer(self) -> SubwordTokenizer:
        return release.load_tokenizer(self.spark, self.data_dir)

    @cached_property
    def models(self) -> dict[str, PooledModel]:
        return release.load_models(self.spark, self.data_dir)

    @property
    def model(self) -> PooledModel:
        """The production model."""
        return self.models[CURRENT_MODEL]

    def reviews(self) -> DataFrame:
        return corpus.reviews(self.spread("review_files"))

    def examples(self, split: str | None = None) -> DataFrame:
        return corpus.examples(self.reviews(), split)

    def scored_reviews(self) -> DataFrame:
        """Return one scored row per model and review, with the text cleaned as in production."""
        return inference.classify_with_models(
            self.reviews(), "cleaned", list(self.models.values())
        )

    def records(self, spread: bool = True) -> DataFrame:
        """Return the archived records of the comment topic, including duplicates."""
        archive = (
            self.spread("topic_messages") if spread else self.table("topic_messages")
        )
        return archive.filter(col("topic") == COMMENT_TOPIC)

    def record_stream(self, spread: bool = True) -> DataFrame:
        """Return ``records`` as a streaming DataFrame."""
        archive = self.stream("topic_messages")
        if spread:
            archive = tables.spread(archive, stored=self.table("topic_messages"))
        return archive.filter(col("topic") == COMMENT_TOPIC)

    def comments(self) -> DataFrame:
        """Return the decoded records that have a comment, including duplicates."""
        return messages.comments(self.records())

    def decoded_messages(self, *columns: str) -> DataFrame:
        """Return deduplicated, decoded messages with any extra ``columns``, for queries that need the text."""
        return messages.decode(
            messages.deduplicate_messages(
                self.records(spread=False), "msg_value", *columns
            )
        )

    def classified_texts(self, *columns: str) -> DataFrame:
        """Return ``decoded_messages`` with the production model's scores, which are null where scoring failed."""
        return inference.classify(
            self.decoded_messages(*columns), "comment", self.model
        )

    def classified_messages(self, *columns: str) -> DataFrame:
        """Return each message's scores and decoded ``columns``, using a plan that is cheaper without the text."""
        return messages.deduplicate_messages(
            messages.score(self.records(), self.model), "prediction", "p1", *columns
        )

    def scored_records(self) -> DataFrame:
        """Return the records successfully scored by the production model, including duplicates."""
        return messages.score(self.records(), self.model).filter(
            isnotnull("prediction")
        )

    def scored_messages(self, *columns: str) -> DataFrame:
        """Return ``classified_messages``, excluding messages that failed scoring."""
        return messages.deduplicate_messages(
            self.scored_records(), "prediction", "p1", *columns
        )
