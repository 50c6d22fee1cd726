"""Shared CLI option groups, each defined next to the helper that consumes it."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tonesift.functions.scores import DEFAULT_THRESHOLD
from tonesift.functions.text import VIETNAMESE_LETTERS
from tonesift.learning.bayes import WordModel
from tonesift.models import release
from tonesift.models.base import TextModel
from tonesift.models.transformer import load_transformer
from tonesift.operators.corpus import REVIEW_SUFFIX
from tonesift.operators.harvest import HarvestRules
from tonesift.operators.markup import Selector
from tonesift.sources import filesystem, folders, tables, topics
from tonesift.streaming.runs import Run

Job = Callable[[SparkSession, Namespace], None]
Options = list[tuple[str, dict]]


def option(flag: str, description: str, **kwargs) -> Options:
    """Define a command-line option, required unless it specifies a default or an action."""
    return [
        (
            flag,
            {
                "help": description,
                "required": not kwargs.keys() & {"default", "action"},
                **kwargs,
            },
        )
    ]


class CommandRegistry:
    """Registry of jobs exposed as subcommands. A job's name and docstring become the command's name and help text."""

    def __init__(self):
        self._jobs: dict[Job, Options] = {}

    def taking(self, *option_groups: Options) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._jobs[job] = [item for group in option_groups for item in group]
            return job

        return register

    def add_to(self, subparsers) -> None:
        for job, options in self._jobs.items():
            summary = inspect.getdoc(job)
            parser = subparsers.add_parser(
                job.__name__.replace("_", "-"), help=summary, description=summary
            )
            parser.set_defaults(job=job)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OUTPUT_OPTION = option("--output", "folder to write to")
LETTERS_OPTION = option(
    "--letters",
    "letters that cleaning keeps beside ASCII ones",
    default=VIETNAMESE_LETTERS,
)
THRESHOLD_OPTION = option(
    "--threshold",
    "class 1 needs a probability above this",
    type=float,
    default=DEFAULT_THRESHOLD,
)
SINCE_OPTION = option(
    "--since",
    "an ISO 8601 time; UTC unless it has an offset",
    type=instant,
    default=None,
)
TEXT_TABLE_OPTIONS = option("--input", "any Parquet table") + option(
    "--column", "its text column", default="text"
)

CORPUS_OPTIONS = [
    *option(
        "--corpus",
        "Parquet table of review files, or with --folders the root of a folder tree",
    ),
    *option(
        "--folders",
        "class folders below the root, such as test/neg test/pos",
        nargs="+",
        default=None,
    ),
]


def create_folders_df(spark: SparkSession, args: Namespace) -> DataFrame:
    return tables.create_small_df(
        spark, "folder string", [(folder,) for folder in args.folders]
    )


def read_corpus_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.folders:
        return folders.read_files(
            args.corpus, create_folders_df(spark, args), REVIEW_SUFFIX
        )
    return tables.spread(tables.read_table(spark, args.corpus, "review_files"))


TOPIC_OPTIONS = [
    *option("--topic", "kafka://host:port, or a folder of Parquet records"),
    *option("--topic-name", "name of the topic there", default=topics.COMMENT_TOPIC),
]
SUBSCRIPTION_OPTIONS = [
    *TOPIC_OPTIONS,
    *option(
        "--starting-offsets",
        "Kafka only: earliest (the default), latest or JSON",
        default=None,
    ),
    *option(
        "--records-per-batch",
        "Kafka only: the most records in one batch",
        type=int,
        default=None,
    ),
]


def topic(args: Namespace) -> topics.Topic:
    return topics.open_topic(args.topic, args.topic_name)


def read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return tables.spread(topic(args).read(spark))


def subscribe_to_topic(spark: SparkSession, args: Namespace) -> DataFrame:
    kafka_options = {
        "starting_offsets": args.starting_offsets,
        "records_per_batch": args.records_per_batch,
    }
    overrides = {
        name: value for name, value in kafka_options.items() if value is not None
    }
    return topics.open_topic(args.topic, args.topic_name, **overrides).subscribe(spark)


RELEASE_OPTION = option("--model", "folder of a release's four tables")
MODEL_NAME_OPTION = option(
    "--model-name", "which model of a release", default=release.DEFAULT_MODEL
)
MODEL_OPTIONS = (
    option("--model", "folder of a release, a trained word model or a transformer")
    + MODEL_NAME_OPTION
    + THRESHOLD_OPTION
)


def model(spark: SparkSession, args: Namespace) -> TextModel:
    if filesystem.exists(spark, tables.table_path(args.model, "model_heads")):
        return release.load_model(spark, args.model, args.model_name)
    if WordModel.is_saved_in(spark, args.model):
        return WordModel.load(spark, args.model).for_serving(args.model)
    return load_transformer(spark, args.model)


STREAM_OPTIONS = [
    *option("--checkpoint", "durable folder that records the stream's progress"),
    *option(
        "--follow",
        "keep running instead of stopping when the input is worked off",
        action="store_true",
    ),
    *option("--interval", 'time between batches, such as "10 seconds"', default=None),
]


def run(args: Namespace) -> Run:
    return Run(args.checkpoint, args.follow, args.interval)


HARVEST_RULE_OPTIONS = [
    *option(
        "--selector",
        "what marks a comment element",
        nargs=3,
        metavar=("TAG", "ATTRIBUTE", "VALUE"),
        default=None,
    ),
    *option(
        "--quote-tag",
        "drop elements inside this tag",
        type=str.lower,
        default=HarvestRules.quote_tag,
    ),
    *option(
        "--marker-word",
        "drop elements that hold this word",
        default=HarvestRules.marker_word,
    ),
    *option(
        "--max-chars",
        "drop elements longer than this",
        type=int,
        default=HarvestRules.max_chars,
    ),
    *LETTERS_OPTION,
]


def build_harvest_rules(args: Namespace) -> HarvestRules:
    selector = Selector(*args.selector) if args.selector else HarvestRules.selector
    return HarvestRules(
        selector, args.quote_tag, args.marker_word, args.max_chars, args.letters
    )
