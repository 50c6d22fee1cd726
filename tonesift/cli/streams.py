"""Commands that classify a topic as a stream."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tonesift.cli import options
from tonesift.cli.collecting import SNAPSHOT_OPTION, ingest
from tonesift.cli.options import (
    MODEL_OPTIONS,
    OUTPUT_OPTION,
    RELEASE_OPTION,
    STREAM_OPTIONS,
    SUBSCRIPTION_OPTIONS,
    THRESHOLD_OPTION,
    TOPIC_OPTIONS,
    CommandRegistry,
    option,
)
from tonesift.learning.bayes import WordModel
from tonesift.models import release
from tonesift.models.base import TextModel
from tonesift.sources import tables, topics
from tonesift.streaming import answers, monitors, scorer, throttle
from tonesift.streaming.runs import DEFAULT_CONSOLE_ROWS, Run

commands = CommandRegistry()

MONITORS = {
    "hourly": monitors.hourly_counts,
    "totals": monitors.thread_totals,
    "alerts": monitors.share_alerts,
    "bursts": monitors.thread_bursts,
}

SCORING_OPTIONS = SUBSCRIPTION_OPTIONS + MODEL_OPTIONS + STREAM_OPTIONS
JSON_OUTPUT_OPTIONS = [
    *option("--output", "folder of JSON lines; the console if omitted", default=None),
    *option(
        "--rows-shown",
        "how many rows of each batch the console shows",
        type=int,
        default=DEFAULT_CONSOLE_ROWS,
    ),
]
LATENESS_OPTION = option(
    "--max-lateness",
    'bound the state by dropping records later than, say, "7 days"',
    default=None,
)
INTAKE_OPTION = option(
    "--intake",
    "the most messages per partition and batch",
    type=int,
    default=throttle.DEFAULT_MAX_OFFSETS_PER_PARTITION,
)
ANSWERS_OPTION = option("--answers", "Parquet folder of the server's answers")
RESULT_TOPIC_OPTIONS = [
    *option("--output", "where the result topic is: kafka://host:port, or a folder"),
    *option("--output-name", "name of the result topic", default=topics.RESULT_TOPIC),
]


@commands.taking(SCORING_OPTIONS, JSON_OUTPUT_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Classify every record of a topic as it arrives."""
    scorer.write_results(
        *_load_scoring_inputs(spark, args),
        args.output,
        threshold=args.threshold,
        rows_shown=args.rows_shown,
    )


@commands.taking(
    options.CORPUS_OPTIONS,
    SNAPSHOT_OPTION,
    options.LETTERS_OPTION,
    SCORING_OPTIONS,
    JSON_OUTPUT_OPTIONS,
)
def ingest_and_score(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, then classify the topic."""
    # Load the model first so that nothing is published if it is missing.
    scoring_inputs = _load_scoring_inputs(spark, args)
    ingest(spark, args)
    scorer.write_results(
        *scoring_inputs,
        args.output,
        threshold=args.threshold,
        rows_shown=args.rows_shown,
    )


@commands.taking(SCORING_OPTIONS, RESULT_TOPIC_OPTIONS)
def score_to_topic(spark: SparkSession, args: Namespace) -> None:
    """Classify every record of a topic and publish the results to another topic."""
    scorer.publish_results(
        *_load_scoring_inputs(spark, args),
        topics.open_topic(args.output, args.output_name),
        args.threshold,
    )


@commands.taking(SCORING_OPTIONS, OUTPUT_OPTION, LATENESS_OPTION)
def score_once(spark: SparkSession, args: Namespace) -> None:
    """Classify each published comment once, deduplicating producer retries."""
    scorer.write_deduplicated_scores(
        *_load_scoring_inputs(spark, args),
        args.output,
        args.threshold,
        args.max_lateness,
    )


@commands.taking(
    SUBSCRIPTION_OPTIONS,
    RELEASE_OPTION,
    THRESHOLD_OPTION,
    STREAM_OPTIONS,
    OUTPUT_OPTION,
)
def score_by_release(spark: SparkSession, args: Namespace) -> None:
    """Classify each record of a topic with the release's model that was active when it was sent."""
    models = list(release.load_models(spark, args.model).values())
    records_df = options.subscribe_to_topic(spark, args)
    scorer.write_versioned_scores(
        records_df, models, options.run(args), args.output, args.threshold
    )


@commands.taking(
    SUBSCRIPTION_OPTIONS,
    option("--model", "folder of a trained word model"),
    THRESHOLD_OPTION,
    STREAM_OPTIONS,
    OUTPUT_OPTION,
)
def score_by_words(spark: SparkSession, args: Namespace) -> None:
    """Classify a topic with a trained word model of any size."""
    model = WordModel.load(spark, args.model)
    records_df = options.subscribe_to_topic(spark, args)
    scorer.write_word_model_scores(
        records_df, model, options.run(args), args.output, args.threshold
    )


@commands.taking(
    TOPIC_OPTIONS, MODEL_OPTIONS, STREAM_OPTIONS, OUTPUT_OPTION, INTAKE_OPTION
)
def score_throttled(spark: SparkSession, args: Namespace) -> None:
    """Classify a topic, including new arrivals, with a per-partition message limit for each batch."""
    model = options.model(spark, args)
    topic = options.topic(args)
    throttle.score_throttled(
        spark, topic, model, options.run(args), args.output, args.intake, args.threshold
    )


@commands.taking(SCORING_OPTIONS, OUTPUT_OPTION)
def route(spark: SparkSession, args: Namespace) -> None:
    """Route a topic's records to one subfolder per class and quarantine those that cannot be scored."""
    output_paths = {name: f"{args.output}/{name}" for name in scorer.ROUTE_SCHEMAS}
    scorer.route_results(
        *_load_scoring_inputs(spark, args), output_paths, args.threshold
    )


@commands.taking(
    option("--figures", "what to keep", choices=MONITORS),
    SCORING_OPTIONS,
    OUTPUT_OPTION,
    LATENESS_OPTION,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of streaming metrics for a topic and print their current values."""
    topic_monitor = MONITORS[args.figures]()
    topic_monitor.start(
        *_load_scoring_inputs(spark, args),
        args.output,
        args.threshold,
        args.max_lateness,
    )
    topic_monitor.report(spark, args.output).show(truncate=False)


@commands.taking(
    SUBSCRIPTION_OPTIONS,
    ANSWERS_OPTION,
    THRESHOLD_OPTION,
    STREAM_OPTIONS,
    OUTPUT_OPTION,
)
def pair_answers(spark: SparkSession, args: Namespace) -> None:
    """Log a topic's records and an external model server's answers, and print the first joined rows."""
    answers_df = tables.stream_parquet(
        spark, args.answers, tables.SCHEMAS["raw_logits"]
    )
    answers.log_answers(
        options.subscribe_to_topic(spark, args),
        answers_df,
        options.run(args),
        args.output,
        args.threshold,
    )
    answers.read_message_answer_pairs(spark, args.output).show()


def _load_scoring_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, TextModel, Run]:
    """Return the input stream, model and run configuration for a scoring query."""
    model = options.model(spark, args)
    return options.subscribe_to_topic(spark, args), model, options.run(args)
