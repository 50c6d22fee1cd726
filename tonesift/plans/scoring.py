"""Batch inference queries, covering individual stages and end-to-end pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, isnotnull, lit

from tonesift.functions.tokens import count_token
from tonesift.jobs import results, score_cache
from tonesift.operators import inference, messages, wording
from tonesift.operators.messages import MESSAGE_KEY
from tonesift.plans.inputs import SUCCESSOR_MODEL, Inputs
from tonesift.sources import exports, scratch


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's decoded payload, payload kind and the comment extracted for classification."""
    return (
        Inputs(spark, data_dir)
        .decoded_messages()
        .select(*MESSAGE_KEY, "value", "kind", "comment")
    )


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each comment on the topic to subword token ids and count the unknown tokens."""
    inputs = Inputs(spark, data_dir)
    comments = inputs.decoded_messages().filter(isnotnull("comment"))
    n_unknown = count_token(col("token_ids"), inputs.tokenizer.unknown_id).alias(
        "n_unknown"
    )
    return inference.with_token_ids(comments, "comment", inputs.tokenizer).select(
        *MESSAGE_KEY, "token_ids", n_unknown
    )


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's 100 most frequent words with unknown tokens, as candidates for the vocabulary."""
    inputs = Inputs(spark, data_dir)
    return wording.vocabulary_gaps(inputs.decoded_messages(), inputs.tokenizer)


def encode_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each cleaned review as fixed-length token ids and an attention mask."""
    inputs = Inputs(spark, data_dir)
    encoded = inference.with_model_inputs(inputs.reviews(), "cleaned", inputs.tokenizer)
    return encoded.select("file_path", "input_ids", "attention_mask", "truncated")


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure truncation and padding on real traffic for each candidate sequence length."""
    inputs = Inputs(spark, data_dir)
    tokenized = inference.with_token_ids(inputs.comments(), "comment", inputs.tokenizer)
    lengths = tokenized.withColumn("n_tokens", array_size("token_ids"))
    return wording.token_budget(messages.deduplicate_messages(lengths, "n_tokens"))


def model_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's two raw logits for every comment on the topic."""
    inputs = Inputs(spark, data_dir)
    scored = inference.classify_with_models(
        inputs.comments(), "comment", list(inputs.models.values())
    )
    logits = (
        get("logits", class_index).alias(f"logit{class_index}")
        for class_index in (0, 1)
    )
    return scored.select(*MESSAGE_KEY, "model_name", *logits).dropDuplicates(
        [*MESSAGE_KEY, "model_name"]
    )


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full archive, write the results to a table partitioned by day, and return that table."""
    inputs = Inputs(spark, data_dir)
    return results.write_daily_scores(
        inputs.records(), inputs.model, scratch.work_folder(spark, "scores")
    )


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's prediction and score for every review, with the ground-truth label."""
    scored = Inputs(spark, data_dir).scored_reviews()
    return scored.select(
        "file_path", "model_name", "split", "label", "prediction", "p1"
    )


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document's raw text and return its prediction, score and truncation flag."""
    inputs = Inputs(spark, data_dir)
    classified = inference.classify(inputs.spread("documents"), "text", inputs.model)
    return classified.select(
        "doc_id", "lang", "source", "prediction", "p1", "truncated"
    )


def word_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word with the largest effect on each review's score."""
    inputs = Inputs(spark, data_dir)
    attributions = wording.most_influential_word(
        inputs.reviews(), "cleaned", inputs.model
    )
    return attributions.select("file_path", "p1", "word_no", "word", "effect")


def label_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert an external server's logits to probabilities and labels; a malformed response affects only its row."""
    labelled = inference.with_labels(Inputs(spark, data_dir).table("raw_logits"))
    return labelled.select("request_id", "prediction", "p0", "p1").dropDuplicates(
        ["request_id"]
    )


def exchange_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the external server's predictions as JSON result records and read them back."""
    output_dir = scratch.work_folder(spark, "result-records")
    results.write_result_records(label_logits(spark, data_dir), output_dir)
    return results.read_result_records(spark, output_dir)


def export_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export scored comments as CSV for spreadsheet tools and read the export back."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch.work_folder(spark, "export")
    results.export_csv(inputs.records(spread=False), inputs.model, output_dir)
    return exports.read_csv(spark, output_dir, results.CSV_EXPORT_SCHEMA)


def rescore_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new model's scores from one week before its release onward, and return the results table."""
    inputs = Inputs(spark, data_dir)
    records = inputs.records()
    new_model = inputs.models[SUCCESSOR_MODEL]
    table = results.results_table(spark, scratch.work_folder(spark, "results"))
    results.load_results(
        table, records.filter(col("msg_time") < lit(new_model.live_from)), inputs.model
    )
    results.rescore_since(
        table, records, new_model, new_model.live_from - results.RESCORE_PERIOD
    )
    return table.read().drop("msg_time")


def score_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive into the score cache in weekly batches and return one score per distinct comment."""
    inputs = Inputs(spark, data_dir)
    cache = score_cache.cache_table(spark, scratch.work_folder(spark, "score-cache"))
    score_cache.merge_weekly_batches(cache, inputs.records(spread=False), inputs.model)
    return cache.read().drop("digest")
