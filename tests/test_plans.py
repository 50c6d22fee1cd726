"""Test operators for skewed groups and query plan properties that affect scalability."""

import os
import re
import uuid
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit, row_number

from tests.comparing import assert_same_rows, collect_rows
from tonesift.learning import bayes
from tonesift.operators import audits, corpus, messages, posts
from tonesift.operators.groups import (
    with_range_bucket,
    top_distinct_per_group,
    top_per_group,
    with_group_size,
    with_preceding_aggregates,
)
from tonesift.plans.catalog import named_queries
from tonesift.plans.inputs import Inputs
from tonesift.sources import scratch, tables
from tonesift.streaming import answers


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    """Execute the query and return its final adaptive plan, where reused exchanges omit their input subtrees."""
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one third of the rows have a null key."""
    return spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, null, id % 7) AS key", "pmod(hash(id), 100) AS n"
    )


def test_running_aggregates_match_window_functions(skewed):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        coalesce(F.sum("n").over(preceding_window), lit(0)),
        F.max("n").over(preceding_window),
    )
    n, block = col("n"), floor(col("id") / 50)
    assert_same_rows(
        with_preceding_aggregates(
            skewed, ["key"], ["id"], block, {"sum": n}, {"max": n}
        ),
        collect_rows(expected_df),
    )


def test_running_aggregates_do_not_broadcast_input(skewed):
    plan = get_final_plan(
        with_preceding_aggregates(
            skewed, ["key"], ["id"], floor(col("id") / 50), {"sum": col("n")}
        )
    )
    assert "BuildLeft" not in plan


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_per_group_matches_row_number_window(skewed, k):
    ranked_df = skewed.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy("n", "id"))
    )
    assert_same_rows(
        top_per_group(skewed, ["key"], ["n", "id"], k),
        [row for row in collect_rows(ranked_df) if row[-1] <= k],
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        top_per_group(skewed, ["key"], ["n", "id"], 3)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_distinct_per_group_deduplicates_rows(skewed):
    duplicated_df = (
        skewed.withColumn("copy", explode(lit(list(range(5)))))
        .drop("copy")
        .union(skewed)
    )
    expected = collect_rows(top_per_group(skewed, ["key"], ["n", "id"], 3))
    assert_same_rows(
        top_distinct_per_group(duplicated_df, ["key"], ["n", "id"], 3), expected
    )
    first_stage = get_executed_plan(
        top_distinct_per_group(skewed, ["key"], ["n", "id"], 3)
    ).rpartition("Exchange")[2]
    assert "WindowGroupLimit" in first_stage


def test_group_sizes_match_window_count(skewed):
    df = skewed.fillna(-1)
    expected_df = df.withColumn("size", count("*").over(Window.partitionBy("key")))
    assert_same_rows(
        with_group_size(df, "key", "id", "size"), collect_rows(expected_df)
    )


@pytest.mark.parametrize("audit", [audits.offset_gaps, audits.lateness_profile])
def test_audits_do_not_depend_on_block_size(spark, generated_dir, audit):
    records_df = Inputs(spark, generated_dir).records()
    assert_same_rows(
        audit(records_df, offsets_per_block=3), collect_rows(audit(records_df))
    )


@pytest.fixture
def crowded(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds that treat a few thousand rows as skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", 40)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    return session


def test_range_buckets_are_balanced_and_ordered_for_skewed_key(crowded):
    df = crowded.range(20_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    bucket_ids = [
        bucket_id
        for *_, bucket_id in sorted(
            collect_rows(with_range_bucket(df, ["key", "id"], "number"))
        )
    ]
    assert (
        bucket_ids == sorted(bucket_ids) and max(Counter(bucket_ids).values()) < 1_500
    )


def max_shuffle_rows_per_task(session, build_df: Callable[[], DataFrame]) -> int:
    """Return the maximum shuffle records read by any task while running ``build_df`` and evaluating its result."""
    sc = session.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        build_df().write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    summaries = (
        status_store.taskSummary(stage_id, 0, quantiles) for stage_id in stage_ids
    )
    return max(
        summary.get().shuffleReadMetrics().readRecords().head()
        for summary in summaries
        if summary.isDefined()
    )


def test_quote_chains_splits_skewed_key_across_tasks(crowded):
    posts_df = crowded.range(0, 60_000, 1, 8).selectExpr(
        "id AS post_id", "if(id % 3 = 0, 0, id - 1) AS quoted_post"
    )
    assert (
        0
        < max_shuffle_rows_per_task(crowded, lambda: posts.quote_chains(posts_df))
        < 7_000
    )


def test_message_answer_pairing_splits_skewed_key_across_tasks(crowded, tmp_path):
    df = crowded.range(0, 60_000, 1, 8)
    key_exprs = ("0 AS msg_partition", "if(id % 3 = 0, 0, id) AS msg_offset")
    messages_df = df.selectExpr(*key_exprs, "timestamp_seconds(0) AS msg_time")
    answers_df = df.selectExpr(
        *key_exprs,
        "id AS request_id",
        "timestamp_seconds(1) AS answered_at",
        "1 AS prediction",
    )
    messages_df.unionByName(answers_df, allowMissingColumns=True).write.parquet(
        str(tmp_path / "log")
    )
    assert (
        0
        < max_shuffle_rows_per_task(
            crowded,
            lambda: answers.read_message_answer_pairs(crowded, str(tmp_path / "log")),
        )
        < 7_000
    )


@pytest.mark.parametrize("name", ["extract_comments", "board_rollup"])
def test_deduplication_avoids_sort_aggregate(spark, generated_dir, name):
    assert not re.search(
        r"SortAggregate\(key=\[[^\]]*msg_offset",
        get_executed_plan(named_queries()[name](spark, generated_dir)),
    )


def test_frequent_word_triggers_skew_join(crowded):
    weights_df = scratch.materialize(
        crowded.range(100).selectExpr("string(id) AS word", "1.0D AS weight"), "weights"
    )
    oversized_model = bayes.WordModel(
        weights_df, prior=0.0, letters="", n_bytes=bayes.MAX_BROADCAST_BYTES + 1
    )
    texts_df = crowded.range(0, 30_000, 1, 8).selectExpr(
        "id", "array('1', string(id)) AS words"
    )
    assert "skew=true" in get_final_plan(oversized_model.predict_from_words(texts_df))


def test_only_scans_with_few_splits_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert tables.spread(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == cores
    assert "Exchange" not in get_executed_plan(
        tables.spread(spark.range(0, 10, 1, cores + 1))
    )


@pytest.mark.parametrize("rows_per_group, is_shuffled", [(100_000, True), (100, False)])
def test_file_with_many_splits_is_repartitioned_if_it_has_few_row_groups(
    spark, tmp_path, rows_per_group, is_shuffled
):
    path = str(tmp_path / "100% of it.parquet")
    session = spark.newSession()
    pq.write_table(pa.table({"n": range(100_000)}), path, row_group_size=rows_per_group)
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.files.maxPartitionBytes", os.path.getsize(path) // cores
    )
    plan = get_executed_plan(tables.spread(session.read.parquet(path)))
    assert ("Exchange" in plan) == (is_shuffled and cores > 1)


def test_scoring_avoids_shuffle_and_uses_predicate_pushdown_and_column_pruning(
    spark, generated_dir, model
):
    messages_df = (
        Inputs(spark, generated_dir)
        .table("topic_messages")
        .filter(col("topic") == "incoming-order")
    )
    plan = get_executed_plan(
        messages.format_results(messages.score(messages_df, model)).filter(
            "prediction = 1"
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert (
        "EqualTo(topic,incoming-order)" in plan
        and "ReadSchema: struct<topic:string,msg_value:binary>" in plan
    )


def test_payload_is_parsed_once_with_filter_and_projection(spark, generated_dir):
    decoded_df = messages.decode(Inputs(spark, generated_dir).table("topic_messages"))
    filtered_df = decoded_df.filter("comment IS NOT NULL AND kind <> 'plain'").select(
        "kind", "comment"
    )
    assert get_executed_plan(filtered_df).count("not_object") == 1


def test_text_and_payload_handling_stay_in_the_jvm(spark, generated_dir):
    inputs = Inputs(spark, generated_dir)
    for df in corpus.reviews(inputs.table("review_files")), messages.decode(
        inputs.table("topic_messages")
    ):
        assert "Python" not in get_executed_plan(
            df
        ) and "Exchange" not in get_executed_plan(df)


@pytest.mark.parametrize(
    "name",
    [
        "board_rollup",
        "class_words",
        "comment_changes",
        "compare_models",
        "filter_elements",
        "frequent_phrases",
        "harvest_funnel",
        "harvest_posts",
        "model_logits",
        "reconcile_answers",
        "review_queue",
        "threshold_sweep",
        "vocabulary_gaps",
        "word_attribution",
        "worst_errors",
    ],
)
def test_pages_are_parsed_and_texts_are_scored_once(spark, generated_dir, name):
    plan = get_final_plan(named_queries()[name](spark, generated_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert not any(
        node in plan
        for node in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
    )
