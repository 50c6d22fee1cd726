from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    create_docs_df,
    generate_prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tonesift.llm import queries, statements
from tonesift.llm.quality_rules import Rule, with_quality_metrics


def test_rule_results_match_reference_sql(spark, corpus_dir):
    assert_matches_reference_sql(
        queries.quality_rule_results(spark, corpus_dir),
        statements.QUALITY_RULE_RESULTS_SQL,
        corpus_dir,
    )


def test_metrics_match_hand_computed_values(spark):
    row = with_quality_metrics(
        create_docs_df(spark, ["a b c d e\n\n \na b c d e\na b c d e \nÉ# <THE> the"])
    ).first()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_capitals) == (
        18,
        25,
        3,
        3,
    )
    assert (row.n_stop_words, row.n_lines, row.n_dup_lines, row.n_repeat_words) == (
        4,
        4,
        1,
        15,
    )


def test_rule_threshold_is_inclusive(spark):
    texts = [
        f"p q r s t {generate_prose(0, n_words)} p q r s t" for n_words in (40, 39)
    ]
    rows = (
        with_quality_metrics(create_docs_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.failed_rules for row in rows] == [[], ["repeated_passages"]]


def test_rules_are_configurable(spark):
    docs = create_docs_df(spark, EDGE_CASE_TEXTS)
    assert with_quality_metrics(docs, []).filter("kept").count() == len(EDGE_CASE_TEXTS)
    assert (
        with_quality_metrics(docs, [Rule("any", "n_words", at_least=1, at_most=2)])
        .filter("kept")
        .count()
        == 2
    )


def test_keeps_high_quality_docs_and_drops_low_quality_docs(spark, larger_dir):
    passed_by_id = dict(
        queries.quality_rule_results(spark, larger_dir)
        .select("doc_id", "kept")
        .collect()
    )
    labels = read_parquet_rows(larger_dir, "labels")
    low_quality_passed, high_quality_passed = (
        [passed_by_id[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert sum(high_quality_passed) > 0.9 * len(high_quality_passed)
    assert sum(low_quality_passed) < 0.1 * len(low_quality_passed)


def test_filter_plan_has_no_shuffle_or_python_udf_and_splits_text_once(
    spark, generated_dir, capsys
):
    with_quality_metrics(
        spark.read.parquet(f"{generated_dir}/documents.parquet")
    ).filter("kept").select("doc_id").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, generate_prose(0, 30))] * 2 + [(None, None)])
    )
    rows = (
        with_quality_metrics(docs)
        .select("doc_id", "n_words", "kept", "score")
        .collect()
    )
    assert rows == [(1, 30, True, "mine")] * 2 + [(None, 0, False, "mine")]
