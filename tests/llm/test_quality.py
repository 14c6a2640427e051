"""Tests for document quality metrics, filtering policies and rule ablations."""

from laneledger.llm import quality, queries, reference_sql
from tests.comparing import (
    assert_matches_sql,
    collect_multiset,
    collect_by_key,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpora import create_documents_df, generate_prose


def test_quality_report_matches_reference_sql(spark, corpus):
    report_df = queries.quality_verdicts(spark, corpus)

    assert_matches_sql(report_df, reference_sql.QUALITY_VERDICTS, corpus)


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e X a b c d\te",
        "é é é é é é",
        "a a a a a",
        "<b>\n\n \n \n<b>\n<b> ",
        None,
    ]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )

    assert collect_by_key(
        quality.compute_quality_metrics(create_documents_df(spark, texts)),
        "doc_id",
        *metric_columns,
    ) == {
        0: (11, 11, 0, 0, 10),
        1: (6, 6, 0, 0, 6),
        2: (5, 5, 0, 0, 0),
        3: (3, 9, 6, 1, 0),
        4: (0, 0, 0, 0, 0),
    }


def test_policies_and_ablations_require_only_precomputed_metrics(spark):
    texts = [
        generate_prose(1, 20),
        generate_prose(2, 30).upper(),
        generate_prose(3, 4).upper(),
        generate_prose(4, 5),
    ]
    metrics_df = quality.compute_quality_metrics(
        create_documents_df(spark, texts)
    ).select("doc_id", "n_words", "failure_bits")

    base_passed_df = quality.apply_policy(metrics_df, quality.BASE_POLICY).filter(
        "kept"
    )
    ablations = collect_by_key(
        quality.compute_rule_ablations(metrics_df),
        "rule",
        "failed",
        "regained",
        "regained_words",
        "fails_with",
    )

    assert sorted(collect_rows(base_passed_df, "doc_id", "policy_version")) == [
        (0, "v1"),
        (1, "v1"),
    ]
    assert collect_rows(quality.apply_policy(metrics_df).filter("kept"), "doc_id") == [
        (0,)
    ]
    assert ablations["shouting"] == (2, 1, 30, 1)
    assert ablations["too_few_words"] == (2, 1, 5, 64)
    assert ablations["many_symbols"] == (0, 0, 0, 0)


def test_filter_preserves_row_values_and_computes_metrics_once_without_shuffle(
    odd_docs,
):
    filtered_df = quality.filter_by_policy(odd_docs)
    evaluated_df = quality.apply_policy(quality.compute_quality_metrics(odd_docs))

    assert filtered_df.columns == odd_docs.columns
    assert collect_multiset(filtered_df) < collect_multiset(odd_docs)
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        evaluated_df.filter("kept"), "doc_id"
    )
    assert get_physical_plan(filtered_df).count("{Lu}") == 1
    assert "Exchange" not in get_physical_plan(
        filtered_df
    ) and "Python" not in get_physical_plan(filtered_df)


def test_prose_policy_agrees_with_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    base_passed_df = queries.quality_verdicts(spark, sample_dir).filter(
        "NOT base_failed"
    )

    confusion_matrix = collect_multiset(
        base_passed_df.join(labels_df, "doc_id"), "quality", "kept"
    )

    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[1, False]
