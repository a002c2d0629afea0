"""Tests that physical query plans scale to very large tables."""

from churnmill.operators import curves, keyed
from churnmill.operators.ordered import HOT_GROUP_SETTING
from churnmill.queries import evaluation, features, profiling, registry, versions
from churnmill.sources.datasets import read_table
from tests.cases import each
from tests.plans import get_physical_plan

ROW_WISE_QUERIES = [
    features.feature_table,
    features.random_split_label,
    features.exact_holdout,
    features.assemble_features,
    profiling.box_outliers,
    profiling.head_rows,
]

AGGREGATE_QUERIES = [
    evaluation.confusion_matrix,
    evaluation.calibration_curve,
    evaluation.approx_roc_curve,
    profiling.null_counts,
    profiling.approx_distinct_counts,
    versions.table_version_diff,
]

JOIN_QUERIES = [
    registry.latest_experiment,
    registry.live_score_audit,
    registry.challenger_disagreement,
    versions.split_leakage,
]


@each(ROW_WISE_QUERIES)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(query, spark, sample_dir):
    plan = get_physical_plan(query(spark, sample_dir))
    assert (
        "Exchange hashpartitioning" not in plan
        and "Exchange rangepartitioning" not in plan
    )
    assert "Python" not in plan


@each(AGGREGATE_QUERIES)
def test_aggregations_shuffle_once_after_partial_aggregation(query, spark, sample_dir):
    post_shuffle, shuffle, pre_shuffle = get_physical_plan(
        query(spark, sample_dir)
    ).partition("Exchange")
    assert shuffle and "Exchange" not in pre_shuffle and "partial_" in pre_shuffle


@each(JOIN_QUERIES)
def test_joins_are_equi_joins(query, spark, sample_dir):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, configured):
    with configured({"spark.sql.maxMetadataStringLength": "1000"}):
        value_plan = get_physical_plan(evaluation.business_value(spark, sample_dir))
        holdout_plan = get_physical_plan(features.exact_holdout(spark, sample_dir))
    assert "EqualTo(eval_set,test)" in value_plan and "scored_at" not in value_plan
    assert (
        "EqualTo(table_version," in holdout_plan
        and "EqualTo(split,train)" in holdout_plan
        and "tenure" not in holdout_plan
    )


def test_scores_are_prefiltered_by_semi_join_with_broadcast_disabled(
    spark, sample_dir, configured, monkeypatch
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "LeftSemi" in get_physical_plan(
            registry.retention_targets(spark, sample_dir)
        )


def test_skewed_score_log_is_computed_once(spark, sample_dir, configured):
    scores_df = read_table(spark, sample_dir, "score_log")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with configured({HOT_GROUP_SETTING: "0", "spark.sql.shuffle.partitions": "64"}):
        curves.summarize_metrics(
            curves.threshold_sweep(scores_df.mapInArrow(count_rows, scores_df.schema))
        ).collect()
    assert rows_read.value == scores_df.count()
