"""Test that metrics and monitors give the same results with a custom label column, class values and score column."""

from functools import partial

import pytest
from pyspark.sql.functions import col, when

from churnmill.functions.labels import Target
from churnmill.operators import curves, drift, evaluation, monitoring
from tests.comparing import is_close, sorted_rows

LATE_TARGET = Target(label="outcome", positive="late", negative="on time", score="risk")


@pytest.fixture
def scores(spark):
    return spark.range(90, numPartitions=1).selectExpr(
        "id % 2 AS run_id",
        "array('val', 'test', 'live')[id % 3] AS eval_set",
        "string(id div 6) AS customer_id",
        "timestamp_ntz '2025-01-06' AS scored_at",
        "double(id * 37 % 101) / 100 AS probability",
        "array('Yes', 'No', 'No', 'Yes', 'No', 'Yes', NULL)[id % 7] AS churn",
    )


def to_custom_target(scores_df):
    outcome = when(col("churn") == "Yes", "late").when(col("churn") == "No", "on time")
    return (
        scores_df.withColumn("outcome", outcome)
        .withColumnRenamed("probability", "risk")
        .drop("churn")
    )


def assert_same_rows(actual_df, expected_df):
    assert actual_df.columns == expected_df.columns
    expected_rows = sorted_rows(expected_df)
    assert expected_rows and is_close(sorted_rows(actual_df), expected_rows)


@pytest.mark.parametrize(
    "measure",
    [
        curves.best_thresholds,
        curves.approx_roc_auc,
        curves.approx_roc_curve,
        monitoring.weekly_live_metrics,
    ],
)
def test_metrics_accept_custom_target(scores, measure):
    assert_same_rows(
        measure(to_custom_target(scores), target=LATE_TARGET), measure(scores)
    )


def test_segment_metrics_accept_custom_target(scores, frame):
    customers_df = frame(
        "customer_id string, row_id long, region string",
        ("1", 1, "north"),
        ("2", 2, "south"),
    )
    metrics_by_region = partial(
        evaluation.metrics_by_segment, customers=customers_df, segment="region"
    )
    assert_same_rows(
        metrics_by_region(to_custom_target(scores), target=LATE_TARGET),
        metrics_by_region(scores),
    )


def test_monitors_accept_custom_score_column_without_label(scores, frame):
    champions_df = frame("model_name string, run_id long", ("m", 0))
    run_pairs_df = frame(
        "model_name string, challenger_run_id long, champion_run_id long", ("m", 1, 0)
    )
    get_retention_targets = partial(monitoring.retention_targets, champions_df)
    for monitor in (
        drift.score_drift,
        get_retention_targets,
        partial(monitoring.challenger_disagreement, run_pairs_df),
    ):
        assert_same_rows(
            monitor(to_custom_target(scores).drop("outcome"), target=LATE_TARGET),
            monitor(scores),
        )
