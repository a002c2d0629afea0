"""Profiling queries: summary statistics and plot data for exploratory analysis of the raw table."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.operators import distributions, profile
from churnmill.operators.cleaning import null_non_finite
from churnmill.plans.exploration import CLASSES, NUMERIC_COLUMNS, profile_raw_table
from churnmill.queries.common import REQUEST, named_view
from churnmill.schema import (
    CHARGE_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    LABEL,
    NUMERIC_FEATURES,
    ROW_ID,
    TABLE_VERSION,
    CATEGORICAL_FEATURES,
)
from churnmill.sources.datasets import read_table
from churnmill.sources.workspace import Workspace

PREVIEW_ROWS = 5
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _read_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def explore_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report of missing values, numeric summaries, class balance and per-class statistics."""
    with Workspace.scratch(spark) as workspace, named_view(
        spark, data_dir, "subscribers"
    ) as source_view:
        return profile_raw_table(workspace, source_view, REQUEST).read()


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records by row ID."""
    return null_non_finite(
        _read_raw_table(spark, data_dir).orderBy(ROW_ID).limit(PREVIEW_ROWS)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, before and after parsing converts blank total charges to null."""
    return profile.null_counts(
        _read_raw_table(spark, data_dir),
        CUSTOMER_COLUMNS,
        numeric_text=["total_charges"],
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return distributions.numeric_summary(
        _read_raw_table(spark, data_dir), NUMERIC_COLUMNS
    )


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts and proportions for each categorical feature and the label."""
    return profile.value_shares(
        _read_raw_table(spark, data_dir), [*CATEGORICAL_FEATURES, LABEL]
    )


def category_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature against the churn label."""
    return profile.category_by_class(
        _read_raw_table(spark, data_dir), CATEGORICAL_FEATURES, LABEL
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for monthly and total charges per churn class."""
    return distributions.box_stats(
        _read_raw_table(spark, data_dir), CHARGE_COLUMNS, LABEL
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose charges are box plot outliers within their churn class."""
    outliers_df = distributions.box_outliers(
        _read_raw_table(spark, data_dir), CHARGE_COLUMNS, LABEL, [ROW_ID, CUSTOMER_ID]
    )
    return outliers_df.select(ROW_ID, "measure", CUSTOMER_ID, LABEL, "amount", "side")


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of monthly charges per churn class."""
    return distributions.density_by_class(
        _read_raw_table(spark, data_dir), "monthly_charges", LABEL, CLASSES
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of tenure, monthly charges and total charges."""
    return distributions.approx_percentiles(
        _read_raw_table(spark, data_dir), NUMERIC_FEATURES, PERCENTILES
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``box_stats`` using approximate quartiles."""
    return distributions.approx_box_stats(
        _read_raw_table(spark, data_dir), CHARGE_COLUMNS, LABEL
    )


def approx_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-class kernel density estimate of total charges, binned first due to high cardinality."""
    raw_df = _read_raw_table(spark, data_dir)
    return distributions.density_by_class(
        raw_df, "total_charges", LABEL, CLASSES, bins_per_bandwidth=64
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality per table version, to help size the encoded feature vector."""
    history_df = read_table(spark, data_dir, "training_versions")
    return profile.approx_distinct_counts(history_df, CUSTOMER_COLUMNS, [TABLE_VERSION])
