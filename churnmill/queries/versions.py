"""Queries on the versioned training table: publishing, time travel, lineage, diffs and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from churnmill.functions.labels import is_churner
from churnmill.functions.numbers import finite_or_null
from churnmill.operators import drift, splits, versions
from churnmill.operators.cleaning import null_non_finite
from churnmill.plans import preparation
from churnmill.queries.common import REQUEST, filter_train_split
from churnmill.schema import (
    ADD_ON_COUNT,
    FEATURE_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
    ROW_ID,
    SPLIT,
    TABLE_VERSION,
)
from churnmill.sources.datasets import read_table
from churnmill.sources.workspace import Workspace


def _read_training_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_versions")


def publish_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the raw table, publish it as a new training table version, and summarize every version."""
    with Workspace.scratch(spark) as workspace:
        table = workspace.table(preparation.TRAINING_TABLE)
        table.import_history(
            _read_training_versions(spark, data_dir), preparation.TRAINING_DESCRIPTION
        )
        preparation.publish_training_table(
            workspace, read_table(spark, data_dir, "subscribers"), REQUEST
        )
    return (
        table.history()
        .groupBy(TABLE_VERSION)
        .agg(
            count("*").alias("row_count"),
            count_if(is_churner()).alias("churners"),
            count_if(finite_or_null(col("total_charges")).isNull()).alias(
                "missing_total_charges"
            ),
            F.sum(ADD_ON_COUNT).alias("optional_services"),
            (col(TABLE_VERSION) == table.version_for(REQUEST)).alias("is_latest"),
        )
    )


def table_version_scan(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return the train split of ``version``, by default the second-latest version (or the only one)."""
    history_df = _read_training_versions(spark, data_dir)
    if version is None:
        previous, latest = versions.last_two_versions(history_df)
        snapshot_df = versions.filter_to_version(
            history_df, latest if previous is None else previous
        )
    else:
        snapshot_df = versions.pin_version(history_df, version)
    return null_non_finite(filter_train_split(snapshot_df)).select(
        ROW_ID, TABLE_VERSION, *FEATURE_COLUMNS, LABEL
    )


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's row count, content digest and the number of runs trained on it."""
    return versions.dataset_lineage(
        _read_training_versions(spark, data_dir), read_table(spark, data_dir, "runs")
    )


def table_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed between the last two versions."""
    history_df = _read_training_versions(spark, data_dir)
    old_df, new_df = (
        versions.filter_to_version(history_df, v)
        for v in versions.last_two_versions(history_df)
    )
    return versions.diff_customers(old_df, new_df, [*FEATURE_COLUMNS, LABEL, SPLIT])


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and churn rate of each version's train and test splits."""
    return splits.split_balance(_read_training_versions(spark, data_dir))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest version's test customers that appear in each version's train split."""
    history_df = _read_training_versions(spark, data_dir)
    return splits.split_leakage(history_df, versions.pin_latest(history_df))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's population stability index (PSI) between consecutive versions."""
    return drift.feature_drift(
        _read_training_versions(spark, data_dir), FEATURE_COLUMNS, NUMERIC_FEATURES
    )
