"""Cleaning, splitting and encoding queries. Encoders are fitted only on the latest version's train split."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, size

from churnmill.functions import labels
from churnmill.functions.numbers import parse_decimal, parse_outcome
from churnmill.operators import drift
from churnmill.operators.cleaning import engineer_features
from churnmill.operators.encoding import (
    CHURN_ROLES,
    ColumnRoles,
    FeatureEncoder,
    FeatureEncoderModel,
    filled,
    standardized,
)
from churnmill.operators.splits import assign_holdout, assign_split
from churnmill.queries.common import REQUEST, read_current_version, filter_train_split
from churnmill.schema import CUSTOMER_ID, LABEL, ROW_ID, SPLIT, CATEGORICAL_FEATURES
from churnmill.sources.datasets import read_table
from churnmill.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse total charges as numbers, with a parse outcome that explains each null."""
    raw_charges = col("total_charges")
    return read_table(spark, data_dir, "subscribers").select(
        ROW_ID,
        parse_decimal(raw_charges).alias("total_charges"),
        parse_outcome(raw_charges).alias("outcome"),
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with parsed charges, a Yes/No senior citizen flag and the add-on count."""
    return engineer_features(read_table(spark, data_dir, "subscribers"))


def random_split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a deterministic 80/20 train/test split."""
    return assign_split(read_table(spark, data_dir, "subscribers")).select(
        ROW_ID, CUSTOMER_ID, LABEL, SPLIT
    )


def exact_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split with exactly 20% of its rows held out for validation."""
    return assign_holdout(
        filter_train_split(read_current_version(spark, data_dir))
    ).select(ROW_ID, LABEL, "eval_set")


def _fit_encoder(
    spark: SparkSession, data_dir: str, roles: ColumnRoles
) -> tuple[DataFrame, FeatureEncoderModel]:
    df = read_current_version(spark, data_dir)
    return df, FeatureEncoder(roles).fit(filter_train_split(df))


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode the binary columns, dropping each column's first category."""
    df, encoder = _fit_encoder(spark, data_dir, ColumnRoles(binary=CHURN_ROLES.binary))
    return encoder.with_indicators(df, "binary", "indicators").select(
        ROW_ID, "indicators"
    )


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical columns and count each row's unseen categories."""
    columns = CHURN_ROLES.categorical
    df, encoder = _fit_encoder(spark, data_dir, ColumnRoles(categorical=columns))
    encoded_df = encoder.with_indicators(df, "categorical", "indicators").select(
        ROW_ID, "indicators"
    )
    return encoded_df.withColumn(
        "unseen_count", len(columns) - size(array_remove("indicators", 0))
    )


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean-imputed value and z-score of each numeric feature."""
    df, encoder = _fit_encoder(
        spark, data_dir, ColumnRoles(numeric=CHURN_ROLES.numeric)
    )
    columns = [
        transform(df, feature).alias(f"{feature.column_name}_{suffix}")
        for feature in encoder.numeric_features()
        for suffix, transform in (("filled", filled), ("z", standardized))
    ]
    return df.select(ROW_ID, *columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a dense feature vector for each row."""
    df, encoder = _fit_encoder(spark, data_dir, CHURN_ROLES)
    return encoder.transform(df).select(ROW_ID, "features")


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder, write the metadata for each feature vector index to a table, and read it back."""
    _, encoder = _fit_encoder(spark, data_dir, CHURN_ROLES)
    with Workspace.scratch(spark) as workspace:
        table = workspace.table("preprocessor")
        table.overwrite(encoder.to_frame(), REQUEST)
        return table.read()


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the label as 0 or 1 and decode it again. Flag missing and invalid labels and log their counts."""
    label = col(LABEL)
    encoded_df = read_current_version(spark, data_dir).select(
        ROW_ID,
        LABEL,
        labels.encode_label(label).alias("churn_label"),
        labels.label_status(label).alias("label_status"),
    )
    counts = dict(encoded_df.groupBy("label_status").count().collect())
    logger.warning(
        "%d labels are missing and %d invalid.",
        counts.get("missing", 0),
        counts.get("invalid", 0),
    )
    return encoded_df.withColumn("decoded", labels.decode_label(col("churn_label")))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the feed that are absent from the train split and would silently be encoded as zeros."""
    train_df = filter_train_split(read_current_version(spark, data_dir))
    return drift.unseen_categories(
        read_table(spark, data_dir, "subscriber_feed"), train_df, CATEGORICAL_FEATURES
    )
