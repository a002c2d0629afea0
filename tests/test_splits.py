"""Tests that random splits are correctly sized, unbiased, and independent of row order and partitioning."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc

from churnmill.functions.values import seeded_hash
from churnmill.operators.splits import assign_holdout, assign_split
from churnmill.queries import features, ingestion
from churnmill.queries.common_sql import CUSTOMER_COLUMN_LIST, prepare_records_sql
from churnmill.queries.ingestion_sql import RECORDS_CTE
from churnmill.sources.datasets import read_table
from tests.comparing import assert_matches_sql, sorted_rows


def assert_unbiased(df, condition, expected_fraction):
    """Assert the matching fraction is within five standard deviations overall, per label, and per half by row ID."""
    pdf = df.toPandas()
    subsets = [pdf, *(subset for _, subset in pdf.groupby("churn", dropna=False))]
    if "row_id" in pdf:
        subsets += [
            subset for _, subset in pdf.groupby(pdf.row_id > pdf.row_id.median())
        ]
    for subset in subsets:
        assert (
            abs(subset.eval(condition).sum() - expected_fraction * len(subset))
            <= 2 * math.sqrt(len(subset)) + 1
        )


def test_split_is_unbiased_and_keeps_every_row(spark, sample_dir):
    split_df = features.random_split_label(spark, sample_dir)
    assert_unbiased(split_df, "split == 'train'", 0.8)
    assert_matches_sql(
        split_df.drop("split"),
        "SELECT row_id, customer_id, churn FROM subscribers",
        sample_dir,
    )


def test_prepared_extracts_are_cleaned_and_split(spark, awkward_dir):
    prepared_df = ingestion.prepare_training_table(spark, awkward_dir)
    expected_sql = f"WITH {RECORDS_CTE} SELECT {CUSTOMER_COLUMN_LIST}, num_optional_services FROM ({prepare_records_sql('records')})"
    assert_matches_sql(prepared_df.drop("split"), expected_sql, awkward_dir)
    assert_unbiased(prepared_df, "split == 'train'", 0.8)


def test_holdout_is_unbiased_and_exactly_20_percent(spark, sample_dir):
    split_df = features.exact_holdout(spark, sample_dir)
    assert_unbiased(split_df, "eval_set == 'val'", 0.2)
    assert split_df.where("eval_set = 'val'").count() == math.ceil(split_df.count() / 5)


@pytest.mark.parametrize(
    "size, expected", [(0, 0), (1, 1), (11, 3), (15, 3), (200_001, 40_001)]
)
def test_holdout_selects_rows_with_lowest_hashes(spark, size, expected):
    df = spark.range(size).toDF("row_id")
    expected_df = df.orderBy(seeded_hash(["row_id"], 42, "holdout")).limit(expected)
    assert sorted_rows(
        assign_holdout(df).where("eval_set = 'val'"), "row_id"
    ) == sorted_rows(expected_df)


@pytest.mark.parametrize("share, expected", [(Fraction(0), 0), (Fraction(1), 50)])
def test_holdout_handles_fractions_of_zero_and_one(spark, share, expected):
    assert (
        assign_holdout(spark.range(50), ["id"], share).where("eval_set = 'val'").count()
        == expected
    )


def test_split_assignment_is_independent_of_order_and_partitioning(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "subscribers").select("row_id")
    shuffled_df = df.repartition(5).sortWithinPartitions(desc("row_id"))
    assert sorted_rows(assign_holdout(assign_split(df))) == sorted_rows(
        assign_holdout(assign_split(shuffled_df))
    )
    assert sorted_rows(assign_split(df)) != sorted_rows(assign_split(df, seed=1))
