"""Profile the raw table for exploratory analysis before modelling."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from churnmill.functions.labels import is_labelled
from churnmill.operators import distributions, profile
from churnmill.operators.distributions import QUARTILES
from churnmill.schema import (
    CHARGE_COLUMNS,
    CUSTOMER_COLUMNS,
    CUSTOMER_ID,
    LABEL,
    NUMERIC_FEATURES,
    NEGATIVE,
    POSITIVE,
    ROW_ID,
)
from churnmill.session import run_concurrently
from churnmill.sources.datasets import create_local_df
from churnmill.sources.tables import Table
from churnmill.sources.workspace import Workspace

NUMERIC_COLUMNS = ("senior_citizen", *NUMERIC_FEATURES)
CLASSES = (POSITIVE, NEGATIVE)

_SUMMARY_ITEMS = {"value_count": "count", "min_value": "min", "max_value": "max"}


def profile_raw_table(workspace: Workspace, raw_table: str, request: str) -> Table:
    """Profile the catalog table ``raw_table`` and return the report table, with one statistic per row.

    Plot data is written to ``profile_boxes``, ``profile_outliers`` and ``profile_density``.
    """
    raw_df = workspace.spark.table(raw_table)

    def write_table(name: str, df: DataFrame) -> Table:
        table = workspace.table(name)
        table.overwrite(df, request)
        return table

    def write_box_plot_tables() -> DataFrame:
        box_stats_df = write_table(
            "profile_boxes", distributions.box_stats(raw_df, CHARGE_COLUMNS, LABEL)
        ).read()
        outliers_df = distributions.box_outliers(
            raw_df, CHARGE_COLUMNS, LABEL, [ROW_ID, CUSTOMER_ID], box_stats_df
        )
        write_table("profile_outliers", outliers_df)
        return box_stats_df

    def write_density_table() -> None:
        write_table(
            "profile_density",
            distributions.density_by_class(raw_df, "monthly_charges", LABEL, CLASSES),
        )

    summarize = partial(distributions.numeric_summary, raw_df, NUMERIC_COLUMNS)
    box_stats_df, summary_df, _ = run_concurrently(
        workspace.spark, [write_box_plot_tables, summarize, write_density_table]
    )
    sections = [
        _missing_section(raw_df),
        _summary_section(summary_df),
        _values(raw_df),
        _category_section(raw_df),
        _quartile_section(box_stats_df),
    ]
    return write_table("profile_report", reduce(DataFrame.unionByName, sections))


def _to_report_section(
    df: DataFrame, section_name: str, item: Column | str, amount_col: str
) -> DataFrame:
    class_label = col(LABEL) if LABEL in df.columns else lit("all")
    columns = (
        lit(section_name),
        "column_name",
        class_label,
        item,
        col(amount_col).cast("double"),
    )
    return df.select(*columns).toDF("section", "column_name", LABEL, "item", "amount")


def _missing_section(raw_df: DataFrame) -> DataFrame:
    return _to_report_section(
        profile.null_counts(raw_df, CUSTOMER_COLUMNS),
        "missing",
        lit("count"),
        "missing_before",
    )


def _summary_section(summary_df: DataFrame) -> DataFrame:
    long_df = summary_df.withColumnsRenamed(_SUMMARY_ITEMS).unpivot(
        "column_name", None, "item", "amount"
    )
    return _to_report_section(long_df, "summary", "item", "amount")


def _values(raw_df: DataFrame) -> DataFrame:
    counts_df = profile.category_counts(raw_df, ["internet_service", LABEL])
    return _to_report_section(counts_df, "values", "category", "row_count")


def _category_section(raw_df: DataFrame) -> DataFrame:
    counts_df = profile.category_counts(
        raw_df.filter(is_labelled()), ["contract", "paperless_billing"], [LABEL]
    )
    return _to_report_section(counts_df, "by_class", "category", "row_count")


def _quartile_section(box_stats_df: DataFrame) -> DataFrame:
    """Build the quartile section for both classes, with nulls where a class has no values."""
    expected_keys = [
        (measure, label) for measure in CHARGE_COLUMNS for label in CLASSES
    ]
    keys_df = create_local_df(
        box_stats_df.sparkSession, expected_keys, f"measure string, {LABEL} string"
    )
    joined_df = keys_df.join(box_stats_df, keys_df.columns, "left").withColumnRenamed(
        "measure", "column_name"
    )
    long_df = joined_df.unpivot(
        ["column_name", LABEL], list(QUARTILES), "item", "amount"
    )
    return _to_report_section(long_df, "by_class", "item", "amount")
