"""Clean raw customer records and derive model features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from churnmill.functions.numbers import finite_or_null, parse_decimal
from churnmill.functions.values import count_equal, recode
from churnmill.schema import ADD_ON_COUNT, ADD_ON_COLUMNS, CHARGE_COLUMNS

SENIOR_CITIZEN_LABELS = {0: "No", 1: "Yes"}


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite_or_null(col(name)) for name in float_columns})


def as_number(df: DataFrame, name: str) -> Column:
    """Convert a string or numeric column to a finite double, or null if that is not possible."""
    if df.schema[name].dataType.typeName() == "string":
        return parse_decimal(col(name))
    return finite_or_null(col(name).cast("double"))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each of the given columns with ``as_number``."""
    return df.withColumns({name: as_number(df, name) for name in columns})


def with_add_on_count(df: DataFrame) -> DataFrame:
    """Add a column counting the customer's optional services."""
    return df.withColumn(ADD_ON_COUNT, count_equal(ADD_ON_COLUMNS, "Yes"))


def engineer_features(raw_df: DataFrame) -> DataFrame:
    """Parse the charges, recode ``senior_citizen`` to Yes/No and count add-ons. Other columns are unchanged."""
    if dict(raw_df.dtypes)["senior_citizen"] == "string":
        raise ValueError(
            "senior_citizen is text already; recoding it again would erase it."
        )
    senior_label = recode(col("senior_citizen"), SENIOR_CITIZEN_LABELS)
    return with_add_on_count(
        coerce_numeric(raw_df, CHARGE_COLUMNS).withColumn(
            "senior_citizen", senior_label
        )
    )
