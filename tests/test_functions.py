"""Tests for column expressions on hand-picked values."""

import math

import pytest
from pyspark.sql.functions import col

from churnmill.functions.numbers import parse_decimal, parse_integer, parse_outcome
from churnmill.functions.values import count_equal, category_index, recode
from churnmill.operators.cleaning import coerce_numeric, engineer_features
from churnmill.sources.datasets import read_table


@pytest.fixture
def evaluate(frame):
    def apply(column_fn, values, dtype="string"):
        df = frame(f"value {dtype}", *((value,) for value in values))
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return apply


def test_parse_decimal_accepts_valid_formats(evaluate):
    cases = {
        " 1.5 ": 1.5,
        "+2": 2.0,
        ".5": 0.5,
        "2.": 2.0,
        "1E3": 1000.0,
        "750e-2": 7.5,
        "1e-999": 0.0,
    }
    assert evaluate(parse_decimal, cases) == list(cases.values())


def test_parse_decimal_returns_null_for_invalid_input(evaluate):
    inputs = [
        "1,000",
        "1_000",
        "12d",
        "1f",
        "$5",
        "0x1F",
        "NaN",
        "Infinity",
        "1e999",
        "١٢٣",
        ".",
        "-",
        "1e",
    ]
    inputs += ["\t1", "1\n", "1 2", "9" * 50_000 + "x"]
    assert evaluate(parse_decimal, inputs) == [None] * len(inputs)


def test_parse_integer_accepts_only_int32_values(evaluate):
    cases = {
        " -7 ": -7,
        "+007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
    }
    assert evaluate(parse_integer, cases) == list(cases.values())


def test_parse_outcome_reports_failure_reason(evaluate):
    assert evaluate(parse_outcome, ["1", None, "", "  ", "\t"]) == [
        "number",
        "absent",
        "blank",
        "blank",
        "junk",
    ]


def test_unmapped_values_recode_to_null(evaluate):
    recoded = evaluate(
        lambda value: recode(value, {0: "No", 1: "Yes"}), [0, 1, 2, None], "int"
    )
    assert recoded == ["No", "Yes", None, None]


def test_category_index_uses_exact_null_safe_matching(evaluate):
    values = ["a", 'q"\\', "\U0001f4b3", "A", "", None]
    assert evaluate(
        lambda value: category_index(["a", 'q"\\', "\U0001f4b3", None], value), values
    ) == [1, 2, 3, 0, 0, 4]
    assert evaluate(lambda value: category_index([""], value), values) == [
        0,
        0,
        0,
        0,
        1,
        0,
    ]


def test_count_equal_treats_null_as_not_equal(frame):
    df = frame("a string, b string, c string, d string", ("Yes", "Yes", "yes", None))
    assert df.select(count_equal(df.columns, "Yes")).first()[0] == 2


def test_coerce_numeric_accepts_string_and_numeric_columns(frame):
    df = frame(
        "text string, number double, whole int", (" 2 ", math.inf, 3), ("x", 1.5, None)
    )
    assert [tuple(row) for row in coerce_numeric(df, df.columns).collect()] == [
        (2.0, None, 3.0),
        (None, 1.5, None),
    ]


def test_engineer_features_rejects_already_engineered_input(spark, awkward_dir):
    features_df = engineer_features(read_table(spark, awkward_dir, "subscribers"))
    with pytest.raises(ValueError, match="senior_citizen"):
        engineer_features(features_df)
