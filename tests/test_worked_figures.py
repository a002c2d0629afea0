"""Test curves, profiles and comparisons on small synthetic datasets against hand-computed values."""

import math

import pytest

from churnmill.models.ensemble import Input, Node, TreeModel
from churnmill.models.scoring import loss_by_tree_count
from churnmill.operators import (
    curves,
    distributions,
    evaluation,
    profile,
    splits,
    versions,
)
from churnmill.schema import EXTRACT_LINES_SCHEMA
from churnmill.sources.extracts import infer_types
from tests.comparing import is_close, sorted_rows

SCORES = [
    ("Yes", 0.9),
    ("Yes", 0.6),
    ("No", 0.6),
    ("No", 0.55),
    ("No", 0.1),
    ("maybe", 0.7),
    ("Yes", 1.5),
]


def assert_rows(actual_df, *expected):
    assert is_close(sorted_rows(actual_df), list(expected)), sorted_rows(actual_df)


@pytest.fixture
def scores(frame):
    return frame("churn string, probability double", *SCORES)


def test_roc_pr_and_lift_curves_group_tied_scores(scores):
    sweep_df = curves.threshold_sweep(scores, [])
    roc = (
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 2),
        (2, 0.6, 1 / 3, 1),
        (3, 0.55, 2 / 3, 1),
        (4, 0.1, 1, 1),
    )
    precision_recall = (
        (0, None, 1, 0),
        (1, 0.9, 1, 1 / 2),
        (2, 0.6, 2 / 3, 1),
        (3, 0.55, 1 / 2, 1),
        (4, 0.1, 2 / 5, 1),
    )
    lift = (
        (1, 0.9, 1 / 5, 5 / 2),
        (2, 0.6, 3 / 5, 5 / 3),
        (3, 0.55, 4 / 5, 5 / 4),
        (4, 0.1, 1, 1),
    )
    assert_rows(curves.roc_curve(sweep_df, []), *roc)
    assert_rows(curves.pr_curve(sweep_df, []), *precision_recall)
    assert_rows(curves.lift_curve(sweep_df, []), *lift)


def test_calibration_bins_are_right_closed(scores):
    assert_rows(
        evaluation.calibration_curve(scores, []),
        (0, 1, 0.1, 0),
        (5, 3, 1.75 / 3, 1 / 3),
        (8, 1, 0.9, 1),
    )


def test_best_threshold_is_selected_on_val_set_and_evaluated_on_test_set(frame):
    # A true positive is worth 1,500, a false negative -2,000, and a false positive (an unnecessary discount) -500.
    rows = [(1, "val", *score) for score in SCORES] + [
        (1, "test", "Yes", 0.58),
        (1, "test", "No", 0.7),
    ]
    rows += [(2, "val", "No", 0.9)]
    actual_df = curves.best_thresholds(
        frame("run_id long, eval_set string, churn string, probability double", *rows)
    )
    assert_rows(actual_df, (1, 0.6, 3, 2500, -2500, 1000), (2, None, 0, 0, None, None))


def test_column_profiles(frame):
    df = frame(
        "plan string, total string, charge double, churn string",
        ("b", "1.5", 1.0, "Yes"),
        ("b", " ", math.nan, "No"),
        ("a", None, None, "No"),
        ("c", "n/a", math.inf, None),
        (None, "2", 2.0, "Yes"),
    )
    assert_rows(
        profile.null_counts(df, ["charge", "total"], ["total"]),
        ("charge", 5, 2, 2),
        ("total", 5, 1, 3),
    )
    expected_shares = (
        ("a", 1, 1 / 4, 25, 2),
        ("b", 2, 1 / 2, 50, 1),
        ("c", 1, 1 / 4, 25, 3),
    )
    assert_rows(
        profile.value_shares(df, ["plan"]).drop("column_name"), *expected_shares
    )
    expected_by_class = (
        ("a", "No", 1, 1 / 2, 1),
        ("b", "No", 1, 1 / 2, 1 / 2),
        ("b", "Yes", 1, 1, 1 / 2),
    )
    assert_rows(
        profile.category_by_class(df, ["plan"], "churn").drop("column_name"),
        *expected_by_class
    )


def test_outliers_are_strictly_outside_per_class_iqr_fences(frame):
    # The nine "No" values have Q1 = 2 and Q3 = 4, so the IQR fences are -1 and 7.
    amounts = [-1.5, -1.0, 2.0, 3.0, 3.0, 3.0, 4.0, 7.0, 7.5]
    df = frame(
        "churn string, x double",
        *(("No", x) for x in amounts),
        ("Yes", 99.0),
        (None, 99.0)
    )
    outliers_df = distributions.box_outliers(df, ["x"], "churn", [])
    assert_rows(outliers_df, ("No", "x", 7.5, "high"), ("No", "x", -1.5, "low"))
    box_stats_df = distributions.box_stats(df, ["x"], "churn")
    assert_rows(
        box_stats_df,
        ("x", "No", 9, 2, 3, 4, -1, 7, 2),
        ("x", "Yes", 1, 99, 99, 99, 99, 99, 0),
    )


def test_split_balance_counts_unlabeled_rows_but_excludes_them_from_churn_rate(frame):
    rows = [
        (1, "train", "Yes"),
        (1, "train", "No"),
        (1, "train", "yes"),
        (1, "test", None),
        (2, "train", "Yes"),
    ]
    assert_rows(
        splits.split_balance(
            frame("table_version long, split string, churn string", *rows)
        ),
        (1, "test", 1, 1 / 4, 0, None),
        (1, "train", 3, 3 / 4, 2, 1 / 2),
        (2, "train", 1, 1, 1, 1),
    )


def test_diff_compares_latest_row_per_customer(frame):
    schema = "row_id long, customer_id string, plan string, charge double"
    old_df = frame(
        schema,
        (1, "gone", "a", 1.0),
        (2, "same", "x", 1.0),
        (3, "same", "a", None),
        (4, "moved", "a", 1.0),
    )
    new_df = frame(
        schema,
        (5, "same", "a", math.nan),
        (6, "moved", None, 2.0),
        (7, "new", "a", 1.0),
        (8, None, "a", 1.0),
    )
    diff_df = versions.diff_customers(old_df, new_df, ["plan", "charge"])
    assert_rows(
        diff_df,
        ("gone", "removed", None),
        ("moved", "changed", "plan,charge"),
        ("new", "added", None),
    )


def test_infers_narrowest_type_per_file_and_column(frame):
    lines = [
        ("f", 1, "a,b,c"),
        ("f", 2, "1,2147483648,1"),
        ("f", 3, "-2,,1.5"),
        ("g", 1, "a,b,c"),
        ("g", 2, " ,1"),
    ]
    types_df = infer_types(
        frame(EXTRACT_LINES_SCHEMA, *((n, *line) for n, line in enumerate(lines))),
        "abc",
    )
    assert [row[3:] for row in sorted_rows(types_df)] == [
        *[(2, "int"), (1, "bigint"), (2, "double")],
        *[(1, "string"), (1, "int"), (0, "string")],
    ]


def test_loss_by_tree_count(frame):
    # The first tree gives odds of 3 or 1/3, and the second triples them.
    log_odds = math.log(3)
    nodes = [
        Node(0, 0, "x", 0.0, None, 1, 2),
        Node(0, 1, leaf_value=log_odds),
        Node(0, 2, leaf_value=-log_odds),
    ]
    model = TreeModel(
        0.0, [Input("x", "int", 0.0)], [*nodes, Node(1, 0, leaf_value=log_odds)]
    )
    df = frame(
        "split string, churn string, x int",
        ("test", "Yes", None),
        ("test", "No", 1),
        ("test", None, 1),
    )
    losses = math.log(2), math.log(4 / 3), (math.log(10 / 9) + math.log(2)) / 2
    assert_rows(
        loss_by_tree_count(df, model, "split"),
        *(("test", n, 2, loss) for n, loss in enumerate(losses))
    )
