"""Test queries on small synthetic datasets against hand-computed results."""

import math
from datetime import datetime

import pytest

from churnmill.models.diagnostics import ablation_importance, mcnemar_test
from churnmill.models.ensemble import Input, Node, TreeModel
from churnmill.operators.distributions import density_by_class
from churnmill.operators.drift import score_drift
from churnmill.queries import registry, versions
from tests import awkward
from tests.comparing import is_close, sorted_rows

MIN_LENGTH_DESCRIPTION = "twenty-one characters"


def day(day_of_month):
    return datetime(2025, 1, day_of_month)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def depth(*values):
    return [{"param_name": "depth", "param_value": value} for value in values]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write test tables in which model m's Champion is version 1 from day 2, 2 from day 4, and 1 again from day 6."""
    rows_by_table = {
        "registered_models": table(
            "model_name experiment_prefix", ("m", "/a_"), ("all", ""), ("none", None)
        ),
        "experiments": table(
            "experiment_id experiment_name last_update_time",
            *[
                (1, "/a_1", day(2)),
                (2, "/a_2", day(2)),
                (3, "/a-3", day(9)),
                (4, "/a_4", None),
            ],
        ),
        "runs": table(
            "run_id experiment_id run_name run_status start_time table_version params",
            (10, 1, "baseline", "FINISHED", day(1), 1, depth("4", "4")),
            (11, 1, "baseline", "FINISHED", day(2), 3, depth("4")),
            (12, 1, "baseline", "FINISHED", day(3), 3, depth("8")),
            (13, 1, "baseline", "FAILED", day(4), 3, depth("4")),
            (14, 1, "tuned", "FINISHED", day(5), 3, depth("4.0", None)),
        ),
        "run_metrics": table(
            "run_id metric_name metric_value logged_at",
            *[
                (10, "val_f1_score", value, day(n))
                for value, n in ((0.9, 1), (0.5, 2), (math.nan, 3))
            ],
            *[(11, "val_f1_score", value, day(2)) for value in (0.7, 0.6)],
            *[(13, "val_f1_score", 0.99, day(4)), (14, "val_f1_score", 0.7, day(5))],
            (10, "training_f1_score", 0.75, day(1)),
        ),
        "model_versions": table(
            "model_name model_version run_id description",
            *[
                ("m", 1, 10, MIN_LENGTH_DESCRIPTION),
                ("m", 2, 11, MIN_LENGTH_DESCRIPTION),
                ("m", 3, 13, MIN_LENGTH_DESCRIPTION[1:]),
            ],
            *[
                ("m", 5, 14, MIN_LENGTH_DESCRIPTION),
                ("m", 6, None, MIN_LENGTH_DESCRIPTION),
            ],
        ),
        "alias_events": table(
            "event_seq model_name model_alias model_version set_at",
            *[
                (1, "m", "Champion", 1, day(2)),
                (2, "m", "Champion", 2, day(4)),
                (3, "m", "Champion", 1, day(6)),
            ],
            (4, "m", "champion", 5, day(7)),
        ),
        "score_log": table(
            "run_id eval_set customer_id probability scored_at",
            *[
                (10, "live", "a", 0.9, day(1)),
                (10, "live", "a", 0.4, day(2)),
                (10, "live", "c", 0.8, day(4)),
            ],
            *[
                (10, "live", "b", 0.8, day(6)),
                (10, "live", "d", 0.5, day(7)),
                (10, "test", "e", 0.99, day(7)),
            ],
            (11, "live", "f", 0.99, day(5)),
        ),
        "training_versions": table(
            "row_id table_version customer_id split gender",
            *[
                (1, 1, "a", "train", "F"),
                (2, 1, "a", "train", "F"),
                (3, 1, "b", "test", "F"),
            ],
            *[
                (4, 3, "a", "test", "F"),
                (5, 3, "b", "test", "M"),
                (6, 3, None, "test", "M"),
            ],
        ),
    }
    return awkward.write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


EXPECTED_RESULTS = [
    (
        registry.latest_experiment,
        "model_name match_count experiment_id",
        [("all", 4, 3), ("m", 3, 1), ("none", 0, None)],
    ),
    (
        registry.best_run,
        "run_rank run_id val_f1",
        [(1, 11, 0.7), (2, 10, 0.5), (3, 12, None)],
    ),
    (
        registry.parameter_effects,
        "param_value run_count mean_f1 best_f1 best_run_id",
        [("4", 2, 0.6, 0.7, 11), ("4.0", 1, 0.7, 0.7, 14)],
    ),
    (
        registry.version_metrics,
        "model_version run_status val_f1_score f1_gap",
        [
            (1, "FINISHED", 0.5, 0.25),
            (2, "FINISHED", 0.7, None),
            (3, "FAILED", 0.99, None),
        ]
        + [(5, "FINISHED", 0.7, None), (6, None, None, None)],
    ),
    (
        registry.alias_history,
        "event_seq valid_to previous_version change_type",
        [
            (1, day(4), None, "first"),
            (2, day(6), 1, "advance"),
            (3, None, 2, "rollback"),
            (4, None, None, "first"),
        ],
    ),
    (
        registry.champion_lineage,
        "model_name model_version run_id experiment_name table_version train_rows versions_behind",
        [("m", 1, 10, "/a_1", 1, 2, 1)],
    ),
    (
        registry.replay_promotions,
        "model_version promoted champion_after champion_f1",
        [
            (1, True, 1, 0.5),
            (2, True, 2, 0.7),
            (3, False, 2, 0.7),
            (5, True, 5, 0.7),
            (6, False, 5, 0.7),
        ],
    ),
    (
        registry.live_score_audit,
        "run_id approved_rows unapproved_rows first_unapproved last_unapproved",
        [(10, 3, 2, day(1), day(4)), (11, 1, 0, None, None)],
    ),
    (
        registry.retention_targets,
        "target_rank customer_id probability",
        [(1, "b", 0.8), (2, "c", 0.8)],
    ),
    (
        versions.split_leakage,
        "table_version test_customers leaked_customers leaked_share",
        [(1, 2, 1, 0.5), (3, 2, 0, 0)],
    ),
]


@pytest.mark.parametrize(
    "query, columns, expected",
    EXPECTED_RESULTS,
    ids=[query.__name__ for query, _, _ in EXPECTED_RESULTS],
)
def test_query_returns_expected_rows(spark, folder, query, columns, expected):
    actual = sorted_rows(query(spark, folder), *columns.split())
    assert is_close(actual, expected), actual


def test_feature_drift_for_categorical_column(spark, folder):
    # The smoothed proportions of F and M change from 7/8 and 1/8 to 3/8 and 5/8.
    drift = {
        row.column_name: row for row in versions.feature_drift(spark, folder).collect()
    }
    assert (
        drift["gender"].bucket_count,
        drift["tenure"].bucket_count,
        drift["tenure"].psi,
    ) == (2, 1, 0)
    assert drift["gender"].psi == pytest.approx(
        0.5 * math.log(7 / 3) + 0.5 * math.log(5)
    )


def test_score_drift(frame):
    # The smoothed proportions of the two buckets change from 5/6 and 1/6 to 1/2 each.
    scores = [
        (1, "val", 0.05),
        (1, "val", 0.05),
        (1, "live", 0.05),
        (1, "live", 0.95),
        (2, "val", 0.5),
    ]
    actual = sorted_rows(
        score_drift(frame("run_id int, eval_set string, probability double", *scores))
    )
    assert is_close(actual, [(1, 2, 2, 0, 0.5, math.log(5) / 3)]), actual


def make_decision_stump(threshold):
    """Build a stump that predicts 0.8 for values that are missing or at most ``threshold``, and 0.2 otherwise."""
    leaves = [Node(0, 1, leaf_value=math.log(4)), Node(0, 2, leaf_value=-math.log(4))]
    return TreeModel(
        0.0, [Input("x", "int", 0.0)], [Node(0, 0, "x", threshold, None, 1, 2), *leaves]
    )


def test_ablation_importance(frame):
    df = frame("x int, y int, churn string", (1, 0, "Yes"), (9, 0, "No"), (9, 0, None))
    actual = sorted_rows(ablation_importance(df, make_decision_stump(5.0), ["x", "y"]))
    assert is_close(
        actual,
        [("x", 2, -math.log(0.4), math.log(2), 1), ("y", 2, -math.log(0.8), 0, 0)],
    ), actual


def test_mcnemar_detects_significant_difference(frame):
    df = frame(
        "x int, churn string", (1, "Yes"), (1, "No"), *[(4, "Yes")] * 8, (4, "No")
    )
    assert is_close(
        tuple(
            mcnemar_test(df, make_decision_stump(5.0), make_decision_stump(2.0)).first()
        ),
        (1, 8, 1, 1, 7 / 3, True),
    )


def test_binned_density_is_robust_to_extreme_outlier(frame):
    values = [*map(float, range(999)), 1e15]
    curve = density_by_class(
        frame("x double, c string", *((v, "a") for v in values)), "x", "c", ["a"], 64
    ).collect()
    bandwidth = curve[0].bandwidth
    exact = [
        sum(math.exp(-(((p.grid_value - v) / bandwidth) ** 2) / 2) for v in values)
        / (1000 * bandwidth * math.tau**0.5)
        for p in curve
    ]
    assert [point.density for point in curve] == pytest.approx(
        exact, abs=0.01 * max(exact)
    )
