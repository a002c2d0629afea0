"""Test exact statistics against hand-computed values and approximate statistics against their error bounds."""

import math

import numpy as np
import pytest

from churnmill.functions.metrics import ChurnCosts
from churnmill.operators import curves, distributions, evaluation
from churnmill.queries import evaluation as evaluation_queries
from churnmill.queries import evaluation_sql, profiling, profiling_sql
from churnmill.queries.common_sql import finite_or_null
from churnmill.schema import CHARGE_COLUMNS
from tests import awkward
from tests.comparing import is_close, run_sql, sorted_rows

SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.6),
    (1, 0.5),
    (0, 0.4),
    (1, 0.3),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]


@pytest.fixture
def scores(frame):
    return frame(
        "churn string, probability double",
        *(("Yes" if y else "No", p) for y, p in SCORES),
    )


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write high-cardinality synthetic tables with tightly clustered values and outliers to stress the sketches."""
    rng = np.random.default_rng(5)
    rows = awkward.tables()
    template = rows["subscribers"][0]
    amounts = np.append(rng.lognormal(5, 1, 60_000), [1e7, -3e4])
    rows["subscribers"] += [
        template
        | {
            "row_id": 1000 + n,
            "churn": ("Yes", "No")[n % 2],
            "monthly_charges": x / 7,
            "total_charges": str(x),
        }
        for n, x in enumerate(amounts.tolist())
    ]
    template = rows["training_versions"][0]
    rows["training_versions"] += [
        template | {"row_id": 1000 + n, "customer_id": f"N{n}", "total_charges": x}
        for n, x in enumerate(amounts.tolist())
    ]
    template = rows["score_log"][0] | {"eval_set": "val"}
    for run_id, center, scale in (
        (100, 0.5, 0.1),
        (101, 0.3, 1e-9),
        (102, 1e-12, 1e-13),
    ):
        churned = rng.random(20_000) < 0.25
        probabilities = center + scale * (rng.normal(size=len(churned)) + churned)
        rows["score_log"] += [
            template
            | {"run_id": run_id, "churn": "Yes" if y else "No", "probability": p}
            for y, p in zip(churned, probabilities.tolist())
        ]
    return awkward.write_tables(tmp_path_factory.mktemp("large"), rows, parts=4)


def sorted_amounts(data_dir, *keys):
    group_cols = ", ".join(keys)
    sql = f"WITH {profiling_sql.AMOUNTS_CTE} SELECT {group_cols}, list(amount ORDER BY amount) AS amounts FROM amounts"
    rows = run_sql(f"{sql} WHERE amount IS NOT NULL GROUP BY ALL", data_dir).to_pylist()
    return {tuple(row[key] for key in keys): np.array(row["amounts"]) for row in rows}


def assert_within_rank_error(estimate, amounts, q):
    size = len(amounts)
    min_rank = math.floor((q - 0.001) * size)
    max_rank = math.ceil((q + 0.001) * size) + 1
    assert amounts[max(min_rank, 1) - 1] <= estimate <= amounts[min(max_rank, size) - 1]


def test_summary_metrics(scores):
    summary = curves.summarize_metrics(curves.threshold_sweep(scores, []), []).first()
    assert (summary.tn, summary.fp, summary.fn, summary.tp) == (4, 1, 2, 3)
    expected = [0.7, 0.75, 0.6, 0.666667, 0.8, 0.768333, 0.554189]
    assert [summary[name] for name in curves.SUMMARY_METRICS] == pytest.approx(
        expected, abs=1e-6
    )


def test_business_value_accepts_custom_costs(scores):
    assert sorted_rows(
        evaluation.business_value(scores, []), "dollar_value", "net_value"
    ) == [(8000, 0)]
    assert sorted_rows(
        evaluation.business_value(scores, [], ChurnCosts(10, 1)),
        "dollar_value",
        "net_value",
    ) == [(46, 6)]


def test_quartiles_are_interpolated(frame):
    summary = distributions.numeric_summary(
        frame("x int", (1,), (2,), (3,), (4,), (None,)), ["x"]
    ).first()
    assert summary[1:] == pytest.approx(
        (4, 2.5, 1.290994, 1, 1.75, 2.5, 3.25, 4), abs=1e-6
    )


def test_whiskers_exclude_outliers(frame):
    df = frame("x int, side string", *((x, "a") for x in (1, 2, 3, 4, 100)))
    assert sorted_rows(distributions.box_stats(df, ["x"], "side")) == [
        ("x", "a", 5, 2, 3, 4, 1, 4, 1)
    ]


def test_density_integrates_to_one_and_requires_two_distinct_values(frame):
    df = frame(
        "x int, churn string", *((x, "Yes") for x in (1, 2, 3, 4)), (5, "No"), (5, "No")
    )
    curve = (
        distributions.density_by_class(df, "x", "churn", ["Yes", "No"])
        .toPandas()
        .sort_values("point_no")
    )
    assert set(curve.churn) == {"Yes"} and curve.bandwidth.max() == pytest.approx(
        0.978391, abs=1e-6
    )
    assert np.trapezoid(curve.density, curve.grid_value) == pytest.approx(1, abs=0.002)


def test_approx_quantiles(spark, large_dir):
    amounts = sorted_amounts(large_dir, "measure")
    estimates = sorted_rows(profiling.approx_quantiles(spark, large_dir))
    assert len(estimates) == 21
    for measure, percentile, count, estimate in estimates:
        assert count == len(amounts[measure,])
        assert_within_rank_error(estimate, amounts[measure,], percentile / 100)


def test_approx_box_stats_are_exact_given_estimated_quartiles(spark, large_dir):
    amounts = sorted_amounts(large_dir, "measure", "churn")
    boxes = profiling.approx_box_stats(spark, large_dir).collect()
    assert {(box.measure, box.churn) for box in boxes} == {
        k for k in amounts if k[0] in CHARGE_COLUMNS and k[1] is not None
    }
    for box in boxes:
        values = amounts[box.measure, box.churn]
        fence_offset = 1.5 * (box.p75 - box.p25)
        for name, q in distributions.QUARTILES.items():
            assert_within_rank_error(box[name], values, q)
        inliers = values[
            (values >= box.p25 - fence_offset) & (values <= box.p75 + fence_offset)
        ]
        assert (box.lower_whisker, box.upper_whisker) == (
            min(inliers[0], box.p25),
            max(inliers[-1], box.p75),
        )
        assert (box.value_count, box.outlier_count) == (
            len(values),
            len(values) - len(inliers),
        )


def test_approx_density(spark, large_dir):
    keys = ["churn", "point_no"]
    exact = (
        run_sql(profiling_sql.TOTAL_CHARGES_DENSITY, large_dir)
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    approx = (
        profiling.approx_density_by_class(spark, large_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    assert approx.index.equals(exact.index)
    assert np.allclose(
        approx[["bandwidth", "grid_value"]],
        exact[["bandwidth", "grid_value"]],
        rtol=1e-9,
    )
    assert (
        (approx.density - exact.density).abs()
        <= 0.01 * exact.density.groupby("churn").transform("max")
    ).all()


def test_approx_distinct_counts(spark, large_dir):
    estimates = sorted_rows(profiling.approx_distinct_counts(spark, large_dir))
    assert len(estimates) == 3 * 21
    for version, col_name, count, estimate in estimates:
        expr = (
            finite_or_null(f"{col_name} + 0")
            if col_name in CHARGE_COLUMNS
            else col_name
        )
        sql = f"SELECT count({expr}), count(DISTINCT {expr}) FROM training_versions WHERE table_version = {version}"
        value_count, distinct_count = (
            column[0].as_py() for column in run_sql(sql, large_dir).columns
        )
        assert (
            count == value_count
            and estimate <= count
            and abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
        )


def test_approx_auc_handles_tightly_clustered_scores(spark, large_dir):
    exact = sorted(
        tuple(row.values())
        for row in run_sql(evaluation_sql.ROC_AUC, large_dir).to_pylist()
    )
    approx = sorted_rows(evaluation_queries.approx_roc_auc(spark, large_dir))
    assert [row[:-1] for row in approx] == [row[:-1] for row in exact]
    assert [row[-1] for row in approx] == pytest.approx(
        [row[-1] for row in exact], abs=0.005
    )


def test_approx_roc_curve_is_within_tolerance_of_exact_curve(spark, large_dir):
    keys = ["run_id", "eval_set"]
    exact = run_sql(evaluation_sql.ROC_CURVE, large_dir).to_pandas().groupby(keys)
    approx = (
        evaluation_queries.approx_roc_curve(spark, large_dir)
        .toPandas()
        .sort_values("point_no")
        .groupby(keys)
    )
    assert set(approx.groups) == set(exact.groups)
    for key, points in approx:
        curve = exact.get_group(key)
        assert is_close(list(points.fpr), [step / 20 for step in range(21)])
        assert points.tpr.is_monotonic_increasing and points.tpr.iloc[-1] == 1
        for fpr, tpr in zip(points.fpr, points.tpr):
            low, high = (
                max(curve.tpr[curve.fpr <= fpr + shift], default=0)
                for shift in (-0.01, 0.01)
            )
            assert low - 0.01 <= tpr <= high + 0.01
