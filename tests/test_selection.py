"""Tests for exact quantiles computed from the brackets of an approximate quantile sketch."""

import numpy as np
import pyarrow as pa
import pytest

from churnmill.operators import selection
from churnmill.operators.selection import exact_quantiles

QUANTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p999": 0.999}


@pytest.fixture(scope="module")
def groups():
    """Generate synthetic groups: sizes 1 to 29, a large one of distinct values, one with many ties, and signed zeros."""
    rng = np.random.default_rng(1)
    small_groups = {f"of {size}": rng.normal(size=size) for size in range(1, 30)}
    return small_groups | {
        None: rng.lognormal(size=200_000),
        "ties": rng.integers(-1, 3, 9_999) * 1.0,
        "zeros": [0.0, -0.0],
    }


@pytest.fixture
def quantiles(spark, groups, monkeypatch):
    """Return a function that checks every group's quantiles against NumPy and returns the cells ranked per attempt."""

    def check_quantiles() -> list[int]:
        cell_dfs = []

        def spy_bracket_cells(*args, bracket_cells=selection.bracket_cells):
            cell_dfs.append(bracket_cells(*args))
            return cell_dfs[-1]

        monkeypatch.setattr(selection, "bracket_cells", spy_bracket_cells)
        keys = [key for key, amounts in groups.items() for _ in amounts]
        df = spark.createDataFrame(
            pa.table({"key": keys, "amount": np.concatenate(list(groups.values()))})
        )
        rows = exact_quantiles(df, ["key"], QUANTILES).collect()
        assert len(rows) == len(groups)
        for key, count, *quantile_values in rows:
            assert count == len(groups[key])
            assert quantile_values == pytest.approx(
                np.quantile(groups[key], list(QUANTILES.values())), rel=1e-12, abs=1e-15
            )
        return [cells_df.count() for cells_df in cell_dfs]

    return check_quantiles


def test_exact_quantiles_rank_only_a_small_subset(quantiles):
    (cell_count,) = quantiles()
    assert cell_count < 1_000


def test_brackets_are_widened_when_they_miss_the_quantile(quantiles, monkeypatch):
    monkeypatch.setattr(selection, "SKETCH_ACCURACY", 200)
    assert len(quantiles()) > 1
