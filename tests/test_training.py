"""Test tracked training runs and the model lifecycle, evaluated on held-out data."""

import json
import math
import statistics
from dataclasses import replace

import pytest

from churnmill.__main__ import main
from churnmill.operators import curves
from churnmill.schema import PRODUCTION_MODEL
from churnmill.sources.datasets import read_table
from churnmill.sources.registry import Registry
from tests.cases import each, run_cases_concurrently


@pytest.fixture
def registry(workspace):
    return Registry(workspace)


@pytest.fixture
def history(spark, awkward_dir):
    return read_table(spark, awkward_dir, "training_versions")


@pytest.fixture(scope="module")
def trained(request, spark, sample_dir):
    """Return the results of running the training queries on the sample dataset."""
    return run_cases_concurrently(request, lambda query: query(spark, sample_dir))


def quality(scores_df):
    return curves.summarize_metrics(curves.threshold_sweep(scores_df, []), []).first()


def test_cli_runs_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "profiling.head_rows",
            awkward_dir,
            "--output",
            str(tmp_path / "head"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "head")).count() == 5
