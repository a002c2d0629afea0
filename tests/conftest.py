import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from churnmill.session import build_session
from churnmill.sources.datasets import create_local_df
from churnmill.sources.workspace import Workspace
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, at a scale factor that runs quickly but is large enough to train on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, ties, hot keys and malformed values, and return their directory."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace.scratch(spark)


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory, used as ``frame("a int, b string", (1, "x"), (2, None))``."""
    return lambda schema, *rows: create_local_df(spark, rows, schema)


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides Spark config: ``with configured({key: value}):``."""

    @contextmanager
    def override_conf(settings: dict[str, str]):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf
