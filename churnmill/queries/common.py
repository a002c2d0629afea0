"""What the queries share: their inputs, their scratch space, and the answer when no model is deployed."""

import functools
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnmill.models.ensemble import SignatureMismatch
from churnmill.models.loading import NoSuchModel
from churnmill.operators.cleaning import with_add_on_count
from churnmill.operators.versions import pin_latest
from churnmill.schema import SPLIT
from churnmill.sources.datasets import create_local_df, read_table
from churnmill.sources.registry import Registry
from churnmill.sources.workspace import Workspace

Query = Callable[[SparkSession, str], DataFrame]

# Each query starts from an empty workspace, so one request name serves them all.
REQUEST = "query"

logger = logging.getLogger(__name__)


def read_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the latest training table version, with the add-on count."""
    return with_add_on_count(
        pin_latest(read_table(spark, data_dir, "training_versions"))
    )


def filter_train_split(rows: DataFrame) -> DataFrame:
    """The rows that preprocessing may learn from."""
    return rows.filter(col(SPLIT) == "train")


def filter_test_split(rows: DataFrame) -> DataFrame:
    """The rows that nothing may learn from."""
    return rows.filter(col(SPLIT) == "test")


def create_seeded_registry(spark: SparkSession, data_dir: str) -> Registry:
    """A scratch registry that starts out with the data folder's runs, models and aliases."""
    return Registry(Workspace.scratch(spark), inherited=data_dir)


@contextmanager
def named_view(spark: SparkSession, data_dir: str, table: str) -> Iterator[str]:
    """For a while, a name under which jobs that read catalog tables find a table of the data folder."""
    name = f"{table}_{uuid.uuid4().hex}"
    read_table(spark, data_dir, table).createTempView(name)
    try:
        yield name
    finally:
        spark.catalog.dropTempView(name)


def empty_on_model_error(schema: str) -> Callable[[Query], Query]:
    """Make a query report an unusable model and return no rows of ``schema``, instead of raising."""

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def guarded(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except (NoSuchModel, SignatureMismatch) as problem:
                logger.warning("%s scored nothing: %s", query.__name__, problem)
                return create_local_df(spark, [], schema)

        return guarded

    return decorate
