"""Intermediate tables written to shared storage so that they survive executor loss."""

import itertools
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnmill.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maps each session with writes in progress to its active write count and the config value to restore.
_ACTIVE_WRITES: dict[SparkSession, tuple[int, str]] = {}
_ACTIVE_WRITES_LOCK = threading.Lock()


class Scratch:
    """Temporary directory for the intermediate tables of one operator call, deleted on context exit.

    The operator's result must not depend on these tables, so checkpoint anything needed after exit.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = new_scratch_path(spark)
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self._root)
        root.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(root, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the scratch directory and read it back."""
        return materialize_table(df, f"{self._root}/{next(self._numbers)}")


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which Spark uses to
    decide whether to broadcast it.
    """
    spark = df.sparkSession
    with _eager_shuffle_cleanup(spark):
        df.write.option("compression", "zstd").option(
            "parquet.block.size", 16 << 20
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a query's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    with _ACTIVE_WRITES_LOCK:
        write_count, original_value = _ACTIVE_WRITES.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        _ACTIVE_WRITES[spark] = write_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            write_count, original_value = _ACTIVE_WRITES.pop(spark)
            if write_count > 1:
                _ACTIVE_WRITES[spark] = write_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
