"""Append-only and upsert Parquet tables, written in batches so that write cost scales with the new data."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnmill.operators.keyed import latest_per_key
from churnmill.sources.datasets import as_struct, create_local_df
from churnmill.sources.folders import CommitStore, Folder

_BATCH_COLUMN = "batch_no"
_COMPLETE_MARKER = "_complete"
_MERGE_DEPTH_PREFIX = "_merges-"

# A keyed log is compacted into one batch once it exceeds this many, which bounds read cost.
COMPACTION_THRESHOLD = 32


class _Batch(NamedTuple):
    """A batch directory covering batches ``first`` through ``number``, with its compaction level."""

    number: int
    first: int
    level: int


class Log:
    """A table with idempotent appends: each request ID is committed exactly once.

    With ``keys`` it is an upsert table: a row replaces rows with the same key in earlier batches.

    With ``sorted_by`` instead, it uses tiered compaction, which requires a single writer: every
    ``fold_after`` batches at the same level are merged into one sorted batch at the next level. The
    number of directories read then grows logarithmically with the number of appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        fold_after: int = COMPACTION_THRESHOLD,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = as_struct(schema).toNullable()
        self.keys = list(keys)
        self._fold_after = fold_after
        self._sorted_by = list(sorted_by)
        self._commits = CommitStore(spark, path, _BATCH_COLUMN)

    def listed_once(self) -> AbstractContextManager:
        """Return a context that caches the batch listing for reads and writes. Requires exclusive write access."""
        return self._commits.listed_once()

    def has(self, request_id: str) -> bool:
        """Return whether a batch has been committed for the request ID."""
        return self._commits.find(request_id) is not None

    def is_empty(self) -> bool:
        """Return whether the log has no committed batches."""
        return not self._commits.numbers()

    def append(self, df: DataFrame, request_id: str) -> DataFrame:
        """Commit ``df`` unless the request ID is already committed, and return the stored batch."""
        conformed_df = df.to(self.schema)
        batch_no = self._commits.commit(
            request_id, lambda folder: conformed_df.write.parquet(folder.path)
        )
        if self.keys and len(self._live_batches()) > self._fold_after:
            self._commits.commit(f"fold after {request_id}", self._write_folded)
        if self._sorted_by:
            self._merge_recent_batches()
        return self._read([batch_no]).drop(_BATCH_COLUMN)

    def batch(self, request_id: str) -> DataFrame:
        """Return the rows committed for the request ID."""
        batch_no = self._commits.find(request_id)
        if batch_no is None:
            raise LookupError(
                f"{self._commits.folder.path} has no batch for {request_id!r}."
            )
        return self._read([batch_no]).drop(_BATCH_COLUMN)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        batch_numbers = self._live_batches()
        if not batch_numbers:
            return create_local_df(self.spark, [], self.schema)
        df = self._read(batch_numbers)
        if self.keys and len(batch_numbers) > 1:
            df = latest_per_key(df, self.keys, [_BATCH_COLUMN])
        return df.drop(_BATCH_COLUMN)

    def _live_batches(self) -> list[int]:
        if not self.keys:
            return [batch.number for batch in self._unmerged()]
        snapshot_no = max(self._commits.numbers(_COMPLETE_MARKER), default=0)
        return [
            batch_no for batch_no in self._commits.numbers() if batch_no >= snapshot_no
        ]

    def _unmerged(self) -> list[_Batch]:
        """Return the batches that have not been compacted into a later batch."""
        merge_markers = self._commits.notes(_MERGE_DEPTH_PREFIX)
        active = []
        for batch_no in reversed(self._commits.numbers()):
            if not active or batch_no < active[-1].first:
                active.append(
                    _Batch(
                        batch_no,
                        *map(
                            int, merge_markers.get(batch_no, f"{batch_no}-0").split("-")
                        ),
                    )
                )
        return active[::-1]

    def _merge_recent_batches(self) -> None:
        while True:
            active = self._unmerged()
            tier = list(
                takewhile(
                    lambda batch: batch.level == active[-1].level, reversed(active)
                )
            )
            if len(tier) < self._fold_after:
                return
            df = self._read([batch.number for batch in tier]).drop(_BATCH_COLUMN)
            staging = self._commits.stage()
            df.repartitionByRange(*self._sorted_by).sortWithinPartitions(
                *self._sorted_by
            ).write.parquet(staging.path)
            staging.write_text(
                f"{_MERGE_DEPTH_PREFIX}{tier[-1].first}-{tier[-1].level + 1}", ""
            )
            self._commits.publish(staging, f"merge up to {tier[0].number}")

    def _read(self, batch_numbers: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._commits.folder.path
        )
        return reader.parquet(*map(self._commits.path, batch_numbers))

    def _write_folded(self, folder: Folder) -> None:
        self.read().write.parquet(folder.path)
        folder.write_text(_COMPLETE_MARKER, "")
