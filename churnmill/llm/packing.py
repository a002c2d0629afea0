"""Bin-pack document pieces into as few fixed-length sequences as possible.

Pieces of equal length are interchangeable, so the packing is planned on the histogram of lengths,
which has at most one entry per possible length regardless of corpus size. Spark then ranks the
pieces of each length and joins them to their placements. The result is a single global packing,
not one per partition.
"""

import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from churnmill.llm.scratch import materialize_table
from churnmill.session import new_scratch_path
from churnmill.sources.datasets import create_local_df

_MAX_ROWS_PER_SHARD = 1_000_000


class Placement(NamedTuple):
    """Assigns ``count`` pieces of one length, from ``first_rank``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row from ``tokenize_documents`` a zero-based ``sequence_id`` and an ``offset`` within it.

    Existing columns with those two names are replaced; all others are preserved. Duplicate rows are placed
    individually. Raises ``ValueError`` if a ``length`` is null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    materialized = materialize_table(input_df, new_scratch_path(spark))
    length_counts = materialized.groupBy(
        when(col("length").between(1, capacity), col("length"))
    ).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )
    rows = materialized.select(
        "length", xxhash64("doc_id", "piece").alias("hash"), struct("*").alias("row")
    )
    # Both broadcast tables are bounded in size by the capacity: the plan splits at most two
    # runs of sequences per length.
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_local_df(spark, plan_packing(histogram, capacity), schema)
    relative_rank = col("rank") - col("first_rank")
    placed = (
        _rank_within_length(rows, histogram)
        .join(broadcast(plan), "length")
        .filter((relative_rank >= 0) & (relative_rank < col("count")))
    )
    return placed.select(
        "row.*",
        (col("first_sequence") + expr("(rank - first_rank) div each")).alias(
            "sequence_id"
        ),
        (col("first_offset") + relative_rank % col("each") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``length``, concatenated token ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(rows: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Assign a zero-based rank within each length. Frequent lengths are sharded and ranked in parallel."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_shard = min(
        sum(histogram.values()) // (8 * num_partitions) + 1, _MAX_ROWS_PER_SHARD
    )
    shard_counts = [
        (length, -(-count // rows_per_shard)) for length, count in histogram.items()
    ]
    shard_counts_df = create_local_df(spark, shard_counts, "length long, shards long")
    sharded = rows.join(broadcast(shard_counts_df), "length").withColumn(
        "shard", pmod("hash", "shards")
    )
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("hash")) - 1
    )
    offsets = shard_sizes.select("length", "shard", shard_offset.alias("earlier"))
    ranked = sharded.withColumn("within", rank_in_shard).join(
        offsets, ["length", "shard"]
    )
    return ranked.select(
        "length", "row", (col("earlier") + col("within")).alias("rank")
    )


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Compute piece placements from a histogram of piece lengths.

    No sequence can hold three pieces longer than a third of its capacity, so these are paired first: the
    longest with the longest that still fits. The shorter pieces are then placed by best-fit decreasing:
    longest first, each into the smallest gap that fits it.
    """
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        for paired_length in (
            other for other in large_lengths if other <= min(length, capacity - length)
        ):
            num_pairs = (
                plan.left(length) // 2
                if paired_length == length
                else min(plan.left(length), plan.left(paired_length))
            )
            plan.open(num_pairs, length, paired_length)
        plan.open(plan.left(length), length)
    for length in lengths[len(large_lengths) :]:
        while plan.left(length):
            plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Tracks the placements so far, and runs of consecutive sequences indexed by their gap (free capacity)."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed: Counter[int] = Counter()
        self._runs: dict[int, list[range]] = defaultdict(list)
        self._gaps: list[int] = []
        self._opened = 0

    def left(self, length: int) -> int:
        return self._histogram[length] - self._placed[length]

    def open(self, count: int, *lengths: int) -> None:
        """Start ``count`` sequences with one piece of each of ``lengths``."""
        run = range(self._opened, self._opened + count)
        gap = self._capacity
        self._opened += count
        for length in lengths:
            gap = self._place(run, gap, length, 1)
        self._shelve(run, gap)

    def best_fit(self, length: int) -> None:
        """Fill one run with the smallest gap that fits ``length``, stopping early if the pieces run out."""
        index = bisect.bisect_left(self._gaps, length)
        if index == len(self._gaps):
            self.open(-(-self.left(length) // (self._capacity // length)))
        gap = self._gaps[index]
        run = self._runs[gap].pop()
        if not self._runs[gap]:
            del self._gaps[index]
        pieces_per_sequence = min(gap // length, self.left(length))
        num_filled = min(len(run), self.left(length) // pieces_per_sequence)
        self._shelve(
            run[:num_filled],
            self._place(run[:num_filled], gap, length, pieces_per_sequence),
        )
        self._shelve(run[num_filled:], gap)

    def _place(
        self, run: range, gap: int, length: int, pieces_per_sequence: int
    ) -> int:
        if run:
            count = pieces_per_sequence * len(run)
            offset = self._capacity - gap
            self.placements.append(
                Placement(
                    length,
                    self._placed[length],
                    count,
                    run.start,
                    pieces_per_sequence,
                    offset,
                )
            )
            self._placed[length] += count
        return gap - pieces_per_sequence * length

    def _shelve(self, run: range, gap: int) -> None:
        if run and gap:
            if not self._runs[gap]:
                bisect.insort(self._gaps, gap)
            self._runs[gap].append(run)
