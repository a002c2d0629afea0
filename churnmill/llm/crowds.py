"""Jaccard similarity join within groups that are too large for one task and mostly follow one template.

Comparing a group chunk by chunk would replicate every text to every chunk. Instead, each text is shuffled once
and encoded as a diff: the few shingles in which it differs from the group's template. The diff shingles are then
aggregated over the whole group. Those unique to a member are *private*: they lower its similarity in every pair,
so only their count is kept, as part of the member's ``signature_tree.allowance``.

A member is then sent only to chunks where its allowance plus a candidate's can be non-negative. Templated
documents that differ too much to match are pruned, at linear cost. The rest are shuffled with only their shared
diff shingles. The choice of template and chunks affects performance, never the result.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from churnmill.llm.scratch import Scratch
from churnmill.llm.signature_tree import SignatureJoin, allowance
from churnmill.llm.texts import iter_shingled_rows
from churnmill.operators.keyed import lookup_join

EDGE_SCHEMA = "one long, other long"

# Fixed overhead added to each signature's shared token count, to bound both the bits and the members per cell.
_SIGNATURE_WEIGHT = 100
_EDGE_BATCH_SIZE = 1 << 16


def link_large_groups(
    members: DataFrame, width: int, percent: int, chunk_weight: int, scratch: Scratch
) -> DataFrame:
    """Return edges between labels that connect all similar members of each group.

    Each row of ``members`` has its group's ``leader``, its UTF-8 ``text``, a ``label`` shared by members already
    known to be connected, and the zero-based index of a random, size-bounded ``chunk`` of the group. ``settled``
    may flag the members of one label per group, which are then never compared with each other.
    """
    signatures = _build_signatures(
        _compute_template_diffs(members, width, scratch), percent, scratch
    )
    cell_key = "leader", "row", "column"
    cells = (
        _cells(signatures, chunk_weight, scratch)
        .repartition(_num_partitions(members), *cell_key)
        .sortWithinPartitions(*cell_key)
    )
    return scratch.table(
        cells.mapInArrow(partial(_join_signatures, percent=percent), EDGE_SCHEMA)
    )


def to_edge_batches(edges: Iterable[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Convert id pairs to Arrow record batches with ``EDGE_SCHEMA``."""
    for batch in itertools.batched(edges, _EDGE_BATCH_SIZE):
        yield pa.record_batch(
            [pa.array(ids, pa.int64()) for ids in zip(*batch)], ["one", "other"]
        )


def _num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count, so AQE does not coalesce the small but CPU-heavy signature partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compute_template_diffs(
    members: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    """Return each ``member`` with its ``size`` and ``tokens``, its symmetric difference with the template."""
    first_chunks = members.filter(col("chunk") == 0).select("leader", "text")
    templates = (
        first_chunks.repartition("leader")
        .sortWithinPartitions("leader")
        .mapInArrow(
            partial(_find_majority_shingles, width=width),
            "leader long, template binary",
        )
    )
    # Send the template once per chunk, as a header row whose null label sorts before the members.
    headers = (
        members.select("leader", "chunk")
        .distinct()
        .join(templates.hint("merge"), "leader")
    )
    rows = members.unionByName(
        headers.withColumn("text", lit(b"")), allowMissingColumns=True
    )
    diffs = (
        rows.repartition("leader", "chunk")
        .sortWithinPartitions("leader", "chunk", "label")
        .mapInArrow(
            partial(_diff_against_template, width=width),
            "leader long, label long, settled boolean, size long, tokens array<long>",
        )
    )
    return scratch.table(diffs.withColumn("member", monotonically_increasing_id()))


def _build_signatures(diffs: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Keep only the ``tokens`` shared with another label, and add the ``private`` count and ``allowance``."""
    member_tokens = diffs.select(
        "leader", "label", "member", explode("tokens").alias("token")
    )
    token_flags = member_tokens.groupBy("leader", "token").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    shared_tokens = lookup_join(
        member_tokens,
        token_flags.filter("is_shared").hint("merge"),
        ["leader", "token"],
        "left_semi",
    )
    shared_by_member = shared_tokens.groupBy("member").agg(
        collect_list("token").alias("kept")
    )
    tokens = coalesce("kept", array().cast("array<long>"))
    private_count = (size("tokens") - size(tokens)).cast("long")
    signature_cols = {
        "tokens": tokens,
        "private": private_count,
        "allowance": allowance(col("size"), private_count, percent),
    }
    return scratch.table(
        diffs.join(shared_by_member.hint("merge"), "member", "left").withColumns(
            signature_cols
        )
    )


def _cells(signatures: DataFrame, chunk_weight: int, scratch: Scratch) -> DataFrame:
    """Replicate each signature once per chunk that may contain a match. A cell is a pair of chunks.

    A group has up to four *strata*, based on whether members are settled and whether their allowance is negative.
    Each stratum is chunked separately, and a member skips it entirely if its maximum allowance rules out a match.
    """
    stratum = 2 * col("settled").cast("int") + (col("allowance") < 0).cast("int")
    signatures = signatures.withColumn("stratum", stratum)
    strata = signatures.groupBy("leader", "stratum", "settled").agg(
        ceil(F.sum(size("tokens") + _SIGNATURE_WEIGHT) / chunk_weight).alias("chunks"),
        F.max("allowance").alias("allowance"),
    )
    strata_by_group = scratch.table(
        strata.groupBy("leader").agg(
            collect_list(struct(*strata.columns)).alias("strata")
        )
    )

    def can_match(other: Column) -> Column:
        return ~(col("settled") & other["settled"]) & (
            col("allowance") + other["allowance"] >= 0
        )

    own_stratum = F.filter("strata", lambda other: other["stratum"] == col("stratum"))[
        0
    ]
    replicated = (
        signatures.join(strata_by_group, "leader")
        .withColumn(
            "own", 4 * pmod(xxhash64("member"), own_stratum["chunks"]) + col("stratum")
        )
        .withColumn("other", explode(F.filter("strata", can_match)))
        .withColumn(
            "partner",
            explode(sequence("other.stratum", 4 * col("other.chunks") - 1, lit(4))),
        )
    )
    cell_cols = least("own", "partner").alias("row"), greatest("own", "partner").alias(
        "column"
    )
    side = (col("own") > col("partner")).alias("side")
    return replicated.select(
        "leader", *cell_cols, side, "label", "size", "private", "tokens"
    )


def _find_majority_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Build each group's template from the shingles found in more than half the members of one chunk."""
    for leader, chunk in itertools.groupby(
        iter_shingled_rows(batches, width, "leader"), itemgetter(0)
    ):
        token_sets = [tokens for _, tokens in chunk]
        tokens, doc_counts = np.unique(np.concatenate(token_sets), return_counts=True)
        yield pa.record_batch(
            [[leader], [tokens[2 * doc_counts > len(token_sets)].tobytes()]],
            ["leader", "template"],
        )


def _diff_against_template(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Diff each member against the template in its chunk's header row. Without a template, keep all shingles."""
    rows = iter_shingled_rows(
        batches, width, "leader", "chunk", "template", "label", "settled"
    )
    for _, chunk in itertools.groupby(rows, itemgetter(0, 1)):
        chunk = list(chunk)
        template = np.frombuffer(
            b"" if chunk[0][2] is None else chunk.pop(0)[2], np.uint64
        )
        leaders, _, _, labels, settled, token_sets = map(list, zip(*chunk))
        diffs = [
            np.setxor1d(tokens, template, assume_unique=True).view(np.int64)
            for tokens in token_sets
        ]
        columns = [
            leaders,
            labels,
            settled,
            list(map(len, token_sets)),
            pa.array(diffs, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["leader", "label", "settled", "size", "tokens"])


def _join_signatures(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Find edges between each cell's two chunks, or within the chunk if they are the same. Input must be sorted by cell."""

    def iter_signatures() -> Iterator[tuple]:
        for batch in batches:
            end_offsets = np.cumsum(batch["tokens"].value_lengths().to_numpy())
            token_sets = np.split(
                batch["tokens"].flatten().to_numpy(), end_offsets[:-1]
            )
            yield from zip(
                *batch.drop_columns("tokens").to_pydict().values(), token_sets
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for (_, row, column), cell in itertools.groupby(
            iter_signatures(), itemgetter(0, 1, 2)
        ):
            *_, sides, labels, sizes, private_counts, token_sets = zip(*cell)
            sides = None if row == column else sides
            yield from SignatureJoin(
                token_sets,
                labels,
                percent,
                sizes=sizes,
                private=private_counts,
                sides=sides,
            ).links()

    return to_edge_batches(iter_edges())
