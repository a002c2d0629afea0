"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

A signature tree over a whole corpus would prune nothing, since the bitmaps of its upper nodes
saturate. Spark therefore builds candidate groups first, using a prefix filter with no false
negatives, and a signature tree then runs a similarity join within each group:

1. Identical shingle sets are deduplicated to one representative.
2. Each set is hash-partitioned into buckets of two or three shingles, which unlike single shingles
   rarely match by chance. With all buckets in one global order, rarest first, two similar sets share
   at least one bucket in their prefixes.
3. Documents that share a prefix bucket are grouped under their smallest id, the *leader*.
4. Each group is self-joined in *cells* of bounded weight, which emit spanning edges, not all pairs.
   Whatever remains unresolved in a multi-cell group is handled by the ``crowds`` module.
5. Connected components turn the edges into clusters.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from churnmill.llm.components import connected_components
from churnmill.llm.crowds import EDGE_SCHEMA, to_edge_batches, link_large_groups
from churnmill.llm.scratch import Scratch
from churnmill.llm.signature_tree import SignatureJoin
from churnmill.llm.texts import (
    mix64,
    shingle_sets,
    iter_shingled_rows,
    slice_batches,
    encode_utf8,
)
from churnmill.operators.keyed import lookup_join, top_per_key
from churnmill.session import materialize, materialize_as_table

# Maximum number of common shingles moved to the end of the prefix order. Affects performance, never results.
MAX_COMMON_SHINGLES = 500_000
# A cell member's weight is its shingle count plus this constant, which bounds both tokens and members per cell.
MEMBER_WEIGHT = 500
CHUNK_WEIGHT = 400_000

# Sets below this size, or under a lower threshold, are not bucketed: too many buckets would be empty.
_MIN_DEALT_SIZE, _MIN_DEALT_PERCENT = 32, 75
_RARE, _MOST_RARITY = 400, 4095
_CELL_KEY = ["leader", "cut", "chunk"]


def near_duplicate_classes(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    percent: int = 80,
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its distinct
    ``width``-word n-grams, or the whole text if it is shorter; shingles are compared by 64-bit hash.
    Two documents match if their intersection is at least ``percent`` percent of their union.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing and
    get a null component. Rows that share an id are treated as one document with several texts: all are
    returned, with the same component. Ids must be integers. Texts are never truncated, and empty input
    gives empty output. Other columns are ignored, regardless of their names.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive and the percentage between 1 and 100."
        )
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        encode_utf8(text_column).alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        summarize = partial(
            _summarize_shingle_sets,
            width=width,
            percent=percent,
            common=_broadcast_common_shingles(texts, width, scratch),
        )
        summaries = scratch.table(
            texts.mapInArrow(
                summarize, "doc_id long, digest binary, size long, prefix array<long>"
            )
        )
        eligible = summaries.filter(col("doc_id").isNotNull() & (col("size") > 0))
        representatives = eligible.groupBy("digest").agg(F.min("doc_id").alias("first"))
        duplicates = lookup_join(
            eligible.select("doc_id", "digest"), representatives, ["digest"], "inner"
        )
        duplicates = scratch.table(duplicates.filter(col("doc_id") != col("first")))
        members = _build_candidate_groups(eligible, duplicates, scratch)
        edges = _link_groups(members, texts, width, percent, chunk_weight, scratch)
        components = connected_components(
            edges.union(duplicates.select("doc_id", "first")), scratch
        )
        clusters = summaries.join(components, col("doc_id") == col("node"), "left")
        component_id = coalesce("root", "doc_id").alias("component_id")
        return materialize(
            clusters.select("doc_id", col("size").alias("n_shingles"), component_id)
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate ``docs`` to one row per cluster, keeping the smallest id and breaking ties by text.

    Rows with a null id are all kept. ``options`` are passed to ``near_duplicate_classes``. The rows to drop
    are determined from the ids alone; texts are ranked only for duplicate ids.
    """
    clusters = near_duplicate_classes(docs, id_column=id_column, **options).filter(
        col("doc_id").isNotNull()
    )
    id_counts = clusters.groupBy(
        "doc_id", (col("doc_id") == col("component_id")).alias("leads")
    ).count()
    affected_ids = materialize_as_table(
        id_counts.filter(~col("leads") | (col("count") > 1)).drop("count")
    )
    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    deduplicated = (
        rows.filter(col("doc_id").isNotNull())
        .join(affected_ids, "doc_id", "left_anti")
        .select("row.*")
    )
    if not affected_ids.filter("leads").isEmpty():
        duplicate_id_rows = rows.join(
            affected_ids.filter("leads"), "doc_id", "left_semi"
        )
        order_by = [col("row")[options.get("text_column", "text")].asc_nulls_last()]
        deduplicated = deduplicated.union(
            top_per_key(duplicate_id_rows, ["doc_id"], order_by, 1, "rank").select(
                "row.*"
            )
        )
    return deduplicated.union(docs.filter(col(id_column).isNull()))


def prefix_signatures(
    tokens: np.ndarray, rarity: np.ndarray, percent: int
) -> np.ndarray:
    """Return a set's prefix-filter signatures, at least one of which is shared with any similar set.

    ``rarity`` must depend only on the token. A pair is compared using the bucket count of its smaller set,
    so a set near a size boundary is bucketed both ways. Each token that occurs in only one of the two sets
    causes at most one bucket mismatch.
    """
    size = len(tokens)
    min_buckets = _part_count(-(-percent * size // 100), percent)
    max_buckets = _part_count(size, percent)
    prefixes = (
        []
        if min_buckets
        else [_select_rarest(tokens, rarity, (100 - percent) * size // 100 + 1)]
    )
    num_buckets = min_buckets or _part_count(_MIN_DEALT_SIZE, percent)
    while 0 < num_buckets <= max_buckets:
        bucket_ids = (tokens & np.uint64(num_buckets - 1)).view(np.int64)
        bucket_sums = mix64(np.arange(num_buckets, 2 * num_buckets, dtype=np.uint64))
        np.add.at(bucket_sums, bucket_ids, tokens)
        max_mismatches = min(_max_differences(size, percent), num_buckets // 2 - 1)
        prefixes.append(
            _select_rarest(
                mix64(bucket_sums),
                np.bincount(bucket_ids, rarity, num_buckets),
                max_mismatches + 1,
            )
        )
        num_buckets *= 2
    return np.concatenate(prefixes).view(np.int64)


def _max_differences(size: int, percent: int) -> int:
    return (100 - percent) * size // percent


def _part_count(size: int, percent: int) -> int:
    """Return the bucket count: a power of two at least twice the prefix length, or 0 if the set is not bucketed."""
    if size < _MIN_DEALT_SIZE or percent < _MIN_DEALT_PERCENT:
        return 0
    return 2 << _max_differences(size, percent).bit_length()


def _select_rarest(hashes: np.ndarray, rarity: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` signatures by descending rarity, which is encoded in their high bits."""
    ranks = (_MOST_RARITY - np.minimum(rarity, _MOST_RARITY)).astype(np.uint64)
    return np.sort(ranks << np.uint64(52) | hashes >> np.uint64(12))[:count]


def _broadcast_common_shingles(
    texts: DataFrame, width: int, scratch: Scratch
) -> Broadcast:
    """Broadcast up to ``MAX_COMMON_SHINGLES`` sorted hashes, with rarity scores that decrease with frequency."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_find_repeated_shingles, width=width), "token long, holders long"
    )
    level = least(floor(4 * log2(F.sum("holders"))), lit(255)).alias("level")
    frequency_levels = scratch.table(partial_counts.groupBy("token").agg(level))
    min_level, remaining = 256, MAX_COMMON_SHINGLES
    for level, count in sorted(
        frequency_levels.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining := remaining - count) >= 0:
            min_level = level
    common = frequency_levels.filter(col("level") >= min_level).toArrow()
    # Append the maximum hash as a sentinel so that binary searches stay in bounds.
    tokens = np.append(
        common["token"].to_numpy().view(np.uint64), np.iinfo(np.uint64).max
    )
    order = np.argsort(tokens)
    rarities = np.append(64 - common["level"].to_numpy() // 4, _RARE).astype(np.int16)
    return texts.sparkSession.sparkContext.broadcast((tokens[order], rarities[order]))


def _find_repeated_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count the shingles shared by distinct texts within each slice. Common shingles repeat in many slices."""
    for _, texts in slice_batches(batches):
        tokens = np.sort(np.concatenate(shingle_sets(list(set(texts)), width)))
        repeated_tokens, repeat_counts = np.unique(
            tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True
        )
        yield pa.record_batch(
            [repeated_tokens.view(np.int64), repeat_counts + 1], ["token", "holders"]
        )


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, percent: int, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the digest, size and prefix signatures of each document's shingle set."""
    common_tokens, rarities = common.value
    for batch, texts in slice_batches(batches):
        token_sets, prefixes = shingle_sets(texts, width), []
        for tokens in token_sets:
            indices = np.searchsorted(common_tokens, tokens)
            rarity = np.where(
                common_tokens[indices] == tokens, rarities[indices], _RARE
            )
            prefixes.append(prefix_signatures(tokens, rarity, percent))
        digests = pa.array(
            [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in token_sets],
            pa.binary(),
        )
        sizes = pa.array(map(len, token_sets), pa.int64())
        columns = [
            batch["doc_id"],
            digests,
            sizes,
            pa.array(prefixes, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, ["doc_id", "digest", "size", "prefix"])


def _build_candidate_groups(
    summaries: DataFrame, duplicates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``leader``, ``doc_id`` and ``weight`` rows such that any two similar sets share a leader.

    Exact ``duplicates`` and singleton groups are filtered out at the end, when the rows are narrow.
    """
    postings = summaries.select("doc_id", explode("prefix").alias("part"))
    signature_stats = postings.groupBy("part").agg(
        F.min("doc_id").alias("holder"), F.count("*").alias("n")
    )
    shared_signatures = scratch.table(signature_stats.filter(col("n") > 1).drop("n"))
    candidate_pairs = scratch.table(
        postings.join(shared_signatures, "part").select("holder", "doc_id").distinct()
    )
    # Near-duplicates map to several minimum ids, which are candidates of one another. Merge their groups.
    leaders = (
        candidate_pairs.groupBy("doc_id")
        .agg(F.min("holder").alias("leader"))
        .withColumnRenamed("doc_id", "holder")
    )
    members = (
        lookup_join(candidate_pairs, leaders, ["holder"], "inner")
        .select("leader", "doc_id")
        .distinct()
    )
    representatives = summaries.drop("prefix").join(
        duplicates, ["doc_id", "digest"], "left_anti"
    )
    weights = representatives.groupBy("doc_id").agg(
        F.sum(col("size") + MEMBER_WEIGHT).alias("weight")
    )
    members = scratch.table(members.join(weights, "doc_id"))
    multi_member_groups = (
        members.groupBy("leader").count().filter(col("count") > 1).select("leader")
    )
    return scratch.table(
        lookup_join(members, multi_member_groups, ["leader"], "left_semi")
    )


def _link_groups(
    members: DataFrame,
    texts: DataFrame,
    width: int,
    percent: int,
    chunk_weight: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges that connect the similar documents within each candidate group.

    A small group fits in one cell. A large one is hash-partitioned into chunks in two independent ways,
    which connects nearly all of a large near-duplicate cluster at linear cost. The group is searched
    further only if members remain outside its largest component.
    """
    # The members table grows with the corpus, so it is never broadcast and the plan is the same at any scale.
    texts = scratch.table(
        texts.join(members.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )

    def assign_chunk(salt: int) -> Column:
        return pmod(xxhash64("leader", "doc_id", lit(salt)), col("chunks"))

    chunk_counts = scratch.table(
        members.groupBy("leader").agg(
            ceil(F.sum("weight") / chunk_weight).alias("chunks")
        )
    )
    sized_members = members.join(chunk_counts, "leader")
    assignments = array(
        *(
            struct(lit(salt).alias("cut"), assign_chunk(salt).alias("chunk"))
            for salt in (0, 1)
        )
    )
    cells = sized_members.select(
        "leader",
        "doc_id",
        inline(F.slice(assignments, 1, least("chunks", lit(2)).cast("int"))),
    )
    cell_texts = (
        cells.join(texts, "doc_id")
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY)
    )
    edges = scratch.table(
        cell_texts.mapInArrow(
            partial(_join_cells, width=width, percent=percent), EDGE_SCHEMA
        )
    )
    if chunk_counts.filter(col("chunks") > 1).isEmpty():
        return edges

    components = connected_components(edges, scratch)
    large_groups = sized_members.filter(col("chunks") > 1).join(
        components, col("doc_id") == col("node"), "left"
    )
    label = coalesce("root", "doc_id").alias("label")
    large_groups = scratch.table(
        large_groups.select(
            "leader", "doc_id", "weight", assign_chunk(0).alias("chunk"), label
        )
    )
    component_weights = large_groups.groupBy("leader", "label").agg(
        F.sum("weight").alias("weight")
    )
    largest_component = F.max(struct("weight", "label"))["label"].alias("main")
    disconnected_groups = scratch.table(
        component_weights.groupBy("leader")
        .agg(largest_component, F.count("*").alias("n"))
        .filter(col("n") > 1)
    )
    if disconnected_groups.isEmpty():
        return components
    in_largest_component = (col("label") == col("main")).alias("settled")
    group_texts = (
        large_groups.join(disconnected_groups, "leader")
        .join(texts, "doc_id")
        .select("leader", "chunk", "label", in_largest_component, "text")
    )
    return components.union(
        link_large_groups(
            scratch.table(group_texts), width, percent, chunk_weight, scratch
        )
    )


def _join_cells(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each cell, emitting an edge from each id to its smallest connected id. Rows must be sorted by cell."""

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, cell_rows in itertools.groupby(
            iter_shingled_rows(batches, width, *_CELL_KEY, "doc_id"),
            itemgetter(0, 1, 2),
        ):
            *_, doc_ids, token_sets = zip(*cell_rows)
            yield from SignatureJoin(token_sets, doc_ids, percent).links()

    return to_edge_batches(iter_edges())
