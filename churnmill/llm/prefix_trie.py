"""Build a trie of shared conversation prefixes to measure the savings from caching or merging them.

Fingerprints of turn sequences form a monoid: the fingerprint of a concatenation can be computed from those
of its parts. A conversation that branches off another therefore never has to be expanded. Each of its prefix
fingerprints combines the base's head with its own suffix, and carries a reference to one stored turn.

Prefixes with the same fingerprint form a node. If their references differ, the referenced turns are fetched
and compared to detect hash collisions. Equal last turns imply equal parent fingerprints, so by induction the
full prefixes are equal. On a collision, the trie is rebuilt with wider fingerprints.

No step depends on the trie's depth, and all steps tolerate arbitrary skew in conversation or node size.
"""

import hashlib
import itertools
import random
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from churnmill.llm.scratch import Scratch
from churnmill.operators.keyed import lookup_join
from churnmill.operators.ordered import overall, position, scan_groups, so_far
from churnmill.session import materialize
from churnmill.sources.datasets import create_local_df

BRANCH_SCHEMA = "conv_id long, base_id long, head long, skip long"

# The product of two residues fits in a long without overflow. Four lanes give a 124-bit fingerprint.
_PRIME = 2**31 - 1
_LANES = 4
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ID_BLOCK_BITS = 12
_DIGEST_BATCH_SIZE = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    Each node has its ``node`` and ``parent`` fingerprints, its ``depth``, and:

    - ``conv_id``, ``parent_conv_id``: the lowest conversation ID with this prefix, and with the parent prefix.
    - ``n_convs``, ``n_children``: the number of conversations with this prefix, and the number of child nodes.
    - ``n_leaves``: the number of leaves in its subtree, which includes the node itself.
    - ``saved_tokens``: the subtree sum of each node's last-turn word count times ``n_convs - 1``.
    - ``last_turn``: the stored ``conv_id``, ``turn`` and ``position`` of its last turn, and the ``words`` count.
    """

    nodes: DataFrame
    endings: DataFrame


class TurnMonoid:
    """Polynomial rolling hash of turn sequences, with one polynomial per lane and turn hashes as coefficients."""

    def __init__(self, lanes: int):
        self.lanes = range(lanes)
        rng = random.Random(lanes)
        self._points = lit([rng.randrange(2, _PRIME) for _ in self.lanes]).cast(
            "array<long>"
        )
        self.empty = array_repeat(lit(0).cast("long"), lanes)

    def of(self, turn: Column) -> Column:
        """Return the fingerprint of a single turn."""
        return array(
            *(pmod(xxhash64(lit(lane), turn), lit(_PRIME)) for lane in self.lanes)
        )

    def shifted(self, sequence: Column, offset: Column) -> Column:
        """Return a sequence's contribution to a fingerprint when it is preceded by ``offset`` turns."""

        def square_and_multiply(powers: Column, bit: Column) -> Column:
            return zip_with(
                powers,
                self._points,
                lambda n, point: n
                * n
                % _PRIME
                * when(bit == "1", point).otherwise(1)
                % _PRIME,
            )

        ones = array_repeat(lit(1).cast("long"), len(self.lanes))
        powers = aggregate(split(F.bin(offset), ""), ones, square_and_multiply)
        return zip_with(sequence, powers, lambda value, power: value * power % _PRIME)

    def joined(self, head: Column, head_length: Column, suffix: Column) -> Column:
        """Return the fingerprint of ``suffix`` appended to a ``head`` of ``head_length`` turns."""
        return zip_with(
            head, self.shifted(suffix, head_length), lambda a, b: (a + b) % _PRIME
        )

    def head_of(self, combined: Column, head_length: Column, suffix: Column) -> Column:
        """Invert ``joined``: recover the head's fingerprint by removing ``suffix`` from ``combined``."""
        return zip_with(
            combined,
            self.shifted(suffix, head_length),
            lambda a, b: pmod(a - b, lit(_PRIME)),
        )


def build_trie(
    conversations: DataFrame,
    branches: DataFrame | None = None,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of (role, text) turns, including the empty prefix.

    A row in ``branches`` (``BRANCH_SCHEMA``) makes a conversation start with up to the first ``head`` stored
    turns of ``base_id``, followed by its own turns after the first ``skip``. The resulting conversation may be
    empty. Null and negative counts are treated as 0, and a null base has no turns. If a conversation has several
    branch rows, the greatest is used. Branch rows for conversations with no stored turns are ignored.

    IDs must be integers, and rows with a null ID are dropped. Turns are ordered by ``turn_column``, nulls first,
    with ties broken by role and text. Duplicate rows count as separate turns. A null role or text is treated as
    empty, and texts are compared in full regardless of length. Empty input produces no nodes. Other columns are
    not read.
    """
    spark = conversations.sparkSession
    role, text = (coalesce(name, lit("")) for name in (role_column, text_column))
    turns = conversations.select(
        col(id_column).cast("long").alias("conv_id"),
        col(turn_column).alias("turn"),
        struct(role.alias("role"), text.alias("text")).alias("content"),
    ).filter(col("conv_id").isNotNull())
    branches = (
        create_local_df(spark, [], BRANCH_SCHEMA) if branches is None else branches
    )
    for lanes in itertools.count(_LANES, _LANES):
        monoid = TurnMonoid(lanes)
        hashed = turns.withColumn("digest", monoid.of(col("content")))
        with Scratch(spark) as scratch:
            stored_turns = scratch.table(
                _running_fingerprints(_number_turns(hashed, scratch), branches, monoid)
            )
            prefixes = scratch.table(_build_prefixes(stored_turns, monoid))
            groups = scratch.table(_group_by_node(prefixes))
            if _last_turns_match(groups, prefixes, hashed, scratch):
                endings = prefixes.filter("ends").select("conv_id", "node")
                return PrefixTrie(
                    materialize(_build_nodes(groups, prefixes, scratch)),
                    materialize(endings),
                )


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each ``node``: the hash of the sorted, comma-separated IDs that end there.

    IDs are sorted and serialized in blocks of bounded size. SHA-256 can't be parallelized, so each node's blocks
    are then streamed through a single task, which holds at most one batch in memory.
    """
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    blocks = endings.groupBy(
        "node", shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
    ).agg(ids.alias("ids"))
    sorted_blocks = blocks.repartition("node").sortWithinPartitions("node", "block")
    return sorted_blocks.mapInArrow(_digest_blocks, "node string, ends_sha256 string")


def _number_turns(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each turn's ``position`` and its conversation's ``length``. Only tied turns carry text into the sort."""
    turn_keys = ["conv_id", "turn"]
    tied_keys = scratch.table(
        turns.groupBy(*turn_keys).count().filter(col("count") > 1)
    )
    projected = lookup_join(turns, tied_keys, turn_keys).select(
        *turn_keys,
        "digest",
        regexp_count("content.text", lit(_WORD_PATTERN)).cast("long").alias("words"),
        when(col("count").isNotNull(), col("content")).alias("tie"),
    )
    order = [col("turn"), col("tie")]
    return scan_groups(
        projected,
        ["conv_id"],
        order,
        position=position(),
        length=overall(F.sum, lit(1)),
    ).drop("tie")


def _running_fingerprints(
    turns: DataFrame, branches: DataFrame, monoid: TurnMonoid
) -> DataFrame:
    """Add the conversation's cumulative ``from_start`` and ``from_skip`` fingerprints to each stored turn."""
    branch = F.max(
        struct(
            *(
                col(name).cast("long").alias(name)
                for name in ("base_id", "head", "skip")
            )
        )
    )
    unique_branches = branches.groupBy(
        col("conv_id").cast("long").alias("conv_id")
    ).agg(branch.alias("branch"))
    counts = {name: greatest(f"branch.{name}", lit(0)) for name in ("head", "skip")}
    joined = _match(turns, unique_branches, ["conv_id"]).withColumns(
        {"base_id": col("branch.base_id"), **counts}
    )
    digest = col("digest")
    offset = col("position") - 1
    terms = {
        "from_start": monoid.shifted(digest, offset),
        "from_skip": when(
            offset >= col("skip"), monoid.shifted(digest, offset - col("skip"))
        ),
    }
    sums = {
        f"{name}_{lane}": so_far(F.sum, col(name)[lane])
        for name in terms
        for lane in monoid.lanes
    }
    summed = scan_groups(
        joined.withColumns(terms).drop("branch"), ["conv_id"], [col("position")], **sums
    )
    fingerprints = {
        name: array(*(col(f"{name}_{lane}") % _PRIME for lane in monoid.lanes))
        for name in terms
    }
    return summed.withColumns(fingerprints).drop(*sums)


def _build_prefixes(turns: DataFrame, monoid: TurnMonoid) -> DataFrame:
    """Return one row per conversation and ``depth``, with ``node``, ``parent``, ``last_turn`` and an ``ends`` flag."""
    pos, length, head, skip = map(col, ("position", "length", "head", "skip"))
    turns = turns.withColumn(
        "last_turn", struct("conv_id", "turn", "position", "words")
    )
    # Bucket the range join by position bit length, so a short head is not compared with every turn of a long base.
    head_buckets = turns.filter(
        (pos == 1) & (head > 0) & col("base_id").isNotNull()
    ).select(
        "conv_id",
        "base_id",
        "head",
        (length > skip).alias("goes_on"),
        explode(F.sequence(lit(1), F.length(F.bin(head)))).alias("bits"),
    )
    base_turns = turns.drop("base_id", "head", "skip").withColumnRenamed(
        "conv_id", "base_id"
    )
    heads = _match(
        head_buckets,
        base_turns.withColumn("bits", F.length(F.bin(pos))),
        ["base_id", "bits"],
        "inner",
    )
    is_head_end = pos == least(head, length)
    head_ends = heads.filter(is_head_end).select(
        "conv_id", pos.alias("head_turns"), col("from_start").alias("lent")
    )
    own_turns = _match(turns, head_ends, ["conv_id"])
    head_length = coalesce("head_turns", lit(0))

    def select_prefix(
        df: DataFrame, depth: Column, fingerprint: Column, ends: Column, *cols: str
    ) -> DataFrame:
        return df.select(
            "conv_id",
            depth.alias("depth"),
            fingerprint.alias("print"),
            ends.alias("ends"),
            *cols,
        )

    cols = "last_turn", "digest"
    composed = monoid.joined(
        coalesce("lent", monoid.empty), head_length, col("from_skip")
    )
    inherited = select_prefix(
        heads.filter(pos <= head),
        pos,
        col("from_start"),
        is_head_end & ~col("goes_on"),
        *cols,
    )
    extended = select_prefix(
        own_turns.filter(pos > skip),
        head_length + pos - skip,
        composed,
        pos == length,
        *cols,
    )
    roots = select_prefix(
        own_turns.filter(pos == 1),
        lit(0),
        monoid.empty,
        (head_length == 0) & (length <= skip),
    )
    depth = col("depth")
    fingerprint = col("print")
    parent = when(
        depth > 0,
        _node_id(depth - 1, monoid.head_of(fingerprint, depth - 1, col("digest"))),
    )
    prefixes = inherited.union(extended).unionByName(roots, allowMissingColumns=True)
    return prefixes.withColumns(
        {"node": _node_id(depth, fingerprint), "parent": parent}
    ).drop("print")


def _node_id(depth: Column, fingerprint: Column) -> Column:
    return concat_ws("-", depth, transform(fingerprint, lambda lane: F.hex(lane)))


def _group_by_node(prefixes: DataFrame) -> DataFrame:
    """Return each node's lowest ``conv_id``, conversation count, and whether it references ``several`` stored turns."""
    differs = [
        F.min(f"last_turn.{name}") != F.max(f"last_turn.{name}")
        for name in ("conv_id", "position")
    ]
    return prefixes.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        bool_and("ends").alias("is_leaf"),
        (differs[0] | differs[1]).alias("several"),
    )


def _last_turns_match(
    groups: DataFrame, prefixes: DataFrame, turns: DataFrame, scratch: Scratch
) -> bool:
    """Return whether each node's referenced turns all have the same role and text, ruling out hash collisions."""
    nodes_to_verify = scratch.table(groups.filter("several").select("node"))
    references = lookup_join(prefixes, nodes_to_verify, ["node"], "left_semi")
    references = scratch.table(
        references.select(
            "node", "last_turn.conv_id", "last_turn.turn", "digest"
        ).distinct()
    )
    referenced_turns = lookup_join(
        turns, references, ["conv_id", "turn", "digest"], "inner"
    )
    collision_flags = referenced_turns.groupBy("node").agg(
        (F.min("content") != F.max("content")).alias("clash")
    )
    return collision_flags.filter("clash").count() == 0


def _build_nodes(groups: DataFrame, prefixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Build the node table with subtree statistics.

    A node is owned by its conversation with the lowest ID, which then also owns every deeper node on its path.
    Each node in a subtree has exactly one owner among the conversations of the subtree's root, so a subtree
    total is the sum over the nodes those conversations own at or below that depth.
    """
    with_ownership = _match(prefixes, groups.drop("node"), ["conv_id", "depth"]).drop(
        "digest", "several"
    )
    is_owner = col("n_convs").isNotNull()
    depth = col("depth")
    suffix_sums = scan_groups(
        with_ownership,
        ["conv_id"],
        [-depth],
        leaves=so_far(F.sum, col("is_leaf").cast("long")),
        saved=so_far(F.sum, (col("n_convs") - 1) * col("last_turn.words")),
        first_owned=overall(F.min, when(is_owner, depth)),
    )
    nodes = scratch.table(
        suffix_sums.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            count_if(~col("ends") & (col("first_owned") <= depth + 1)).alias(
                "n_children"
            ),
            F.sum("leaves").alias("n_leaves"),
            coalesce(F.sum("saved"), lit(0)).alias("saved_tokens"),
            F.max(when(is_owner, col("last_turn"))).alias("last_turn"),
        )
    )
    # A parent's owner can differ from its child's only if several conversations share the parent.
    shared = scratch.table(
        nodes.filter(col("n_convs") > 1)
        .select("node", "conv_id")
        .toDF("parent", "parent_owner")
    )
    parent_conv_id = when(depth > 0, coalesce("parent_owner", "conv_id")).alias(
        "parent_conv_id"
    )
    stat_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return lookup_join(nodes, shared, ["parent"]).select(
        "conv_id", "depth", parent_conv_id, *stat_cols, "node", "parent", "last_turn"
    )


def _match(
    df: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup_join`` without broadcasting, since ``table`` has a row for most conversations or turns."""
    return lookup_join(df, table.hint("merge"), keys, how)


def _digest_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[str, str]]:
        blocks = (
            block
            for batch in batches
            for block in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_blocks in itertools.groupby(blocks, lambda block: block[0]):
            hasher = hashlib.sha256()
            for index, (_, ids) in enumerate(node_blocks):
                hasher.update((f",{ids}" if index else ids).encode())
            yield node, hasher.hexdigest()

    for chunk in itertools.batched(iter_digests(), _DIGEST_BATCH_SIZE):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], ["node", "ends_sha256"]
        )
