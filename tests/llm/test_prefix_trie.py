"""Compare the prefix trie with a reference built from fully expanded conversations. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import col, lit

from churnmill.llm import prefix_trie
from churnmill.llm.prefix_trie import (
    BRANCH_SCHEMA,
    TurnMonoid,
    build_trie,
    compute_ending_digests,
)
from churnmill.operators.ordered import HOT_GROUP_SETTING
from tests.comparing import sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def expand_conversations(rows, branches) -> dict[int, tuple]:
    stored_turns = defaultdict(list)
    for conv_id, _, _, *content in sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
        if conv_id is not None
    ):
        stored_turns[conv_id].append(tuple(content))
    expanded = {conv_id: tuple(turns) for conv_id, turns in stored_turns.items()}
    for conv_id, base_id, head, skip in branches:
        if conv_id in stored_turns:
            expanded[conv_id] = (
                *stored_turns.get(base_id, [])[: max(head or 0, 0)],
                *stored_turns[conv_id][max(skip or 0, 0) :],
            )
    return expanded


def reference_trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_path = defaultdict(list)
    children = defaultdict(list)
    nodes = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[turns[:depth]].append(conv_id)
    for path in sorted(ids_by_path, key=len, reverse=True):
        child_stats, conv_ids = children[path], ids_by_path[path]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_tokens = sum(saved_tokens for _, saved_tokens in child_stats) + (
            len(conv_ids) - 1
        ) * len(split_words(path[-1][1] if path else None))
        nodes.append(
            (
                conv_ids[0],
                len(path),
                ids_by_path[path[:-1]][0] if path else None,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
            )
        )
        if path:
            children[path[:-1]].append((n_leaves, saved_tokens))
    return sorted(nodes, key=lambda node: node[:2])


def generate_conversations(seed: int, long_turns: int = 0) -> tuple[list, list]:
    rng = random.Random(seed)
    texts = ["hi", "hi", "hi", "how are you", "fine thanks", *EDGE_CASE_TEXTS]
    rows = [
        (
            conv_id,
            rng.choice([turn] * 6 + [0, None]),
            rng.choice(["user"] * 5 + ["", None]),
            rng.choice(texts),
        )
        for conv_id in range(-20, 100)
        for turn in range(rng.randrange(6))
    ]
    rows += [
        *rows[:9],
        (None, 0, "user", "hi"),
        (200, 0, "user", "hi"),
        (201, 0, "use", "rhi"),
    ]
    rows += [(conv_id, 0, "user", "very long " * 100_000) for conv_id in (202, 203)]
    rows += [(0, turn, "user", rng.choice(texts[:5])) for turn in range(9, long_turns)]
    lengths = [None, -1, 0, 1, 1, 2, 2, 3, 70, 2**40]
    branches = [
        (
            conv_id,
            rng.choice([0, 0, 1, 2, conv_id, 999, None]),
            rng.choice(lengths),
            rng.choice(lengths),
        )
        for conv_id in range(-10, 80)
    ]
    return rows, branches


def test_builds_expected_trie_for_small_example(frame):
    rows = [
        (1, 0, "system", "be very brief"),
        (1, 1, "user", "hi there"),
        (1, 2, "assistant", "hello"),
    ]
    rows += [
        (2, 7, "assistant", "good day"),
        (3, 0, "system", "be very brief"),
        (4, 0, "user", "bye"),
    ]
    trie = build_trie(
        frame(TURNS_SCHEMA, *rows), frame(BRANCH_SCHEMA, (2, 1, 2, 0), (2, 1, 1, 0))
    )
    assert sorted_rows(trie.nodes, *NODE_COLUMNS) == [
        (1, 0, None, 4, 2, 3, 8),
        (1, 1, 1, 3, 1, 2, 8),
        (1, 2, 1, 2, 2, 2, 2),
        (1, 3, 1, 1, 0, 1, 0),
        (2, 3, 1, 1, 0, 1, 0),
        (4, 1, 1, 1, 0, 1, 0),
    ]
    assert trie.nodes.filter("conv_id = 2").first().last_turn == (2, 7, 1, 2)
    end_nodes_df = trie.endings.join(
        trie.nodes.select("node", col("conv_id").alias("owner"), "depth"), "node"
    )
    assert sorted_rows(end_nodes_df, "conv_id", "owner", "depth") == [
        (1, 1, 3),
        (2, 2, 3),
        (3, 1, 1),
        (4, 4, 1),
    ]


def test_branches_with_edge_case_rows_match_reference_trie(frame):
    rows, branches = generate_conversations(1)
    turns_df = (
        frame(TURNS_SCHEMA, *rows)
        .repartition(3)
        .withColumns({"position": lit("clash"), "content": lit(1)})
    )
    trie = build_trie(turns_df, frame(BRANCH_SCHEMA, *branches))
    assert sorted_rows(trie.nodes, *NODE_COLUMNS) == reference_trie_nodes(
        expand_conversations(rows, branches)
    )


def test_splitting_skewed_conversation_does_not_change_trie(frame, configured):
    rows, branches = generate_conversations(2, long_turns=400)
    with configured(
        {HOT_GROUP_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        trie = build_trie(frame(TURNS_SCHEMA, *rows), frame(BRANCH_SCHEMA, *branches))
    assert sorted_rows(trie.nodes, *NODE_COLUMNS) == reference_trie_nodes(
        expand_conversations(rows, branches)
    )


def test_detects_fingerprint_collisions_by_comparing_stored_turns(frame, monkeypatch):
    # 60 distinct turns and only 59 possible fingerprints guarantee a collision.
    rows = [(conv_id, 0, "user", f"question {conv_id}") for conv_id in range(60)]
    monkeypatch.setattr(prefix_trie, "_PRIME", 59)
    monkeypatch.setattr(prefix_trie, "_LANES", 1)
    assert sorted_rows(
        build_trie(frame(TURNS_SCHEMA, *rows)).nodes, *NODE_COLUMNS
    ) == reference_trie_nodes(expand_conversations(rows, []))


def test_fingerprints_form_non_commutative_monoid(spark):
    monoid = TurnMonoid(4)
    a, b, c = (monoid.of(lit(text)) for text in "abc")
    zero, one, two = map(lit, range(3))
    left_assoc, right_assoc, swapped, with_identity, original, recovered_prefix = (
        spark.range(1)
        .select(
            monoid.joined(monoid.joined(a, one, b), two, c),
            monoid.joined(a, one, monoid.joined(b, one, c)),
            monoid.joined(b, one, monoid.joined(a, one, c)),
            monoid.joined(monoid.joined(monoid.empty, zero, a), one, monoid.empty),
            a,
            monoid.head_of(monoid.joined(a, one, b), one, b),
        )
        .first()
    )
    assert (
        left_assoc == right_assoc != swapped
        and with_identity == original == recovered_prefix
    )


def test_large_group_digest_covers_all_ids_in_numeric_order(spark):
    endings_df = spark.range(-9_000, 30_000, 3, 5).selectExpr(
        "id AS conv_id", "if(id = 3, 'one', 'many') AS node"
    )
    large_group_ids = ",".join(
        str(conv_id) for conv_id in range(-9_000, 30_000, 3) if conv_id != 3
    )
    assert dict(compute_ending_digests(endings_df).collect()) == {
        "one": hashlib.sha256(b"3").hexdigest(),
        "many": hashlib.sha256(large_group_ids.encode()).hexdigest(),
    }


def test_empty_input_returns_no_nodes(frame):
    trie = build_trie(frame(TURNS_SCHEMA))
    assert trie.nodes.collect() == compute_ending_digests(trie.endings).collect() == []
