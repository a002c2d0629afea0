import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, explode, length, lit

from churnmill.llm.spelling import (
    MAX_UNHASHED_LETTERS,
    group_variants,
    build_rotation_index,
    word_occurrences,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int], ratio: int) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    corrections = {
        word: other for word, other in top_neighbor.items() if other is not None
    }
    corrections = {
        word: other
        for word, other in corrections.items()
        if counts[other] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
            top_neighbor[word],
        )
        for word, n in counts.items()
    )


@pytest.fixture
def occurrences(frame):
    def build_occurrences(counts: dict[str | None, int]):
        counts_df = frame("text string, n int", *counts.items())
        return counts_df.select(
            explode(array_repeat("text", "n")).alias("word"),
            "n",
            lit("clash").alias("rank"),
        )

    return build_occurrences


def test_indexes_word_under_every_rotation_and_its_prefix(frame):
    entries = build_rotation_index(
        frame("word string, rank long", ("été", 0))
    ).collect()
    decoded = [
        (bytes(row.prefix).replace(b"\xff", b"$").decode(), bool(row.skips))
        for row in entries
    ]
    assert [prefix for prefix, skips in decoded if not skips] == [
        "été$",
        "té$é",
        "é$ét",
        "$été",
    ]
    assert [prefix for prefix, skips in decoded if skips] == ["té$", "é$é", "$ét"]


def test_variants_match_brute_force_comparison(occurrences, configured):
    rng = random.Random(1)
    words = {
        "".join(rng.choices("ab$é𝄞\0", [6, 6, 1, 1, 1, 1], k=rng.randrange(7)))
        for _ in range(900)
    }
    stem = "".join(rng.choices("aabé", k=MAX_UNHASHED_LETTERS + 3))
    for _ in range(60):
        edit_pos = rng.randrange(MAX_UNHASHED_LETTERS)
        end = rng.randrange(MAX_UNHASHED_LETTERS - 2, len(stem) + 1)
        words |= {
            stem[:end],
            stem[:edit_pos] + rng.choice(["", "a", "ab"]) + stem[edit_pos + 1 : end],
        }
    counts = {word: rng.choice([1, 2, 2, 5, 12, 30]) for word in sorted(words)}
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        variants_df = group_variants(
            occurrences(counts | {None: 9}), min_length=0, min_count=1, ratio=2
        )
    assert sorted(map(tuple, variants_df.collect())) == brute_force_corrections(
        counts, 2
    )


def test_groups_expected_variants_for_small_example(occurrences):
    counts = {
        "address": 200,
        "addresses": 90,
        "adress": 50,
        "addresss": 20,
        "adddress": 21,
        "addressss": 2,
    }
    counts |= {"letters": 30, "betters": 30, "setters": 3, "getters": 1}
    assert sorted(row[:6] for row in group_variants(occurrences(counts)).collect()) == [
        ("adddress", None, "adddress", 21, 1, None),
        ("address", None, "address", 200, 2, None),
        ("addresses", None, "addresses", 90, 2, None),
        ("addresss", "address", "address", 20, 3, 200),
        ("addressss", "addresses", "addresses", 2, 2, 90),
        ("betters", None, "betters", 30, 2, None),
        ("letters", None, "letters", 30, 2, None),
        ("setters", "betters", "betters", 3, 2, 30),
    ]


def test_longest_possible_correction_chain_resolves_to_root(occurrences):
    counts = {"x" * (7 + step): 2**step for step in range(10)}
    assert {
        row.root
        for row in group_variants(occurrences(counts), min_count=1, ratio=2).collect()
    } == {"x" * 16}


def test_very_long_words_use_linear_space(frame):
    word = "".join(random.Random(2).choices("abc", k=200_000))
    docs_df = frame(
        DOCS_SCHEMA, (1, f"{word} {word}"), (2, word[:99_999] + word[100_000:])
    )
    variants_df = group_variants(word_occurrences(docs_df), min_count=1, ratio=2)
    assert sorted(
        variants_df.select(length("word"), length("root"), "n_near").collect()
    ) == [
        (199_999, 200_000, 1),
        (200_000, 200_000, 1),
    ]


def test_tokenizes_letter_runs_and_lowercases_only_ascii(frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "ÉCOLE×b it's 3D"),
        (None, "ÉCOLE×b it's 3D"),
    ]
    actual = word_occurrences(
        frame(DOCS_SCHEMA, *rows).withColumn("word", lit(1)), min_length=2
    ).collect()
    assert Counter(row.word for row in actual) == Counter(
        [
            "one",
            "Ünï",
            "code",
            "text",
            "with",
            "breaks",
            "x" * 3000,
            *["École×b", "it"] * 2,
        ]
    )


def test_empty_input_returns_no_rows_and_ratio_of_one_raises(frame):
    assert group_variants(word_occurrences(frame(DOCS_SCHEMA))).collect() == []
    with pytest.raises(ValueError, match="circles"):
        group_variants(frame("word string"), ratio=1)
