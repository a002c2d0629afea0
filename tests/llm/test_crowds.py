"""Large groups of synthetic texts near the similarity threshold: full recall with few comparisons and little shuffle."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnmill.llm import crowds
from churnmill.llm.jaccard import near_duplicate_classes
from churnmill.llm.scratch import Scratch
from churnmill.llm.signature_tree import SignatureJoin
from churnmill.llm.texts import shingle_sets
from tests.llm.corpora import DOCS_SCHEMA, apply_random_edits, prose
from tests.llm.test_jaccard import brute_force_clusters


def form_letters(rng: random.Random, count: int, choices: int = 10**9) -> list[str]:
    """Fill a 300-word template's seven placeholders at random. Texts match at 85% if two placeholders agree."""
    words = prose(rng, 300).split(" ")
    return [
        " ".join(
            f"fill{rng.randrange(choices)}" if i % 40 == 39 else word
            for i, word in enumerate(words)
        )
        for _ in range(count)
    ]


def scattered_edits(rng: random.Random, count: int) -> list[str]:
    """Generate copies of a 300-word text with five random edits each. Copies match only if edit positions coincide."""
    template = prose(rng, 300)
    return [apply_random_edits(rng, template, 5) for _ in range(count)]


@pytest.fixture
def moved(monkeypatch) -> list[int]:
    """Record how many signatures each large-group search shuffles to cells."""
    counts = []

    def spy_cells(*args, original=crowds._cells):
        cells_df = original(*args)
        counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(crowds, "_cells", spy_cells)
    return counts


@settings(max_examples=300, deadline=None)
@given(
    members=st.lists(
        st.tuples(st.sets(st.integers(0, 14)), st.integers(0, 30), st.booleans()),
        min_size=1,
    ),
    template=st.sets(st.integers(0, 20)),
    percent=st.sampled_from([1, 40, 60, 85, 100]),
    across=st.booleans(),
)
def test_signature_join_matches_brute_force_for_any_template(
    members, template, percent, across
):
    sets, labels, sides = zip(*members)
    roots = {label: label for label in labels}
    for (a, label_a, side_a), (b, label_b, side_b) in itertools.combinations(
        members, 2
    ):
        if (
            a
            and 100 * len(a & b) >= percent * len(a | b)
            and not (across and side_a == side_b)
        ):
            low, high = sorted((roots[label_a], roots[label_b]))
            roots = {
                label: low if root == high else root for label, root in roots.items()
            }
    token_counts = Counter(token for tokens in sets for token in tokens ^ template)
    shared = [
        np.array([token for token in tokens ^ template if token_counts[token] > 1], int)
        for tokens in sets
    ]
    private = [
        len(tokens ^ template) - len(shared_tokens)
        for tokens, shared_tokens in zip(sets, shared)
    ]
    sizes = list(map(len, sets))
    join = SignatureJoin(
        shared,
        labels,
        percent,
        sizes=sizes,
        private=private,
        sides=sides if across else None,
    )
    assert dict(join.links()) == {
        label: root for label, root in roots.items() if label != root
    }


@pytest.mark.parametrize(
    ("crowd", "most"), [(form_letters, 1000), (scattered_edits, 150_000)]
)
def test_signature_join_prunes_most_below_threshold_pairs(crowd, most):
    sets = shingle_sets([text.encode() for text in crowd(random.Random(1), 1000)], 4)
    assert SignatureJoin(sets, range(1000), 85).comparisons < most


def test_templated_texts_that_cannot_match_are_not_shuffled(frame, moved):
    docs_df = frame(DOCS_SCHEMA, *enumerate(form_letters(random.Random(2), 600)))
    clusters_df = near_duplicate_classes(
        docs_df, width=4, percent=85, chunk_weight=8000
    )
    assert clusters_df.filter("doc_id = component_id").count() == 600 and moved == [0]


def test_finds_all_rare_matches_across_chunks_of_large_groups(frame, moved):
    rng = random.Random(3)
    texts = form_letters(rng, 300, choices=60) + scattered_edits(rng, 300)
    rows = [
        *enumerate(texts),
        (0, apply_random_edits(rng, texts[-1], 1)),
        (5, texts[5]),
    ]
    expected = brute_force_clusters(rows, 4, 85)
    assert 100 < len({component for _, _, component in expected}) < 550
    clusters_df = near_duplicate_classes(
        frame(DOCS_SCHEMA, *rows).repartition(3), width=4, percent=85, chunk_weight=8000
    )
    assert Counter(map(tuple, clusters_df.collect())) == expected and moved[0] > 0


def test_large_group_with_empty_first_chunk_needs_no_template(spark, frame):
    rows = [
        (7, 1, 1, True, b"a b c d"),
        (7, 2, 2, False, b"a b c d e"),
        (7, 2, 3, False, b"a b x y"),
    ]
    members_df = frame(
        "leader long, chunk long, label long, settled boolean, text binary", *rows
    )
    with Scratch(spark) as scratch:
        assert list(
            map(
                tuple,
                crowds.link_large_groups(members_df, 1, 80, 100, scratch).collect(),
            )
        ) == [(2, 1)]
