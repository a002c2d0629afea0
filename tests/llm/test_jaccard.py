import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from churnmill.llm.components import connected_components
from churnmill.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_classes,
    prefix_signatures,
)
from churnmill.llm.queries import near_duplicates
from churnmill.llm.scratch import Scratch
from churnmill.llm.signature_tree import SignatureJoin
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    split_words,
)
from tests.plans import get_physical_plan


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, percent):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in itertools.combinations(doc_shingles, 2):
        overlap = len(a & b)
        if (
            None not in (id_a, id_b)
            and a
            and 100 * overlap >= percent * (len(a) + len(b) - overlap)
        ):
            low, high = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in doc_shingles
    )


def corpus():
    rng = random.Random(7)
    template = prose(rng, 150)
    chain = [prose(rng, 120)]
    boilerplate = prose(rng, 60)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = chain + [
        apply_random_edits(rng, template, rng.randrange(7)) for _ in range(90)
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randrange(14))}" for _ in range(40)]
    texts += [prose(rng, rng.randrange(1, 9), 2) for _ in range(40)]
    texts += [
        template.upper().replace("É", "é"),
        template.replace(" ", "\n\t"),
        prose(rng, 20_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (3, texts[8]), (4, prose(rng, 50)), (None, template)]


@pytest.mark.parametrize(
    ("width", "percent", "chunk_weight"),
    [(4, 85, 400_000), (4, 85, 4000), (5, 80, 9000)],
)
def test_clusters_match_brute_force(frame, width, percent, chunk_weight):
    rows = corpus()
    docs_df = frame(DOCS_SCHEMA, *rows).repartition(3).withColumn("size", lit("clash"))
    clusters_df = near_duplicate_classes(
        docs_df, width=width, percent=percent, chunk_weight=chunk_weight
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_clusters(
        rows, width, percent
    )


@pytest.mark.parametrize("percent", [40, 75, 80, 85, 100])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 400), 5000]:
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        overlap = -(-percent * union_size // 100)
        # Worst case: the unshared tokens are the rarest, so they push shared tokens out of the prefix.
        rarity = np.where(
            np.arange(union_size) < overlap, rng.integers(1, 64, union_size), 400
        )
        for split in (overlap, (overlap + union_size) // 2):
            left = np.arange(split)
            right = np.r_[:overlap, split:union_size]
            assert set(prefix_signatures(tokens[left], rarity[left], percent)) & set(
                prefix_signatures(tokens[right], rarity[right], percent)
            )


def test_near_duplicates_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert Counter(
        map(tuple, near_duplicates(spark, sample_dir).collect())
    ) == brute_force_clusters(rows, 4, 85)


def test_similarity_threshold_is_inclusive(frame):
    words = [f"w{n}" for n in range(20)]
    docs_df = frame(
        DOCS_SCHEMA,
        (1, " ".join(words)),
        (2, " ".join(words[:17])),
        (3, " ".join(words[4:])),
    )
    clusters_df = near_duplicate_classes(docs_df, width=1, percent=85)
    assert sorted(map(tuple, clusters_df.collect())) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 16, 3),
    ]


def test_deduplication_keeps_one_row_per_cluster(frame):
    rows = [
        (2, "a b c", 0),
        (1, "A  b c", 1),
        (1, "A  b c", 1),
        (3, None, 2),
        (4, None, 3),
        (None, "a b c", 4),
    ]
    deduped_df = drop_near_duplicates(frame(f"{DOCS_SCHEMA}, row int", *rows))
    assert sorted(deduped_df.collect(), key=lambda row: row[2]) == rows[2:]


def test_deduplication_skips_window_when_ids_are_unique(frame):
    deduped_df = drop_near_duplicates(
        frame(DOCS_SCHEMA, (1, "a b c"), (2, "a b c"), (3, "d"))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        1,
        3,
    ] and "Window" not in get_physical_plan(deduped_df)


def test_empty_input_returns_no_rows(frame):
    assert near_duplicate_classes(frame(DOCS_SCHEMA)).collect() == []


def test_signature_join_makes_about_one_comparison_per_near_duplicate_per_level():
    sets = [np.append(np.arange(100), 1000 + member) for member in range(1024)]
    join = SignatureJoin(sets, list(range(1024)), 85)
    assert len({join.root(member) for member in range(1024)}) == 1
    assert join.comparisons < 3 * 1024


def test_connected_components_on_long_shuffled_path(spark, frame):
    nodes = random.Random(1).sample(range(200), 200)
    with Scratch(spark) as scratch:
        roots_df = connected_components(
            frame("a long, b long", *itertools.pairwise(nodes), (500, 500)), scratch
        )
        assert sorted(map(tuple, roots_df.collect())) == [
            (node, 0) for node in range(1, 200)
        ]
