import itertools
import math
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from churnmill.llm import toxic_grammar
from churnmill.llm.queries import toxicity_scores
from churnmill.llm.toxic_grammar import AbuseMatcher, Tokens
from churnmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from churnmill.llm.transducers import Transducer
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

LABELS_SCHEMA = "doc_id long, toxic int"
# All abusive sentences in this module are synthetic test data.
SENTENCES = [
    ("You are an IDIOT.", ["targeted insult"], 1),
    ("Idiots, all of you", ["targeted insult"], 1),
    ("You are not an idiot!", ["negated targeted insult"], 0),
    ("It’s not raining. You’re a moron", ["targeted insult"], 1),
    ("She said that you are an idiot.", ["reported targeted insult"], 0),
    ("The note read “Stop. You loser.”", ["reported targeted insult"], 0),
    ("Bags of trash", ["insult"], 0),
    ("I will find you and kill you", ["targeted threat"], 1),
    ("I will never hurt you", ["negated targeted threat"], 0),
    ("This will kill the process for you", [], 0),
    ("Could you take out the trash?", [], 0),
    ("You are such useless trash", ["targeted insult"], 1),
    ("You are no idiot.", ["negated targeted insult"], 0),
    ("No, you are an idiot.", ["targeted insult"], 1),
    ("You can't be a moron", ["negated insult"], 0),
    ("You should go hang your coat", [], 0),
    ("We will hurt your family", ["targeted threat"], 1),
]


def test_composition_matches_running_transducers_sequentially():
    parity = Transducer.of(
        0, lambda state, bit: (state ^ bit, state ^ bit, 1 + bit), [0, 1]
    )
    delay = Transducer.of(0, lambda state, bit: (bit, state, 0.5 + state), [0, 1])
    bits = random.Random(0).choices([0, 1], k=50)
    intermediate = list(parity.run(bits))
    expected = [
        (output, weight * factor)
        for (_, weight), (output, factor) in zip(
            intermediate, delay.run(bit for bit, _ in intermediate)
        )
    ]
    assert list(parity.compose(delay).run(bits)) == expected


def test_composed_grammar_matches_applying_rules_sequentially():
    grammar = toxic_grammar.clause_grammar()
    rng = random.Random(1)
    token_kinds = list(grammar.arcs[0])
    for sequence in [
        *itertools.product(token_kinds, repeat=3),
        *(rng.choices(token_kinds, k=30) for _ in range(500)),
    ]:
        tokens = list(map(toxic_grammar.Token, sequence))
        factors = [[] for _ in sequence]
        for rule, state in toxic_grammar.RULES:
            for i, token in enumerate(tokens):
                state, tokens[i], factor = rule(state, token)
                factors[i].append(factor)
        assert list(grammar.run(sequence)) == list(zip(tokens, map(math.prod, factors)))


def test_matches_clauses_with_context():
    clauses_per_text = AbuseMatcher({}).clauses(
        Tokens.of([b"", *(text.encode() for text, _, _ in SENTENCES), b"", b'"'])
    )
    assert [[clause.pattern for clause in clauses] for clauses in clauses_per_text] == [
        [],
        *(case[1] for case in SENTENCES),
        [],
        [],
    ]


def test_default_model_uses_context_and_scores_edge_case_rows(frame):
    rows = [
        *enumerate([*(text for text, _, _ in SENTENCES), *EDGE_CASE_TEXTS]),
        (None, "fine"),
        (None, "fine"),
    ]
    scored = score_toxicity(
        frame(DOCS_SCHEMA, *rows).withColumn("score", lit("clash"))
    ).collect()
    assert [row.predicted for row in scored] == [case[2] for case in SENTENCES] + [
        0
    ] * (len(EDGE_CASE_TEXTS) + 2)
    assert all(0 < row.score < 1 for row in scored) and scored[7].clauses[0].terms == [
        "kill"
    ]


def test_trained_model_uses_context_even_at_end_of_very_long_text(
    spark, frame, sample_dir
):
    train_dir = Path(sample_dir).with_name("sf0.1")
    model = train_toxicity_model(
        *(
            spark.read.parquet(f"{train_dir}/{name}.parquet")
            for name in ("documents", "labels")
        )
    )
    texts = [
        *(text for text, _, _ in SENTENCES),
        f"{prose(random.Random(3), 200_000)}. You stupid idiot!",
    ]
    scored = score_toxicity(frame(DOCS_SCHEMA, *enumerate(texts)), model).collect()
    # "trash" appears only in toxic training documents, so this model flags it even without a target.
    expected = [
        int(toxic or patterns == ["insult"]) for _, patterns, toxic in SENTENCES
    ]
    assert [row.predicted for row in scored] == [*expected, 1]


def test_seed_word_learned_as_benign_is_flagged_only_when_targeted(frame):
    texts = [
        f"Note {n}: {'what a moron' if n % 4 == 0 else 'garbage collection is slow'}"
        for n in range(80)
    ]
    labels_df = frame(LABELS_SCHEMA, *((n, int(n % 4 == 0)) for n in range(80)))
    model = train_toxicity_model(frame(DOCS_SCHEMA, *enumerate(texts)), labels_df)
    scored = score_toxicity(
        frame(DOCS_SCHEMA, (1, "Garbage in, garbage out"), (2, "You are garbage")),
        model,
    ).collect()
    assert [(len(row.clauses), row.predicted) for row in scored] == [(0, 0), (1, 1)]


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    flipped_scores, baseline_scores = (
        sorted(toxicity_scores(spark, data_dir).collect())
        for data_dir in (str(tmp_path), sample_dir)
    )
    assert flipped_scores == baseline_scores


def test_detects_unseen_insults_by_learned_stem(frame):
    rng = random.Random(2)
    texts = [
        f"{prose(rng, 30)}{f' Zörgl{n} and zörgl{n}x' * (n % 5 == 0)}. {prose(rng, 30)}"
        for n in range(300)
    ]
    labels_df = frame(
        LABELS_SCHEMA,
        *((n, int(n % 5 == 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    )
    docs_df = frame(DOCS_SCHEMA, *enumerate(texts), (1, None))
    scored = score_toxicity(
        docs_df.filter("doc_id >= 200"), train_toxicity_model(docs_df, labels_df)
    ).collect()
    assert [row.predicted for row in scored] == [
        int(row.doc_id % 5 == 0) for row in scored
    ]


def test_held_out_accuracy_on_sample_meets_threshold(spark, sample_dir):
    scores_df = toxicity_scores(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    rows = scores_df.filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.92 * len(rows)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_falls_back_to_default_model_when_a_class_is_missing(frame, labels):
    assert (
        train_toxicity_model(
            frame(DOCS_SCHEMA, (1, "text")), frame(LABELS_SCHEMA, *labels)
        )
        == ToxicityModel()
    )
    assert score_toxicity(frame(DOCS_SCHEMA)).collect() == []
