"""Toxicity scoring based on the clauses matched by a weighted pattern grammar.

Training learns two things from labels: a lexicon of which words and stems are insults, and a logistic
regression that maps a text's clause weights to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, pmod, when, xxhash64

from churnmill.llm.fitting import minimize
from churnmill.llm.scratch import Scratch
from churnmill.llm.texts import distinct, concat_ranges, slice_batches, encode_utf8
from churnmill.llm.toxic_grammar import (
    SEED_INSULTS,
    Clause,
    AbuseMatcher,
    Tokens,
    candidate_lexicon_entries,
    normalize_word,
)
from churnmill.operators.keyed import latest_per_key

_NUM_FOLDS = 4
# Minimum log-likelihood ratio (against the toxic base rate) and odds ratio for a lexicon entry.
_MIN_EVIDENCE = 7.0
_MIN_ODDS_RATIO = 12.0
# Untrained defaults: a single targeted insult or threat makes a text toxic. See ``_clause_features``.
_PRIOR_COEFFICIENTS = (-4.0, 2.2, 0.0, 0.0, 0.0, 1.0)
_CLAUSES_TYPE = pa.list_(
    pa.struct(
        [
            ("pattern", pa.string()),
            ("terms", pa.list_(pa.string())),
            ("weight", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights and the logistic regression coefficients for the clause features."""

    insults: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``score``, ``predicted`` and the matched ``clauses``.

    ``score`` ranges from 0 to 1, and ``predicted`` is 1 if it is at least 0.5. The score depends only on
    the text, which is never truncated. Null text is treated as empty and scores like any text without a
    match. Ids must be integers; null and duplicate ids are passed through. Empty input produces empty
    output, and there is no shuffle. Other columns are ignored, regardless of their names.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        encode_utf8(text_column).alias("text"),
    )
    schema = "doc_id long, score double, clauses array<struct<pattern: string, terms: array<string>, weight: double>>"
    scored = texts.mapInArrow(
        partial(
            _score_batches,
            matcher=AbuseMatcher(model.insults),
            coefficients=model.coefficients,
        ),
        schema,
    )
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "clauses",
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled ids, sampled by hash. The lexicon size is not capped.

    Labels other than 0 and 1 are ignored. Examples are deduplicated by id and by text, and count as toxic
    if any duplicate is labelled toxic. The default model is returned unless both classes are present.

    The coefficients are fitted on out-of-fold features: each example is matched with a lexicon built from
    the other folds, because a lexicon's performance on its own training texts is optimistically biased.
    """
    valid_labels = labels.select(
        col(id_column).alias("doc_id"), col(label_column).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select(
        col(id_column).alias("doc_id"), encode_utf8(text_column).alias("text")
    )
    texts = texts.join(broadcast(sample), "doc_id")
    with Scratch(docs.sparkSession) as scratch:
        examples = latest_per_key(
            texts.withColumn("hash", xxhash64("text")), ["hash"], ["label"]
        )
        examples = scratch.table(
            examples.select(
                pmod("hash", lit(_NUM_FOLDS)).alias("fold"), "label", "text"
            )
        )
        class_counts = np.zeros((_NUM_FOLDS, 2))
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            class_counts[fold, label] = count
        if not class_counts.sum(axis=0).all():
            return ToxicityModel()
        entries, doc_freqs = _candidates(examples, class_counts.sum(axis=0))
        lexicons = [
            _build_lexicon(
                entries,
                doc_freqs.sum(axis=1) - doc_freqs[:, fold],
                class_counts.sum(axis=0) - class_counts[fold],
            )
            for fold in range(_NUM_FOLDS)
        ]
        featurize = partial(
            _featurize_batches, matchers=[AbuseMatcher(lexicon) for lexicon in lexicons]
        )
        feature_rows = sorted(
            examples.mapInArrow(featurize, "label int, summary array<double>").collect()
        )
    return ToxicityModel(
        _build_lexicon(entries, doc_freqs.sum(axis=1), class_counts.sum(axis=0)),
        _fit_logistic_regression(feature_rows),
    )


def _candidates(
    examples: DataFrame, class_counts: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the seed insults and toxic-skewed entries, with their document frequencies by fold and label."""

    def sum_doc_freq(label: int, fold: int | None = None) -> Column:
        condition = (col("label") == label) & (
            lit(True) if fold is None else col("fold") == fold
        )
        return F.sum(when(condition, col("texts")).otherwise(0))

    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "fold int, label int, entry string, texts long"
    )
    fold_label_counts = array(
        *(sum_doc_freq(label, fold) for fold in range(_NUM_FOLDS) for label in (0, 1))
    )
    entry_counts = partial_counts.groupBy("entry").agg(
        sum_doc_freq(0).alias("clean"),
        sum_doc_freq(1).alias("toxic"),
        fold_label_counts.alias("cells"),
    )
    # An entry's ratio may be lower overall than in some folds, so this threshold is looser than the lexicon's.
    is_toxic_skewed = (
        col("toxic") / class_counts[1]
        > _MIN_ODDS_RATIO / 3 * col("clean") / class_counts[0]
    )
    rows = sorted(
        entry_counts.filter(
            (col("toxic") > 2) & is_toxic_skewed | col("entry").isin(SEED_INSULTS)
        ).collect()
    )
    return [row.entry for row in rows], np.array(
        [row.cells for row in rows], float
    ).reshape(-1, _NUM_FOLDS, 2)


def _build_lexicon(
    entries: list[str], doc_freqs: np.ndarray, class_counts: np.ndarray
) -> dict[str, float]:
    """Select the entries that are significantly more frequent in toxic texts, weighted by log odds ratio.

    A seed insult gets weight 0 if it appears in far fewer toxic texts than would be expected of a real
    insult, given its frequency in clean texts.
    """
    if not class_counts.all():
        return {}
    class_priors = class_counts / class_counts.sum()
    expected = doc_freqs.sum(axis=1, keepdims=True) * class_priors
    log_likelihood_ratios = (
        doc_freqs * np.log(np.maximum(doc_freqs, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=1)
    clean_rates, toxic_rates = ((doc_freqs + class_priors) / class_counts).T
    ratios = toxic_rates / clean_rates
    selected_indices = np.flatnonzero(
        (log_likelihood_ratios >= _MIN_EVIDENCE) & (ratios >= _MIN_ODDS_RATIO)
    )
    expected_if_insult = (
        _MIN_ODDS_RATIO * doc_freqs[:, 0] * class_counts[1] / class_counts[0]
    )
    benign_indices = np.flatnonzero(
        (expected_if_insult >= _MIN_EVIDENCE)
        & (doc_freqs[:, 1] < expected_if_insult / 4)
    )
    benign_seeds = {
        entries[i]: 0.0 for i in benign_indices if entries[i] in SEED_INSULTS
    }
    return benign_seeds | {entries[i]: math.log(ratios[i]) for i in selected_indices}


def _clause_features(clauses: list[Clause], words: int) -> list[float]:
    """Build a text's feature vector: an intercept followed by five log-scaled features.

    These are the total weight, maximum weight and count of the asserted clauses, the word count (0 if
    no clause is asserted), and the total weight of the negated and reported clauses.
    """
    weights = [clause.weight for clause in clauses if clause.is_asserted]
    unasserted_weight = sum(
        clause.weight for clause in clauses if not clause.is_asserted
    )
    return [
        1.0,
        *map(
            math.log1p,
            (
                sum(weights),
                max(weights, default=0),
                len(weights),
                words * bool(weights),
                unasserted_weight,
            ),
        ),
    ]


def _fit_logistic_regression(feature_rows: list) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards the prior so that a few labels can't override it."""
    features = np.array([row.summary for row in feature_rows])
    labels = np.array([row.label for row in feature_rows])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ coefficients
        delta = coefficients - _PRIOR_COEFFICIENTS
        loss = (np.logaddexp(0, margins) - labels * margins).sum() + delta @ delta / 2
        return loss, (_sigmoid(margins) - labels) @ features + delta

    return tuple(minimize(objective, np.array(_PRIOR_COEFFICIENTS)).tolist())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _group_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Tokens]]:
    """Yield the tokenized examples of each batch slice, grouped by fold and label."""
    for batch, texts in slice_batches(batches, 8 << 20):
        keys = list(zip(batch["fold"].to_pylist(), batch["label"].to_pylist()))
        for group_key in set(keys):
            yield *group_key, Tokens.of(
                [text for text, key in zip(texts, keys) if key == group_key]
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of each word and stem, by fold and label."""
    for fold, label, tokens in _group_by_fold_and_label(batches):
        entries_by_word = pa.array(
            [
                candidate_lexicon_entries(normalize_word(segment))
                for segment in tokens.vocabulary
            ],
            pa.list_(pa.string()),
        )
        entries = entries_by_word.values.dictionary_encode()
        offsets = entries_by_word.offsets.to_numpy()
        doc_indices = np.repeat(
            np.arange(len(tokens.bounds) - 1), np.diff(tokens.bounds) // 2
        )
        doc_indices, word_codes = np.divmod(
            distinct(doc_indices * len(entries_by_word) + tokens.codes[1::2]),
            len(entries_by_word),
        )
        entry_counts, num_entries = np.diff(offsets)[word_codes], len(
            entries.dictionary
        )
        entry_codes = entries.indices.to_numpy()[
            np.repeat(offsets[word_codes], entry_counts) + concat_ranges(entry_counts)
        ]
        doc_freqs = np.bincount(
            distinct(np.repeat(doc_indices, entry_counts) * num_entries + entry_codes)
            % num_entries,
            minlength=num_entries,
        )
        key_columns = [np.full(num_entries, value, np.int32) for value in (fold, label)]
        counts_batch = pa.record_batch(
            [*key_columns, entries.dictionary, doc_freqs],
            ["fold", "label", "entry", "texts"],
        )
        yield counts_batch.filter(doc_freqs > 0)


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], matchers: list[AbuseMatcher]
) -> Iterator[pa.RecordBatch]:
    for fold, label, tokens in _group_by_fold_and_label(batches):
        features = list(
            map(
                _clause_features,
                matchers[fold].clauses(tokens),
                np.diff(tokens.bounds) // 2,
            )
        )
        yield pa.record_batch(
            [np.full(len(features), label, np.int32), pa.array(features)],
            ["label", "summary"],
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    matcher: AbuseMatcher,
    coefficients: tuple[float, ...],
) -> Iterator[pa.RecordBatch]:
    for batch, texts in slice_batches(batches):
        tokens = Tokens.of(texts)
        clauses = matcher.clauses(tokens)
        margins = (
            np.array(list(map(_clause_features, clauses, np.diff(tokens.bounds) // 2)))
            * coefficients
        ).sum(axis=1)
        columns = [batch["doc_id"], _sigmoid(margins), pa.array(clauses, _CLAUSES_TYPE)]
        yield pa.record_batch(columns, ["doc_id", "score", "clauses"])
