"""Detect license notices in documents with a paragraph classifier and confirm them against templates.

The classifier is a logistic regression on word unigrams and bigrams with a class for "no known
license". It is trained on a bounded set of labeled paragraphs; inference runs entirely in Spark SQL.
"""

import functools
import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exp,
    explode_outer,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from churnmill.llm.fitting import SparseBinaryMatrix, minimize, softmax_loss
from churnmill.llm.license_notices import STOP_WORDS, HARD_NEGATIVES, NOTICE_TEMPLATES
from churnmill.llm.scratch import Scratch
from churnmill.operators.keyed import lookup_join
from churnmill.session import materialize
from churnmill.sources.datasets import create_local_df

UNKNOWN = "unknown"

# A line break ends a paragraph after a sentence or before a blank line; otherwise it only wraps the text.
# In "the MIT License or the Apache License", each license is classified as a separate paragraph.
_PARAGRAPH_BREAK = r"[.!?][ \t\r]*\n|\n[ \t\r]*\n| (?:or|and) (?<=icen[sc]e,? (?:or|and) )(?=(?:under )?the )"
_MIN_EXAMPLES = 8
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# Rows are keyed by id and text hash, so null and duplicate ids need no special handling.
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights by feature and class, where class 0 is ``UNKNOWN``, and each family's templates."""

    classes: list[str]
    features: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: list[tuple[str, dict[str, float]]]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return each row's ``doc_id``, most probable ``license``, its ``probability``, and all ``notices``.

    A paragraph is a notice if the classifier predicts a family with at least ``min_probability`` and its
    n-gram overlap with one of that family's templates is at least ``min_similarity``. N-grams are weighted
    inversely to the number of families that use them. A document with no notice, or with a null text, is
    ``unknown`` with a null probability. Ties go to the earliest notice. Texts are never truncated. Ids may
    be null or duplicated; every row is returned, and empty input gives empty output. Other columns are
    ignored, regardless of their names.
    """
    text = col(text_column)
    rows = docs.select(
        col(id_column).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )
    predictions = _classify_paragraphs(rows, model or default_model())
    confirmed = predictions.filter(
        (col("probability") >= min_probability) & (col("similarity") >= min_similarity)
    )
    notice = struct("paragraph", "family", "probability", "similarity")
    with Scratch(docs.sparkSession) as scratch:
        doc_notices = confirmed.groupBy(*_ROW_KEY).agg(
            sort_array(collect_list(notice)).alias("notices")
        )
        doc_notices = materialize(scratch.table(doc_notices))
    probabilities = col("notices.probability")
    best_notice = element_at(
        "notices", array_position(probabilities, array_max(probabilities)).cast("int")
    )
    return lookup_join(rows.select(*_ROW_KEY), doc_notices, _ROW_KEY).select(
        "doc_id",
        coalesce(best_notice["family"], lit(UNKNOWN)).alias("license"),
        best_notice["probability"].alias("probability"),
        coalesce("notices", array()).alias("notices"),
    )


def _classify_paragraphs(rows: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict each paragraph's license family. Those with no features are omitted: the intercept predicts unknown."""
    words = col("words")
    keywords = sorted(
        {
            word
            for feature in model.features
            for word in feature.split()
            if _is_informative_word(word)
        }
    )
    paragraphs = rows.select(
        *_ROW_KEY,
        posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "body"),
    )
    tokenized = paragraphs.select(
        *_ROW_KEY, "paragraph", F.split(lower("body"), _NON_WORD_PATTERN).alias("words")
    )

    def build_keyword_ngrams(word: Column, index: Column) -> Column:
        """Build n-grams only around keywords, since every feature contains one."""
        bigrams = concat(get(words, index - 1), lit(" "), word), concat(
            word, lit(" "), get(words, index + 1)
        )
        return when(word.isin(keywords), array(word, *bigrams))

    ngrams = array_distinct(
        flatten(array_compact(transform(words, build_keyword_ngrams)))
    )
    # explode_outer stops the optimizer from recomputing the n-grams in an inferred filter.
    paragraph_ngrams = tokenized.select(
        *_ROW_KEY, "paragraph", explode_outer(ngrams).alias("feature")
    )
    template_weights = [
        [template.get(feature, 0.0) for _, template in model.templates]
        for feature in model.features
    ]
    model_rows = zip(model.features, model.weights.tolist(), template_weights)
    model_df = create_local_df(
        rows.sparkSession,
        model_rows,
        "feature string, weights array<double>, shares array<double>",
    )
    # The bounded training set keeps the model small enough to broadcast. Duplicate rows must not double-count features.
    matches = (
        paragraph_ngrams.join(broadcast(model_df.select("feature")), "feature")
        .distinct()
        .join(broadcast(model_df), "feature")
    )
    logits = array(
        *(
            F.sum(col("weights")[k]) + intercept
            for k, intercept in enumerate(model.intercepts.tolist())
        )
    )
    similarities = array(
        *(F.sum(col("shares")[t]) for t in range(len(model.templates)))
    )
    scores = matches.groupBy(*_ROW_KEY, "paragraph").agg(
        logits.alias("logits"), similarities.alias("similarities")
    )

    max_logit = array_max("logits")
    family = element_at(
        lit(model.classes), array_position("logits", max_logit).cast("int")
    )
    probability = 1 / aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    predictions = scores.withColumns(
        {"family": family, "probability": F.round(probability, 9)}
    )
    template_families = lit([name for name, _ in model.templates])
    family_similarities = zip_with(
        template_families,
        "similarities",
        lambda name, similarity: when(name == col("family"), similarity),
    )
    return predictions.withColumn(
        "similarity", F.round(array_max(family_similarities), 9)
    )


def features_of(paragraph: str) -> frozenset[str]:
    """Return a paragraph's informative words and the bigrams that contain at least one."""
    words = re.findall(r"[^\W_]+", paragraph.lower())
    bigrams = (
        f"{left} {right}"
        for left, right in zip(words, words[1:])
        if _is_informative_word(left) or _is_informative_word(right)
    )
    return frozenset((*filter(_is_informative_word, words), *bigrams))


def _is_informative_word(word: str) -> bool:
    return len(word) > 1 and not word.isdigit() and word not in STOP_WORDS


def train_license_model(
    labeled_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICE_TEMPLATES,
    *,
    text_column: str = "text",
    family_column: str = "family",
    max_examples: int = 20_000,
) -> LicenseModel:
    """Train a model on at most ``max_examples`` distinct labeled paragraphs, sampled by hash.

    Families missing from ``templates`` are mapped to ``UNKNOWN``. Rows with a null text or family are
    dropped, as are duplicates. Raises ``ValueError`` if there are fewer than five examples.
    """
    pairs = labeled_df.select(
        col(text_column).alias("text"), col(family_column).alias("family")
    ).dropna()
    family = when(col("family").isin(list(templates)), col("family")).otherwise(UNKNOWN)
    examples = (
        pairs.withColumn("family", family)
        .distinct()
        .orderBy(xxhash64("text"), "family")
        .limit(max_examples)
    )
    return train_on_paragraphs(examples.collect(), templates)


def train_on_paragraphs(
    examples: Sequence[tuple[str, str]],
    templates: Mapping[str, Sequence[str]] = NOTICE_TEMPLATES,
    *,
    penalty: float = 0.1,
) -> LicenseModel:
    """Train a model on ``(paragraph, family)`` pairs, where the family may be ``UNKNOWN``.

    A fifth of the examples is held out to calibrate the logit temperature and the offset of the unknown
    class. The features are all template n-grams, plus any n-gram that occurs in at least eight examples.
    """
    if len(examples) < 5:
        raise ValueError("At least five labelled paragraphs are needed.")
    examples = random.Random(0).sample(examples, len(examples))
    classes = [UNKNOWN, *templates]
    example_ngrams = [features_of(paragraph) for paragraph, _ in examples]
    template_ngrams = [
        (family, features_of(text))
        for family, texts in templates.items()
        for text in texts
    ]
    counts = Counter(
        name
        for ngrams in (*example_ngrams, *(ngrams for _, ngrams in template_ngrams))
        for name in ngrams
    )
    template_vocab = frozenset().union(*(ngrams for _, ngrams in template_ngrams))
    features = sorted(
        name
        for name, count in counts.items()
        if count >= _MIN_EXAMPLES or name in template_vocab
    )
    feature_index = {name: index for index, name in enumerate(features)}
    # The last column is the intercept term.
    rows = [
        [
            *sorted(feature_index[name] for name in ngrams if name in feature_index),
            len(features),
        ]
        for ngrams in example_ngrams
    ]
    labels = np.array([classes.index(family) for _, family in examples])
    holdout_size = len(examples) // 5
    x_holdout, x_train = (
        SparseBinaryMatrix(split, len(features) + 1)
        for split in (rows[:holdout_size], rows[holdout_size:])
    )

    def training_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = softmax_loss(
            x_train.times(params.reshape(-1, len(classes))), labels[holdout_size:]
        )
        return (
            loss + penalty * (params @ params) / 2,
            x_train.transposed_times(gradient).ravel() + penalty * params,
        )

    weights = minimize(
        training_objective, np.zeros(x_train.width * len(classes)), steps=60
    ).reshape(-1, len(classes))
    logits = x_holdout.times(weights)
    unknown_mask = np.arange(len(classes)) == 0

    def calibration_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = softmax_loss(
            (1 + params[0]) * logits + params[1] * unknown_mask, labels[:holdout_size]
        )
        return (
            loss + params @ params / 2,
            np.array([(gradient * logits).sum(), gradient[:, 0].sum()]) + params,
        )

    scale_delta, offset = minimize(calibration_objective, np.zeros(2))
    weights *= 1 + scale_delta
    return LicenseModel(
        classes,
        features,
        weights[:-1],
        weights[-1] + offset * unknown_mask,
        _weight_template_features(template_ngrams),
    )


def _weight_template_features(
    templates: list[tuple[str, frozenset[str]]],
) -> list[tuple[str, dict[str, float]]]:
    """Weight each template's features inversely to the number of families that use them, normalized to sum to 1."""
    family_counts = Counter(
        name
        for _, name in {
            (family, name) for family, ngrams in templates for name in ngrams
        }
    )
    totals = [
        math.fsum(1 / family_counts[name] for name in ngrams) for _, ngrams in templates
    ]
    return [
        (family, {name: 1 / family_counts[name] / total for name in ngrams})
        for (family, ngrams), total in zip(templates, totals)
    ]


def generate_notice_variants(
    variants_per_text: int = 30, seed: int = 0
) -> Iterable[tuple[str, str]]:
    """Generate labeled paragraphs: reworded notices with surrounding text, negated notices, and hard negatives."""
    rng = random.Random(seed)
    vocab = sorted(
        {
            word
            for texts in NOTICE_TEMPLATES.values()
            for text in texts
            for word in re.findall(r"\w+", text.lower())
        }
    )
    prefixes = (
        "",
        "",
        "This work is ",
        "This software is ",
        "Copyright 2020 Example. ",
        "Content is ",
        "Code is ",
    )
    verbs = (
        "Licensed under",
        "Released under",
        "Distributed under",
        "Available under",
        "Published under",
    )

    def augment(text: str) -> str:
        text = re.sub("|".join(verbs), lambda _: rng.choice(verbs), text, flags=re.I)
        text = re.sub(
            r"\b\d\.\d\b|(?<=ersion )\d",
            lambda match: rng.choice([match[0], match[0], "2.0", "3.0", ""]),
            text,
        )
        return f"{rng.choice(prefixes)}{text}. {rng.choice(HARD_NEGATIVES) if rng.random() < 0.1 else ''}"

    for family, texts in NOTICE_TEMPLATES.items():
        # Open license notices often follow the proprietary boilerplate "All rights reserved", and override it.
        preambles = (
            ("",) if family == "proprietary" else ("", "", "", "All rights reserved. ")
        )
        yield from (
            (rng.choice(preambles) + augment(text), family)
            for text in texts
            for _ in range(variants_per_text)
        )
        for text in (text for text in texts if text.startswith(verbs)):
            for negation in rng.choices(
                ("not", "not", "never", "no longer"), k=variants_per_text // 2
            ):
                yield augment(f"{negation} {text}"), UNKNOWN
                # In a dual-license notice, the second license appears without its verb.
                yield augment(text.partition(" under ")[2].partition(",")[0]), family
    yield from (
        (augment(text), UNKNOWN)
        for text in HARD_NEGATIVES
        for _ in range(variants_per_text)
    )
    yield from (
        (" ".join(rng.sample(vocab, rng.randrange(7))), UNKNOWN)
        for _ in range(25 * variants_per_text)
    )


@functools.cache
def default_model() -> LicenseModel:
    """Return the cached model trained on the built-in notice templates. Training takes about a second."""
    return train_on_paragraphs(list(generate_notice_variants()))
