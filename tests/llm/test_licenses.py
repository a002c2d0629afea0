import random

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from churnmill.llm.fitting import SparseBinaryMatrix
from churnmill.llm.license_notices import NOTICE_TEMPLATES
from churnmill.llm.licenses import (
    UNKNOWN,
    default_model,
    features_of,
    generate_notice_variants,
    scan_licenses,
    train_license_model,
)
from churnmill.llm.queries import license_findings
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose

# These sentences are synthetic, and none of them appears in the model's training data.
LICENSE_PARAPHRASES = [
    ("The source is made available under an MIT license; see the LICENSE file.", "MIT"),
    ("Our widgets are open source software, licensed as MIT.", "MIT"),
    (
        "Use is subject to the Apache License 2.0, a copy of which is enclosed.",
        "Apache",
    ),
    ("All examples are provided under the Apache 2.0 license.", "Apache"),
    (
        "This program is free software under the GNU General Public License, version 2 or later.",
        "GPL",
    ),
    ("Copying is governed by the GNU GPL.", "GPL"),
    ("The library falls under the GNU Lesser General Public License.", "LGPL"),
    ("The server is covered by the GNU Affero General Public License.", "AGPL"),
    ("These files come under the Mozilla Public License 2.0.", "MPL"),
    ("The package carries a 3-clause BSD license.", "BSD"),
    ("Provided under the ISC license.", "ISC"),
    ("Photo by a reader, CC BY-SA 2.0.", "CC-BY-SA"),
    ("Articles may be reused under a Creative Commons Attribution License.", "CC-BY"),
    ("Lecture notes are shared under CC BY-NC-SA.", "CC-BY-NC"),
    ("The author has placed this text in the public domain.", "public-domain"),
    ("Copyright 2011 The Publisher, all rights reserved worldwide.", "proprietary"),
    ("He studied at MIT before he got his pilot's license.", UNKNOWN),
    ("Apache trout live in the streams of Arizona.", UNKNOWN),
    ("The restaurant is licensed to sell wine.", UNKNOWN),
    ("Seats in the public gallery are reserved for the press.", UNKNOWN),
    ("The film was released under a different title.", UNKNOWN),
    ("The House of Commons met in public.", UNKNOWN),
]


def predict_probabilities(paragraph):
    model = default_model()
    features = features_of(paragraph)
    logits = model.intercepts + model.weights[
        [name in features for name in model.features]
    ].sum(axis=0)
    return dict(zip(model.classes, np.exp(logits - np.logaddexp.reduce(logits))))


def test_classifier_is_accurate_and_calibrated_on_held_out_paragraphs():
    predictions = [
        (predict_probabilities(paragraph), family)
        for paragraph, family in generate_notice_variants(5, seed=1)
    ]
    accuracy = np.mean(
        [max(probs, key=probs.get) == family for probs, family in predictions]
    )
    assert accuracy > 0.97
    assert (
        abs(np.mean([max(probs.values()) for probs, _ in predictions]) - accuracy)
        < 0.02
    )


def test_detects_most_paraphrases_without_assigning_wrong_family(frame):
    results = scan_licenses(
        frame(DOCS_SCHEMA, *enumerate(text for text, _ in LICENSE_PARAPHRASES))
    ).collect()
    predictions = [(row.license, LICENSE_PARAPHRASES[row.doc_id][1]) for row in results]
    assert all(predicted in (family, UNKNOWN) for predicted, family in predictions)
    assert (
        sum(predicted == family != UNKNOWN for predicted, family in predictions) >= 12
    )


def test_detects_notices_at_any_position_without_false_positives(frame):
    cases = [
        (
            f"{prose(random.Random(1), 40_000)}.\nThis library is distributed under the MIT license.",
            "MIT",
        ),
        (
            "you can redistribute it and/or modify\nit under the terms of the GNU Lesser\nGeneral Public License",
            "LGPL",
        ),
        ("Photos: licensed under CC BY-SA 3.0", "CC-BY-SA"),
        (
            "Copyright 1999 Someone. All rights reserved. Licensed under the Apache License, Version 2.0",
            "Apache",
        ),
        ("© Someone. ALL RIGHTS RESERVED", "proprietary"),
        ("An MIT student got a license to fly an Apache.", UNKNOWN),
        ("Licensed under the Frobnitz Public License.", UNKNOWN),
        *((text, UNKNOWN) for text in EDGE_CASE_TEXTS),
    ]
    rows = [
        *enumerate(text for text, _ in cases),
        (2, cases[2][0]),
        (None, cases[4][0]),
    ]
    docs_df = frame(DOCS_SCHEMA, *rows).withColumn("words", lit("clash"))
    results = scan_licenses(docs_df).orderBy(asc_nulls_last("doc_id")).collect()
    assert [row.license for row in results] == [
        family for _, family in [*cases[:3], *cases[2:], cases[4]]
    ]
    assert results[0].notices[0].paragraph == 1 and results[-2].notices == []
    assert (
        abs(results[2].probability - predict_probabilities(cases[2][0])["CC-BY-SA"])
        < 1e-6
    )


def test_scan_matches_python_reference_implementation(frame):
    templates = {
        family: list(map(features_of, texts))
        for family, texts in NOTICE_TEMPLATES.items()
    }

    def total_weight(features) -> float:
        return sum(
            1
            / sum(
                any(name in template for template in family_templates)
                for family_templates in templates.values()
            )
            for name in features
        )

    texts = [
        text for text, _ in (*generate_notice_variants(2, seed=2), *LICENSE_PARAPHRASES)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        family, probability = max(
            predict_probabilities(text).items(), key=lambda item: item[1]
        )
        coverages = [
            total_weight(template & features_of(text)) / total_weight(template)
            for template in templates.get(family, ())
        ]
        if probability >= 0.5 and max(coverages, default=0) >= 0.6:
            expected[doc_id] = [
                (0, family, pytest.approx(probability), pytest.approx(max(coverages)))
            ]
    results = scan_licenses(frame(DOCS_SCHEMA, *enumerate(texts))).collect()
    assert {
        row.doc_id: row.notices for row in results if row.notices
    } == expected and len(expected) > 100


def test_handles_negated_dual_license_and_tied_notices(frame):
    texts = [
        "This code is not licensed under the MIT License",
        "The tool is no longer distributed under the GNU General Public License.",
        "Licensed under the MIT License or the Apache License",
        "Released under the ISC License.\nReleased under the ISC License",
    ]
    results = sorted(scan_licenses(frame(DOCS_SCHEMA, *enumerate(texts))).collect())
    assert [[notice.family for notice in row.notices] for row in results] == [
        [],
        [],
        ["MIT", "Apache"],
        ["ISC", "ISC"],
    ]
    assert (
        results[3].probability
        == results[3].notices[0].probability
        == results[3].notices[1].probability
    )


def test_detects_all_notices_in_sample_data_without_false_positives(spark, sample_dir):
    markers = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
    }
    markers["All rights reserved."] = "proprietary"
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    results = license_findings(spark, sample_dir).join(docs_df, "doc_id").collect()
    expected = [
        {family for marker, family in markers.items() if marker in row.text}
        for row in results
    ]
    assert (
        any(expected)
        and [{notice.family for notice in row.notices} for row in results] == expected
    )


def test_trains_new_license_family_from_labelled_data(frame):
    # The license and the labelled paragraphs are synthetic test data.
    notice = "Shared under the Frobnitz Community Terms"
    rng = random.Random(4)
    rows = [(f"{notice}, edition {n}", "Frobnitz") for n in range(40)] + [
        (None, "Frobnitz"),
        (notice, None),
    ]
    rows += [
        (f"The community {prose(rng, 6)}", rng.choice([UNKNOWN, "unlisted"]))
        for _ in range(40)
    ]
    model = train_license_model(
        frame("text string, family string", *rows, *rows),
        {"Frobnitz": [notice]},
        max_examples=70,
    )
    result_df = scan_licenses(
        frame(DOCS_SCHEMA, (1, f"Photos. {notice}."), (2, "The community met.")), model
    )
    assert {row.doc_id: row.license for row in result_df.collect()} == {
        1: "Frobnitz",
        2: UNKNOWN,
    }
    with pytest.raises(ValueError, match="five"):
        train_license_model(frame("text string, family string"))


def test_sparse_matrix_products_match_dense():
    rng = np.random.default_rng(0)
    dense = np.vstack([rng.random((6, 9)) < 0.3, np.zeros(9, bool)])
    sparse = SparseBinaryMatrix(list(map(np.flatnonzero, dense)), 9)
    right = rng.random((9, 3))
    left = rng.random((7, 3))
    assert np.allclose(sparse.times(right), dense @ right)
    assert np.allclose(sparse.transposed_times(left), dense.T @ left)


def test_empty_input_returns_no_rows(frame):
    assert scan_licenses(frame(DOCS_SCHEMA)).collect() == []
