"""Tests for fitting and applying the feature encoder."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from churnmill.operators import encoding
from churnmill.operators.encoding import (
    ColumnRoles,
    FeatureEncoder,
    FeatureEncoderModel,
)
from churnmill.queries.common import read_current_version, filter_train_split
from tests.comparing import sorted_rows
from tests.plans import get_physical_plan


@pytest.fixture
def encode(frame):
    def fit_and_transform(roles, dtype, train_values, values):
        encoder = FeatureEncoder(roles).fit(
            frame(f"x {dtype}", *((value,) for value in train_values))
        )
        return [
            row.features
            for row in encoder.transform(
                frame(f"x {dtype}", *((v,) for v in values))
            ).collect()
        ]

    return fit_and_transform


def test_binary_columns_drop_first_category(encode):
    assert encode(
        ColumnRoles(binary=["x"]), "string", ["Yes", "No"], ["No", "Yes", "Maybe"]
    ) == [[0], [1], [0]]
    assert encode(ColumnRoles(binary=["x"]), "string", ["No"], ["No", "Yes"]) == [
        [],
        [],
    ]


def test_categories_are_sorted_by_code_point_with_nulls_last(encode):
    vectors = encode(
        ColumnRoles(categorical=["x"]),
        "string",
        [None, "\U0001f4b3", "Ｚ", "b"],
        ["Ｚ", None, "z"],
    )
    assert vectors == [[0, 1, 0, 0], [0, 0, 0, 1], [0, 0, 0, 0]]


def test_scales_by_population_stddev_after_imputation(encode):
    vectors = encode(
        ColumnRoles(numeric=["x"]), "double", [1.0, None, 3.0], [1.0, math.nan, 3.0]
    )
    assert [z_score for (z_score,) in vectors] == [
        pytest.approx(-math.sqrt(1.5)),
        0,
        pytest.approx(math.sqrt(1.5)),
    ]


@pytest.mark.parametrize(
    "fit, expected", [([0.1, 0.1, 0.1, None], 2.0), ([None], 2.1), ([], 2.1)]
)
def test_constant_and_empty_columns_are_not_scaled(encode, fit, expected):
    assert encode(ColumnRoles(numeric=["x"]), "double", fit, [2.1]) == [
        [pytest.approx(expected)]
    ]


def test_numeric_strings_are_parsed_consistently_in_fit_and_transform(encode):
    assert encode(
        ColumnRoles(numeric=["x"]), "string", ["1", " 3 "], ["3", "12d", " "]
    ) == [[1], [0], [0]]


def test_join_based_vocabulary_lookup_matches_literal_lookup(
    spark, awkward_dir, monkeypatch
):
    df = read_current_version(spark, awkward_dir)
    state = FeatureEncoder().fit(filter_train_split(df)).state
    literal_rows = sorted_rows(
        FeatureEncoderModel(state).transform(df), "row_id", "features"
    )
    monkeypatch.setattr(encoding, "LITERAL_CATEGORIES", 6)
    assert (
        sorted_rows(FeatureEncoderModel(state).transform(df), "row_id", "features")
        == literal_rows
    )
    assert sorted_rows(
        FeatureEncoder().fit(filter_train_split(df)).state
    ) == sorted_rows(state)


def test_state_round_trips_through_dataframe_and_saved_pipeline(
    spark, awkward_dir, tmp_path
):
    df = read_current_version(spark, awkward_dir)
    pipeline = Pipeline(stages=[FeatureEncoder()]).fit(filter_train_split(df))
    (encoder,) = pipeline.stages
    assert (
        FeatureEncoderModel(encoder.to_frame().repartition(3)).features
        == encoder.features
    )

    pipeline.save(str(tmp_path / "pipeline"))
    reloaded_df = PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    assert sorted_rows(reloaded_df, "row_id", "features") == sorted_rows(
        encoder.transform(df), "row_id", "features"
    )


@pytest.mark.parametrize("literal_categories", [200, 2])
def test_sparse_vectors_match_dense_vectors(
    spark, awkward_dir, monkeypatch, literal_categories
):
    df = read_current_version(spark, awkward_dir)
    roles = ColumnRoles(
        ["gender", "partner"],
        ["tenure", "total_charges"],
        ["contract", "payment_method"],
    )
    dense_vectors = dict(
        FeatureEncoder(roles)
        .fit(filter_train_split(df))
        .transform(df)
        .select("row_id", "features")
        .collect()
    )
    monkeypatch.setattr(encoding, "LITERAL_CATEGORIES", literal_categories)
    encoded_df = (
        FeatureEncoder(roles, sparse=True).fit(filter_train_split(df)).transform(df)
    )
    sparse_vectors = dict(encoded_df.select("row_id", "features").collect())
    assert {
        row_id: vector.toArray().tolist() for row_id, vector in sparse_vectors.items()
    } == dense_vectors
    assert all(
        isinstance(vector, SparseVector) and len(vector.values) <= 6
        for vector in sparse_vectors.values()
    )
    assert encoded_df.columns == [
        *df.columns,
        "features",
    ] and "Python" not in get_physical_plan(encoded_df)


def test_mllib_trains_on_high_cardinality_categorical_column(spark, tmp_path):
    df = spark.range(200_000).selectExpr(
        "id",
        "string(id div 2) AS shop",
        "id % 7 AS noise",
        "int(id div 2 % 3 = 0) AS label",
    )
    encoder = FeatureEncoder(
        ColumnRoles(numeric=["noise"], categorical=["shop"]), sparse=True
    )
    Pipeline(stages=[encoder, LogisticRegression(maxIter=5)]).fit(df).save(
        str(tmp_path / "pipeline")
    )
    scored = (
        PipelineModel.load(str(tmp_path / "pipeline"))
        .transform(df.filter("id % 1000 = 1"))
        .collect()
    )
    assert all(row.prediction == row.label for row in scored)
    assert (scored[0].features.size, len(scored[0].features.values)) == (100_001, 2)
