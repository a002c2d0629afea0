"""Feature encoding that is fitted on one dataset and applied unchanged to others.

The feature vector has three blocks. *binary* one-hot encodes two-valued columns, dropping each
column's first category, *numeric* holds mean-imputed, standardized values, and *categorical* holds
one indicator per category. Categories not seen during fitting are encoded as all zeros.

The vector is a dense array, or a sparse MLlib vector whose storage per row is independent of cardinality.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    from_json,
    isnull,
    least,
    lit,
    struct,
    to_json,
    var_pop,
)
from pyspark.sql.types import StructType

from churnmill.functions.values import one_hot, category_index, recode
from churnmill.operators.cleaning import as_number
from churnmill.operators.keyed import lookup_join, top_per_key
from churnmill.operators.ordered import position, scan_groups
from churnmill.operators.profile import unpivot_by_type
from churnmill.schema import ADD_ON_COUNT, NUMERIC_FEATURES
from churnmill.session import materialize, materialize_as_table
from churnmill.sources.datasets import create_local_df

# Vocabularies up to this size are inlined as literals and searched linearly; larger ones use a join.
LITERAL_CATEGORIES = 200

STATE_SCHEMA = "feature_no int, block string, column_name string, category string, mean double, scale double"
_COUNTED_SCHEMA = f"{STATE_SCHEMA}, row_count bigint"


@dataclass(frozen=True)
class ColumnRoles:
    """The input columns of each feature block, in vector order."""

    binary: Sequence[str] = ()
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.binary, *self.numeric, *self.categorical]


CHURN_ROLES = ColumnRoles(
    binary=(
        "gender",
        "senior_citizen",
        "partner",
        "dependents",
        "phone_service",
        "paperless_billing",
    ),
    numeric=(*NUMERIC_FEATURES, ADD_ON_COUNT),
    categorical=(
        "contract",
        "device_protection",
        "internet_service",
        "multiple_lines",
        "online_backup",
        "online_security",
        "payment_method",
        "streaming_movies",
        "streaming_tv",
        "tech_support",
    ),
)


class Feature(NamedTuple):
    """One element of the feature vector: a category indicator, or a numeric column with its mean and scale."""

    block: str
    column_name: str
    category: str | None = None
    mean: float | None = None
    scale: float | None = None


class EncodedColumn(NamedTuple):
    """A column's range in the feature vector: start index, size, and features (None for a large vocabulary)."""

    block: str
    name: str
    first: int
    size: int
    features: tuple[Feature, ...] | None

    @property
    def categories(self) -> list[str | None]:
        return [feature.category for feature in self.features]


class FeatureEncoder(Estimator):
    """Learns categories, means and scales in one pass, at any cardinality. Usable in an MLlib ``Pipeline``.

    With ``sparse``, the model outputs ``features`` as sparse vectors that any MLlib estimator accepts.
    """

    def __init__(self, roles: ColumnRoles = CHURN_ROLES, sparse: bool = False):
        super().__init__()
        self.roles, self.sparse = roles, sparse

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        roles = self.roles
        stats_df = materialize(_compute_column_stats(dataset, roles))
        blocks = {
            name: block
            for block in ("binary", "numeric", "categorical")
            for name in getattr(roles, block)
        }
        head_rows = _collect_column_heads(stats_df)
        numeric_features = {
            name: _numeric_feature(name, *head_rows[name]) for name in roles.numeric
        }
        return _build_encoder_model(
            blocks, numeric_features, stats_df, head_rows, roles.binary, self.sparse
        )


def _compute_column_stats(rows: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute one row of statistics per category of each string column, and one per numeric column."""
    return (
        unpivot_by_type(rows, roles.columns, roles.numeric)
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("row_count"),
            avg("amount").alias("average"),
            # Imputed values equal the mean, so they add to the row count but not to the squared deviations.
            (var_pop("amount") * F.count("amount") / F.count("*")).alias("variance"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
        )
    )


def _numeric_feature(name: str, row: Row | None = None) -> Feature:
    if row is None or row.average is None:
        return Feature("numeric", name, mean=0.0, scale=1.0)
    if row.lowest == row.highest:
        return Feature("numeric", name, mean=row.lowest, scale=1.0)
    return Feature(
        "numeric", name, mean=row.average, scale=math.sqrt(row.variance) or 1.0
    )


def _category_order() -> list[Column]:
    return [isnull("category"), col("category")]


def _collect_column_heads(stats_df: DataFrame) -> dict[str, list[Row]]:
    """Collect each column's first ``LITERAL_CATEGORIES + 1`` rows in order. The extra row marks a large vocabulary."""
    head_rows = defaultdict(list)
    head_df = top_per_key(
        stats_df, ["column_name"], _category_order(), LITERAL_CATEGORIES + 1, "rank"
    )
    for row in sorted(head_df.collect(), key=lambda row: row.rank):
        head_rows[row.column_name].append(row)
    return head_rows


def _count_large_vocabularies(
    stats_df: DataFrame, head_rows: dict[str, list[Row]]
) -> dict[str, int]:
    """Return the category count of each column whose vocabulary is too large to inline."""
    large_cols = [
        name for name, rows in head_rows.items() if len(rows) > LITERAL_CATEGORIES
    ]
    return (
        dict(
            stats_df.filter(col("column_name").isin(large_cols))
            .groupBy("column_name")
            .count()
            .collect()
        )
        if large_cols
        else {}
    )


def _build_encoder_model(
    blocks: dict[str, str],
    numeric_features: dict[str, Feature],
    stats_df: DataFrame,
    head_rows: dict[str, list[Row]],
    drop_first_cols: Collection[str],
    sparse: bool,
) -> "FeatureEncoderModel":
    """Build a model from ``numeric_features`` and the categories in ``stats_df``, in the column order of ``blocks``."""
    large_vocab_sizes, columns, state_rows, offsets, width = (
        _count_large_vocabularies(stats_df, head_rows),
        [],
        [],
        {},
        0,
    )
    for name, block in blocks.items():
        num_dropped = int(name in drop_first_cols)
        if name in large_vocab_sizes:
            column, offsets[name] = (
                EncodedColumn(
                    block, name, width, large_vocab_sizes[name] - num_dropped, None
                ),
                width - num_dropped - 1,
            )
        else:
            counts = {
                Feature(block, name, row.category): row.row_count
                for row in head_rows[name][num_dropped:]
            }
            counts = (
                {numeric_features[name]: None} if name in numeric_features else counts
            )
            column = EncodedColumn(block, name, width, len(counts), tuple(counts))
            state_rows += [
                (width + i, *feature, count)
                for i, (feature, count) in enumerate(counts.items())
            ]
        columns += [column] if column.size else []
        width += column.size
    state = create_local_df(stats_df.sparkSession, state_rows, _COUNTED_SCHEMA)
    if large_vocab_sizes:
        name, rank = col("column_name"), col("rank")
        large_vocab_df = stats_df.filter(name.isin(list(large_vocab_sizes))).select(
            name, "category", "row_count"
        )
        ranked_df = scan_groups(
            large_vocab_df, ["column_name"], _category_order(), rank=position()
        )
        ranked_df = ranked_df.filter((rank > 1) | ~name.isin(list(drop_first_cols)))
        index_cols = {
            "feature_no": (recode(name, offsets) + rank).cast("int"),
            "block": recode(name, blocks),
        }
        state = materialize_as_table(
            state.unionByName(
                ranked_df.withColumns(index_cols).drop("rank"), allowMissingColumns=True
            )
        )
    return FeatureEncoderModel(state, sparse, columns)


class FeatureEncoderModel(Model, MLReadable, MLWritable):
    """Fitted feature encoder. ``transform`` adds ``features`` using only built-in expressions.

    ``state`` is a DataFrame with one row per feature, so it need not fit in driver memory. Small
    vocabularies are inlined in the query plan as literals, and large ones are joined.
    """

    def __init__(
        self,
        state: DataFrame,
        sparse: bool = False,
        columns: list[EncodedColumn] | None = None,
    ):
        super().__init__()
        self.state = state
        self.sparse = sparse
        self._known_columns = columns

    @cached_property
    def columns(self) -> list[EncodedColumn]:
        """The columns that contribute at least one feature, in vector order."""
        if self._known_columns is not None:
            return self._known_columns
        head_rows = _collect_column_heads(self.state)
        columns = []
        large_vocab_sizes = _count_large_vocabularies(self.state, head_rows)
        for name, rows in head_rows.items():
            features = None if name in large_vocab_sizes else tuple(map(_feature, rows))
            columns.append(
                EncodedColumn(
                    rows[0].block,
                    name,
                    rows[0].feature_no,
                    large_vocab_sizes.get(name, len(rows)),
                    features,
                )
            )
        return sorted(columns, key=lambda column: column.first)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(column.size for column in self.columns)

    @property
    def features(self) -> list[Feature]:
        """All features, collected to the driver in vector order. Use ``features_at`` to fetch a subset."""
        return [
            _feature(row)
            for row in sorted(self.state.collect(), key=lambda row: row.feature_no)
        ]

    def features_at(self, indices: Iterable[int]) -> dict[int, Feature]:
        """Return the features at the given vector indices."""
        features_by_index = {
            c.first + i: feature
            for c in self.columns
            for i, feature in enumerate(c.features or ())
        }
        indices = set(indices)
        if missing_indices := indices - features_by_index.keys():
            indices_df = create_local_df(
                self.state.sparkSession, zip(missing_indices), "feature_no int"
            )
            features_by_index |= {
                row.feature_no: _feature(row)
                for row in self.state.join(indices_df, "feature_no").collect()
            }
        return {index: features_by_index[index] for index in indices}

    def numeric_features(self) -> list[Feature]:
        return [
            column.features[0] for column in self.columns if column.block == "numeric"
        ]

    def splittable(self, min_rows: int) -> "FeatureEncoderModel":
        """Return a model with only numeric features and non-null categories seen in at least ``min_rows`` training rows."""
        frequent_df = self.state.filter(
            col("category").isNotNull() & (col("row_count") >= min_rows)
        )
        blocks = {column.name: column.block for column in self.columns}
        numeric_features = {
            feature.column_name: feature for feature in self.numeric_features()
        }
        return _build_encoder_model(
            blocks,
            numeric_features,
            frequent_df,
            _collect_column_heads(frequent_df),
            (),
            self.sparse,
        )

    def locate(
        self, rows: DataFrame, column: EncodedColumn, temp_col: str
    ) -> tuple[DataFrame, Column]:
        """Return a DataFrame and an expression on it for each value's one-based category index, or 0 if unknown.

        For a large vocabulary, the returned DataFrame has the additional column ``temp_col``.
        """
        category = col(column.name).cast("string")
        if column.features:
            return rows, category_index(column.categories, category).cast("int")
        vocabulary_df = self.state.filter(col("column_name") == column.name)
        lookup_df = vocabulary_df.select(
            "category", col("feature_no") - column.first + 1
        ).toDF("_text", temp_col)
        return lookup_join(
            rows.withColumn("_text", category), lookup_df, ["_text"]
        ).drop("_text"), coalesce(temp_col, lit(0))

    def with_indicators(
        self, rows: DataFrame, block: str, name: str, dtype: str = "int"
    ) -> DataFrame:
        """Add the block's one-hot indicators as the array column ``name``."""
        arrays = [array().cast(f"array<{dtype}>")]
        temp_cols = []
        for column in (column for column in self.columns if column.block == block):
            temp_cols.append(f"_position_{len(temp_cols)}")
            rows, category_idx = self.locate(rows, column, temp_cols[-1])
            arrays.append(one_hot(category_idx, column.size, dtype))
        return rows.withColumn(name, concat(*arrays)).drop(*temp_cols)

    def with_sparse_vector(self, rows: DataFrame, name: str = "features") -> DataFrame:
        """Add all three blocks as the sparse MLlib vector ``name``, which has at most one entry per column."""
        entries, temp_cols = [], []
        for column in self.columns:
            if column.block == "numeric":
                index = lit(column.first)
                value = standardized(rows, column.features[0])
            else:
                temp_cols.append(f"_position_{len(temp_cols)}")
                rows, category_idx = self.locate(rows, column, temp_cols[-1])
                index = category_idx + column.first - 1
                value = least(category_idx, lit(1)).cast("double")
            entries.append(struct(index.alias("index"), value.alias("value")))
        entry_array = array(*entries).cast("array<struct<index: int, value: double>>")
        rows = rows.withColumn(
            "_entries", F.filter(entry_array, lambda entry: entry["value"] != 0)
        )
        vector = _sparse_vector(
            self.width, col("_entries.index"), col("_entries.value")
        )
        vector = vector.alias(name, metadata={"ml_attr": {"num_attrs": self.width}})
        return rows.drop(name).select("*", vector).drop("_entries", *temp_cols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.sparse:
            return self.with_sparse_vector(dataset)
        numeric_array = array(
            *(standardized(dataset, feature) for feature in self.numeric_features())
        )
        for block in ("binary", "categorical"):
            dataset = self.with_indicators(dataset, block, f"_{block}", "double")
        features = concat("_binary", numeric_array, "_categorical")
        return dataset.withColumn("features", features).drop("_binary", "_categorical")

    def to_frame(self) -> DataFrame:
        """Return the state as a DataFrame with one row per feature, which can be passed back to the constructor."""
        return self.state.select("feature_no", *Feature._fields)

    def write(self) -> MLWriter:
        return _EncoderModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncoderModelReader()


def _feature(row: Row) -> Feature:
    return Feature(*(row[name] for name in Feature._fields))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, which keeps doubles exact. Spark has no built-in function for this."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


class _EncoderModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"sparse": self.instance.sparse}
        )
        self.instance.state.write.parquet(f"{path}/state")


class _EncoderModelReader(MLReader):
    def load(self, path: str) -> FeatureEncoderModel:
        sparse = DefaultParamsReader.loadMetadata(path, self.sparkSession).get(
            "sparse", False
        )
        return FeatureEncoderModel(
            self.sparkSession.read.parquet(f"{path}/state"), sparse
        )


def filled(rows: DataFrame, feature: Feature) -> Column:
    """Return the numeric value, imputing the fitted mean where it is null, NaN or infinite."""
    return coalesce(as_number(rows, feature.column_name), lit(feature.mean))


def standardized(rows: DataFrame, feature: Feature) -> Column:
    """Return the z-score of the imputed value, using the fitted mean and scale."""
    return (filled(rows, feature) - feature.mean) / feature.scale
