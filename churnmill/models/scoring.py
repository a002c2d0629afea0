"""Score batch and streaming DataFrames with saved tree models.

Inputs are cleaned and encoded in the JVM; only tree traversal runs in Python, on Arrow batches.
As nested CASE expressions, a few hundred trees would exceed Spark's codegen method size limit
and take longer to compile than to run. Scoring never shuffles.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, inline, lit, posexplode, struct

from churnmill.functions import metrics
from churnmill.functions.labels import is_churner, is_labelled
from churnmill.functions.values import category_index
from churnmill.models import shapley
from churnmill.models.batches import Forest, as_matrix, logistic, find_leaf_nodes
from churnmill.models.ensemble import Node, TreeModel
from churnmill.operators.cleaning import as_number
from churnmill.operators.encoding import LITERAL_CATEGORIES

# Effects below this magnitude are treated as floating-point rounding error.
_NEGLIGIBLE_EFFECT = 1e-9


class _InputEncoder:
    """Encodes the columns that the models split on as doubles: numbers unchanged, strings as category indices.

    Columns with many split categories use a hash lookup in the Python workers instead of a linear search.
    """

    def __init__(self, models: Sequence[TreeModel]):
        split_nodes = [
            node for model in models for node in model.nodes if node.leaf_value is None
        ]
        self.numeric = list(
            dict.fromkeys(n.input_name for n in split_nodes if n.threshold is not None)
        )
        self.categories: dict[str, dict[str, int]] = {}
        for node in split_nodes:
            if node.threshold is None:
                vocabulary = self.categories.setdefault(node.input_name, {})
                if node.category is not None:
                    vocabulary.setdefault(node.category, len(vocabulary) + 1)
        self.text = {
            name: len(self.numeric) + index
            for index, name in enumerate(self.categories)
        }
        self._hashed = {
            name
            for name, categories in self.categories.items()
            if len(categories) > LITERAL_CATEGORIES
        }

    def columns(self, df: DataFrame) -> list[Column]:
        numeric_cols = [as_number(df, name) for name in self.numeric]
        categorical_cols = [
            (
                col(name).cast("string")
                if name in self._hashed
                else category_index(list(categories), col(name))
            )
            for name, categories in self.categories.items()
        ]
        # A model with no splits still needs one column to determine the batch size.
        columns = [*numeric_cols, *categorical_cols] or [lit(0)]
        return [column.alias(f"input_{index}") for index, column in enumerate(columns)]

    def reader(self, model: TreeModel) -> Callable[[Sequence[pa.Array]], np.ndarray]:
        """Return a function that converts a batch of ``columns`` to the model's feature matrix."""
        fill_values = model.fill_values()
        fills = [fill_values.get(name, 0.0) for name in self.numeric] + [0] * (
            len(self.text) + 1
        )
        vocabularies = {
            self.text[name]: pa.array(list(self.categories[name]))
            for name in self._hashed
        }
        return partial(as_matrix, fills=fills, vocabularies=vocabularies)

    def trees(self, model: TreeModel) -> list[tuple[list, np.ndarray]]:
        """Convert the model's trees to the ``(splits, values)`` format used by the ``batches`` module."""
        return [self._tree(nodes) for nodes in model.trees()]

    def _tree(self, nodes: dict[int, Node]) -> tuple[list, np.ndarray]:
        visited, splits = [nodes[0]], []
        for index, node in enumerate(visited):
            if node.leaf_value is None:
                splits.append((index, self._test(node), len(visited), len(visited) + 1))
                visited.extend((nodes[node.yes_node], nodes[node.no_node]))
        return splits[::-1], np.array([node.leaf_value or 0.0 for node in visited])

    def _test(self, node: Node) -> tuple[int, bool, float]:
        if node.threshold is not None:
            return self.numeric.index(node.input_name), True, node.threshold
        # A split with a null category matches nothing, not even null strings.
        return (
            self.text[node.input_name],
            False,
            self.categories[node.input_name].get(node.category, -1),
        )


def predict_probabilities(df: DataFrame, models: Sequence[TreeModel]) -> Column:
    """Return a struct column with each model's churn probability, computed in a single Arrow UDF."""
    encoder = _InputEncoder(models)
    compiled = [
        (encoder.reader(model), Forest(model.base_margin, encoder.trees(model)))
        for model in models
    ]
    names = [f"model_{index}" for index in range(len(models))]

    @arrow_udf(", ".join(f"{name} double" for name in names))
    def predict_udf(*columns: pa.Array) -> pa.Array:
        probabilities = [
            logistic(forest.margins(to_matrix(columns)))
            for to_matrix, forest in compiled
        ]
        return pa.StructArray.from_arrays(probabilities, names)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in downstream filters.
    return predict_udf.asNondeterministic()(*encoder.columns(df))


def score(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add the model's score column (``probability`` by default) and the predicted class as ``predictions``."""
    scored_df = df.withColumn(
        model.target.score, predict_probabilities(df, [model])["model_0"]
    )
    return scored_df.withColumn("predictions", model.target.predicted())


def score_with_models(
    df: DataFrame, models: Mapping[int, TreeModel], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, with the ``keep`` columns, ``run_id`` and ``probability``."""
    if not models:
        null_cols = {
            "run_id": lit(None).cast("bigint"),
            "probability": lit(None).cast("double"),
        }
        return df.select(*keep).withColumns(null_cols).limit(0)
    wide_df = df.select(
        *keep, predict_probabilities(df, list(models.values())).alias("scores")
    )
    scores = [
        struct(
            lit(run_id).cast("bigint").alias("run_id"),
            col("scores")[name].alias("probability"),
        )
        for run_id, name in zip(models, wide_df.schema["scores"].dataType.names)
    ]
    return wide_df.select(*keep, inline(array(*scores)))


def loss_by_tree_count(df: DataFrame, model: TreeModel, group_column: str) -> DataFrame:
    """Compute the log loss of labelled rows by ``group_column`` at each boosting stage, starting from zero trees.

    Losses are pre-aggregated per stage within each batch, which avoids exploding the input by the number of trees.
    """
    encoder = _InputEncoder([model])
    to_matrix = encoder.reader(model)
    forest = Forest(model.base_margin, encoder.trees(model))
    min_likelihood = metrics.MIN_LIKELIHOOD

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0).dictionary_encode("encode")
            group_ids = groups.indices.to_numpy().astype(np.intp)
            is_positive = batch.column(1).to_numpy(zero_copy_only=False)
            losses = []
            for margins in forest.staged_margins(to_matrix(batch.columns[2:])):
                probability = logistic(margins)
                likelihood = np.where(is_positive, probability, 1 - probability)
                losses.append(
                    np.bincount(
                        group_ids, -np.log(np.maximum(likelihood, min_likelihood))
                    )
                )
            arrays = [
                groups.dictionary,
                np.bincount(group_ids),
                np.transpose(losses).tolist(),
            ]
            yield pa.record_batch(arrays, ["group", "rows", "losses"])

    labelled_df = df.filter(is_labelled()).select(
        col(group_column).cast("string"),
        is_churner().alias("churner"),
        *encoder.columns(df),
    )
    return (
        labelled_df.mapInArrow(
            sum_losses, "group string, rows bigint, losses array<double>"
        )
        .select(
            col("group").alias(group_column),
            "rows",
            posexplode("losses").alias("tree_count", "loss"),
        )
        .groupBy(group_column, "tree_count")
        .agg(
            F.sum("rows").alias("example_count"),
            (F.sum("loss") / F.sum("rows")).alias("log_loss"),
        )
    )


def explain(
    df: DataFrame,
    model: TreeModel,
    background_df: DataFrame,
    input_names: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns, ``probability``, ``base_value`` and a ``<name>_effect`` for each of ``input_names``.

    Each effect is the input's exact Shapley value in log-odds space, with absent inputs marginalized using
    ``background_df``. The base value and the effects of all inputs sum to the predicted log-odds.
    """
    encoder = _InputEncoder([model])
    to_matrix = encoder.reader(model)
    base_margin = model.base_margin
    trees = encoder.trees(model)
    forest = Forest(base_margin, trees)
    branch_weights = list(
        map(
            shapley.branch_shares,
            (splits for splits, _ in trees),
            _leaf_counts(background_df, encoder, model),
        )
    )
    base_value = base_margin + sum(
        shapley.expected_value(*tree, weights)
        for tree, weights in zip(trees, branch_weights)
    )
    split_inputs = np.array([*encoder.numeric, *encoder.text], object)
    add_effects = shapley.add_effects
    fields = ["probability", *(f"{name}_effect" for name in input_names)]

    @arrow_udf(", ".join(f"`{field}` double" for field in fields))
    def explain_udf(*columns: pa.Array) -> pa.Array:
        matrix = to_matrix(columns)
        effects = np.zeros((len(split_inputs), matrix.shape[1]))
        for tree, weights in zip(trees, branch_weights):
            add_effects(effects, matrix, *tree, weights)
        effects[np.abs(effects) < _NEGLIGIBLE_EFFECT] = 0
        input_effects = (
            effects[split_inputs == name].sum(axis=0) for name in input_names
        )
        return pa.StructArray.from_arrays(
            [logistic(forest.margins(matrix)), *input_effects], fields
        )

    explained_df = df.select(
        *keep, explain_udf.asNondeterministic()(*encoder.columns(df)).alias("_parts")
    )
    probability, *effects = (col("_parts")[field].alias(field) for field in fields)
    return explained_df.select(
        *keep, probability, lit(float(base_value)).alias("base_value"), *effects
    )


def _leaf_counts(
    df: DataFrame, encoder: _InputEncoder, model: TreeModel
) -> list[np.ndarray]:
    """Count the rows that reach each leaf of each tree. Counts are pre-aggregated per partition."""
    to_matrix = encoder.reader(model)
    trees = encoder.trees(model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(len(values), np.int64) for _, values in trees]
        for batch in batches:
            matrix, mask_cache = to_matrix(batch.columns), {}
            for total, (splits, _) in zip(totals, trees):
                total += np.bincount(
                    find_leaf_nodes(matrix, splits, mask_cache), minlength=len(total)
                )
        for tree, total in enumerate(totals):
            nodes = np.flatnonzero(total)
            yield pa.record_batch(
                [np.full(len(nodes), tree), nodes, total[nodes]],
                ["tree", "node", "rows"],
            )

    partial_counts_df = df.select(encoder.columns(df)).mapInArrow(
        count_partition, "tree bigint, node bigint, rows bigint"
    )
    counts = [np.zeros(len(values)) for _, values in trees]
    for tree, node, total in (
        partial_counts_df.groupBy("tree", "node").sum("rows").collect()
    ):
        counts[tree][node] = total
    return counts
