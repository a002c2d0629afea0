"""Storage format for boosted tree models: one row of ``saved_models`` per model.

Trees split on raw input columns because preprocessing is folded into the model when it is saved:
imputation into the signature's fill values, scaling into the thresholds and one-hot encoding into
categorical splits. All learners produce this format, and all scoring jobs read it.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    create_map,
    explode,
    forall,
    lit,
    try_element_at,
    when,
)

from churnmill.functions.labels import CHURN, Target
from churnmill.functions.numbers import finite_or_null
from churnmill.operators.encoding import Feature
from churnmill.operators.keyed import lookup_join
from churnmill.operators.profile import aggregate_columns

SAVED_MODEL_SCHEMA = """
    run_id bigint,
    base_margin double,
    inputs array<struct<input_name: string, input_type: string, fill_value: double>>,
    nodes array<struct<
        tree_no: int, node_no: int, input_name: string, threshold: double, category: string,
        yes_node: int, no_node: int, leaf_value: double>>,
    preprocessing array<struct<
        block: string, column_name: string, category: string, mean: double, scale: double>>,
    input_example string,
    target struct<label: string, positive: string, negative: string, score: string>
"""

# Input types that an int column can be safely widened to.
_TYPES_WIDER_THAN_INT = ("bigint", "double")


class SignatureMismatch(ValueError):
    """Raised when a required model input is missing or has an incompatible type."""


class Input(NamedTuple):
    """An input in the model signature. Null, NaN and infinite numbers are imputed with ``fill_value``."""

    input_name: str
    input_type: str
    fill_value: float | None = None


class Node(NamedTuple):
    """A leaf, or a split that routes a record to ``yes_node`` or ``no_node``. Node 0 is the root.

    The split condition is ``value <= threshold`` if a threshold is set and ``value == category``
    otherwise. Null strings never match a category.
    """

    tree_no: int
    node_no: int
    input_name: str | None = None
    threshold: float | None = None
    category: str | None = None
    yes_node: int | None = None
    no_node: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeModel:
    """A boosted tree ensemble whose positive-class probability is ``logistic(base_margin + sum of leaf values)``."""

    base_margin: float
    inputs: Sequence[Input]
    nodes: Sequence[Node]
    preprocessing: Sequence[Feature] = ()
    input_example: str | None = None
    target: Target = CHURN

    def trees(self) -> list[dict[int, Node]]:
        """Return the trees in order, each as a mapping from node number to node."""
        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node.tree_no][node.node_no] = node
        return [trees[tree_no] for tree_no in sorted(trees)]

    def fill_values(self) -> dict[str, float]:
        """Return the imputation values for numeric inputs, keyed by input name."""
        return {
            entry.input_name: entry.fill_value
            for entry in self.inputs
            if entry.fill_value is not None
        }

    def without(self, input_name: str) -> "TreeModel":
        """Return a copy of the model that treats ``input_name`` as missing in every record."""
        fill_value = self.fill_values().get(input_name)

        def bypass_splits(tree: dict[int, Node], node: Node) -> Node:
            """Follow the missing-value branch past splits on the input and renumber the result to replace ``node``."""
            current = node
            while current.leaf_value is None and current.input_name == input_name:
                takes_yes_branch = (
                    current.threshold is not None and fill_value <= current.threshold
                )
                current = tree[
                    current.yes_node if takes_yes_branch else current.no_node
                ]
            return current._replace(node_no=node.node_no)

        return replace(
            self,
            nodes=[
                bypass_splits(tree, node)
                for tree in self.trees()
                for node in tree.values()
            ],
        )

    def check_signature(self, df: DataFrame) -> None:
        """Raise ``SignatureMismatch`` if an input is missing or has the wrong type. Extra columns are ignored."""
        dtypes = dict(df.dtypes)
        errors = [
            f"{name} should be {expected} but is {dtypes.get(name, 'missing')}"
            for name, expected, _ in self.inputs
            if name not in dtypes
            or not (
                dtypes[name] == expected
                or dtypes[name] == "int"
                and expected in _TYPES_WIDER_THAN_INT
            )
        ]
        if errors:
            raise SignatureMismatch("; ".join(errors))

    def to_row(self, run_id: int) -> tuple:
        """Serialize the model to a row matching ``SAVED_MODEL_SCHEMA``."""
        array_fields = (list(self.inputs), list(self.nodes), list(self.preprocessing))
        return (
            run_id,
            self.base_margin,
            *array_fields,
            self.input_example,
            astuple(self.target),
        )

    @classmethod
    def from_record(cls, record: dict) -> "TreeModel":
        """Deserialize a model from a ``saved_models`` row. The last three columns are optional."""
        return cls(
            record["base_margin"],
            [Input(**entry) for entry in record["inputs"]],
            [Node(**entry) for entry in record["nodes"]],
            [Feature(**entry) for entry in record.get("preprocessing") or ()],
            record.get("input_example"),
            Target(**record.get("target") or {}),
        )


def signature_report(saved_models: DataFrame, df: DataFrame) -> DataFrame:
    """Validate each saved model's inputs against the schema of ``df`` and report missing value counts."""
    column_types = create_map(*(lit(part) for column in df.dtypes for part in column))

    def check_input(entry: Column) -> Column:
        actual = try_element_at(column_types, entry["input_name"])
        expected = entry["input_type"]
        is_compatible = (actual == expected) | (
            (actual == "int") & expected.isin(*_TYPES_WIDER_THAN_INT)
        )
        return (
            when(actual.isNull(), "missing")
            .when(is_compatible, "ok")
            .otherwise("mismatch")
        )

    def profile_column(name: str, dtype: str) -> list[Column]:
        value = finite_or_null(col(name)) if dtype in ("double", "float") else col(name)
        return [
            lit(dtype).alias("table_type"),
            count_if(value.isNull()).alias("missing_values"),
        ]

    inputs_df = saved_models.select(
        "run_id",
        forall("inputs", lambda entry: check_input(entry) == "ok").alias("can_score"),
        explode("inputs").alias("entry"),
    ).select(
        "*",
        "entry.input_name",
        "entry.input_type",
        check_input(col("entry")).alias("check_result"),
    )
    profile_df = aggregate_columns(
        df, {name: profile_column(name, dtype) for name, dtype in df.dtypes}
    )
    # The profile has one row per column, so it is small enough to broadcast.
    profile_df = broadcast(profile_df.withColumnRenamed("column_name", "input_name"))
    return lookup_join(inputs_df, profile_df, ["input_name"]).select(
        "run_id",
        "input_name",
        "input_type",
        "table_type",
        "check_result",
        "missing_values",
        "can_score",
    )
