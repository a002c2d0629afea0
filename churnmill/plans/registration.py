"""Register runs as model versions and assign them the Challenger alias."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from churnmill.functions.numbers import is_blank
from churnmill.functions.values import utc_now
from churnmill.operators.aliases import VERSION_KEY, assign_alias
from churnmill.operators.gates import next_versions
from churnmill.operators.keyed import lookup_join
from churnmill.operators.runs import (
    BASELINE,
    best_runs,
    latest_experiments,
    validation_f1,
)
from churnmill.schema import CHALLENGER
from churnmill.session import run_concurrently
from churnmill.sources.registry import Registry

MODEL_DESCRIPTION = (
    "Predicts from the training table's features whether a customer will leave."
)


def model_filter(model_name: str | None) -> Column:
    """Return a predicate matching ``model_name``, or all models if it is ``None``."""
    return lit(True) if model_name is None else col("model_name") == model_name


def declare_model(registry: Registry, model_name: str, experiment_prefix: str) -> None:
    """Add a model and its experiment prefix to the registry if the model does not already exist."""
    if registry.read("registered_models").filter(model_filter(model_name)).isEmpty():
        registry.record(
            "registered_models",
            [(model_name, experiment_prefix, None)],
            f"declare {model_name}",
        )


def register_best_runs(
    registry: Registry,
    request: str,
    model_name: str | None = None,
    run_name: str = BASELINE,
) -> DataFrame:
    """Register the best run named ``run_name`` in the latest experiment of each model, or of ``model_name`` only."""
    models_df = registry.read("registered_models").filter(model_filter(model_name))
    experiments_df = latest_experiments(models_df, registry.read("experiments")).select(
        "model_name", "experiment_id"
    )
    best_runs_df = best_runs(
        registry.read("runs"), registry.read("run_metrics"), 1, run_name
    )
    selected_df = lookup_join(
        experiments_df,
        best_runs_df.filter(col("val_f1").isNotNull()),
        ["experiment_id"],
        "inner",
    )
    return _register_versions(registry, selected_df, request)


def register_run(
    registry: Registry, request: str, model_name: str, run_id: int
) -> DataFrame:
    """Register a run as a new version of ``model_name``. The run must have logged a validation F1."""
    run_df = registry.read("runs").filter(col("run_id") == run_id)
    selected_df = run_df.join(validation_f1(registry.read("run_metrics")), "run_id")
    return _register_versions(
        registry, selected_df.withColumn("model_name", lit(model_name)), request
    )


def _register_versions(
    registry: Registry, selected_df: DataFrame, request: str
) -> DataFrame:
    """Register the selected runs as new model versions and assign the Challenger alias.

    Version numbers are committed first and all other writes derive from them, so no number is issued twice.
    The alias is updated last, so readers that resolve it always see a fully registered version.
    """
    versions_df = registry.append(
        "registrations",
        next_versions(selected_df, registry.read("model_versions")),
        request,
    )
    lacks_description = coalesce(is_blank(col("description")), lit(True))
    models_df = versions_df.select("model_name").join(
        registry.read("registered_models"), "model_name", "left"
    )
    rows_by_table = {
        "model_versions": versions_df.withColumn("created_at", utc_now()),
        "version_tags": versions_df.select(
            *VERSION_KEY,
            lit("f1_score").alias("tag_name"),
            col("f1_tag").cast("string").alias("tag_value"),
        ),
        "registered_models": models_df.filter(lacks_description).withColumn(
            "description", lit(MODEL_DESCRIPTION)
        ),
    }
    step_request = f"register {request}"
    run_concurrently(
        registry.spark,
        [
            partial(registry.append, *item, step_request)
            for item in rows_by_table.items()
        ],
    )
    registry.append(
        "alias_events",
        assign_alias(versions_df, CHALLENGER, registry.read("alias_events")),
        step_request,
    )
    return versions_df
