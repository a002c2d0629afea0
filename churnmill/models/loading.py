"""Resolve registry aliases and load saved models."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, size

from churnmill.models.ensemble import TreeModel
from churnmill.sources.registry import Registry

# Maximum number of tree nodes per fetch. A model that exceeds this is fetched on its own.
_NODES_PER_FETCH = 200_000


class NoSuchModel(LookupError):
    """Raised when an alias is not set, or its version, run or saved model no longer exists."""


class Deployment(NamedTuple):
    """The result of resolving an alias. The first unresolved field and all later fields are ``None``."""

    model_version: int | None = None
    run_id: int | None = None
    model: TreeModel | None = None


def load_models(saved_models: DataFrame) -> dict[int, TreeModel]:
    """Collect a small subset of ``saved_models`` to the driver as models keyed by run ID."""
    return {
        row["run_id"]: TreeModel.from_record(row)
        for row in saved_models.toArrow().to_pylist()
    }


def load_run_model(registry: Registry, run_id: int) -> TreeModel | None:
    """Load the model saved by a run, or return ``None`` if there is none."""
    return load_models(
        registry.read("saved_models").filter(col("run_id") == run_id)
    ).get(run_id)


def model_batches(saved_models: DataFrame) -> Iterator[dict[int, TreeModel]]:
    """Yield all saved models in batches small enough to fit in driver memory and send to executors."""
    run_ids, batch_nodes = [], 0
    for run_id, num_nodes in saved_models.select(
        "run_id", size("nodes")
    ).toLocalIterator():
        if run_ids and batch_nodes + num_nodes > _NODES_PER_FETCH:
            yield load_models(saved_models.filter(col("run_id").isin(run_ids)))
            run_ids, batch_nodes = [], 0
        run_ids.append(run_id)
        batch_nodes += num_nodes
    yield load_models(saved_models.filter(col("run_id").isin(run_ids)))


def resolve(registry: Registry, model_name: str, alias: str) -> Deployment:
    """Resolve an alias to its version, run and model where they exist, using three lookups with predicate pushdown."""
    name_filter = col("model_name") == model_name
    events_df = registry.read("alias_events").filter(
        name_filter & (col("model_alias") == alias)
    )
    latest_event = events_df.orderBy(desc("event_seq")).first()
    if latest_event is None:
        return Deployment()
    versions_df = registry.read("model_versions")
    version = versions_df.filter(
        name_filter & (col("model_version") == latest_event.model_version)
    ).first()
    if version is None or version.run_id is None:
        return Deployment(latest_event.model_version)
    return Deployment(
        latest_event.model_version,
        version.run_id,
        load_run_model(registry, version.run_id),
    )


def require_deployment(registry: Registry, model_name: str, alias: str) -> Deployment:
    """Like ``resolve``, but raise ``NoSuchModel`` if the alias has no saved model."""
    deployment = resolve(registry, model_name, alias)
    if deployment.model is None:
        raise NoSuchModel(f"No saved model is behind {model_name}@{alias}.")
    return deployment
