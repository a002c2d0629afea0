"""Validate Challenger models and promote those that pass."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from churnmill.functions.labels import is_labelled
from churnmill.functions.metrics import CONFUSION_CELLS, ChurnCosts
from churnmill.models.loading import Deployment, resolve
from churnmill.models.scoring import score_with_models
from churnmill.operators.aliases import VERSION_KEY, assign_alias
from churnmill.operators.cleaning import with_add_on_count
from churnmill.operators.evaluation import business_value
from churnmill.operators.gates import promotion_decisions
from churnmill.operators.keyed import lookup_join
from churnmill.plans.registration import model_filter
from churnmill.schema import CHALLENGER, CHAMPION, LABEL, SPLIT
from churnmill.session import run_concurrently
from churnmill.sources.datasets import create_local_df
from churnmill.sources.registry import Registry

GATES = ("has_description", "metric_f1_passed")
NOT_READY_MESSAGE = "not ready for promotion"

logger = logging.getLogger(__name__)


class NotReadyForPromotionError(RuntimeError):
    """Raised in strict mode when a Challenger fails a validation gate."""


def validate_and_promote(
    registry: Registry,
    request: str,
    model_name: str | None = None,
    test_scores: DataFrame | None = None,
    costs: ChurnCosts = ChurnCosts(),
    strict: bool = False,
) -> DataFrame:
    """Check each Challenger against both gates, tag it with the results and promote it to Champion if it passes.

    ``model_name`` limits validation to one model. Dollar values are computed from ``test_scores``, which
    defaults to the score log's test rows. Decisions are committed first, so a retry reuses them instead
    of comparing a newly promoted Champion against itself.
    """
    if test_scores is None:
        test_scores = registry.read("score_log").filter(col("eval_set") == "test")
    alias_events = registry.read("alias_events")
    versions = registry.read("model_versions").filter(model_filter(model_name))
    decisions_df = promotion_decisions(
        alias_events.filter(model_filter(model_name)),
        versions,
        registry.read("run_metrics"),
        test_scores,
        costs,
    )
    verdict = when(col("promoted"), "promoted").otherwise(NOT_READY_MESSAGE)
    validations_df = registry.append(
        "validations", decisions_df.withColumn("verdict", verdict), request
    )

    challengers_df = validations_df.withColumnRenamed(
        "challenger_version", "model_version"
    )
    gate_results = [col(gate).cast("string").alias(gate) for gate in GATES]
    step_request = f"validate {request}"
    registry.append(
        "version_tags",
        challengers_df.unpivot(
            list(VERSION_KEY), gate_results, "tag_name", "tag_value"
        ),
        step_request,
    )
    registry.append(
        "alias_events",
        assign_alias(challengers_df.filter("promoted"), CHAMPION, alias_events),
        step_request,
    )

    rejected_count, example_model = (
        validations_df.filter("not promoted")
        .agg(count("*"), F.min("model_name"))
        .first()
    )
    if rejected_count:
        message = f"{rejected_count} model(s), such as {example_model}, are {NOT_READY_MESSAGE}; see the validations table."
        if strict:
            raise NotReadyForPromotionError(message)
        logger.warning(message)
    return validations_df


def resolve_challenger_and_champion(
    registry: Registry, model_name: str
) -> dict[str, Deployment]:
    """Resolve the model's Challenger and Champion aliases to their deployments."""
    aliases = (CHALLENGER, CHAMPION)
    tasks = [
        lambda alias=alias: resolve(registry, model_name, alias) for alias in aliases
    ]
    return dict(zip(aliases, run_concurrently(registry.spark, tasks)))


def score_test_rows(
    version_df: DataFrame, deployments: dict[str, Deployment]
) -> DataFrame:
    """Score the labelled test rows once with each distinct model in ``deployments``."""
    models = {
        deployment.run_id: deployment.model
        for deployment in deployments.values()
        if deployment.model
    }
    test_df = version_df.filter((col(SPLIT) == "test") & is_labelled())
    return score_with_models(with_add_on_count(test_df), models, [LABEL])


def compare_model_value(
    registry: Registry,
    model_name: str,
    version_df: DataFrame,
    costs: ChurnCosts = ChurnCosts(),
) -> DataFrame:
    """Compare the business value of the Challenger and Champion on the same test rows.

    A missing model gets zero for its confusion matrix counts and dollar value.
    """
    deployments = resolve_challenger_and_champion(registry, model_name)
    value_df = business_value(
        score_test_rows(version_df, deployments), ["run_id"], costs
    )
    aliases_df = create_local_df(
        registry.spark,
        [
            (alias, deployment.model_version, deployment.run_id)
            for alias, deployment in deployments.items()
        ],
        "model_alias string, model_version bigint, run_id bigint",
    )
    metric_columns = [*CONFUSION_CELLS, "dollar_value"]
    return (
        lookup_join(aliases_df, value_df, ["run_id"])
        .fillna(0, metric_columns)
        .select("model_alias", "model_version", *metric_columns)
    )
