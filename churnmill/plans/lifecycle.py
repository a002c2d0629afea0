"""End-to-end model pipeline: prepare, train, register, validate and score."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from churnmill.functions.metrics import ChurnCosts
from churnmill.models.settings import BASELINE_SETTINGS, BoostingSettings
from churnmill.operators.runs import BASELINE
from churnmill.operators.versions import filter_to_version
from churnmill.plans import preparation, promotion, registration, scoring, training
from churnmill.schema import CHAMPION, PRODUCTION_MODEL
from churnmill.sources.datasets import create_local_df
from churnmill.sources.registry import Registry

STAGES = ("prepare", "train", "register", "validate", "score")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lifecycle:
    """Pipeline stages for one request. Stages share state only through tables, so each can run independently.

    With ``strict``, a Challenger that fails a validation gate stops the pipeline. Otherwise the current
    Champion is used for scoring. Extract fields are mapped by position, unless ``declared_schema`` is set,
    in which case they are matched by header name and conformed to that schema.
    """

    registry: Registry
    request: str
    extracts: str | None = None
    settings: BoostingSettings = BASELINE_SETTINGS
    model_name: str = PRODUCTION_MODEL
    experiment_name: str = training.EXPERIMENT
    run_name: str = BASELINE
    raw_table: str = preparation.RAW_TABLE
    training_table: str = preparation.TRAINING_TABLE
    predictions_table: str = scoring.PREDICTIONS_TABLE
    costs: ChurnCosts = ChurnCosts()
    strict: bool = False
    declared_schema: StructType | None = None

    def run(self, stages: Sequence[str] = STAGES) -> list[str]:
        """Run the given stages in pipeline order, skipping any this request has completed. Return the stages run."""
        unknown_stages = set(stages) - set(STAGES)
        if unknown_stages:
            raise ValueError(
                f"Unknown stages {sorted(unknown_stages)}; there are {STAGES}."
            )
        progress_log = self.registry.workspace.log(
            "finished_stages", "request string, stage string"
        )
        pending_stages = [
            s
            for s in STAGES
            if s in stages and not progress_log.has(f"{s} {self.request}")
        ]
        for stage in pending_stages:
            logger.info("Starting the stage %s of %s.", stage, self.request)
            getattr(self, stage)()
            completion_df = create_local_df(
                self.registry.spark, [(self.request, stage)], progress_log.schema
            )
            progress_log.append(completion_df, f"{stage} {self.request}")
        return pending_stages

    def prepare(self) -> None:
        """Ingest the extracts and publish a new version of the training table."""
        if self.extracts is None:
            raise ValueError("The prepare stage needs the location of the extracts.")
        args = (
            self.registry.workspace,
            self.extracts,
            self.request,
            self.raw_table,
            self.training_table,
        )
        if self.declared_schema:
            preparation.prepare_by_header(*args, self.declared_schema)
        else:
            preparation.prepare_training_table(*args)

    def train(self) -> None:
        """Train a model on the latest training table version and log the run."""
        history = self.registry.workspace.table(self.training_table).history(last=1)
        training.train_model(
            self.registry,
            history,
            self.request,
            self.run_name,
            self.settings,
            self.experiment_name,
        )

    def register(self) -> None:
        """Register the experiment's best run as the model's Challenger."""
        registration.declare_model(self.registry, self.model_name, self.experiment_name)
        registration.register_best_runs(
            self.registry, self.request, self.model_name, self.run_name
        )

    def validate(self) -> None:
        """Evaluate both models on the current test split and promote the Challenger if it passes the gates."""
        current_df = self.registry.workspace.table(self.training_table).read()
        _validate_challenger(
            self.registry,
            self.request,
            self.model_name,
            current_df,
            self.costs,
            self.strict,
        )

    def score(self) -> None:
        """Score the current training table with the Champion."""
        source_table = self.registry.workspace.table(self.training_table)
        source_table.register()
        scoring.score_table(
            self.registry,
            source_table.name,
            self.request,
            self.model_name,
            CHAMPION,
            self.predictions_table,
        )


def _validate_challenger(
    registry: Registry,
    request: str,
    model_name: str,
    version_df: DataFrame,
    costs: ChurnCosts,
    strict: bool,
) -> DataFrame:
    scores = promotion.score_test_rows(
        version_df, promotion.resolve_challenger_and_champion(registry, model_name)
    )
    return promotion.validate_and_promote(
        registry, request, model_name, scores, costs, strict
    )


def retrain_and_promote(
    registry: Registry,
    history: DataFrame,
    request: str,
    settings: BoostingSettings = BASELINE_SETTINGS,
    model_name: str = PRODUCTION_MODEL,
    costs: ChurnCosts = ChurnCosts(),
) -> tuple[dict[str, float], DataFrame]:
    """Train on the latest table version, register the resulting run, and promote it if it passes the gates.

    Returns the run's metrics and the promotion decision.
    """
    with training.Experiment(registry, history, request) as experiment:
        run_id = experiment.run(BASELINE, settings)
    registration.register_run(registry, request, model_name, run_id)
    version_df = filter_to_version(history, experiment.table_version)
    return experiment.metrics(run_id), _validate_challenger(
        registry, request, model_name, version_df, costs, False
    )
