"""Retrain an earlier model from its run record alone and verify that its scores match the original's."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from churnmill.models.loading import load_run_model
from churnmill.models.scoring import score
from churnmill.models.settings import BoostingSettings
from churnmill.models.trainer import Fit
from churnmill.operators.runs import FINISHED
from churnmill.operators.versions import UnknownVersionError, fingerprint_versions
from churnmill.plans.training import Experiment, Task, fold_task
from churnmill.schema import FOLD, LABEL, ROW_ID, TABLE_VERSION
from churnmill.sources.registry import Registry
from churnmill.sources.tables import Table

# Outside the production model's experiment prefix, so a reproduction is never registered as its Challenger.
EXPERIMENT = "/audits/reproductions"
TOLERANCE = 1e-9

logger = logging.getLogger(__name__)


class NotReproducibleError(ValueError):
    """Raised when a run's record is incomplete or its training data has changed."""


class ReproductionResult(NamedTuple):
    """The new run's ID, whether it matches the original, and both runs' evaluation sets and scores per row."""

    run_id: int
    agrees: bool
    rows: DataFrame


def reproduce_run(
    registry: Registry, table: Table, run_id: int, request: str
) -> ReproductionResult:
    """Rerun a finished churn run's holdout split and training as a new run, on the same version of ``table``.

    Settings, seed and table version come from the run record; the saved model is loaded only for comparison.
    The runs match if every row is in the same evaluation set and no probability differs by more than
    ``TOLERANCE``. The summary is written to the registry's ``reproductions`` table and the row-level
    comparison to ``reproduced_scores``.

    Raises ``UnknownVersionError`` if the table version no longer exists, and ``NotReproducibleError`` if
    its rows have changed.
    """
    run_record = (
        registry.read("runs")
        .filter((col("run_id") == run_id) & (col("run_status") == FINISHED))
        .first()
    )
    if run_record is None or run_record.table_digest is None:
        raise NotReproducibleError(
            f"There is no finished run {run_id} with a fingerprint of its data."
        )
    fit, task = _restore_training_config(run_record)
    version_df = _load_verified_rows(table, run_record)
    with Experiment(
        registry, version_df, request, EXPERIMENT, run_record.table_version, task
    ) as experiment:
        new_run_id = experiment.run(f"repeat_of_{run_id}", fit, plots=False)
        reproduced_df = experiment.predictions(new_run_id, fit.held_out)

    id_columns = {"run_id": lit(run_id), "repeat_run_id": lit(new_run_id)}
    comparison_df = _join_with_original(registry, run_id, reproduced_df).withColumns(
        id_columns
    )
    comparison_df = registry.append(
        "reproduced_scores", comparison_df, str(new_run_id)
    ).drop(*id_columns)
    summary = registry.append(
        "reproductions",
        _summarize_comparison(comparison_df).withColumns(id_columns),
        str(new_run_id),
    ).first()
    logger.log(
        logging.INFO if summary.agrees else logging.WARNING,
        "Run %d was repeated: %s.",
        run_id,
        summary,
    )
    return ReproductionResult(new_run_id, summary.agrees, comparison_df)


def _restore_training_config(run_record: Row) -> tuple[Fit, Task]:
    params = dict(run_record.params or ())
    if "label" in params:
        raise NotReproducibleError(
            f"Run {run_record.run_id} learned {params['label']} from a table without versions."
        )
    try:
        settings = BoostingSettings.from_params(params)
    except ValueError as exc:
        raise NotReproducibleError(
            f"Run {run_record.run_id} has no usable settings. {exc}"
        ) from exc
    if FOLD in params:
        return Fit(settings, int(params[FOLD])), fold_task(int(params["folds"]))
    return Fit(settings), Task()


def _load_verified_rows(table: Table, run_record: Row) -> DataFrame:
    version = run_record.table_version
    if version not in table.versions():
        raise UnknownVersionError(
            f"{table.name} no longer has version {version}, which run {run_record.run_id} read."
        )
    version_df = table.read(version).withColumn(
        TABLE_VERSION, lit(version).cast("bigint")
    )
    fingerprint = fingerprint_versions(version_df).first()
    if fingerprint is None or fingerprint.digest != run_record.table_digest:
        raise NotReproducibleError(
            f"Version {version} of {table.name} is not what run {run_record.run_id} read."
        )
    return version_df


def _join_with_original(
    registry: Registry, run_id: int, reproduced_df: DataFrame
) -> DataFrame:
    """Add the original run's logged evaluation set and its saved model's score to each reproduced row."""
    original_model = load_run_model(registry, run_id)
    if original_model is None:
        raise NotReproducibleError(f"Run {run_id} has no saved model to compare with.")
    reproduced_df = reproduced_df.withColumnsRenamed(
        {name: f"rebuilt_{name}" for name in ("eval_set", "probability")}
    )
    logged_df = registry.read("score_log").filter(
        (col("run_id") == run_id) & col("eval_set").isin("training", "val")
    )
    scored_df = score(reproduced_df, original_model).select(
        ROW_ID,
        TABLE_VERSION,
        LABEL,
        "probability",
        "rebuilt_eval_set",
        "rebuilt_probability",
    )
    return scored_df.join(
        logged_df.select(ROW_ID, "eval_set").distinct(), ROW_ID, "left"
    )


def _summarize_comparison(comparison_df: DataFrame) -> DataFrame:
    return comparison_df.agg(
        count("*").alias("row_count"),
        count_if(~col("eval_set").eqNullSafe(col("rebuilt_eval_set"))).alias(
            "moved_rows"
        ),
        coalesce(
            F.max(F.abs(col("probability") - col("rebuilt_probability"))), lit(0.0)
        ).alias("largest_gap"),
    ).withColumn("agrees", (col("moved_rows") == 0) & (col("largest_gap") <= TOLERANCE))
