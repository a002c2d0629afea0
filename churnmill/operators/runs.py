"""Run log queries: latest experiments, best runs and metrics by hyperparameter value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from churnmill.functions.numbers import is_finite
from churnmill.operators.keyed import lookup_join, top_per_key

VAL_F1 = "val_f1_score"
BASELINE = "baseline"
FINISHED = "FINISHED"


def latest_metrics(run_metrics: DataFrame, metric_names: Sequence[str]) -> DataFrame:
    """Return the latest finite value of each metric, with one row per run that logged any of them.

    Timestamp ties are broken by the higher value.
    """
    name_col = col("metric_name")
    timestamped_value = struct("logged_at", "metric_value")
    return (
        run_metrics.filter(
            name_col.isin(*metric_names) & is_finite(col("metric_value"))
        )
        .groupBy("run_id")
        .agg(
            *(
                F.max(when(name_col == n, timestamped_value))["metric_value"].alias(n)
                for n in metric_names
            )
        )
    )


def validation_f1(run_metrics: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``val_f1`` for the runs that logged a validation F1 score."""
    return latest_metrics(run_metrics, [VAL_F1]).withColumnRenamed(VAL_F1, "val_f1")


def finished_runs(runs: DataFrame, run_name: str | None = None) -> DataFrame:
    """Return the runs that finished successfully, optionally filtered by ``run_name``."""
    finished_df = runs.filter(col("run_status") == FINISHED)
    return (
        finished_df
        if run_name is None
        else finished_df.filter(col("run_name") == run_name)
    )


def _run_ranking_key() -> Column:
    """Build a sort key where higher is better: by F1 (nulls lowest), then later start time, then lower run id."""
    return struct("val_f1", "start_time", bitwise_not("run_id"))


def best_runs(
    runs: DataFrame, run_metrics: DataFrame, top_n: int, run_name: str = BASELINE
) -> DataFrame:
    """Return each experiment's ``top_n`` best finished runs named ``run_name``. Runs without an F1 score rank last."""
    candidates = finished_runs(runs, run_name).join(
        validation_f1(run_metrics), "run_id", "left"
    )
    ranked_df = top_per_key(
        candidates, ["experiment_id"], [_run_ranking_key().desc()], top_n, "run_rank"
    )
    return ranked_df.select(
        "experiment_id", "run_rank", "run_id", "start_time", "val_f1"
    )


def best_run_per_experiment(candidates: DataFrame) -> DataFrame:
    """Return the candidate count and the best run for each experiment."""
    return candidates.groupBy("experiment_id").agg(
        count("*").alias("candidate_count"),
        max_by("run_id", _run_ranking_key()).alias("run_id"),
        F.max("val_f1").alias("val_f1"),
    )


def latest_experiments(models: DataFrame, experiments: DataFrame) -> DataFrame:
    """For each model, return the most recently updated experiment whose name starts with its ``experiment_prefix``.

    To avoid a cross join, each name is truncated to every distinct prefix length and equi-joined
    to the prefixes. Matches are aggregated per prefix before the join with the models, so a
    prefix shared by many models causes no fan-out.
    """
    prefix_col = "experiment_prefix"
    prefixes_df = (
        models.select(prefix_col).filter(col(prefix_col).isNotNull()).distinct()
    )
    prefix_lengths = prefixes_df.agg(collect_set(length(prefix_col))).scalar()
    experiment_name = col("experiment_name")
    name_prefixes_df = (
        experiments.withColumn("length", explode(prefix_lengths))
        .filter(col("length") <= length(experiment_name))
        .withColumn(prefix_col, left(experiment_name, col("length")))
    )
    experiment = struct("experiment_id", "experiment_name", "last_update_time")
    recency_key = struct("last_update_time", bitwise_not("experiment_id"))
    matches_df = (
        lookup_join(name_prefixes_df, prefixes_df, [prefix_col], "left_semi")
        .groupBy(prefix_col)
        .agg(
            count("*").alias("matches"), max_by(experiment, recency_key).alias("latest")
        )
    )
    return lookup_join(
        models.select("model_name", prefix_col), matches_df, [prefix_col]
    ).select("model_name", coalesce("matches", lit(0)).alias("match_count"), "latest.*")


def parameter_effects(runs: DataFrame, run_metrics: DataFrame) -> DataFrame:
    """Return the number of finished runs and their mean and best F1 for each parameter value."""
    trials_df = finished_runs(runs).join(validation_f1(run_metrics), "run_id")
    return (
        trials_df.select("run_id", "val_f1", inline(array_distinct("params")))
        .dropna(subset=["param_name", "param_value"])
        .groupBy("param_name", "param_value")
        .agg(
            count("*").alias("run_count"),
            avg("val_f1").alias("mean_f1"),
            F.max("val_f1").alias("best_f1"),
            min_by("run_id", struct(-col("val_f1"), "run_id")).alias("best_run_id"),
        )
    )


def version_metrics(
    versions: DataFrame, runs: DataFrame, run_metrics: DataFrame
) -> DataFrame:
    """Enrich each model version with its run's name, status, metrics and train/validation F1 gap."""
    metric_names = [
        VAL_F1,
        "training_f1_score",
        "val_precision_score",
        "val_recall_score",
        "val_roc_auc",
    ]
    enriched_df = versions.select("model_name", "model_version", "run_id")
    for lookup_df in (
        runs.select("run_id", "run_name", "run_status"),
        latest_metrics(run_metrics, metric_names),
    ):
        enriched_df = lookup_join(enriched_df, lookup_df, ["run_id"])
    return enriched_df.withColumn("f1_gap", col("training_f1_score") - col(VAL_F1))
