"""Streaming aggregations over the score log, the metric log and the alias events.

Each keeps one state row per result row or per run. Rows are partially aggregated before the shuffle,
and results do not depend on arrival order.
"""

from pyspark.sql import DataFrame

from churnmill.operators.aliases import pivot_aliases
from churnmill.operators.keyed import lookup_join
from churnmill.operators.monitoring import weekly_live_metrics
from churnmill.operators.runs import (
    BASELINE,
    best_run_per_experiment,
    finished_runs,
    validation_f1,
)
from churnmill.sources.workspace import Workspace
from churnmill.streaming.running import RunningStream, upsert_aggregates, start


def track_live_metrics(
    workspace: Workspace,
    scores_df: DataFrame,
    name: str = "live_metrics",
    interval: str | None = None,
) -> RunningStream:
    """Maintain each run's weekly confusion counts and F1. Late scores update the week they belong to."""
    return upsert_aggregates(
        weekly_live_metrics(scores_df),
        workspace,
        name,
        ["run_id", "week_start"],
        interval,
    )


def track_aliases(
    workspace: Workspace,
    events_df: DataFrame,
    name: str = "current_aliases",
    interval: str | None = None,
) -> RunningStream:
    """Maintain each model's current Champion and Challenger versions."""
    return upsert_aggregates(
        pivot_aliases(events_df), workspace, name, ["model_name"], interval
    )


def track_best_runs(
    workspace: Workspace,
    run_metrics_df: DataFrame,
    runs_df: DataFrame,
    run_name: str = BASELINE,
    name: str = "best_runs",
    interval: str | None = None,
) -> RunningStream:
    """Maintain each experiment's best finished run named ``run_name`` as metrics are logged.

    The best run's F1 can decrease, so every candidate's F1 is stored and the experiments affected by
    a micro-batch are re-ranked.
    """
    f1_df = validation_f1(run_metrics_df)
    eligible_df = finished_runs(runs_df, run_name).select(
        "run_id", "experiment_id", "start_time"
    )
    candidate_log = workspace.log(
        f"{name}_candidates", f1_df.join(eligible_df, "run_id").schema, ["run_id"]
    )
    best_run_log = workspace.log(
        name,
        "experiment_id bigint, candidate_count bigint, run_id bigint, val_f1 double",
        ["experiment_id"],
    )

    def write_batch(batch_df: DataFrame, request_id: str) -> None:
        updates_df = candidate_log.append(
            batch_df.join(eligible_df, "run_id"), request_id
        )
        affected_experiments_df = updates_df.select("experiment_id").distinct()
        candidates_df = lookup_join(
            candidate_log.read(),
            affected_experiments_df,
            ["experiment_id"],
            "left_semi",
        )
        best_run_log.append(best_run_per_experiment(candidates_df), request_id)

    return RunningStream(
        start(f1_df, workspace, name, candidate_log, write_batch, interval),
        best_run_log.read,
    )
