"""Registry queries: run selection, registration, promotion and auditing across all registered models."""

from pyspark.sql import DataFrame, SparkSession

from churnmill.operators import aliases, gates, monitoring, runs
from churnmill.plans import feedback, promotion, registration
from churnmill.queries.common import REQUEST, create_seeded_registry
from churnmill.sources.datasets import read_table, read_tables
from churnmill.sources.workspace import Workspace

LEADERBOARD_SIZE = 3

_ALIAS_TABLES = ("alias_events", "model_versions")


def latest_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's most recently updated experiment, matched by experiment name prefix."""
    return runs.latest_experiments(
        *read_tables(spark, data_dir, "registered_models", "experiments")
    )


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top three finished baseline runs by validation F1."""
    return runs.best_runs(
        *read_tables(spark, data_dir, "runs", "run_metrics"), LEADERBOARD_SIZE
    )


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the validation F1 of finished runs by hyperparameter value, to guide the next trial."""
    return runs.parameter_effects(*read_tables(spark, data_dir, "runs", "run_metrics"))


def version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version with its training run's name and metrics."""
    return runs.version_metrics(
        *read_tables(spark, data_dir, "model_versions", "runs", "run_metrics")
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias to its current model version and run."""
    return aliases.resolve_aliases(*read_tables(spark, data_dir, *_ALIAS_TABLES))


def alias_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each alias assignment, with rollbacks flagged."""
    return aliases.alias_history(read_table(spark, data_dir, "alias_events"))


def champion_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Champion's run, experiment and training data, and how many versions behind that data is."""
    tables = read_tables(
        spark, data_dir, *_ALIAS_TABLES, "runs", "experiments", "training_versions"
    )
    return aliases.champion_lineage(*tables)


def description_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each version's description meets the minimum length for promotion."""
    return gates.description_gate(read_table(spark, data_dir, "model_versions"))


def metric_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each Challenger's F1 with its Champion's and report why the gate would pass or fail."""
    return gates.metric_gate(
        *read_tables(spark, data_dir, *_ALIAS_TABLES, "run_metrics")
    ).select(
        "model_name",
        "challenger_version",
        "champion_version",
        "challenger_f1",
        "champion_f1",
        "gate_result",
        "metric_f1_passed",
    )


def replay_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both gates over each model's history to find the versions that would have been promoted."""
    return gates.replay_promotions(
        *read_tables(spark, data_dir, "model_versions", "run_metrics")
    )


def register_best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each model's best baseline run and return the new Challenger versions."""
    return registration.register_best_runs(
        create_seeded_registry(spark, data_dir), REQUEST
    )


def validate_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and promote Challengers, returning gate results, dollar values and the resulting Champions."""
    decisions_df = promotion.validate_and_promote(
        create_seeded_registry(spark, data_dir), REQUEST
    )
    return decisions_df.drop("challenger_f1", "champion_f1", "gate_result", "verdict")


def challenger_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test customers whose prediction would change if the Challenger were promoted."""
    model_pairs_df = aliases.pair_challengers_with_champions(
        *read_tables(spark, data_dir, *_ALIAS_TABLES)
    )
    return monitoring.challenger_disagreement(
        model_pairs_df, read_table(spark, data_dir, "score_log")
    )


def retention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Champion's top 100 predicted churners, ranked by their latest churn probability."""
    champions_df = aliases.get_champions(*read_tables(spark, data_dir, *_ALIAS_TABLES))
    return monitoring.retention_targets(
        champions_df, read_table(spark, data_dir, "score_log")
    )


def live_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live scores each run produced while none of its model versions held the Champion alias."""
    champion_periods_df = aliases.champion_periods(
        *read_tables(spark, data_dir, *_ALIAS_TABLES)
    )
    return monitoring.live_score_audit(
        champion_periods_df, read_table(spark, data_dir, "score_log")
    )


def label_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each live score with its customer's next outcome in the feed and whether the prediction was correct."""
    with Workspace.scratch(spark) as workspace:
        scores_df, feed_df = read_tables(
            spark, data_dir, "score_log", "subscriber_feed"
        )
        return feedback.label_live_scores(workspace, scores_df, feed_df, REQUEST).read()
