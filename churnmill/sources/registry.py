"""Experiment tracking and the model registry, stored as plain tables in a workspace."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from churnmill.models.ensemble import SAVED_MODEL_SCHEMA
from churnmill.schema import ALIAS_EVENTS_SCHEMA, RUN_METRICS_SCHEMA, SCORE_LOG_SCHEMA
from churnmill.sources.datasets import create_local_df, table_path
from churnmill.sources.folders import Folder
from churnmill.sources.logs import Log
from churnmill.sources.workspace import Workspace

_MODEL_VERSION_DDL = "model_name string, model_version bigint"
_RUN_EVAL_SET_DDL = "run_id bigint, eval_set string"
_CURVE_POINT_DDL = f"{_RUN_EVAL_SET_DDL}, point_no bigint, threshold double"

SCHEMAS = {
    "experiments": "experiment_id bigint, experiment_name string, last_update_time timestamp_ntz",
    "runs": (
        "run_id bigint, experiment_id bigint, run_name string, run_status string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, table_version bigint, "
        "params array<struct<param_name: string, param_value: string>>, "
        "unhonoured_params array<string>, table_rows bigint, table_digest string"
    ),
    "run_metrics": RUN_METRICS_SCHEMA,
    "score_log": f"{SCORE_LOG_SCHEMA}, row_id bigint",
    "confusion_matrices": (
        f"{_RUN_EVAL_SET_DDL}, tn bigint, fp bigint, fn bigint, tp bigint, "
        "tn_rate double, fp_rate double, fn_rate double, tp_rate double"
    ),
    "roc_points": f"{_CURVE_POINT_DDL}, fpr double, tpr double",
    "pr_points": f"{_CURVE_POINT_DDL}, precision_score double, recall_score double",
    "lift_points": f"{_CURVE_POINT_DDL}, flagged_share double, lift double",
    "calibration_bins": f"{_RUN_EVAL_SET_DDL}, bin_no int, row_count bigint, mean_probability double, churn_rate double",
    "reproduced_scores": (
        "run_id bigint, repeat_run_id bigint, row_id bigint, table_version bigint, churn string, "
        "eval_set string, probability double, rebuilt_eval_set string, rebuilt_probability double"
    ),
    "reproductions": (
        "run_id bigint, repeat_run_id bigint, row_count bigint, moved_rows bigint, largest_gap double, agrees boolean"
    ),
    "saved_models": SAVED_MODEL_SCHEMA,
    "registered_models": "model_name string, experiment_prefix string, description string",
    "model_versions": f"{_MODEL_VERSION_DDL}, run_id bigint, description string, created_at timestamp_ntz",
    "version_tags": f"{_MODEL_VERSION_DDL}, tag_name string, tag_value string",
    "alias_events": ALIAS_EVENTS_SCHEMA,
    "registrations": (
        f"{_MODEL_VERSION_DDL}, experiment_id bigint, run_id bigint, val_f1 double, f1_tag double, "
        "description string, model_alias string"
    ),
    "validations": (
        "model_name string, challenger_version bigint, champion_version bigint, "
        "has_description boolean, metric_f1_passed boolean, promoted boolean, "
        "new_champion_version bigint, challenger_value bigint, champion_value bigint, "
        "challenger_f1 double, champion_f1 double, gate_result string, verdict string"
    ),
}

# These tables are upserted by key. All others are append-only.
PRIMARY_KEYS = {
    "experiments": ["experiment_id"],
    "runs": ["run_id"],
    "registered_models": ["model_name"],
    "version_tags": ["model_name", "model_version", "tag_name"],
}


class Registry:
    """Store for experiments, runs, models, versions and aliases.

    ``inherited`` is an optional data directory of existing records. They are read in place and never
    modified; workspace rows with the same key take precedence.
    """

    def __init__(self, workspace: Workspace, inherited: str | None = None):
        self.workspace = workspace
        self.spark = workspace.spark
        self._inherited = inherited

    def log(self, table_name: str) -> Log:
        """Return the log of rows that this workspace has written to a table."""
        return self.workspace.log(
            table_name, SCHEMAS[table_name], PRIMARY_KEYS.get(table_name, ())
        )

    def read(self, table_name: str) -> DataFrame:
        """Return a table's inherited and workspace rows. Columns missing from inherited rows are null."""
        log = self.log(table_name)
        path = self._inherited and table_path(self._inherited, table_name)
        if not path or not Folder(self.spark, path).exists():
            return log.read()
        inherited_df = self.spark.read.schema(log.schema).parquet(path)
        if log.is_empty():
            return inherited_df
        workspace_df = log.read()
        if log.keys:
            inherited_df = inherited_df.join(workspace_df, log.keys, "left_anti")
        return inherited_df.unionByName(workspace_df)

    def append(self, table_name: str, df: DataFrame, request_id: str) -> DataFrame:
        """Append rows to a table once per request ID and return the stored batch."""
        return self.log(table_name).append(df, request_id)

    def record(
        self, table_name: str, rows: Iterable[Sequence], request_id: str
    ) -> None:
        """Append a small number of tuples, given in the table's column order, once per request ID."""
        log = self.log(table_name)
        log.append(
            create_local_df(self.spark, rows, log.schema).coalesce(1), request_id
        )
