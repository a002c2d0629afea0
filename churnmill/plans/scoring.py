"""Batch scoring with the model version that an alias points to.

Each job resolves the alias once, so all rows are scored by the same model even if the alias is reassigned.
If no usable model exists, the job raises before writing anything and leaves existing results unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from churnmill.functions.labels import is_labelled
from churnmill.functions.metrics import CONFUSION_CELLS, f1_score
from churnmill.functions.values import row_hash
from churnmill.models.loading import require_deployment, model_batches
from churnmill.models.scoring import explain, score, score_with_models
from churnmill.operators.cleaning import (
    engineer_features,
    null_non_finite,
    with_add_on_count,
)
from churnmill.operators.evaluation import confusion_counts, mean_log_loss
from churnmill.operators.keyed import latest_per_key
from churnmill.operators.monitoring import revenue_at_risk
from churnmill.operators.versions import pin_latest
from churnmill.schema import (
    ADD_ON_COUNT,
    ADD_ON_COLUMNS,
    CHAMPION,
    CUSTOMER_ID,
    FEATURE_COLUMNS,
    LABEL,
    PRODUCTION_MODEL,
    ROW_ID,
    SPLIT,
    TABLE_VERSION,
)
from churnmill.session import materialize, new_scratch_path
from churnmill.sources.datasets import create_local_df
from churnmill.sources.registry import Registry
from churnmill.sources.tables import Table

PREDICTIONS_TABLE = "predictions"
CUSTOMER_PREDICTIONS_TABLE = "customer_predictions"
EXPLANATIONS_TABLE = "explanations"
DASHBOARD_TABLE = "churn_dashboard"
DASHBOARD_SEGMENTS = ("contract", "internet_service")

_CUSTOMER_PREDICTIONS_SCHEMA = (
    "customer_id string, refresh_action string, probability double, predictions string, "
    "run_id bigint, feature_hash bigint"
)


def score_table(
    registry: Registry,
    source_table: str,
    request: str,
    model_name: str = PRODUCTION_MODEL,
    alias: str = CHAMPION,
    target_table: str = PREDICTIONS_TABLE,
) -> Table:
    """Score a prepared catalog table and write each row with its prediction and the model version.

    If the table is versioned, only the latest version is scored. Raises ``NoSuchModel`` or
    ``SignatureMismatch`` if the model can't be used.
    """
    target = registry.workspace.table(target_table)
    if target.resume(request):
        return target
    version, _, model = require_deployment(registry, model_name, alias)
    input_df = _load_model_inputs(registry.spark.table(source_table))
    model.check_signature(input_df)
    lineage_columns = {
        "model_version": lit(version).cast("bigint"),
        "model_alias": lit(alias),
    }
    target.overwrite(
        score(input_df.withColumns(lineage_columns), model),
        request,
        replace_schema=True,
    )
    return target


def explain_table(
    registry: Registry,
    source_table: str,
    request: str,
    model_name: str = PRODUCTION_MODEL,
    alias: str = CHAMPION,
    target_table: str = EXPLANATIONS_TABLE,
    inputs: Sequence[str] = (*FEATURE_COLUMNS, ADD_ON_COUNT),
) -> Table:
    """Overwrite the explanations table with each row's probability and the log-odds contributions of ``inputs``.

    Like ``score_table``, this reads the latest version of a catalog table. That version's train split is
    the background dataset used to marginalize out an input.
    """
    target = registry.workspace.table(target_table)
    if not target.resume(request):
        model = require_deployment(registry, model_name, alias).model
        input_df = _load_model_inputs(registry.spark.table(source_table))
        explained_df = explain(
            input_df,
            model,
            input_df.filter(col(SPLIT) == "train"),
            inputs,
            keep=[ROW_ID, CUSTOMER_ID],
        )
        target.overwrite(explained_df, request, replace_schema=True)
    return target


def _load_model_inputs(table: DataFrame) -> DataFrame:
    """Return the table's latest version, with the add-on count if its source columns are present."""
    df = pin_latest(table) if TABLE_VERSION in table.columns else table
    return (
        with_add_on_count(df)
        if {(name, "string") for name in ADD_ON_COLUMNS} <= set(df.dtypes)
        else df
    )


def refresh_predictions(
    registry: Registry,
    version_df: DataFrame,
    request: str,
    model_name: str = PRODUCTION_MODEL,
    target_table: str = CUSTOMER_PREDICTIONS_TABLE,
) -> Table:
    """Incrementally refresh the predictions from a table version, keeping one row per customer.

    The target stores a hash of each customer's features and the ID of the run that scored them. If both are
    unchanged, the existing score is reused. Customers missing from ``version_df`` are deleted.
    """
    target = registry.workspace.table(target_table)
    if target.resume(request):
        return target
    _, run_id, model = require_deployment(registry, model_name, CHAMPION)
    existing_df = (
        target.read()
        if target.versions()
        else create_local_df(registry.spark, [], _CUSTOMER_PREDICTIONS_SCHEMA)
    )

    valid_df = version_df.filter(col(CUSTOMER_ID).isNotNull()).select(
        CUSTOMER_ID, ROW_ID, *FEATURE_COLUMNS
    )
    customers_df = latest_per_key(null_non_finite(valid_df), [CUSTOMER_ID], [ROW_ID])
    feature_hash = row_hash(FEATURE_COLUMNS)
    is_current = (col("feature_hash") == feature_hash) & (col("run_id") == run_id)
    action = (
        when(isnull("run_id"), "inserted")
        .when(is_current, "kept")
        .otherwise("rescored")
    )
    comparison_df = materialize(
        customers_df.join(existing_df, CUSTOMER_ID, "left").select(
            CUSTOMER_ID,
            action.alias("refresh_action"),
            "probability",
            "predictions",
            lit(run_id).cast("bigint").alias("run_id"),
            feature_hash.alias("feature_hash"),
            when(action != "kept", struct(*FEATURE_COLUMNS)).alias("features"),
        )
    )
    unchanged_df = comparison_df.filter(isnull("features"))
    changed_df = comparison_df.filter(col("features").isNotNull()).select(
        *existing_df.columns, "features.*"
    )
    scored_df = score(with_add_on_count(changed_df), model)
    target.overwrite(
        unchanged_df.select(existing_df.columns).union(
            scored_df.select(existing_df.columns)
        ),
        request,
    )
    return target


def refresh_dashboard(
    registry: Registry,
    raw: DataFrame,
    request: str,
    model_name: str = PRODUCTION_MODEL,
    segments: Sequence[str] = DASHBOARD_SEGMENTS,
    target_table: str = DASHBOARD_TABLE,
) -> Table:
    """Score raw customer records with the Champion model and overwrite the dashboard table."""
    target = registry.workspace.table(target_table)
    model = require_deployment(registry, model_name, CHAMPION).model
    target.overwrite(
        revenue_at_risk(score(engineer_features(raw), model), segments), request
    )
    return target


def backtest(saved_models: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute confusion counts, F1 and log loss for each saved model on each table version's test split.

    All models in a batch share one scan, and only partial aggregates are shuffled. Each batch's counts are
    written before the next batch is loaded, so the job never holds all models in memory.
    """
    test_df = with_add_on_count(
        history_df.filter((col(SPLIT) == "test") & is_labelled())
    )
    group_keys = ["run_id", TABLE_VERSION]
    path = new_scratch_path(history_df.sparkSession)
    for batch in model_batches(saved_models):
        counts_df = confusion_counts(
            score_with_models(test_df, batch, [TABLE_VERSION, LABEL]),
            group_keys,
            mean_log_loss(),
        )
        counts_df.write.mode("append").parquet(path)
    all_counts_df = history_df.sparkSession.read.schema(counts_df.schema).parquet(path)
    return all_counts_df.select(*group_keys, *CONFUSION_CELLS, f1_score(), "log_loss")
