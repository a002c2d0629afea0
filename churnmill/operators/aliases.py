"""Current state and history of model aliases such as Champion.

Aliases are stored as a log of assignment events. The event with the highest ``event_seq`` is the
current one, regardless of timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from churnmill.functions.values import utc_now
from churnmill.operators.keyed import latest_per_key, lookup_join
from churnmill.operators.ordered import after, before, position, scan_groups
from churnmill.schema import CHALLENGER, CHAMPION, SPLIT, TABLE_VERSION
from churnmill.session import materialize

ALIAS_KEY = ("model_name", "model_alias")
VERSION_KEY = ("model_name", "model_version")


def resolve_aliases(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each alias with its current version, whether that version still exists, and its run."""
    latest_events = latest_per_key(events, ALIAS_KEY, ["event_seq"])
    existing_versions = versions.select(
        *VERSION_KEY, "run_id", lit(True).alias("version_exists")
    )
    resolved = lookup_join(latest_events, existing_versions, VERSION_KEY).fillna(
        {"version_exists": False}
    )
    return resolved.select(
        *ALIAS_KEY, "model_version", "event_seq", "set_at", "version_exists", "run_id"
    )


def get_champions(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``model_name``, ``model_version`` and ``run_id`` for each model's current Champion."""
    champion_events = events.filter(col("model_alias") == CHAMPION)
    return resolve_aliases(champion_events, versions).select(*VERSION_KEY, "run_id")


def pivot_aliases(events: DataFrame) -> DataFrame:
    """Pivot the current Champion and Challenger into one row per model. Also supports streaming input."""

    def get_latest_value(alias: str, column: str) -> Column:
        assignment = struct("event_seq", "model_version", "set_at")
        return F.max(when(col("model_alias") == alias, assignment))[column]

    champion = col("champion_version")
    challenger = col("challenger_version")
    return (
        events.filter(col("model_alias").isin(CHAMPION, CHALLENGER))
        .groupBy("model_name")
        .agg(
            get_latest_value(CHAMPION, "model_version").alias("champion_version"),
            get_latest_value(CHALLENGER, "model_version").alias("challenger_version"),
            get_latest_value(CHAMPION, "set_at").alias("champion_set_at"),
        )
        .withColumn(
            "awaiting_validation",
            challenger.isNotNull() & ~challenger.eqNullSafe(champion),
        )
    )


def pair_challengers_with_champions(
    events: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return both aliases' version, run and description for each model with a Challenger, null if missing."""
    paired = pivot_aliases(events).filter(col("challenger_version").isNotNull())
    for role in ("challenger", "champion"):
        version_details = versions.select(
            "model_name",
            col("model_version").alias(f"{role}_version"),
            col("run_id").alias(f"{role}_run_id"),
            col("description").alias(f"{role}_description"),
        )
        paired = paired.join(version_details, ["model_name", f"{role}_version"], "left")
    return paired


def assign_alias(
    target_versions: DataFrame, alias: str, events: DataFrame
) -> DataFrame:
    """Build events that assign ``alias`` to each target version, continuing the sequence in ``events``."""
    last_seq = events.agg(F.max("event_seq")).first()[0] or 0
    numbered = scan_groups(
        target_versions.select(*VERSION_KEY), [], [col("model_name")], no=position()
    )
    return numbered.select(
        (last_seq + col("no")).alias("event_seq"),
        "model_name",
        lit(alias).alias("model_alias"),
        "model_version",
        utc_now().alias("set_at"),
    )


def alias_history(events: DataFrame) -> DataFrame:
    """Return each assignment's validity period and change type: first, advance, repeat or rollback."""
    with_adjacent_events = scan_groups(
        events,
        ALIAS_KEY,
        [col("event_seq")],
        preceding=before(F.max, struct("event_seq", "model_version")),
        following=after(F.min, struct("event_seq", "set_at")),
    )
    version = col("model_version")
    previous_version = col("preceding.model_version")
    change_type = (
        when(previous_version.isNull(), "first")
        .when(version > previous_version, "advance")
        .when(version == previous_version, "repeat")
        .otherwise("rollback")
    )
    return with_adjacent_events.select(
        "event_seq",
        *ALIAS_KEY,
        "model_version",
        col("set_at").alias("valid_from"),
        col("following.set_at").alias("valid_to"),
        previous_version.alias("previous_version"),
        change_type.alias("change_type"),
    )


def champion_periods(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the periods [``valid_from``, ``valid_to``) during which a run's model version was a Champion.

    A period ends at the earliest timestamp of any later event in the sequence. Timestamps can be out
    of order, so periods that end at or before their start are dropped.
    """
    champion_events = events.filter(col("model_alias") == CHAMPION)
    periods = scan_groups(
        champion_events,
        ["model_name"],
        [col("event_seq")],
        valid_to=after(F.min, "set_at"),
    )
    non_empty_periods = periods.filter(
        isnull("valid_to") | (col("set_at") < col("valid_to"))
    )
    versions_with_run = versions.filter(col("run_id").isNotNull()).select(
        *VERSION_KEY, "run_id"
    )
    return lookup_join(
        non_empty_periods, versions_with_run, VERSION_KEY, "inner"
    ).select("run_id", col("set_at").alias("valid_from"), "valid_to")


def champion_lineage(
    events: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    experiments: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Return each Champion's run, experiment and training data, and how many table versions behind it is."""
    train_counts = history.groupBy(TABLE_VERSION).agg(
        count_if(col(SPLIT) == "train").alias("train_rows")
    )
    # Purged versions that runs still reference are included in the ordering but not counted in versions_behind.
    referenced_versions = runs.select(TABLE_VERSION).dropna().distinct()
    table_versions = materialize(
        train_counts.join(referenced_versions, TABLE_VERSION, "full")
    )
    exists_flag = col("train_rows").isNotNull().cast("bigint")
    staleness = scan_groups(
        table_versions,
        [],
        [col(TABLE_VERSION)],
        versions_behind=after(F.sum, exists_flag),
    )

    lineage = get_champions(events, versions)
    for lookup_df, join_key in (
        (runs.select("run_id", "experiment_id", TABLE_VERSION), "run_id"),
        (experiments.select("experiment_id", "experiment_name"), "experiment_id"),
        (staleness.fillna({"versions_behind": 0}), TABLE_VERSION),
    ):
        lineage = lookup_join(lineage, lookup_df, [join_key])
    return lineage.select(
        *VERSION_KEY,
        "run_id",
        "experiment_name",
        TABLE_VERSION,
        "train_rows",
        "versions_behind",
    )
