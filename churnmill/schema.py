"""The customer schema, column groups, and schemas of the input logs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

ROW_ID = "row_id"
CUSTOMER_ID = "customer_id"
LABEL = "churn"
SPLIT = "split"
FOLD = "fold_no"
TABLE_VERSION = "table_version"
ADD_ON_COUNT = "num_optional_services"

POSITIVE = "Yes"
NEGATIVE = "No"

CHAMPION = "Champion"
CHALLENGER = "Challenger"
PRODUCTION_MODEL = "main.retention.churn"

SEED = 42

# Schema of a raw customer record. total_charges stays a string because it is blank for new customers.
CUSTOMER_SCHEMA = StructType(
    [
        StructField(CUSTOMER_ID, StringType()),
        StructField("gender", StringType()),
        StructField("senior_citizen", IntegerType()),
        StructField("partner", StringType()),
        StructField("dependents", StringType()),
        StructField("tenure", IntegerType()),
        StructField("phone_service", StringType()),
        StructField("multiple_lines", StringType()),
        StructField("internet_service", StringType()),
        StructField("online_security", StringType()),
        StructField("online_backup", StringType()),
        StructField("device_protection", StringType()),
        StructField("tech_support", StringType()),
        StructField("streaming_tv", StringType()),
        StructField("streaming_movies", StringType()),
        StructField("contract", StringType()),
        StructField("paperless_billing", StringType()),
        StructField("payment_method", StringType()),
        StructField("monthly_charges", DoubleType()),
        StructField("total_charges", StringType()),
        StructField(LABEL, StringType()),
    ]
)

CUSTOMER_COLUMNS = tuple(CUSTOMER_SCHEMA.names)
FEATURE_COLUMNS = tuple(
    name for name in CUSTOMER_COLUMNS if name not in (CUSTOMER_ID, LABEL)
)
CHARGE_COLUMNS = ("monthly_charges", "total_charges")
NUMERIC_FEATURES = ("tenure", *CHARGE_COLUMNS)
CATEGORICAL_FEATURES = tuple(
    name
    for name in FEATURE_COLUMNS
    if name not in ("senior_citizen", *NUMERIC_FEATURES)
)
ADD_ON_COLUMNS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)

_CUSTOMER_DDL = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_SCHEMA
)

EXTRACT_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
FEED_SCHEMA = f"event_id bigint, event_time timestamp_ntz, {_CUSTOMER_DDL}"
SCORE_LOG_SCHEMA = (
    "run_id bigint, eval_set string, customer_id string, churn string, probability double, "
    "scored_at timestamp_ntz"
)
RUN_METRICS_SCHEMA = (
    "run_id bigint, metric_name string, metric_value double, logged_at timestamp_ntz"
)
ALIAS_EVENTS_SCHEMA = (
    "event_seq bigint, model_name string, model_alias string, model_version bigint, "
    "set_at timestamp_ntz"
)
