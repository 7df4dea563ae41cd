"""Names and constants shared by every layer of the pipeline."""

from __future__ import annotations

# The ten fields of an order event, in their canonical order.
EVENT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount",
    "payment_method",
    "device_type",
    "event_timestamp",
]

# Deduplication key of the clean orders table: the same id at another time is another order.
ORDER_KEY = ["order_id", "event_timestamp"]

# Column order of the clean orders table.
CLEAN_COLUMNS = EVENT_COLUMNS + ["processing_time", "event_date", "quality_score"]

# A row passes the quality gate only when its score is strictly above this value.
QUALITY_THRESHOLD = 0.7

# Names of the cleansing rules, sorted; the quarantine lists failures in this order.
RULE_QUALITY_GATE = "quality_gate"
RULE_ORDER_ID = "valid_order_id"
RULE_QUANTITY = "valid_quantity"
RULE_PRICE = "valid_price"
RULE_EVENT_TIMESTAMP = "valid_event_timestamp"
RULE_NAMES = [RULE_QUALITY_GATE, RULE_EVENT_TIMESTAMP, RULE_ORDER_ID, RULE_PRICE, RULE_QUANTITY]

# The seven summary tables, in the order a refresh writes them.
SUMMARY_TABLES = [
    "hourly_order_metrics",
    "daily_business_metrics",
    "category_summary",
    "category_daily_metrics",
    "product_performance",
    "product_daily_metrics",
    "customer_360",
]
BRONZE_TABLE = "bronze_orders"
CLEAN_TABLE = "clean_orders"
PIPELINE_TABLES = [BRONZE_TABLE, CLEAN_TABLE] + SUMMARY_TABLES

# Write-history operations that change a table's data.
DATA_WRITE_OPERATIONS = [
    "WRITE",
    "MERGE",
    "CREATE TABLE AS SELECT",
    "REPLACE TABLE AS SELECT",
    "STREAMING UPDATE",
]
DATA_CHANGE_OPERATIONS = DATA_WRITE_OPERATIONS + ["DELETE", "UPDATE"]

# Detector features in model order, their groups and weights (each group's weights sum to 1).
VOLUME_FEATURES = [
    ("current_volume", 0.25),
    ("pct_change", 0.20),
    ("lag_1h", 0.15),
    ("lag_2h", 0.10),
    ("lag_3h", 0.08),
    ("rolling_mean_3h", 0.08),
    ("rolling_mean_6h", 0.05),
    ("rolling_std_6h", 0.05),
    ("hour_sin", 0.02),
    ("hour_cos", 0.01),
    ("is_weekend", 0.01),
]
SCHEMA_FEATURES = [
    ("null_pct", 0.30),
    ("dup_pct", 0.20),
    ("mismatch_count", 0.35),
    ("missingcol_count", 0.15),
]
FEATURES = [name for name, _ in VOLUME_FEATURES + SCHEMA_FEATURES]
FEATURE_GROUPS = {name: "volume" for name, _ in VOLUME_FEATURES} | {
    name: "schema" for name, _ in SCHEMA_FEATURES
}
FEATURE_WEIGHTS = dict(VOLUME_FEATURES + SCHEMA_FEATURES)

# Detector settings: tree count, seed, per-tree sample cap, expected anomaly share, softmax
# temperature, the smallest trainable set and the stand-in for a zero deviation.
FOREST_TREES = 150
FOREST_SEED = 42
FOREST_MAX_SAMPLES = 256
CONTAMINATION = 0.05
TEMPERATURE = 3.0
MIN_TRAINING_ROWS = 15
ZERO_STDDEV = 1e-9

CAUSE_VOLUME = "Volume Spike"
CAUSE_SCHEMA = "Schema Quality"

# Pipeline health labels by the state of the latest run.
HEALTHY_STATES = {"COMPLETED": "HEALTHY (Operational)"}
IN_PROGRESS_STATES = ["RUNNING", "INITIALIZING", "SETTING_UP"]
