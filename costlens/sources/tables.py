"""Declared schemas of the raw tables and readers for them.

Reading with a declared schema (instead of inferring it from the files) keeps
every job stable when a file arrives with a drifted type: Spark fails the scan
instead of silently changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_DATE = T.DateType()
_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_MONEY = T.DecimalType(18, 2)
_CREDITS = T.DecimalType(38, 9)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


QUERY_HISTORY = _schema(
    ("query_id", _STR), ("query_text", _STR), ("query_type", _STR), ("query_tag", _STR),
    ("execution_status", _STR), ("user_name", _STR), ("warehouse_name", _STR),
    ("warehouse_size", _STR), ("database_name", _STR), ("schema_name", _STR),
    ("start_time", _TS), ("end_time", _TS), ("total_elapsed_time", _LONG),
    ("queued_overload_time", _LONG), ("bytes_scanned", _LONG), ("rows_produced", _LONG),
    ("bytes_spilled_to_local_storage", _LONG), ("bytes_spilled_to_remote_storage", _LONG),
    ("partitions_scanned", _LONG), ("partitions_total", _LONG),
    ("credits_used_cloud_services", _CREDITS),
)

WAREHOUSE_METERING = _schema(
    ("warehouse_name", _STR), ("start_time", _TS), ("end_time", _TS),
    ("credits_used", _CREDITS), ("credits_used_compute", _CREDITS),
    ("credits_used_cloud_services", _CREDITS),
)

COLUMN_INFO = T.ArrayType(T.StructType([
    T.StructField("column_name", _STR), T.StructField("data_type", _STR),
    T.StructField("ordinal_position", _INT),
]))

RELATION_CATALOG = _schema(
    ("table_id", _LONG), ("table_catalog", _STR), ("table_schema", _STR), ("table_name", _STR),
    ("table_type", _STR), ("row_count", _LONG), ("bytes", _LONG), ("created", _TS),
    ("last_altered", _TS), ("deleted", _TS), ("columns", COLUMN_INFO),
)

MODEL_EDGES = _schema(("parent_id", _LONG), ("child_id", _LONG), ("edge_kind", _STR))

SHOP_CUSTOMERS = _schema(
    ("customer_id", _LONG), ("email", _STR), ("customer_name", _STR), ("company_name", _STR),
    ("segment", _STR), ("created_at", _DATE), ("updated_at", _TS), ("_loaded_at", _TS),
)

SHOP_ORDERS = _schema(
    ("order_id", _LONG), ("customer_id", _LONG), ("order_date", _DATE), ("order_total", _MONEY),
    ("order_status", _STR), ("created_at", _TS), ("updated_at", _TS), ("_loaded_at", _TS),
)

ORDER_LINES = _schema(
    ("order_id", _LONG), ("line_item_number", _INT), ("product_id", _LONG), ("quantity", _LONG),
    ("unit_price", _MONEY), ("discount_amount", _MONEY), ("order_date", _DATE),
    ("shipped_date", _DATE), ("created_at", _TS), ("updated_at", _TS),
)

PRODUCT_CATALOG = _schema(
    ("product_id", _LONG), ("product_name", _STR), ("category_id", _LONG),
    ("base_price", _MONEY), ("is_active", T.BooleanType()), ("updated_at", _TS),
)

PRODUCT_CATEGORIES = _schema(
    ("category_id", _LONG), ("category_name", _STR), ("parent_category_id", _LONG),
    ("status", _STR), ("reviewed_date", _DATE), ("created_at", _TS), ("updated_at", _TS),
)

ORDER_SHIPMENTS = _schema(
    ("shipment_id", _LONG), ("order_id", _LONG), ("shipped_date", _DATE), ("carrier", _STR),
    ("delivery_date", _DATE),
)

ORDER_RETURNS = _schema(
    ("return_id", _LONG), ("order_id", _LONG), ("return_date", _DATE), ("return_reason", _STR),
    ("refund_amount", _MONEY),
)

APP_EVENTS = _schema(
    ("event_id", _STR), ("user_id", _LONG), ("event_type", _STR), ("event_properties", _STR),
    ("event_timestamp", _TS), ("event_date", _DATE), ("source_system", _STR), ("loaded_at", _TS),
)

PAYMENT_LANDINGS = _schema(("landing_id", _LONG), ("landed_on", _DATE), ("record", _STR))

MODEL_MANIFESTS = _schema(
    ("node_id", _LONG), ("deployed_at", _TS), ("node_name", _STR), ("resource_type", _STR),
    ("folder", _STR), ("schema_name", _STR), ("materialized", _STR), ("tags", T.ArrayType(_STR)),
    ("own_tag", _STR), ("raw_code", _STR), ("macro_code", _STR), ("invocation_id", _STR),
    ("full_refresh", T.BooleanType()),
)

CHECK_RESULTS = _schema(
    ("run_id", _LONG), ("started_at", _TS), ("check_name", _STR), ("table_id", _LONG),
    ("status", _STR), ("failures", _LONG), ("message", _STR), ("execution_ms", _LONG),
    ("rows_inserted", _LONG), ("rows_updated", _LONG), ("rows_deleted", _LONG),
)

SCHEMAS: dict[str, T.StructType] = {
    "query_history": QUERY_HISTORY,
    "warehouse_metering": WAREHOUSE_METERING,
    "relation_catalog": RELATION_CATALOG,
    "model_edges": MODEL_EDGES,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "product_catalog": PRODUCT_CATALOG,
    "product_categories": PRODUCT_CATEGORIES,
    "order_shipments": ORDER_SHIPMENTS,
    "order_returns": ORDER_RETURNS,
    "app_events": APP_EVENTS,
    "payment_landings": PAYMENT_LANDINGS,
    "model_manifests": MODEL_MANIFESTS,
    "check_results": CHECK_RESULTS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan a raw table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers should not pre-select columns here. The session time
    zone is set to UTC, because the jobs bucket times by UTC day, week and hour.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        # every day, week and hour bucket of the jobs is a UTC bucket
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
