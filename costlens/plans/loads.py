"""Load jobs that maintain stored tables: ``job(spark, base_dir, out_dir=None, ...)``.

Each job reads raw tables under ``base_dir``, writes its table to ``out_dir``
(a fresh folder under the shared storage root when omitted) and returns the
table as stored. Running a job again against the same ``out_dir`` is the
incremental run: upserts and insert-only loads are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.operators import freshness as fr
from costlens.operators import landings as ld
from costlens.operators import marts as mt
from costlens.operators import merge as M
from costlens.operators.lineage import all_above
from costlens.sources import writer as W
from costlens.sources.tables import SCHEMAS, read_table


def _where(spark, out_dir, name):
    return out_dir or W.new_location(spark, name)


def _recent_feed(spark, feed: DataFrame, path: str, lookback_days: int | None,
                 full_refresh: bool = False, col: str = "_loaded_at") -> DataFrame:
    """The feed rows a later run needs: those with ``col`` on or after the
    stored table's newest ``col`` minus ``lookback_days``. A first run, a full
    refresh or ``lookback_days=None`` takes the whole feed."""
    if full_refresh or lookback_days is None or not W.table_has_rows(spark, path, feed):
        return feed
    return M.lookback_filter(feed, W.read_stored(spark, path, feed), col, lookback_days)


def orders_upsert(spark, base_dir, out_dir=None, full_refresh=False, lookback_days=None) -> DataFrame:
    """Fold the order change feed into a current orders table (one row per order).

    Newest version wins by (updated_at, _loaded_at); the table is partitioned
    by order_date, so a batch rewrites only the days it touches. Every
    run takes the whole feed, however late a row arrives; where a feed is known
    to deliver within some days, ``lookback_days`` limits later runs to them.
    """
    path = _where(spark, out_dir, "orders")
    feed = _recent_feed(spark, read_table(spark, base_dir, "shop_orders"), path, lookback_days,
                        full_refresh)
    return W.upsert_table(feed, path, ["order_id"], list(mt.ORDER_VERSION), "order_date", full_refresh)


def customers_upsert(spark, base_dir, out_dir=None, full_refresh=False, lookback_days=None) -> DataFrame:
    """Fold the customer change feed into a current customers table; ``lookback_days``
    works as in :func:`orders_upsert`."""
    path = _where(spark, out_dir, "customers")
    feed = _recent_feed(spark, read_table(spark, base_dir, "shop_customers"), path, lookback_days,
                        full_refresh)
    return W.upsert_table(feed, path, ["customer_id"], list(mt.ORDER_VERSION), None, full_refresh)


def order_lines_composite_merge(spark, base_dir, out_dir=None, full_refresh=False,
                                lookback_days=None) -> DataFrame:
    """Upsert order line corrections on (order_id, line_item_number).

    Newest correction wins by updated_at, ties to the larger quantity. ``lookback_days``
    works as in :func:`orders_upsert`, on updated_at."""
    path = _where(spark, out_dir, "order_lines")
    feed = _recent_feed(spark, read_table(spark, base_dir, "order_lines"), path, lookback_days,
                        full_refresh, col="updated_at")
    return W.upsert_table(feed, path, list(mt.LINE_KEY), list(mt.LINE_VERSION), "order_date",
                          full_refresh)


def events_incremental_load(spark, base_dir, out_dir=None, lookback_days=3,
                            full_refresh=False) -> DataFrame:
    """Keep an events model current.

    First run (or a missing/empty table, or ``full_refresh``): load everything.
    Later runs: take rows whose event_date is on or after the table's newest
    event_date minus ``lookback_days`` and upsert them on event_id (latest
    loaded_at wins). Rows without an event_id are rejected to a quarantine
    table next to the model. Stopping and restarting loses and doubles nothing:
    each run is an idempotent upsert of whole partitions.
    """
    path = _where(spark, out_dir, "events")
    raw = read_table(spark, base_dir, "app_events")
    rejected = raw.where(F.col("event_id").isNull())
    rows = raw.where(F.col("event_id").isNotNull())
    if not full_refresh and W.table_has_rows(spark, path, rows):
        rows = M.lookback_filter(rows, W.read_stored(spark, path, rows), "event_date", lookback_days)
    out = W.upsert_table(rows, path, ["event_id"], ["loaded_at"], "event_date", full_refresh)
    W.quarantine(rejected, path.rstrip("/") + "__quarantine")
    return out


def query_history_load(spark, base_dir, out_dir=None, lookback_days=None) -> DataFrame:
    """Load the raw query log into a history table partitioned by start date.

    Reads with the declared schema, quarantines rows without a query_id or
    start_time, and inserts only query_ids not yet stored (copies of a query
    are identical, one is kept). With ``lookback_days`` a later run reads only log rows that started within
    so many days of the newest stored start. The key scan of the stored table
    touches only the start dates present in the batch.
    A rerun adds nothing.
    """
    path = _where(spark, out_dir, "query_history")
    raw = read_table(spark, base_dir, "query_history", SCHEMAS["query_history"])
    bad = F.col("query_id").isNull() | F.col("start_time").isNull()
    rejected = raw.where(bad)
    rows = raw.where(~bad).withColumn("start_date", F.to_date("start_time"))
    rows = _recent_feed(spark, rows, path, lookback_days, col="start_time")
    stored = W.insert_new_rows(rows, path, ["query_id"], "start_date")
    W.quarantine(rejected, path.rstrip("/") + "__quarantine")
    return stored.drop("start_date")


def metering_load(spark, base_dir, out_dir=None, lookback_days=None) -> DataFrame:
    """Load hourly warehouse metering keyed by (warehouse_name, start_time).

    Insert-only: copies of a warehouse-hour are identical and one is kept; a
    rerun changes nothing. ``lookback_days`` works as in
    :func:`query_history_load`."""
    path = _where(spark, out_dir, "warehouse_metering")
    raw = read_table(spark, base_dir, "warehouse_metering")
    rows = raw.withColumn("start_date", F.to_date("start_time"))
    rows = _recent_feed(spark, rows, path, lookback_days, col="start_time")
    stored = W.insert_new_rows(rows, path, ["warehouse_name", "start_time"], "start_date")
    return stored.drop("start_date")


def customers_history(spark, base_dir, out_dir=None) -> DataFrame:
    """Keep every version of each customer with the period in which it was valid.

    The stored table has one row per customer and valid_from; a version that
    arrives late splits the period it falls into, because periods are derived from
    the versions on reading. A rerun changes nothing.
    """
    path = _where(spark, out_dir, "customers_history")
    feed = read_table(spark, base_dir, "shop_customers").select(
        "customer_id", "email", "customer_name", "company_name", "segment",
        F.col("updated_at").alias("valid_from"), "_loaded_at")
    versions = W.upsert_table(feed, path, ["customer_id", "valid_from"], ["_loaded_at"])
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return (versions.drop("_loaded_at").withColumn("valid_to", following)
                    .withColumn("is_current", F.col("valid_to").isNull()))


def clustered_order_lines(spark, base_dir, out_dir=None, files=None) -> DataFrame:
    """Write all order lines with their product's category, so that filters on order date
    and filters on category both read only part of the files."""
    path = _where(spark, out_dir, "clustered_order_lines")
    categories = read_table(spark, base_dir, "product_catalog").select("product_id", "category_id")
    lines = read_table(spark, base_dir, "order_lines")
    joined = lines.join(categories, "product_id", "left").select(*lines.columns, "category_id")
    return W.write_interleaved(joined, path, ["order_date", "category_id"], files)


#: Fields of a payment record and their types.
PAYMENT_FIELDS = {"payment_id": "bigint", "order_id": "bigint", "amount": "decimal(18,2)", "method": "string",
                  "paid_on": "date", "updated_at": "timestamp"}


def payments_incremental_load(spark, base_dir, out_dir=None, lookback_days=3, full_refresh=False) -> DataFrame:
    """Keep a payments table current from daily landings of JSON records.

    Every landing day not yet handled is one load, in order of date. The first one loads
    all its records. Later ones take those paid on or after the newest paid_on the table
    then held minus ``lookback_days``, and upsert them on payment_id: the newest
    updated_at wins, ties go to what landed last. The table is partitioned by paid_on.

    A day whose records lack a field or bring a new one is refused and leaves the table as
    it is, until a ``full_refresh`` rebuilds the table from all records of all days,
    unknown fields left out. Unreadable records, and those without payment_id, paid_on or
    updated_at, are kept in ``<table>__quarantine``. ``<table>__days`` lists the days
    handled, whether they were refused, and the oldest paid_on they loaded; a rerun skips
    them and so changes nothing.
    """
    path = _where(spark, out_dir, "payments").rstrip("/")
    days_path = f"{path}__days"
    landings = read_table(spark, base_dir, "payment_landings")
    first = full_refresh or not W.load_completed(spark, path)
    if not first:
        landings = landings.join(F.broadcast(spark.read.parquet(days_path).select("landed_on")), "landed_on", "left_anti")
    parsed, staged = W.stage_rows(ld.parse_records(landings, PAYMENT_FIELDS), path)
    refused = dict(ld.changed_days(parsed, list(PAYMENT_FIELDS), "landed_on").collect())
    if not refused and not first:
        W.drop_own_folder(spark, staged)
        return spark.read.parquet(path).select(*PAYMENT_FIELDS)
    taken = sorted(day for day, changed in refused.items() if full_refresh or not changed)
    readable = F.col("payment_id").isNotNull() & F.col("paid_on").isNotNull() & F.col("updated_at").isNotNull()
    rows = parsed.where(F.col("fields").isNotNull() & readable & F.col("landed_on").isin(taken))
    limits = dict.fromkeys(taken)
    if not full_refresh:
        stored = None if first else spark.read.parquet(path)
        limits = ld.replay_bounds(rows, stored, taken, "payment_id", "paid_on",
                                  ["updated_at", "landed_on", "landing_id"], "landed_on", lookback_days)
    loaded = M.newest_per_key(rows.where(ld.within(limits, "paid_on", "landed_on")), ["payment_id"],
                              ["updated_at", "landed_on", "landing_id"]).select(*PAYMENT_FIELDS)
    table = W.upsert_table(loaded, path, ["payment_id"], ["updated_at"], "paid_on", full_refresh=first)

    rejected = parsed.where(F.col("fields").isNull() | (~readable & F.col("landed_on").isin(taken)))
    W.quarantine(rejected.select("landing_id", "landed_on", "record"), f"{path}__quarantine")
    days = spark.createDataFrame([(day, changed and not full_refresh, limits.get(day)) for day, changed in refused.items()],
                                 "landed_on date, refused boolean, paid_since date").coalesce(1)
    days.write.mode("overwrite" if first else "append").parquet(days_path)
    W.drop_own_folder(spark, staged)
    return table.select(*PAYMENT_FIELDS)


def dim_customers(spark, base_dir, out_dir=None, as_of="2027-01-01") -> DataFrame:
    """Write the customer dimension table (current customers and completed orders)."""
    path = _where(spark, out_dir, "dim_customers")
    customers = mt.current_customers(read_table(spark, base_dir, "shop_customers"))
    orders = mt.current_orders(read_table(spark, base_dir, "shop_orders"))
    return W.materialize_table(mt.dim_customers(customers, orders, as_of), path)


def fct_order_items(spark, base_dir, out_dir=None, lookback_days=3, full_refresh=False) -> DataFrame:
    """Build or refresh the order-item fact table, partitioned by order_date.

    First run: every current line. Later runs reprocess only lines updated
    within ``lookback_days`` of the table's newest updated_at and upsert them
    on order_item_key (the newest line version wins). A later run also picks
    the current version of only the orders those lines belong to (a semi join
    on their order ids), so the order feed's de-duplication shuffle carries
    the refreshed orders, not the whole feed.
    """
    path = _where(spark, out_dir, "fct_order_items")
    raw_lines = read_table(spark, base_dir, "order_lines")
    order_feed = read_table(spark, base_dir, "shop_orders")
    products = read_table(spark, base_dir, "product_catalog")
    first = full_refresh or not W.load_completed(spark, path)
    stored = None if first else spark.read.parquet(path)
    if not first:
        raw_lines = M.lookback_filter(raw_lines, stored, "updated_at", lookback_days)
    lines = mt.current_lines(raw_lines)
    if not first:
        order_feed = order_feed.join(lines.select("order_id").distinct(), "order_id", "left_semi")
    fact = mt.fct_order_items(lines, mt.current_orders(order_feed), products)
    return W.upsert_table(fact, path, ["order_item_key"], ["updated_at", "quantity"], "order_date",
                          full_refresh, stored=stored)


def monthly_category_sales(spark, base_dir, out_dir=None) -> DataFrame:
    """Write the monthly sales table per category, each category with everything below it."""
    path = _where(spark, out_dir, "monthly_category_sales")
    lines = mt.current_lines(read_table(spark, base_dir, "order_lines").select(
        *mt.LINE_KEY, "product_id", "quantity", "unit_price", "discount_amount", "order_date", "updated_at"))
    above = all_above(read_table(spark, base_dir, "product_categories"), "parent_category_id", "category_id")
    return W.materialize_table(mt.monthly_category_sales(lines, read_table(spark, base_dir, "product_catalog"), above), path)


def check_freshness(spark, base_dir, out_dir=None, as_of="2027-01-01 00:00:00",
                    warn_after_hours=12, error_after_hours=24) -> DataFrame:
    """Check each event source's newest load against the thresholds and write the
    results. A stale source is reported, never raised: the build goes on."""
    path = _where(spark, out_dir, "source_freshness")
    results = fr.check_freshness(read_table(spark, base_dir, "app_events"), as_of=as_of,
                                 warn_after_hours=warn_after_hours,
                                 error_after_hours=error_after_hours)
    return W.materialize_table(results, path)


def stage_categories(spark, base_dir, view_name="stg_product_categories") -> DataFrame:
    """Publish the staged category tree as a view (no rows stored)."""
    staged = mt.stage_categories(read_table(spark, base_dir, "product_categories"))
    return W.materialize_view(staged, view_name)


def stream_orders_upsert(spark, base_dir, out_dir=None, max_files_per_trigger=None) -> DataFrame:
    """Upsert the order feed, read as a stream, into the orders table batch by batch.

    Runs the stream until all available input is processed (a restart
    resumes from the checkpoint) and returns the table as stored.
    """
    from costlens.streaming.loads import read_stream, stream_upsert
    path = _where(spark, out_dir, "orders_stream")
    feed = read_stream(spark, f"{base_dir.rstrip('/')}/shop_orders.parquet", SCHEMAS["shop_orders"],
                       max_files_per_trigger)
    query = stream_upsert(feed, path, ["order_id"], list(mt.ORDER_VERSION),
                          checkpoint=path.rstrip("/") + "__checkpoint", partition_by="order_date")
    query.awaitTermination()
    return W.read_stored(spark, path, feed)


def stream_events_dedup(spark, base_dir, out_dir=None, lateness_days=3,
                        max_files_per_trigger=None) -> DataFrame:
    """Append app events read as a stream, dropping redeliveries of an event id
    that arrive within ``lateness_days`` (on loaded_at) of an earlier copy."""
    from costlens.streaming.loads import read_appended, read_stream, stream_append_dedup
    path = _where(spark, out_dir, "events_stream")
    feed = read_stream(spark, f"{base_dir.rstrip('/')}/app_events.parquet", SCHEMAS["app_events"],
                       max_files_per_trigger)
    query = stream_append_dedup(feed, path, "event_id", "loaded_at",
                                checkpoint=path.rstrip("/") + "__checkpoint",
                                lateness_days=lateness_days)
    query.awaitTermination()
    return read_appended(spark, path, feed)
