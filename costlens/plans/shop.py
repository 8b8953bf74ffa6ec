"""Jobs over the shop change feeds: current-version picks, window reports, joins,
dev subsets and data checks. ``job(spark, base_dir, ...)`` returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import date_lit, to_date
from costlens.functions.columns import surrogate_key as surrogate_key_col
from costlens.operators import marts as mt
from costlens.operators import quality as qc
from costlens.operators import windows as wn
from costlens.sources.tables import read_table


def _orders(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "shop_orders")


def _customers(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "shop_customers")


def _columns(feed: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Only what a report needs of a feed, so that the version pick shuffles nothing else."""
    needed = {key, *mt.ORDER_VERSION, *columns}
    return feed.select(*[c for c in feed.columns if c in needed]) if columns else feed


def _current_orders(spark, base_dir, *columns: str) -> DataFrame:
    return mt.current_orders(_columns(_orders(spark, base_dir), "order_id", columns))


def _current_customers(spark, base_dir, *columns: str) -> DataFrame:
    return mt.current_customers(_columns(_customers(spark, base_dir), "customer_id", columns))


def _events(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "app_events")


# ------------------------------------------------------------ version picks

def latest_customer_version(spark, base_dir):
    """Newest row per customer from the change feed."""
    cur = _current_customers(spark, base_dir, "email", "customer_name", "segment")
    return cur.select("customer_id", "email", "customer_name", "segment", "updated_at")


def daily_latest_order_version(spark, base_dir):
    """Newest version of each order per UTC day of update."""
    feed = _columns(_orders(spark, base_dir), "order_id", ("order_status",))
    daily = wn.dedup_daily(feed, ["order_id"], "updated_at", "update_day",
                           tie_break=["_loaded_at"])
    return daily.select("order_id", "update_day", "order_status", "updated_at")


def latest_completed_order(spark, base_dir, status="completed"):
    """Each customer's newest completed order (status filtered before ranking)."""
    orders = _columns(_orders(spark, base_dir), "order_id", ("customer_id", "order_status", "order_total"))
    picked = wn.dedup_filtered(orders, (F.col("order_status") == status)
                               & F.col("customer_id").isNotNull(),
                               ["customer_id"], "updated_at", tie_break=["order_id"])
    return picked.select("customer_id", "order_id", "order_total", "updated_at")


def first_event_per_user_type(spark, base_dir):
    """Earliest event per user and event type."""
    events = _events(spark, base_dir).where(F.col("user_id").isNotNull()).select(
        "user_id", "event_type", "event_id", "event_timestamp", "loaded_at")
    first = wn.dedup_first(events, ["user_id", "event_type"], "event_timestamp",
                           tie_break=["event_id", "loaded_at"])
    return first.select("user_id", "event_type", "event_id", "event_timestamp", "loaded_at")


def largest_line_per_order(spark, base_dir):
    """Highest-valued current line of each order (ties to the lowest line number)."""
    lines = mt.current_lines(read_table(spark, base_dir, "order_lines"))
    value = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    valued = lines.withColumn("line_value", value)
    top = wn.dedup_highest(valued, ["order_id"], "line_value", [wn.asc("line_item_number")])
    return top.select("order_id", "line_item_number", "product_id", "line_value")


# ------------------------------------------------------------ window reports

def orders_above_average(spark, base_dir):
    """Current orders whose total is strictly above the mean of all of them."""
    cur = _current_orders(spark, base_dir, "order_total").select("order_id", "order_total")
    return wn.above_average(cur, "order_total")


def running_total_cap(spark, base_dir, customer_id=20000000001, cap=10000):
    """One customer's orders in date order while the running total stays <= cap."""
    cur = _current_orders(spark, base_dir, "customer_id", "order_date", "order_total").where(
        F.col("customer_id") == customer_id)
    out = wn.running_total_cap(cur.select("order_id", "order_date", "order_total"),
                               "order_date", "order_total", cap)
    return out.select("order_id", "order_date", "order_total",
                      F.col("running_total").cast("decimal(38,2)").alias("running_total"))


def status_share_of_total(spark, base_dir):
    """Each raw order status's share of revenue and the cumulative share."""
    cur = _current_orders(spark, base_dir, "order_status", "order_total")
    per_status = cur.groupBy("order_status").agg(
        F.sum("order_total").cast("decimal(38,2)").alias("revenue"))
    return wn.share_of_total(per_status, "revenue",
                             [F.col("revenue").desc(), F.col("order_status").asc_nulls_last()])


def rolling_order_sum(spark, base_dir, rows=7):
    """Running sum of each order's total with the six orders before it."""
    cur = _current_orders(spark, base_dir, "order_date", "order_total").select(
        "order_id", "order_date", "order_total")
    out = wn.rolling_sum(cur, ["order_date", "order_id"], "order_total", rows, "rolling_7")
    return out.select("order_id", "order_date", "order_total",
                      F.col("rolling_7").cast("decimal(38,2)").alias("rolling_7"))


def rank_orders_in_customer(spark, base_dir):
    """Number each customer's orders from the largest total down."""
    cur = _current_orders(spark, base_dir, "customer_id", "order_total")
    cur = cur.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_total")
    ranked = wn.rank_in_group(cur, ["customer_id"],
                              [F.col("order_total").desc(), F.col("order_id").asc()], "order_rank")
    return ranked.select("order_id", "customer_id", "order_total", "order_rank")


def previous_order_total(spark, base_dir):
    """Each order with the same customer's previous order total."""
    cur = _current_orders(spark, base_dir, "customer_id", "order_date", "order_total")
    cur = cur.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date", "order_total")
    out = wn.previous_value(cur, ["customer_id"], ["order_date", "order_id"], "order_total",
                            "previous_total")
    return out.select("order_id", "customer_id", "order_date", "order_total", "previous_total")


def orders_with_customer_totals(spark, base_dir):
    """Every current order with its customer's order count and lifetime value."""
    cur = _current_orders(spark, base_dir, "customer_id", "order_total").select(
        "order_id", "customer_id", "order_total")
    return mt.aggregate_join_back(cur).select("order_id", "customer_id", "order_total",
                                              "customer_order_count", "customer_lifetime_value")


def customer_metrics(spark, base_dir):
    """Per customer: order count, total and mean value, first and last order."""
    return mt.customer_metrics(_current_orders(spark, base_dir, "customer_id", "order_date", "order_total"))


def customer_frequency_tiers(spark, base_dir):
    """Purchase-frequency tier of every customer by completed orders."""
    orders = _current_orders(spark, base_dir, "customer_id", "order_status")
    return mt.frequency_tiers(_customers(spark, base_dir), orders)


def event_count_for_type(spark, base_dir, event_type="purchase"):
    """Events of one type per user (filtered before grouping)."""
    return mt.filtered_group_count(_events(spark, base_dir), "user_id",
                                   F.col("event_type") == event_type)


# ------------------------------------------------------------ joins and marts

def todays_orders_with_customers(spark, base_dir, day="2026-12-31"):
    """Orders placed on one day with customer name and segment (left join)."""
    return mt.filtered_left_join(_current_orders(spark, base_dir),
                                 _current_customers(spark, base_dir), day)


def recent_orders_inner_join(spark, base_dir, as_of="2027-01-01", days=7):
    """Orders of the last ``days`` joined to their known customers."""
    return mt.filtered_inner_join(_current_orders(spark, base_dir),
                                  _current_customers(spark, base_dir), as_of, days)


def event_product_join(spark, base_dir):
    """Event product ids held as JSON text joined to the product catalogue."""
    return mt.event_product_join(_events(spark, base_dir),
                                 read_table(spark, base_dir, "product_catalog"))


def order_lifecycle(spark, base_dir):
    """Per customer order, shipment, delivery, return and revenue figures."""
    return mt.order_lifecycle(_current_orders(spark, base_dir, "customer_id", "order_date", "order_total",
                                              "order_status"),
                              read_table(spark, base_dir, "order_shipments"),
                              read_table(spark, base_dir, "order_returns"))


def surrogate_key(spark, base_dir):
    """Hashed surrogate key over (order_id, line_item_number, product_id)."""
    lines = read_table(spark, base_dir, "order_lines")
    cols = ["order_id", "line_item_number", "product_id"]
    return lines.select(*cols, surrogate_key_col(*cols).alias("surrogate_key"))


# ------------------------------------------------------------ dev subsets

def limit_dev(spark, base_dir, target="dev", n=10000):
    """Outside production, the first ``n`` orders by order_id; all in production."""
    return mt.limit_dev(_orders(spark, base_dir), target, n, order=["order_id", "updated_at"])


def sample_dev(spark, base_dir, target="dev", pct=10, seed=42):
    """Outside production, a Bernoulli sample of ``pct`` percent of events."""
    return mt.sample_dev(_events(spark, base_dir), target, pct, seed)


def date_limit_dev(spark, base_dir, target="dev", as_of="2027-01-01", days=30):
    """Outside production, events of the last ``days`` days."""
    return mt.date_limit_dev(_events(spark, base_dir), target, "event_timestamp", as_of, days)


def dev_subset(spark, base_dir, target="dev", as_of="2027-01-01", days=90):
    """For target exactly ``dev``, orders of the last ``days`` days."""
    return mt.dev_subset(_orders(spark, base_dir), target, "order_date", as_of, days)


def hash_sample(spark, base_dir, target="dev", as_of="2027-01-01", buckets=10, days=30):
    """In dev, a repeatable tenth of order keys dated in the last 30 days."""
    return mt.hash_sample(_orders(spark, base_dir), target, "order_id", "order_date", as_of,
                          buckets, days)


# ------------------------------------------------------------ data checks

#: Order statuses the raw order feed may carry (exact, case-sensitive).
ACCEPTED_ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "returned")


def check_unique_orders(spark, base_dir):
    """Order keys occurring more than once in the raw feed."""
    return qc.check_unique(_orders(spark, base_dir), ["order_id"])


def check_not_null_customer(spark, base_dir):
    """Order rows whose customer id is NULL."""
    return qc.check_not_null(_orders(spark, base_dir), "customer_id").select("order_id", "updated_at")


def check_relationship_customers(spark, base_dir):
    """Order customer ids with no matching customer."""
    return qc.check_relationship(_orders(spark, base_dir), "customer_id",
                                 _customers(spark, base_dir), "customer_id")


def check_accepted_statuses(spark, base_dir, accepted=ACCEPTED_ORDER_STATUSES):
    """Order status values outside the accepted list, with counts."""
    return qc.check_accepted_values(_orders(spark, base_dir), "order_status", accepted)


def check_scoped_recent(spark, base_dir, as_of="2027-01-01", days=3):
    """Relationship check over recent orders only; customers stay whole."""
    since = date_lit(to_date(as_of) - dt.timedelta(days=days))
    return qc.check_scoped(qc.check_relationship, _orders(spark, base_dir),
                           F.col("order_date") >= since, "customer_id",
                           _customers(spark, base_dir), "customer_id")


def fixed_lookback_filter(spark, base_dir, as_of="2026-12-31", days=3):
    """Order lines updated on or after midnight of ``as_of`` minus ``days``."""
    from costlens.operators.merge import fixed_lookback_filter as flf
    return flf(read_table(spark, base_dir, "order_lines"), "updated_at", as_of, days)
