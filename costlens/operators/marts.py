"""Staging models, marts and joins over the shop change feeds.

Change feeds hold several versions per key; ``current_*`` picks the newest
version per key (top-1 per key, planned with a partial window-group limit
below the shuffle). Marts aggregate before they join wherever the result
allows it, so joins meet one row per key on each side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import (
    date_lit, day_start, exact_ratio_decimal, stable_hash, surrogate_key, to_date, is_production,
)
from costlens.operators.windows import asc, desc, top_per_group

#: Ordering that picks the current version of a change-feed row.
ORDER_VERSION = ("updated_at", "_loaded_at")
#: Ordering that picks the current version of an order line correction.
LINE_VERSION = ("updated_at", "quantity")
LINE_KEY = ("order_id", "line_item_number")


def current_orders(orders: DataFrame) -> DataFrame:
    """Newest version per order_id (greatest updated_at, then _loaded_at)."""
    return top_per_group(orders, ["order_id"], [desc(c) for c in ORDER_VERSION])


def current_customers(customers: DataFrame) -> DataFrame:
    """Newest version per customer_id; a NULL updated_at never wins."""
    return top_per_group(customers, ["customer_id"], [desc(c) for c in ORDER_VERSION])


def current_lines(lines: DataFrame) -> DataFrame:
    """Newest correction per (order_id, line_item_number); ties to the larger quantity."""
    return top_per_group(lines, list(LINE_KEY), [desc(c) for c in LINE_VERSION])


# ------------------------------------------------------------------ staging

def stage_categories(categories: DataFrame) -> DataFrame:
    """Reviewed categories with a trimmed, title-cased display name and an
    ``is_active`` flag (status exactly ``A``; NULL status is inactive)."""
    display = F.initcap(F.trim(F.col("category_name"), F.lit(" \t")))
    active = F.coalesce(F.col("status") == "A", F.lit(False))
    return (categories.where(F.col("reviewed_date").isNotNull())
            .select("category_id", "category_name", display.alias("display_name"),
                    "parent_category_id", "status", active.alias("is_active"), "reviewed_date",
                    "created_at", "updated_at"))


def project_filter(df: DataFrame, cols: Sequence[str], predicate: Column) -> DataFrame:
    """A few columns of a wide table under a filter; both reach the Parquet scan
    (pushed filter and pruned read schema)."""
    return df.where(predicate).select(*cols)


def standardize_types(df: DataFrame, rules: dict[str, str], safe: bool = True) -> DataFrame:
    """Cast columns to agreed types (ids to text, flags to boolean, money to
    decimal...). ``safe`` uses ``try_cast`` so a bad value becomes NULL instead
    of failing the job."""
    casts = {c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in rules.items()}
    return df.withColumns(casts)


# ------------------------------------------------------------------ joins

def filtered_left_join(orders: DataFrame, customers: DataFrame, day) -> DataFrame:
    """Orders placed on ``day`` with customer name and segment; unmatched orders stay.

    The date filter sits on the order scan, so only one day of orders meets
    the customer side.
    """
    todays = orders.where(F.col("order_date") == date_lit(day))
    cust = customers.select("customer_id", "customer_name", "segment")
    return (todays.join(cust, "customer_id", "left")
                  .select("order_id", "customer_id", "order_date", "order_total", "order_status",
                          "customer_name", "segment"))


def semi_join_reduce(orders: DataFrame, customers: DataFrame, day) -> DataFrame:
    """Same rows as :func:`filtered_left_join`, shrinking the customer side first
    to customers with an order that day (a semi join), then left joining."""
    todays = orders.where(F.col("order_date") == date_lit(day))
    cust = (customers.select("customer_id", "customer_name", "segment")
                     .join(todays.select("customer_id"), "customer_id", "left_semi"))
    return (todays.join(cust, "customer_id", "left")
                  .select("order_id", "customer_id", "order_date", "order_total", "order_status",
                          "customer_name", "segment"))


def filtered_inner_join(orders: DataFrame, customers: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Orders dated in the last ``days`` joined to their customers; orders
    without a known customer drop out."""
    since = date_lit(to_date(as_of) - dt.timedelta(days=days))
    recent = orders.where(F.col("order_date") >= since)
    cust = customers.select("customer_id", "customer_name", "company_name", "email")
    return (recent.join(cust, "customer_id", "inner")
                  .select("order_id", "customer_id", "order_date", "order_total", "customer_name",
                          "company_name", "email"))


def type_aligned_join(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                      how: str = "inner") -> DataFrame:
    """Join a key stored as text to one stored as a number by comparing both as
    text (an implicit cast would go to BIGINT and fail on non-numeric text)."""
    return left.join(right, left_key.cast("string") == right_key.cast("string"), how)


def event_product_join(events: DataFrame, products: DataFrame) -> DataFrame:
    """Events whose JSON properties hold a numeric-text ``product_id`` joined to
    the product catalogue on the key as text; one row per matching event row."""
    member = F.try_variant_get(F.try_parse_json(F.col("event_properties")), "$.product_id", "string")
    keyed = (events.select("event_id", "event_type", member.alias("product_key"))
                   .where(F.col("product_key").rlike("^[0-9]+$")))
    cat = products.select(F.col("product_id").cast("string").alias("product_key"), "product_id",
                          "product_name", "base_price")
    return keyed.join(cat, "product_key", "inner").select("event_id", "event_type", "product_id",
                                                          "product_name", "base_price")


def aggregate_join_back(orders: DataFrame, key: str = "customer_id", value: str = "order_total",
                        count_name: str = "customer_order_count",
                        sum_name: str = "customer_lifetime_value") -> DataFrame:
    """Attach each key group's count and sum to every row: aggregate (with a
    map-side partial, so a hot key costs one partial row per task) and join
    back. NULL keys form one group of their own (null-safe join)."""
    totals = (orders.groupBy(key)
                    .agg(F.count(F.lit(1)).alias(count_name),
                         F.sum(value).cast("decimal(38,2)").alias(sum_name))
                    .withColumnRenamed(key, "__k"))
    return (orders.join(totals, orders[key].eqNullSafe(totals["__k"]), "left")
                  .drop("__k"))


# ------------------------------------------------------------------ marts

def filtered_group_count(df: DataFrame, key: str, predicate: Column,
                         name: str = "event_count") -> DataFrame:
    """Rows per ``key`` among those meeting ``predicate``.

    The filter sits below the aggregate, so it reaches the Parquet scan as a
    pushed filter and only matching rows feed the map-side partial count; a
    key holding a third of the rows is pre-counted in every task.
    """
    return df.where(predicate).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Per customer: order count, total, exact mean, first and last order date."""
    return (orders.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       F.sum("order_total").cast("decimal(38,2)").alias("total_value"),
                       F.avg("order_total").cast("decimal(38,6)").alias("avg_value"),
                       F.min("order_date").alias("first_order_date"),
                       F.max("order_date").alias("last_order_date")))


#: Purchase-frequency tiers: least number of completed orders, tier.
FREQUENCY_TIERS = ((50, "power_user"), (10, "regular"), (3, "occasional"))


def frequency_tiers(customers: DataFrame, orders: DataFrame, status: str = "completed") -> DataFrame:
    """Every customer of the feed with the number of its completed orders and its tier.

    ``orders`` holds current versions; they are counted per customer before the join.
    """
    counts = (orders.where((F.col("order_status") == status) & F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count("*").alias("total_orders")))
    total, tier = F.coalesce("total_orders", F.lit(0)), F.lit("new")
    for least, name in reversed(FREQUENCY_TIERS):
        tier = F.when(total >= least, name).otherwise(tier)
    return (customers.select("customer_id").distinct().join(counts, "customer_id", "left")
                     .select("customer_id", total.alias("total_orders"), tier.alias("frequency_segment")))


#: Spend tiers of the customer dimension: lower bound of lifetime value, tier.
SPEND_TIERS = ((10000, "enterprise"), (1000, "growth"), (100, "standard"))


def dim_customers(customers: DataFrame, orders: DataFrame, as_of="2027-01-01",
                  status: str = "completed") -> DataFrame:
    """Customer dimension over completed orders.

    ``customers`` and ``orders`` are current versions. Completed orders are
    aggregated per customer first, then left-joined to the customers, so
    customers without orders keep zeros, NULL dates and the starter tier.
    """
    done = orders.where(F.col("order_status") == status)
    per_customer = (done.groupBy("customer_id")
                        .agg(F.count(F.lit(1)).alias("total_orders"),
                             F.sum("order_total").alias("lifetime_value"),
                             F.sum(F.col("order_total") * 100).alias("cents"),
                             F.min("order_date").alias("first_order_date"),
                             F.max("order_date").alias("last_order_date")))
    joined = customers.select("customer_id", "customer_name", "email", "segment") \
        .join(per_customer, "customer_id", "left")
    ltv = F.coalesce(F.col("lifetime_value"), F.lit(0)).cast("decimal(38,2)")
    tier = F.lit("starter")
    for bound, name in reversed(SPEND_TIERS):
        tier = F.when(ltv >= bound, name).otherwise(tier)
    return joined.select(
        "customer_id", "customer_name", "email", "segment",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        ltv.alias("lifetime_value"), "first_order_date", "last_order_date",
        exact_ratio_decimal(F.col("cents"), F.col("total_orders") * 100, 2).alias("avg_order_value"),
        F.datediff(date_lit(as_of), F.col("last_order_date")).cast("int").alias("days_since_last_order"),
        tier.alias("customer_tier"),
    )


def fct_order_items(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order-item fact: each (current) line with its order's customer and status
    and its product's name and category, a hashed key, and line and net totals
    (a NULL discount counts as 0). Unmatched orders or products give NULLs."""
    o = orders.select("order_id", "customer_id", "order_status")
    p = products.select("product_id", "product_name", "category_id")
    line_total = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)")
    net = (line_total - F.coalesce(F.col("discount_amount"), F.lit(0))).cast("decimal(38,2)")
    return (lines.join(o, "order_id", "left").join(p, "product_id", "left")
                 .select(surrogate_key("order_id", "line_item_number").alias("order_item_key"),
                         "order_id", "line_item_number", "product_id", "product_name", "category_id",
                         "customer_id", "order_status", "quantity", "unit_price", "discount_amount",
                         line_total.alias("line_total"), net.alias("net_line_total"),
                         "order_date", "shipped_date", "updated_at"))


def order_lifecycle(orders: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer: orders placed, shipped, delivered and returned; gross,
    refunds and net; mean days to ship and to deliver.

    The figures follow the *fan-out* definition: an order left-joined to all
    its shipments and all its returns, summed over the joined rows (so an order
    with two shipments counts its total twice). Instead of materializing that
    product, shipments and returns are first aggregated per order and each
    order's contribution is scaled by the other side's multiplicity; the result
    is identical, and a heavily shipped or returned order cannot blow up.
    """
    o = orders.select("order_id", "customer_id", "order_date", "order_total")
    ship = (shipments.join(o.select("order_id", "order_date"), "order_id")
                     .groupBy("order_id")
                     .agg(F.count(F.lit(1)).alias("n_ship"),
                          F.count("shipped_date").alias("n_shipped"),
                          F.sum(F.datediff("shipped_date", "order_date")).alias("ship_days"),
                          F.count("delivery_date").alias("n_delivered"),
                          F.sum(F.datediff("delivery_date", "shipped_date")).alias("deliver_days"),
                          F.count(F.when(F.col("delivery_date").isNotNull(),
                                         F.col("shipped_date"))).alias("n_deliver_pairs")))
    ret = (returns.groupBy("order_id")
                  .agg(F.count(F.lit(1)).alias("n_ret"),
                       F.sum("refund_amount").alias("refunds")))
    j = o.join(ship, "order_id", "left").join(ret, "order_id", "left")
    ms = F.greatest(F.coalesce(F.col("n_ship"), F.lit(0)), F.lit(1))
    mr = F.greatest(F.coalesce(F.col("n_ret"), F.lit(0)), F.lit(1))
    per_order = j.select(
        "customer_id", "order_id",
        (F.coalesce(F.col("n_shipped"), F.lit(0)) > 0).alias("is_shipped"),
        (F.coalesce(F.col("n_delivered"), F.lit(0)) > 0).alias("is_delivered"),
        (F.coalesce(F.col("n_ret"), F.lit(0)) > 0).alias("is_returned"),
        (F.col("order_total") * ms * mr).alias("gross"),
        (F.col("refunds") * ms).alias("refund"),
        (F.col("ship_days") * mr).alias("ship_days"),
        (F.coalesce(F.col("n_shipped"), F.lit(0)) * mr).alias("ship_n"),
        (F.col("deliver_days") * mr).alias("deliver_days"),
        (F.coalesce(F.col("n_deliver_pairs"), F.lit(0)) * mr).alias("deliver_n"),
    )
    g = (per_order.groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("total_orders"),
                       F.count_if("is_shipped").alias("shipped_orders"),
                       F.count_if("is_delivered").alias("delivered_orders"),
                       F.count_if("is_returned").alias("returned_orders"),
                       F.sum("gross").cast("decimal(38,2)").alias("gross_revenue"),
                       F.sum("refund").cast("decimal(38,2)").alias("total_refunds"),
                       F.sum("ship_days").alias("ship_days"), F.sum("ship_n").alias("ship_n"),
                       F.sum("deliver_days").alias("deliver_days"),
                       F.sum("deliver_n").alias("deliver_n")))
    return g.select(
        "customer_id", "total_orders", "shipped_orders", "delivered_orders", "returned_orders",
        "gross_revenue", "total_refunds",
        (F.col("gross_revenue") - F.coalesce(F.col("total_refunds"), F.lit(0))).cast("decimal(38,2)")
        .alias("net_revenue"),
        (F.col("ship_days").cast("double") / F.col("ship_n").cast("double")).alias("avg_days_to_ship"),
        (F.col("deliver_days").cast("double") / F.col("deliver_n").cast("double"))
        .alias("avg_days_to_deliver"),
    )


# ------------------------------------------------------------------ dev subsets

def limit_dev(df: DataFrame, target: str, n: int = 10000, order: Sequence[str] = ()) -> DataFrame:
    """Outside production cap the rows at ``n``; in production pass all rows.

    With ``order`` the kept rows are the first ``n`` in that order (a top-k,
    repeatable across runs); without it any ``n`` rows."""
    if is_production(target):
        return df
    if order:
        return df.orderBy(*[asc(c) for c in order]).limit(n)
    return df.limit(n)


def sample_dev(df: DataFrame, target: str, pct: float = 10, seed: int = 42) -> DataFrame:
    """Outside production keep each row independently with probability pct/100."""
    if is_production(target):
        return df
    return df.sample(withReplacement=False, fraction=pct / 100.0, seed=seed)


def date_limit_dev(df: DataFrame, target: str, col: str, as_of="2027-01-01", days: int = 30) -> DataFrame:
    """Outside production keep rows with ``col`` on or after as_of minus ``days``."""
    if is_production(target):
        return df
    return df.where(F.col(col) >= _bound(df, col, as_of, days))


def dev_subset(df: DataFrame, target: str, col: str, as_of="2027-01-01", days: int = 90) -> DataFrame:
    """Only when the target is exactly ``dev``, keep the last ``days`` days."""
    if target != "dev":
        return df
    return df.where(F.col(col) >= _bound(df, col, as_of, days))


def hash_sample(df: DataFrame, target: str, key: str, col: str, as_of="2027-01-01",
                buckets: int = 10, days: int = 30) -> DataFrame:
    """In dev, a repeatable 1/``buckets`` of keys within the last ``days`` days.

    The bucket comes from a hash of the key, so every row of a kept key is
    kept, and the same keys are kept on every run and every engine."""
    if target != "dev":
        return df
    return df.where((F.col(col) >= _bound(df, col, as_of, days))
                    & (F.pmod(stable_hash(key), F.lit(buckets)) == 0))


def _bound(df: DataFrame, col: str, as_of, days: int) -> Column:
    from pyspark.sql import types as T
    if isinstance(df.schema[col].dataType, T.DateType):
        return date_lit(to_date(as_of) - dt.timedelta(days=days))
    return F.lit(day_start(as_of, days))


def monthly_category_sales(lines: DataFrame, products: DataFrame, above: DataFrame) -> DataFrame:
    """Orders, quantity and net total per month and category, each with all below it.

    ``lines`` are current lines and ``above`` pairs every category with each one above it.
    The categories of a product are gathered before the lines meet them, so a line is joined
    once and then counts for each; lines without a known category count under NULL.
    """
    known = products.select("product_id", "category_id").where("product_id is not null and category_id is not null").distinct()
    higher = known.join(above.select(F.col("node_id").alias("category_id"), "above_id"), "category_id")
    of_product = (known.unionByName(higher.select("product_id", F.col("above_id").alias("category_id")))
                       .groupBy("product_id").agg(F.collect_set("category_id").alias("categories")))
    net = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)") - F.coalesce("discount_amount", F.lit(0))
    sold = (lines.join(of_product, "product_id", "left")
                 .select(F.trunc("order_date", "month").alias("month"), F.explode_outer("categories").alias("category_id"),
                         "order_id", "quantity", net.alias("net")))
    return sold.groupBy("month", "category_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("quantity"),
        F.sum("net").cast("decimal(38,2)").alias("net_total"))
