"""Late-arriving data profiles: how many days after its business date a row loads.

``days_late`` is the loaded day (UTC) minus the business date; it can be
negative. The profiles size the lookback of incremental loads: the p99 of
``days_late`` is the recommended lookback.

All profiles aggregate first. Percentiles are computed over the histogram of
``days_late`` (one row per distinct value) weighted by frequency, which is
exact and needs memory proportional to the number of distinct lateness
values, not to the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import datetime as dt

from costlens.functions.columns import date_lit, exact_ratio, since_day, to_date, week_start


def recent_loads(df: DataFrame, business_col: str = "event_date", loaded_col: str = "loaded_at",
                 as_of="2027-01-01", days: int = 30) -> DataFrame:
    """Rows loaded in the window (repeats as they occur) with ``days_late``."""
    return (df.where(since_day(loaded_col, as_of, days))
              .select("*", F.datediff(F.to_date(loaded_col), F.col(business_col)).alias("days_late")))


def lateness_histogram(df: DataFrame, business_col="event_date", loaded_col="loaded_at",
                       as_of="2027-01-01", days: int = 30) -> DataFrame:
    """Per ``days_late``: count, percent, and cumulative count and percent."""
    g = recent_loads(df, business_col, loaded_col, as_of, days).groupBy("days_late") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    running = F.sum("row_count").over(Window.orderBy("days_late")
                                      .rowsBetween(Window.unboundedPreceding, 0))
    return (g.withColumn("total", total).withColumn("cumulative_count", running)
             .select("days_late", "row_count",
                     exact_ratio(F.col("row_count") * 100, F.col("total"), 2).alias("pct"),
                     "cumulative_count",
                     exact_ratio(F.col("cumulative_count") * 100, F.col("total"), 2)
                     .alias("cumulative_pct"))
             .orderBy("days_late"))


def lateness_by_source(df: DataFrame, source_col: str = "source_system", business_col="event_date",
                       loaded_col="loaded_at", as_of="2027-01-01", days: int = 30,
                       min_rows: int = 100) -> DataFrame:
    """Row count per (source, days_late) for groups above ``min_rows``."""
    return (recent_loads(df, business_col, loaded_col, as_of, days)
            .groupBy(source_col, "days_late").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > min_rows))


def lateness_percentiles(df: DataFrame, business_col="event_date", loaded_col="loaded_at",
                         as_of="2027-01-01", days: int = 30,
                         levels: Sequence[float] = (0.95, 0.99, 0.999)) -> DataFrame:
    """Exact continuous percentiles of ``days_late`` and its maximum (one row).

    ``recommended_lookback_days`` is the p99 rounded up.
    """
    hist = (recent_loads(df, business_col, loaded_col, as_of, days)
            .groupBy("days_late").agg(F.count(F.lit(1)).alias("n")))
    pct = F.percentile(F.col("days_late"), list(levels), F.col("n"))
    row = hist.agg(pct.alias("p"), F.max("days_late").alias("max_days_late"))
    return row.select(F.col("p")[0].alias("p95"), F.col("p")[1].alias("p99"),
                      F.col("p")[2].alias("p999"), F.col("max_days_late").cast("int"),
                      F.ceil(F.col("p")[1]).cast("int").alias("recommended_lookback_days"))


def lateness_percentiles_approx(df: DataFrame, business_col="event_date", loaded_col="loaded_at",
                                as_of="2027-01-01", days: int = 30, accuracy: int = 10000) -> DataFrame:
    """One-pass estimates of the same percentiles for very large loads.

    Each estimate is a ``days_late`` value whose rank is within
    ``1 / accuracy`` of the row count of the exact rank (quantile sketch, one
    partial sketch per task merged after the shuffle). The maximum is exact.
    """
    rows = recent_loads(df, business_col, loaded_col, as_of, days)
    est = F.percentile_approx(F.col("days_late"), [0.95, 0.99, 0.999], accuracy)
    row = rows.agg(est.alias("p"), F.max("days_late").alias("max_days_late"))
    return row.select(F.col("p")[0].cast("double").alias("p95"),
                      F.col("p")[1].cast("double").alias("p99"),
                      F.col("p")[2].cast("double").alias("p999"),
                      F.col("max_days_late").cast("int"))


def lookback_cost(df: DataFrame, business_col="event_date", as_of="2027-01-01", days: int = 30,
                  windows: Sequence[int] = (1, 3, 7)) -> DataFrame:
    """Rows a lookback of each window length reprocesses per run.

    Uses rows whose *business* date falls in the last ``days``: the mean rows
    per non-empty day times each window length.
    """
    since = date_lit(to_date(as_of) - dt.timedelta(days=days))
    per_day = (df.where(F.col(business_col) >= since)
                 .groupBy(business_col).agg(F.count(F.lit(1)).alias("n")))
    avg = per_day.agg((F.sum("n") / F.count(F.lit(1))).cast("double").alias("avg_daily_rows"))
    lengths = F.array(*[F.lit(int(w)) for w in windows])
    return (avg.select(F.explode(lengths).alias("lookback_days"), "avg_daily_rows")
               .where(F.col("avg_daily_rows").isNotNull())
               .select("lookback_days", "avg_daily_rows",
                       (F.col("avg_daily_rows") * F.col("lookback_days")).alias("rows_reprocessed")))


def missed_by_lookback(df: DataFrame, days_lookback: int = 3, business_col="event_date",
                       loaded_col="loaded_at", as_of="2027-01-01", days: int = 30) -> DataFrame:
    """Per Monday week of load: rows, rows later than the lookback, and percent."""
    rows = recent_loads(df, business_col, loaded_col, as_of, days)
    g = (rows.groupBy(week_start(loaded_col).alias("load_week"))
             .agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(F.col("days_late") > days_lookback).alias("missed_rows")))
    return (g.withColumn("pct_missed", exact_ratio(F.col("missed_rows") * 100, F.col("total_rows"), 3))
             .orderBy("load_week"))


def daily_active_users_approx(df: DataFrame, day_col: str = "event_date", user_col: str = "user_id",
                              lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per day from an HLL sketch per day.

    Each task builds a sketch per day and sketches are merged after the
    shuffle, so no task ever holds the set of users of a day. With
    ``lg_config_k=14`` the relative standard error is about 0.8%; small days
    stay in the sketch's exact list mode. ``daily_user_sketches`` keeps the
    sketches themselves so later periods can be unioned without rescanning.
    """
    return (daily_user_sketches(df, day_col, user_col, lg_config_k)
            .select(day_col, F.hll_sketch_estimate("users_sketch").alias("active_users")))


def daily_user_sketches(df: DataFrame, day_col: str = "event_date", user_col: str = "user_id",
                        lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of distinct users per day (NULL users are not counted;
    a day with only NULL users keeps an empty sketch and estimates 0)."""
    return (df.groupBy(day_col)
              .agg(F.hll_sketch_agg(user_col, lg_config_k).alias("users_sketch")))
