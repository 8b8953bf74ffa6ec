"""Workload and cost reports over the warehouse query log and metering log.

Every report takes the query history ``qh`` (or metering ``mh``) plus an
``as_of`` day, and exposes its window, patterns, thresholds and limit as
keyword arguments. Windows are "on or after midnight of as_of minus N days".

Raw logs repeat some rows verbatim. Reports filter first and then keep one
row per ``query_id`` (``dedup=True``); copies are identical, so filtering
before the de-duplication is exact and shrinks what the de-duplication
shuffles. A history table loaded by ``query_history_load`` is already unique
and can be passed with ``dedup=False`` to skip that shuffle.

Rounded figures are exact: totals are summed as integers and rounded half away
from zero with :func:`costlens.functions.columns.exact_ratio`.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import (
    any_of, contains_ci, contains_in_order, date_lit, day_start, exact_ratio, is_json_tag,
    is_model_build, is_success, is_table_build, model_from_create, model_from_merge, scaled_integer, since_day,
    table_after_into, tag_fields, to_instant, week_start,
)
from costlens.operators.windows import top_per_group

QUERY_KEY = "query_id"
METERING_KEY = ("warehouse_name", "start_time")


def recent_queries(qh: DataFrame, as_of, days: int | None, *conds: Column,
                   dedup: bool = True, cols: Sequence | None = None) -> DataFrame:
    """Statements started on or after ``as_of`` minus ``days`` that meet ``conds``,
    one row per query_id.

    With ``cols`` only those columns (names or derived expressions, such as a
    model name cut from the text) are kept before repeated rows are dropped,
    so long statement texts never travel through the de-duplication shuffle.
    Copies of a query are identical, so deriving first is exact.
    """
    df = qh
    if days is not None:
        df = df.where(since_day("start_time", as_of, days))
    for cond in conds:
        df = df.where(cond)
    if cols is not None:
        df = df.select(QUERY_KEY, *[c for c in cols if not (isinstance(c, str) and c == QUERY_KEY)])
    if not dedup:
        return df
    # copies agree in every column: with few columns, hashing them all needs no sort
    return df.distinct() if cols is not None else df.dropDuplicates([QUERY_KEY])


def recent_metering(mh: DataFrame, as_of, days: int | None, *conds: Column,
                    dedup: bool = True) -> DataFrame:
    """Metered warehouse-hours in the window, one row per (warehouse, hour)."""
    df = mh
    if days is not None:
        df = df.where(since_day("start_time", as_of, days))
    for cond in conds:
        df = df.where(cond)
    return df.dropDuplicates(list(METERING_KEY)) if dedup else df


def _exceeds(num: Column, den: Column, threshold: float) -> Column:
    """``num / den > threshold`` compared exactly, without forming the ratio."""
    frac = Fraction(str(threshold)).limit_denominator(10**6)
    return num * F.lit(frac.denominator) > den * F.lit(frac.numerator)


def _top(df: DataFrame, order: Sequence[Column], limit: int | None) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(limit) if limit else ordered


def _ms_to_minutes(c) -> Column:
    return F.col(c).cast("double") / F.lit(60000.0)


def _bytes_to_gb(c) -> Column:
    return F.col(c).cast("double") / F.lit(1e9)


# ------------------------------------------------------------ build statements

def expensive_models(qh: DataFrame, as_of="2027-01-01", days: int = 30, min_seconds: int = 60,
                     limit: int = 20, dedup: bool = True) -> DataFrame:
    """Models and warehouses that spend the most build time.

    Successful CTAS, CREATE OR REPLACE TABLE and MERGE statements that do not
    read metadata schemas, grouped by (model, warehouse); groups with more than
    ``min_seconds`` of total time, top ``limit`` by minutes. MERGE text has no
    CREATE line, so it groups under a NULL model.
    """
    text = F.col("query_text")
    rows = recent_queries(
        qh, as_of, days, is_success(),
        any_of(contains_in_order(text, "create", "table", "as", "select"),
               contains_in_order(text, "create", "or", "replace", "table"),
               contains_in_order(text, "merge", "into")),
        ~contains_ci(text, "information_schema"), ~contains_ci(text, "account_usage"), dedup=dedup,
        cols=[model_from_create().alias("model_name"), "warehouse_name", "total_elapsed_time",
              "bytes_scanned", "rows_produced"])
    g = (rows.groupBy("model_name", "warehouse_name")
             .agg(F.count(F.lit(1)).alias("run_count"),
                  F.sum("total_elapsed_time").alias("ms"),
                  F.max("total_elapsed_time").alias("max_ms"),
                  F.sum("bytes_scanned").alias("bytes"),
                  F.sum("rows_produced").alias("rows"))
             .where(F.col("ms") > min_seconds * 1000))
    out = g.select(
        "model_name", "warehouse_name", "run_count",
        exact_ratio(F.col("ms"), F.col("run_count") * 1000, 1).alias("avg_seconds"),
        exact_ratio(F.col("max_ms"), F.lit(1000), 1).alias("max_seconds"),
        exact_ratio(F.col("ms"), F.lit(60000), 1).alias("total_minutes"),
        exact_ratio(F.col("bytes"), F.col("run_count") * F.lit(10**9), 2).alias("avg_gb_scanned"),
        exact_ratio(F.col("rows"), F.col("run_count"), 0).alias("avg_rows_produced"),
        "ms",
    )
    return _top(out, [F.col("total_minutes").desc(), F.col("ms").desc(),
                      F.col("model_name").asc_nulls_last(),
                      F.col("warehouse_name").asc_nulls_last()], limit).drop("ms")


def top_build_statements(qh: DataFrame, as_of="2027-01-01", days: int = 30, limit: int = 20,
                         dedup: bool = True) -> DataFrame:
    """Longest statements whose text says CREATE and later TABLE (case-sensitive)."""
    rows = recent_queries(qh, as_of, days,
                          contains_in_order("query_text", "CREATE", "TABLE", ignore_case=False),
                          dedup=dedup)
    out = rows.select("query_id", "query_text", _ms_to_minutes("total_elapsed_time").alias("minutes"),
                      _bytes_to_gb("bytes_scanned").alias("gb_scanned"), "warehouse_name",
                      "total_elapsed_time")
    return _top(out, [F.col("total_elapsed_time").desc(), F.col("query_id")], limit) \
        .drop("total_elapsed_time")


#: Columns the table-build reports keep, with the model name cut from the text.
def _build_cols(*extra):
    return [model_from_create().alias("model_name"), "start_time", "total_elapsed_time",
            "bytes_scanned", "rows_produced", "warehouse_name", "warehouse_size", *extra]


def _builds(qh, as_of, days, dedup, *conds, cols=None):
    return recent_queries(qh, as_of, days, is_success(), is_table_build(), *conds, dedup=dedup,
                          cols=cols if cols is not None else _build_cols())


def scan_to_output_ratio(qh: DataFrame, as_of="2027-01-01", days: int = 7,
                         min_bytes: int = 10**9, limit: int = 20, dedup: bool = True) -> DataFrame:
    """Table builds that scan the most GB per million rows produced."""
    rows = _builds(qh, as_of, days, dedup, F.col("rows_produced") > 0,
                   F.col("bytes_scanned") > min_bytes)
    out = rows.select(
        "query_id", "model_name",
        _bytes_to_gb("bytes_scanned").alias("gb_scanned"), "rows_produced",
        exact_ratio(F.col("bytes_scanned"), F.col("rows_produced") * 1000, 2)
        .alias("gb_per_million_rows"))
    return _top(out, [F.col("gb_per_million_rows").desc(), F.col("query_id")], limit)


def wide_row_scans(qh: DataFrame, as_of="2027-01-01", days: int = 7, min_rows: int = 100000,
                   min_bytes_per_row: int = 10000, limit: int = 20, dedup: bool = True) -> DataFrame:
    """Table builds that scan many bytes per output row."""
    rows = _builds(qh, as_of, days, dedup, F.col("rows_produced") > min_rows,
                   F.col("bytes_scanned") > F.col("rows_produced") * min_bytes_per_row)
    out = rows.select("query_id", "model_name", "rows_produced",
                      exact_ratio(F.col("bytes_scanned"), F.col("rows_produced"), 0)
                      .alias("bytes_per_row"))
    return _top(out, [F.col("bytes_per_row").desc(), F.col("query_id")], limit)


def slowest_builds(qh: DataFrame, as_of="2027-01-01", days: int = 7, limit: int = 20,
                   dedup: bool = True) -> DataFrame:
    """Slowest table builds with size and warehouse."""
    rows = _builds(qh, as_of, days, dedup)
    out = rows.select("query_id", "start_time", "model_name",
                      _ms_to_minutes("total_elapsed_time").alias("minutes"),
                      _bytes_to_gb("bytes_scanned").alias("gb_scanned"), "rows_produced",
                      "warehouse_name", "warehouse_size", "total_elapsed_time")
    return _top(out, [F.col("total_elapsed_time").desc(), F.col("query_id")], limit) \
        .drop("total_elapsed_time")


def spilling_queries(qh: DataFrame, as_of="2027-01-01", days: int = 7, limit: int = 20,
                     dedup: bool = True) -> DataFrame:
    """Table builds that spilled to local or remote storage."""
    local, remote = "bytes_spilled_to_local_storage", "bytes_spilled_to_remote_storage"
    rows = _builds(qh, as_of, days, dedup, (F.col(local) > 0) | (F.col(remote) > 0),
                   cols=_build_cols(local, remote))
    out = rows.select("query_id", "model_name",
                      _bytes_to_gb(local).alias("gb_spilled_local"),
                      _bytes_to_gb(remote).alias("gb_spilled_remote"), "warehouse_size",
                      (F.col(local).cast("decimal(38,0)") + F.col(remote)).alias("spilled"))
    return _top(out, [F.col("spilled").desc(), F.col("query_id")], limit).drop("spilled")


def poor_pruning(qh: DataFrame, as_of="2027-01-01", days: int = 7, min_partitions: int = 100,
                 max_share: float = 0.5, limit: int = 20, dedup: bool = True) -> DataFrame:
    """Table builds over many partitions that scan more than ``max_share`` of them.

    Sorted by total partitions, so the biggest tables come first."""
    rows = _builds(qh, as_of, days, dedup, F.col("partitions_total") > min_partitions,
                   F.col("partitions_scanned").cast("double")
                   > F.col("partitions_total").cast("double") * max_share,
                   cols=_build_cols("partitions_scanned", "partitions_total"))
    out = rows.select("query_id", "model_name", "partitions_scanned",
                      "partitions_total",
                      exact_ratio(F.col("partitions_scanned") * 100, F.col("partitions_total"), 1)
                      .alias("pct_scanned"))
    return _top(out, [F.col("partitions_total").desc(), F.col("query_id")], limit)


# ------------------------------------------------------------ one model

def model_run_types(qh: DataFrame, model: str = "FCT_ORDERS", as_of="2027-01-01", days: int = 7,
                    limit: int = 20, dedup: bool = True) -> DataFrame:
    """Recent runs of one model labelled incremental, full_refresh or unknown."""
    text = F.col("query_text")
    run_type = (F.when(contains_ci(text, "merge"), "incremental")
                 .when(contains_in_order(text, "create", "or replace"), "full_refresh")
                 .otherwise("unknown"))
    rows = recent_queries(qh, as_of, days, is_success(),
                          F.upper("query_type").isin("CREATE_TABLE_AS_SELECT", "MERGE"),
                          contains_ci("query_text", model), dedup=dedup,
                          cols=["start_time", run_type.alias("run_type"), "total_elapsed_time",
                                "bytes_scanned"])
    out = rows.select("query_id", "start_time", "run_type",
                      (F.col("total_elapsed_time") / F.lit(1000.0)).alias("seconds"),
                      _bytes_to_gb("bytes_scanned").alias("gb_scanned"))
    return _top(out, [F.col("start_time").desc(), F.col("query_id")], limit)


def model_recent_scans(qh: DataFrame, model: str = "FCT_ORDERS", as_of="2027-01-01",
                       days: int = 7, limit: int | None = 20,
                       statement_types: Sequence[str] = ("CREATE_TABLE_AS_SELECT",),
                       dedup: bool = True) -> DataFrame:
    """Scan volume, rows and time per recent build of one model, newest first."""
    rows = recent_queries(qh, as_of, days, F.upper("query_type").isin(*statement_types),
                          contains_ci("query_text", model), dedup=dedup,
                          cols=["start_time", "bytes_scanned", "rows_produced", "total_elapsed_time"])
    out = rows.select("query_id", "start_time", _bytes_to_gb("bytes_scanned").alias("gb_scanned"),
                      "rows_produced", (F.col("total_elapsed_time") / F.lit(1000.0)).alias("seconds"))
    return _top(out, [F.col("start_time").desc(), F.col("query_id")], limit)


def model_daily_efficiency(qh: DataFrame, model: str = "FCT_ORDERS", as_of="2027-01-01",
                           days: int = 30,
                           statement_types: Sequence[str] = ("CREATE_TABLE_AS_SELECT",),
                           dedup: bool = True) -> DataFrame:
    """Per UTC day: runs, mean GB scanned and mean seconds of one model's builds."""
    rows = recent_queries(qh, as_of, days, F.upper("query_type").isin(*statement_types),
                          contains_ci("query_text", model), dedup=dedup,
                          cols=["start_time", "bytes_scanned", "total_elapsed_time"])
    return (rows.groupBy(F.to_date("start_time").alias("run_date"))
                .agg(F.count(F.lit(1)).alias("runs"),
                     F.avg(_bytes_to_gb("bytes_scanned")).alias("avg_gb"),
                     F.avg(F.col("total_elapsed_time") / F.lit(1000.0)).alias("avg_seconds"))
                .orderBy("run_date"))


def incremental_scan_ratio(qh: DataFrame, tables: DataFrame, schema: str = "MARTS",
                           as_of="2027-01-01", days: int = 7, min_table_bytes: int = 10**9,
                           not_incremental_above: float = 0.8, partial_above: float = 0.3,
                           dedup: bool = True) -> DataFrame:
    """Tell whether merges scan only a small share of their target tables.

    Merges are aggregated per model first (one small row per model), then
    matched case-insensitively to the undeleted catalog tables above the size
    floor. The status uses the unrounded ratio.
    """
    merges = recent_queries(qh, as_of, days, is_success(), F.upper("query_type") == "MERGE",
                            dedup=dedup, cols=[model_from_merge().alias("model_name"), "bytes_scanned"])
    per_model = (merges.select("model_name", "bytes_scanned")
                       .where(F.col("model_name").isNotNull())
                       .groupBy("model_name")
                       .agg(F.count(F.lit(1)).alias("merge_runs"),
                            F.sum("bytes_scanned").alias("scanned")))
    big = (tables.where(F.col("deleted").isNull() & (F.col("table_schema") == schema)
                        & (F.col("bytes") > min_table_bytes))
                 .select(F.upper("table_name").alias("upper_name"), F.col("bytes").alias("table_bytes")))
    joined = per_model.join(big, F.upper(F.col("model_name")) == F.col("upper_name"), "inner")
    denom = F.col("merge_runs").cast("decimal(38,0)") * F.col("table_bytes")
    scanned = F.col("scanned").cast("decimal(38,0)")
    status = (F.when(_exceeds(scanned, denom, not_incremental_above), "not_incremental")
               .when(_exceeds(scanned, denom, partial_above), "partial")
               .otherwise("good"))
    return joined.select("model_name", "merge_runs",
                         _bytes_to_gb("table_bytes").alias("table_gb"),
                         exact_ratio(F.col("scanned"), denom, 2).alias("avg_scan_ratio"),
                         status.alias("status"))


# ------------------------------------------------------------------ queueing

def _queue_rows(qh, as_of, days, dedup):
    return recent_queries(qh, as_of, days, is_success(), F.col("warehouse_name").isNotNull(),
                          dedup=dedup)


def _queue_aggs():
    q = F.col("queued_overload_time")
    return [F.count(F.lit(1)).alias("total_queries"),
            F.count_if(q > 0).alias("queued_queries"),
            F.sum(q).alias("queue_ms"), F.max(q).alias("max_queue_ms")]


def queue_summary(qh: DataFrame, as_of="2027-01-01", days: int = 7, dedup: bool = True) -> DataFrame:
    """Per warehouse: queries, how many queued, share queued, mean, max and total wait."""
    g = _queue_rows(qh, as_of, days, dedup).groupBy("warehouse_name").agg(*_queue_aggs())
    return g.select(
        "warehouse_name", "total_queries", "queued_queries",
        exact_ratio(F.col("queued_queries") * 100, F.col("total_queries"), 2).alias("pct_queued"),
        exact_ratio(F.col("queue_ms"), F.col("total_queries") * 1000, 2).alias("avg_queue_seconds"),
        exact_ratio(F.col("max_queue_ms"), F.lit(1000), 2).alias("max_queue_seconds"),
        exact_ratio(F.col("queue_ms"), F.lit(60000), 2).alias("total_queue_minutes"),
    )


def queue_advice(qh: DataFrame, as_of="2027-01-01", days: int = 7, overloaded_above: float = 10.0,
                 spare_below: float = 1.0, dedup: bool = True) -> DataFrame:
    """Label each warehouse overloaded, spare or balanced by its share of queued queries.

    The size shown is the warehouse's most frequent non-NULL size in the window
    (ties to the smallest text); the label uses the unrounded share.
    """
    rows = _queue_rows(qh, as_of, days, dedup)
    g = rows.groupBy("warehouse_name").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_if(F.col("queued_overload_time") > 0).alias("q"))
    sizes = (rows.where(F.col("warehouse_size").isNotNull())
                 .groupBy("warehouse_name", "warehouse_size").agg(F.count(F.lit(1)).alias("uses")))
    size = top_per_group(sizes, ["warehouse_name"], [F.col("uses").desc(), F.col("warehouse_size")])
    pct = F.col("q").cast("double") * 100.0 / F.col("n").cast("double")
    label = (F.when(pct > overloaded_above, "overloaded").when(pct < spare_below, "spare")
              .otherwise("balanced"))
    return (g.join(size.select("warehouse_name", "warehouse_size"), "warehouse_name", "left")
             .select("warehouse_name", "warehouse_size", pct.alias("pct_queued"), label.alias("label")))


def queue_by_hour(qh: DataFrame, as_of="2027-01-01", days: int = 7, dedup: bool = True) -> DataFrame:
    """Hourly queueing of build traffic per warehouse, only hours that queued."""
    build_traffic = any_of(contains_ci("query_text", "dbt"), contains_ci("warehouse_name", "dbt"),
                           contains_ci("warehouse_name", "transform"))
    rows = recent_queries(qh, as_of, days, is_success(), build_traffic, dedup=dedup)
    q = F.col("queued_overload_time")
    g = (rows.groupBy("warehouse_name", F.date_trunc("hour", "start_time").alias("hour"))
             .agg(F.count(F.lit(1)).alias("queries"), F.count_if(q > 0).alias("queued"),
                  F.sum(q).alias("wait_ms"))
             .where(F.col("queued") > 0))
    return g.select("warehouse_name", "hour", "queries", "queued",
                    exact_ratio(F.col("wait_ms"), F.col("queries") * 1000, 2).alias("avg_wait_seconds"))


def queue_by_time_of_day(qh: DataFrame, as_of="2027-01-01", days: int = 7,
                         dedup: bool = True) -> DataFrame:
    """Queued queries by UTC hour of day and warehouse (any status)."""
    q = F.col("queued_overload_time")
    rows = recent_queries(qh, as_of, days, q > 0, F.col("warehouse_name").isNotNull(), dedup=dedup)
    g = (rows.groupBy(F.hour("start_time").alias("hour_of_day"), "warehouse_name")
             .agg(F.count(F.lit(1)).alias("queries"), F.count_if(q > 0).alias("queued"),
                  F.sum(q).alias("wait_ms")))
    return g.select("hour_of_day", "warehouse_name", "queries", "queued",
                    exact_ratio(F.col("wait_ms"), F.col("queries") * 1000, 2).alias("avg_wait_seconds"))


def queued_only_summary(qh: DataFrame, as_of="2027-01-01", days: int = 7, name_part: str = "DBT",
                        dedup: bool = True) -> DataFrame:
    """Mean and maximum wait of queued queries on warehouses whose name contains
    ``name_part`` (case-sensitive)."""
    q = F.col("queued_overload_time")
    rows = recent_queries(qh, as_of, days, q > 0, F.col("warehouse_name").contains(name_part),
                          dedup=dedup)
    return (rows.groupBy("warehouse_name")
                .agg(F.avg(q / F.lit(1000.0)).alias("avg_wait_seconds"),
                     F.max(q / F.lit(1000.0)).alias("max_wait_seconds"),
                     F.count(F.lit(1)).alias("queued_count")))


def queue_hotspots(qh: DataFrame, warehouse: str = "DBT_PROD_WH", as_of="2027-01-01",
                   days: int = 7, min_avg_seconds: float = 1.0, dedup: bool = True) -> DataFrame:
    """Hours in which one warehouse's queries waited on average more than a second."""
    q = F.col("queued_overload_time")
    rows = recent_queries(qh, as_of, days, F.col("warehouse_name") == warehouse, dedup=dedup)
    return (rows.groupBy(F.date_trunc("hour", "start_time").alias("hour"))
                .agg(F.avg(q / F.lit(1000.0)).alias("avg_wait_seconds"),
                     F.max(q / F.lit(1000.0)).alias("max_wait_seconds"),
                     F.count(F.lit(1)).alias("queries"),
                     F.sum(q).alias("wait_ms"))
                .where(F.col("wait_ms") > F.col("queries") * int(min_avg_seconds * 1000))
                .drop("wait_ms"))


def concurrent_queries(qh: DataFrame, as_of="2027-01-01", days: int = 1, name_part: str = "dbt",
                       limit: int = 20, dedup: bool = True) -> DataFrame:
    """Minutes with the most distinct overlapping queries on build warehouses.

    Each query q pairs with every query p on its warehouse that was running
    when q started (p.start <= q.start <= p.end, q itself included); per
    start minute the distinct partners are counted.

    Joining on the warehouse alone is quadratic in a busy warehouse, and so is
    joining every start of a minute to every query running in it. Instead each
    p is expanded into the minutes it spans and meets one row per (warehouse,
    minute): the earliest start in that minute. p counts in minute M exactly
    when that earliest start is at or before p's end. In p's own start minute
    this always holds (p is one of the starts), and in a later minute every
    start is after p's start, so only the end needs checking. The join is
    many-to-one, the per-minute minimum is pre-aggregated map-side, and work
    grows with total running minutes, not with their square.
    """
    rows = recent_queries(qh, as_of, days, is_success(), contains_ci("warehouse_name", name_part),
                          F.col("end_time").isNotNull(), dedup=dedup)
    rows = rows.select("query_id", "warehouse_name", "start_time", "end_time")
    first_starts = (rows.groupBy("warehouse_name", F.date_trunc("minute", "start_time").alias("minute"))
                        .agg(F.min("start_time").alias("first_start")))
    spans = (rows.where(F.col("end_time") >= F.col("start_time"))
                 .select(F.col("query_id").alias("partner_id"), "warehouse_name",
                         F.col("end_time").alias("p_end"),
                         F.explode(F.sequence(F.date_trunc("minute", "start_time"),
                                              F.date_trunc("minute", "end_time"),
                                              F.expr("INTERVAL 1 MINUTE"))).alias("minute")))
    pairs = (spans.join(first_starts, ["warehouse_name", "minute"])
                  .where(F.col("first_start") <= F.col("p_end"))
                  .select("minute", "partner_id").distinct())
    counted = pairs.groupBy("minute").agg(F.count(F.lit(1)).alias("concurrent"))
    return _top(counted, [F.col("concurrent").desc(), F.col("minute")], limit)


# ------------------------------------------------------------------ trends

def weekly_compute(qh: DataFrame, as_of="2027-01-01", days: int = 90, dedup: bool = True) -> DataFrame:
    """Weekly compute hours, query count and mean seconds per warehouse."""
    rows = _queue_rows(qh, as_of, days, dedup)
    g = (rows.groupBy(week_start("start_time").alias("week"), "warehouse_name")
             .agg(F.sum("total_elapsed_time").alias("ms"), F.count(F.lit(1)).alias("query_count")))
    return g.select("week", "warehouse_name",
                    exact_ratio(F.col("ms"), F.lit(3600000), 2).alias("compute_hours"), "query_count",
                    exact_ratio(F.col("ms"), F.col("query_count") * 1000, 2).alias("avg_seconds"))


def weekly_models(qh: DataFrame, as_of="2027-01-01", days: int = 30, min_seconds: int = 60,
                  dedup: bool = True) -> DataFrame:
    """Weekly build minutes and runs per model (groups above ``min_seconds``)."""
    rows = _builds(qh, as_of, days, dedup)
    g = (rows.groupBy(week_start("start_time").alias("week"), "model_name")
             .agg(F.sum("total_elapsed_time").alias("ms"), F.count(F.lit(1)).alias("runs"))
             .where(F.col("ms") > min_seconds * 1000))
    return g.select("week", "model_name", exact_ratio(F.col("ms"), F.lit(60000), 2)
                    .alias("total_minutes"), "runs")


def week_over_week(qh: DataFrame, as_of="2027-01-01", days: int = 30, recent_days: int = 14,
                   dedup: bool = True) -> DataFrame:
    """Compute hours per warehouse against the previous calendar week.

    The previous week is found by a self-join on ``week - 7 days`` over the
    small weekly table, so a missing week yields NULL rather than the week
    before it (which ``lag`` would return).
    """
    rows = recent_queries(qh, as_of, days, F.col("warehouse_name").isNotNull(), dedup=dedup)
    weekly = (rows.groupBy(week_start("start_time").alias("week"), "warehouse_name")
                  .agg(F.sum("total_elapsed_time").alias("ms")))
    prev = weekly.select(F.date_add("week", 7).alias("week"), "warehouse_name",
                         F.col("ms").alias("prev_ms"))
    cur = weekly.where(F.col("week") >= date_lit(day_start(as_of, recent_days)))
    j = cur.join(prev, ["week", "warehouse_name"], "left")
    diff_ms = F.col("ms") - F.coalesce(F.col("prev_ms"), F.lit(0))
    out = j.select(
        "week", "warehouse_name",
        (F.col("ms") / F.lit(3.6e6)).alias("hours"),
        (F.col("prev_ms") / F.lit(3.6e6)).alias("previous_hours"),
        exact_ratio(diff_ms, F.lit(3600000), 2).alias("change"),
        exact_ratio(diff_ms * 100, F.col("prev_ms"), 1).alias("pct_change"),
        F.abs(diff_ms).alias("abs_ms"))
    return out.orderBy(F.col("abs_ms").desc(), "week", "warehouse_name").drop("abs_ms")


# ------------------------------------------------------------------ development

def _is_dev() -> Column:
    return contains_ci("warehouse_name", "dev") | contains_ci("user_name", "dev")


def _dev_kind() -> Column:
    text = F.col("query_text")
    return (F.when(contains_ci(text, "--select"), "selective")
             .when(contains_ci(text, "dbt run"), "dbt run")
             .when(contains_ci(text, "dbt test"), "dbt test")
             .when(contains_ci(text, "dbt compile"), "dbt compile")
             .otherwise("ad hoc"))


def dev_query_types(qh: DataFrame, as_of="2027-01-01", days: int = 7, dedup: bool = True) -> DataFrame:
    """Development queries (warehouse or user mentions dev) by kind of command."""
    rows = recent_queries(qh, as_of, days, is_success(), _is_dev(), dedup=dedup,
                          cols=[_dev_kind().alias("kind"), "total_elapsed_time"])
    g = (rows.groupBy("kind")
             .agg(F.count(F.lit(1)).alias("query_count"), F.sum("total_elapsed_time").alias("ms")))
    return g.select("kind", "query_count", exact_ratio(F.col("ms"), F.lit(60000), 2)
                    .alias("total_minutes"))


def top_dev_users(qh: DataFrame, as_of="2027-01-01", days: int = 7, limit: int = 20,
                  dedup: bool = True) -> DataFrame:
    """Users who spend the most development query time."""
    rows = recent_queries(qh, as_of, days, is_success(), _is_dev(), dedup=dedup,
                          cols=["user_name", "total_elapsed_time"])
    g = (rows.groupBy("user_name")
             .agg(F.count(F.lit(1)).alias("query_count"), F.sum("total_elapsed_time").alias("ms")))
    out = g.select("user_name", "query_count",
                   exact_ratio(F.col("ms"), F.lit(60000), 2).alias("total_minutes"),
                   exact_ratio(F.col("ms"), F.col("query_count") * 1000, 2).alias("avg_seconds"))
    return _top(out, [F.col("total_minutes").desc(), F.col("user_name").asc_nulls_last()], limit)


def selective_build_savings(qh: DataFrame, as_of="2027-01-01", days: int = 7,
                            saving_share: float = 0.95, dedup: bool = True) -> DataFrame:
    """Share of development table builds that rebuild everything, and the
    minutes selective (``--select``) builds would save.

    One row even on empty input: counts are 0 and ratios NULL. The saving is
    total minutes x ``saving_share`` x the share of full builds.
    """
    rows = recent_queries(qh, as_of, days, contains_ci("warehouse_name", "dev"), is_table_build(),
                          dedup=dedup, cols=[contains_ci("query_text", "--select").alias("selective"),
                                             "total_elapsed_time"])
    selective = F.col("selective")
    g = rows.agg(F.count(F.lit(1)).alias("total_builds"),
                 F.count_if(selective).alias("selective_builds"),
                 F.count_if(~selective).alias("full_builds"),
                 F.sum("total_elapsed_time").alias("ms"))
    share = Fraction(str(saving_share)).limit_denominator(10**6)
    saved = F.col("ms").cast("decimal(38,0)") * share.numerator * F.col("full_builds")
    return g.select(
        "total_builds", "selective_builds", "full_builds",
        exact_ratio(F.col("full_builds") * 100, F.col("total_builds"), 1).alias("pct_full"),
        exact_ratio(saved, F.lit(60000 * share.denominator) * F.col("total_builds"), 1)
        .alias("potential_savings_minutes"),
    )


# ------------------------------------------------------------------ spikes

def hourly_cost(qh: DataFrame, warehouse: str = "TRANSFORMING_WH", as_of="2027-01-01",
                days: int = 7, dedup: bool = True) -> DataFrame:
    """Minutes and terabytes per hour on one warehouse, to locate a spike."""
    rows = recent_queries(qh, as_of, days, F.col("warehouse_name") == warehouse, dedup=dedup)
    return (rows.groupBy(F.date_trunc("hour", "start_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("queries"),
                     (F.sum("total_elapsed_time") / F.lit(60000.0)).alias("minutes"),
                     (F.sum("bytes_scanned") / F.lit(1e12)).alias("tb_scanned"))
                .orderBy("hour"))


def spike_culprits(qh: DataFrame, start="2026-12-01 00:00:00", end="2026-12-02 00:00:00",
                   limit: int = 20, dedup: bool = True) -> DataFrame:
    """Queries that scanned the most bytes with start_time in [start, end]."""
    rows = recent_queries(qh, None, None,
                          F.col("start_time").between(F.lit(to_instant(start)), F.lit(to_instant(end))),
                          dedup=dedup)
    out = rows.select("query_id", "user_name", "warehouse_name", "start_time", "bytes_scanned")
    return _top(out, [F.col("bytes_scanned").desc(), F.col("query_id")], limit)


def running_queries(qh: DataFrame, user: str = "DBT_PROD_SVC", dedup: bool = True) -> DataFrame:
    """Statements of one user that are still running."""
    rows = recent_queries(qh, None, None, F.col("user_name") == user,
                          F.upper("execution_status") == "RUNNING", dedup=dedup)
    return rows.select("query_id", "query_text", "start_time", "warehouse_name")


def blocked_queries(qh: DataFrame, dedup: bool = True) -> DataFrame:
    """All columns of blocked statements."""
    return recent_queries(qh, None, None, F.upper("execution_status") == "BLOCKED", dedup=dedup)


def slow_freshness_checks(qh: DataFrame, as_of="2027-01-01", days: int = 7, limit: int = 20,
                          dedup: bool = True) -> DataFrame:
    """Slowest freshness queries (text has ``max(`` and later ``loaded``)."""
    rows = recent_queries(qh, as_of, days, is_success(), contains_in_order("query_text", "max(", "loaded"),
                          dedup=dedup)
    out = rows.select("query_id", "query_text", "total_elapsed_time", "warehouse_name")
    return _top(out, [F.col("total_elapsed_time").desc(), F.col("query_id")], limit)


def source_updates(qh: DataFrame, database: str = "RAW", as_of="2027-01-01", days: int = 7,
                   dedup: bool = True) -> DataFrame:
    """Per raw table: last load end, hours since then and load count, from
    successful INSERT and COPY statements. Unparsed table names are dropped."""
    rows = recent_queries(qh, as_of, days, is_success(), F.col("database_name") == database,
                          F.upper("query_type").isin("INSERT", "COPY"), dedup=dedup,
                          cols=[table_after_into().alias("table_name"), "end_time"])
    named = rows.select("table_name", "end_time") \
                .where(F.col("table_name").isNotNull())
    as_of_ts = F.lit(to_instant(as_of))
    g = named.groupBy("table_name").agg(F.max("end_time").alias("last_update"),
                                        F.count(F.lit(1)).alias("update_count"))
    hours = (F.unix_micros(as_of_ts) - F.unix_micros(F.col("last_update"))).cast("double") / F.lit(3.6e9)
    return g.select("table_name", "last_update", hours.alias("hours_since"), "update_count")


def source_loads(qh: DataFrame, database: str = "RAW", dedup: bool = True) -> DataFrame:
    """Table (in upper case) and end of every successful INSERT or COPY into ``database``."""
    return recent_queries(qh, None, None, is_success(), F.col("database_name") == database,
                          F.upper("query_type").isin("INSERT", "COPY"), F.col("end_time").isNotNull(), dedup=dedup,
                          cols=[F.upper(table_after_into()).alias("table_name"), "end_time"])


# ------------------------------------------------------------------ metering

def _environment(name: Column) -> Column:
    lower = F.lower(name)
    return (F.when(lower.contains("dev"), "dev").when(lower.contains("prod"), "prod")
             .when(lower.contains("staging"), "staging").when(lower.contains("test"), "test")
             .otherwise("other"))


def credits_by_warehouse(mh: DataFrame, as_of="2027-01-01", days: int = 30,
                         dedup: bool = True) -> DataFrame:
    """Exact metered credits per warehouse (name case kept)."""
    rows = recent_metering(mh, as_of, days, dedup=dedup)
    return rows.groupBy("warehouse_name").agg(F.sum("credits_used").cast("decimal(38,9)")
                                              .alias("credits"))


def credits_by_environment(mh: DataFrame, as_of="2027-01-01", days: int = 30,
                           dedup: bool = True) -> DataFrame:
    """Credits and share of the total per environment class of warehouse."""
    rows = recent_metering(mh, as_of, days, dedup=dedup)
    g = (rows.groupBy(_environment(F.col("warehouse_name")).alias("environment"))
             .agg(F.sum("credits_used").alias("raw")))
    total = F.sum(scaled_integer(F.col("raw"), 9)).over(Window.partitionBy())
    return g.select("environment", F.round("raw", 2).cast("decimal(38,2)").alias("credits"),
                    exact_ratio(scaled_integer(F.col("raw"), 9) * 100, total, 2).alias("pct_of_total"))


def warehouse_breakdown(mh: DataFrame, as_of="2027-01-01", days: int = 30,
                        dedup: bool = True) -> DataFrame:
    """Per warehouse: dev, prod or other, credits and mean compute credits."""
    rows = recent_metering(mh, as_of, days, dedup=dedup)
    lower = F.lower(F.col("warehouse_name"))
    klass = F.when(lower.contains("dev"), "dev").when(lower.contains("prod"), "prod").otherwise("other")
    g = rows.groupBy("warehouse_name").agg(F.sum("credits_used").alias("raw"),
                                           F.sum("credits_used_compute").alias("compute"),
                                           F.count(F.lit(1)).alias("hours"))
    avg_compute = (scaled_integer(F.col("compute"), 9), F.col("hours") * F.lit(10**9))
    return g.select("warehouse_name", klass.alias("class"),
                    F.round("raw", 2).cast("decimal(38,2)").alias("credits"),
                    exact_ratio(*avg_compute, 4).cast("decimal(38,4)").alias("avg_compute_credits"))


def dev_credits_by_hour(mh: DataFrame, as_of="2027-01-01", days: int = 30,
                        dedup: bool = True) -> DataFrame:
    """Credits of dev warehouses per UTC hour of day."""
    rows = recent_metering(mh, as_of, days, contains_ci("warehouse_name", "dev"), dedup=dedup)
    return (rows.groupBy(F.hour("start_time").alias("hour_of_day"))
                .agg(F.round(F.sum("credits_used"), 2).cast("decimal(38,2)").alias("credits"))
                .orderBy("hour_of_day"))


def weekly_credits(mh: DataFrame, as_of="2027-01-01", days: int = 90, dedup: bool = True) -> DataFrame:
    """Metered credits per Monday week and warehouse."""
    rows = recent_metering(mh, as_of, days, dedup=dedup)
    return (rows.groupBy(week_start("start_time").alias("week"), "warehouse_name")
                .agg(F.round(F.sum("credits_used"), 2).cast("decimal(38,2)").alias("credits")))


def monthly_credits(mh: DataFrame, as_of="2027-01-01", days: int = 180, dedup: bool = True) -> DataFrame:
    """Credits per month with the change from the previous month present in the data.

    The lag runs over the per-month table (a handful of rows)."""
    rows = recent_metering(mh, as_of, days, dedup=dedup)
    g = (rows.groupBy(F.to_date(F.date_trunc("month", "start_time")).alias("month"))
             .agg(F.sum("credits_used").cast("decimal(38,9)").alias("credits")))
    prev = F.lag("credits").over(Window.orderBy("month"))
    out = g.withColumn("previous_credits", prev)
    change = scaled_integer(F.col("credits"), 9) - scaled_integer(F.col("previous_credits"), 9)
    return out.withColumn("pct_change",
                          exact_ratio(change * 100, scaled_integer(F.col("previous_credits"), 9), 1))


# ------------------------------------------------------------------ catalog

def undeleted(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("deleted").isNull())


def source_table_stats(tables: DataFrame) -> DataFrame:
    """Row count, size and last change of every undeleted table or view."""
    return undeleted(tables).select("table_id", "table_catalog", "table_schema", "table_name",
                                    "row_count", "bytes", "last_altered")


def table_size(tables: DataFrame, schema: str = "MARTS", name: str = "FCT_ORDERS") -> DataFrame:
    """Row count and size of one table, dropped versions included with their drop time."""
    rows = tables.where((F.col("table_schema") == schema) & (F.col("table_name") == name))
    return rows.select("table_id", "row_count", _bytes_to_gb("bytes").alias("gb"), "deleted")


def largest_sources(tables: DataFrame, database: str = "ANALYTICS", limit: int = 50) -> DataFrame:
    """Largest undeleted tables of one database."""
    rows = undeleted(tables).where(F.col("table_catalog") == database)
    out = rows.select("table_id", "table_schema", "table_name", "row_count",
                      exact_ratio(F.col("bytes"), F.lit(10**9), 2).alias("gb"), "last_altered",
                      "bytes")
    return _top(out, [F.col("bytes").desc_nulls_last(), F.col("table_id")], limit).drop("bytes")


def join_key_types(tables: DataFrame, schema: str = "MARTS", pattern: str = "%_id") -> DataFrame:
    """Id-like columns (LIKE ``pattern``; ``_`` is a one-character wildcard) and
    their declared types, flagging names declared with more than one type."""
    cols = (undeleted(tables).where(F.col("table_schema") == schema)
            .select("table_name", F.explode("columns").alias("c"))
            .select("table_name", F.col("c.column_name").alias("column_name"),
                    F.col("c.data_type").alias("data_type"))
            .where(F.col("column_name").like(pattern))
            .distinct())
    mixed = (cols.groupBy("column_name")
                 .agg((F.count_distinct("data_type") > 1).alias("mixed_types")))
    return cols.join(mixed, "column_name").select("table_name", "column_name", "data_type",
                                                  "mixed_types")


def daily_changes(checks: DataFrame, as_of="2027-01-01", days: int = 30) -> DataFrame:
    """Mean rows inserted, updated and deleted per day and table (table_id, changed_rows).

    ``checks`` holds the results of daily change checks, which compare a table with the
    day before: a full rebuild that writes equal rows changes nothing. A table
    without a result on a day had no change then.
    """
    changed = F.col("rows_inserted") + F.col("rows_updated") + F.col("rows_deleted")
    return (checks.where(since_day("started_at", as_of, days) & changed.isNotNull())
                  .select("run_id", "check_name", "table_id", changed.alias("changed")).distinct()
                  .groupBy("table_id").agg((F.sum("changed") / F.lit(float(days))).alias("changed_rows")))


def materialization_advice(tables: DataFrame, qh: DataFrame, changes: DataFrame, as_of="2027-01-01", days: int = 30,
                           small_rows: int = 1_000_000, large_rows: int = 10_000_000,
                           fast_seconds: float = 30.0, low_change: float = 0.30,
                           high_change: float = 0.50, dedup: bool = True) -> DataFrame:
    """Advise view, table or incremental per model.

    Row count comes from the catalog, build time from the model's successful
    builds in the window, and the change rate is the share of its rows that
    changes in a day (``changes``, see :func:`daily_changes`): what a full rebuild
    writes says nothing about that. Decision: under ``small_rows``
    rows and ``fast_seconds`` a view; up to ``large_rows`` a table; above that
    incremental under ``low_change`` change, table above ``high_change``;
    everything else (including small but slow models) ``review``.
    """
    builds = recent_queries(qh, as_of, days, is_success(),
                            F.upper("query_type").isin("CREATE_TABLE_AS_SELECT", "MERGE", "INSERT"),
                            dedup=dedup,
                            cols=[F.upper(F.coalesce(model_from_create(), model_from_merge())).alias("model"),
                                  "total_elapsed_time"])
    named = builds.where(F.col("model").isNotNull())
    stats = named.groupBy("model").agg(F.count(F.lit(1)).alias("builds"),
                                       F.avg("total_elapsed_time").alias("avg_ms"))
    rel = (undeleted(tables).where(F.col("table_type") != "VIEW")
           .select("table_id", "table_schema", "table_name", "table_type", "row_count"))
    j = (rel.join(stats, F.upper("table_name") == F.col("model"), "left")
            .join(changes, "table_id", "left"))
    seconds = F.col("avg_ms") / F.lit(1000.0)
    change = F.coalesce("changed_rows", F.lit(0.0)) / F.nullif("row_count", F.lit(0)).cast("double")
    rows = F.col("row_count")
    advice = (F.when(rows.isNull() | F.col("builds").isNull(), "review")
               .when(rows < small_rows, F.when(seconds < fast_seconds, "view").otherwise("review"))
               .when(rows <= large_rows, "table")
               .when(change < low_change, "incremental")
               .when(change > high_change, "table")
               .otherwise("review"))
    return j.select("table_id", "table_schema", "table_name", "table_type", "row_count",
                    F.coalesce("builds", F.lit(0)).alias("builds"), seconds.alias("avg_build_seconds"),
                    change.alias("change_rate"), advice.alias("advice"))


def incremental_full_scans(qh: DataFrame, as_of="2027-01-01", days: int = 7, newest: int = 5,
                           least_bytes: int = 1_000_000_000) -> DataFrame:
    """Incremental models judged by their ``newest`` tagged builds in the window.

    A model fails when these scan more than half of their maximum on average, a sign
    that its filter prunes nothing. One that never scans more than ``least_bytes`` passes.
    """
    builds = recent_queries(qh, as_of, days, is_success(), contains_in_order("query_text", "create", "table"),
                            is_json_tag("query_tag"),
                            cols=["start_time", "bytes_scanned", *tag_fields(fields=("model", "materialized"), booleans=())])
    builds = builds.where((F.col("materialized") == "incremental") & F.col("model").isNotNull())
    place = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("start_time"), "query_id"))
    return (builds.withColumn("place", place).where(F.col("place") <= newest)
                  .groupBy("model")
                  .agg(F.count("*").alias("builds"), F.avg("bytes_scanned").alias("avg_bytes"),
                       F.max("bytes_scanned").alias("max_bytes"))
                  .withColumn("failed", (F.col("max_bytes") > least_bytes) & (F.col("avg_bytes") > F.col("max_bytes") / 2)))


#: Advised number of simultaneous statements by warehouse size.
THREADS = {"X-Small": (1, 2), "Small": (2, 4), "Medium": (4, 8), "Large": (8, 16), "X-Large": (16, 24)}


def concurrency_advice(qh: DataFrame) -> DataFrame:
    """Per warehouse: its peak of simultaneous statements and the thread range advised for its size.

    A start counts +1 and an end -1, and the peak is the highest running sum over
    time. The sums run within an hour, on top of what was running when it began, so a
    busy warehouse is spread over many tasks.
    """
    rows = (qh.where(F.col("warehouse_name").isNotNull() & (F.col("end_time") > F.col("start_time")))
              .select(QUERY_KEY, "warehouse_name", "warehouse_size", "start_time", "end_time").distinct())
    steps = (rows.select("warehouse_name", F.explode(F.array(
                 F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step")),
                 F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step")))).alias("e"))
                 .groupBy("warehouse_name", "e.at").agg(F.sum("e.step").alias("step"))
                 .withColumn("hour", F.date_trunc("hour", "at")))
    within = Window.partitionBy("warehouse_name", "hour").orderBy("at")
    hours = (steps.withColumn("running", F.sum("step").over(within))
                  .groupBy("warehouse_name", "hour").agg(F.sum("step").alias("step"), F.max("running").alias("peak")))
    earlier = Window.partitionBy("warehouse_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (hours.withColumn("peak", F.col("peak") + F.coalesce(F.sum("step").over(earlier), F.lit(0)))
                  .groupBy("warehouse_name").agg(F.max("peak").alias("peak_concurrency")))
    sizes = (rows.where(F.col("warehouse_size").isNotNull()).groupBy("warehouse_name", "warehouse_size").count()
                 .groupBy("warehouse_name").agg(F.min_by("warehouse_size", F.struct(-F.col("count"), "warehouse_size"))
                                                 .alias("warehouse_size")))
    low, high = F.lit(None).cast("int"), F.lit(None).cast("int")
    for size, (least, most) in THREADS.items():
        low = F.when(F.col("warehouse_size") == size, least).otherwise(low)
        high = F.when(F.col("warehouse_size") == size, most).otherwise(high)
    peak = F.col("peak_concurrency")
    verdict = (F.when(F.col("max_threads").isNull(), F.lit(None)).when(peak > F.col("max_threads"), "too_many")
                .when(peak < F.col("min_threads"), "too_few").otherwise("fits"))
    return (peaks.join(sizes, "warehouse_name", "left")
                 .select("warehouse_name", "warehouse_size", low.alias("min_threads"), high.alias("max_threads"),
                         "peak_concurrency").withColumn("verdict", verdict))


# ------------------------------------------------------------ unread relations

#: A stretch of the characters that dotted names consist of.
_NAME = r"[\p{L}\p{N}_.]+"


def unread_models(qh: DataFrame, catalog: DataFrame) -> DataFrame:
    """Relations that statements build, with how often and when last others read them.

    The relation that a table-building or merging statement names first is built, all
    others it names are read, as are those named in a SELECT. A name counts only as a
    whole: part of a longer dotted name is another relation.

    Every text is cut once into its dotted names, which then meet the catalog in a hash
    join, so the work grows with the texts and not with texts times relations. Copies of
    a statement name the same relations and fall together in the count per statement.
    """
    relations = catalog.where(F.col("deleted").isNull()).select(
        "table_id", F.lower(F.concat_ws(".", "table_catalog", "table_schema", "table_name")).alias("name"))
    builds = is_model_build()
    names = F.filter(F.regexp_extract_all(F.lower("query_text"), F.lit(_NAME), F.lit(0)), lambda n: n.contains("."))
    named = (qh.where(is_success() & (builds | (F.upper("query_type") == "SELECT")))
               .select(QUERY_KEY, "start_time", "total_elapsed_time", builds.alias("builds"), F.posexplode(names).alias("place", "name"))
               .join(relations, "name"))
    per_statement = (named.groupBy(QUERY_KEY, "table_id", "start_time", "total_elapsed_time", "builds")
                          .agg(F.min("place").alias("place")))
    first = F.min("place").over(Window.partitionBy(QUERY_KEY))
    used = per_statement.withColumn("built", F.col("builds") & (F.col("place") == first))
    ms = F.sum(F.when(F.col("built"), F.col("total_elapsed_time")))
    found = used.groupBy("table_id").agg(
        F.count_if("built").alias("builds"), (ms / 60000.0).alias("build_minutes"),
        F.count_if(~F.col("built")).alias("reads"), F.max(F.when(~F.col("built"), F.col("start_time"))).alias("last_read"))
    return found.where(F.col("builds") > 0).withColumn("unread", F.col("reads") == 0)
