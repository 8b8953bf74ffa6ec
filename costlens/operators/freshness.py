"""Source freshness: how old the newest load of each feed is, against thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.columns import to_instant


def _age_hours(newest, as_of) -> F.Column:
    micros = F.unix_micros(F.lit(to_instant(as_of))) - F.unix_micros(newest)
    return micros.cast("double") / F.lit(3.6e9)


def check_freshness(df: DataFrame, source_col: str = "source_system", loaded_col: str = "loaded_at",
                    as_of="2027-01-01 00:00:00", warn_after_hours: float = 12,
                    error_after_hours: float = 24, where=None,
                    expected_sources: Sequence[str] | None = None,
                    overrides: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Warn or error per source when its newest load is older than the thresholds.

    One aggregate (a map-side partial max per source) answers all sources at
    once. ``where`` restricts the rows considered (a per-table filter). An
    expected source with no rows at all is an ``error``. A breach means the age
    is strictly above the bound. ``overrides`` maps a source to its own
    ``(warn, error)`` hours; a ``None`` inherits the default, field by field.
    """
    rows = df.where(where) if where is not None else df
    newest = rows.groupBy(source_col).agg(F.max(loaded_col).alias("max_loaded_at"))
    if expected_sources:
        spark = df.sparkSession
        wanted = spark.createDataFrame([(s,) for s in expected_sources], [source_col])
        newest = wanted.join(newest, source_col, "left")
    age = _age_hours(F.col("max_loaded_at"), as_of)
    warn, error = F.lit(float(warn_after_hours)), F.lit(float(error_after_hours))
    for source, (w, e) in (overrides or {}).items():
        mine = F.col(source_col) == source
        if w is not None:
            warn = F.when(mine, F.lit(float(w))).otherwise(warn)
        if e is not None:
            error = F.when(mine, F.lit(float(e))).otherwise(error)
    status = (F.when(F.col("max_loaded_at").isNull(), "error")
               .when(age > error, "error")
               .when(age > warn, "warn")
               .otherwise("pass"))
    return newest.select(source_col, "max_loaded_at", age.alias("age_hours"), status.alias("status"))


def staleness_report(results: DataFrame, source_col: str = "source_system") -> DataFrame:
    """Freshness results ordered stalest first (ties by source)."""
    return (results.select(source_col, "max_loaded_at", "age_hours")
                   .orderBy(F.col("age_hours").desc_nulls_first(), F.col(source_col)))


def load_gaps(loads: DataFrame, as_of="2027-01-01 00:00:00", warn_after_hours: float = 12,
              error_after_hours: float = 24, key: str = "table_name", ts: str = "end_time") -> DataFrame:
    """How often each table went without a load for too long, up to ``as_of``.

    A gap lies between two successive loads, or the last one and ``as_of``. Gaps are taken
    within each hour first and then between a table's hours, so a table with a large share
    of all loads is spread over its hours, and what one task sorts is bounded by time.
    """
    end = F.lit(to_instant(as_of))
    at = loads.where(F.col(key).isNotNull() & (F.col(ts) < end)).select(
        F.col(key).alias("key"), F.unix_micros(ts).alias("at"), F.date_trunc("hour", ts).alias("hour"))
    before = F.lag("at").over(Window.partitionBy("key", "hour").orderBy("at"))
    hours = (at.withColumn("inner_gap", F.col("at") - before).groupBy("key", "hour")
               .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("inner_gap").alias("inner_gap"), F.count(F.lit(1)).alias("loads")))
    following = F.lead("first").over(Window.partitionBy("key").orderBy("hour"))
    gap = (F.coalesce(following, F.unix_micros(end)) - F.col("last")) / 3.6e9
    gaps = hours.select("key", "loads", (F.coalesce("inner_gap", F.lit(0)) / 3.6e9).alias("inner_gap"), gap.alias("gap"))
    late, missed = F.col("gap") > warn_after_hours, F.col("gap") > error_after_hours
    return gaps.groupBy(F.col("key").alias(key)).agg(
        F.sum("loads").alias("loads"), F.count_if(late & ~missed).alias("warnings"), F.count_if(missed).alias("errors"),
        F.sum(F.when(missed, F.col("gap") - error_after_hours).otherwise(0.0)).alias("hours_over"),
        F.max(F.greatest("gap", "inner_gap")).alias("longest_gap"))
