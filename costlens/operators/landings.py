"""Replaying landings: many daily loads of one table, planned in a few passes.

Records land in daily batches of JSON text. A day is refused when the fields of its
records changed, and a day's load takes only records dated within some days of the
newest date that the table held before it. That date depends on everything loaded
earlier, and it can move back when a correction redates the newest record.

Running one load per day would be exact but cost several jobs a day. Instead,
:func:`replay_bounds` looks for the dates of all days at once: from an assumed limit per
day follows which records are loaded, from these the table's newest date after every
day, and from that a new limit. A day's limit depends on earlier days only, so each pass
settles one more day at least, and limits that no longer change are those of the daily
loads. Backfills need two or three passes, however many days they cover.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def parse_records(landings: DataFrame, fields: dict[str, str], record: str = "record") -> DataFrame:
    """``landings`` with one typed column per field, and ``fields``, the names in the record.

    ``fields`` maps names to types. A value that can't be read in its type is NULL; fields
    is NULL for a record that is no JSON object.
    """
    parsed = landings.withColumn("__object", F.try_parse_json(record))
    names = F.map_keys(F.try_variant_get("__object", "$", "map<string,variant>"))
    values = {name: F.expr(f"try_cast(try_variant_get(__object, '$.{name}', 'string') AS {kind})")
              for name, kind in fields.items()}
    return parsed.withColumns({**values, "fields": names}).drop("__object")


def changed_days(parsed: DataFrame, fields: Sequence[str], day: str) -> DataFrame:
    """One row per day with ``refused``: whether its records bring a further field, or one of
    ``fields`` occurs in none of them. Records that are no JSON objects don't count."""
    known = F.array(*map(F.lit, fields))
    further = F.coalesce(F.max(F.size(F.array_except("fields", known)) > 0), F.lit(False))
    missing = [~F.coalesce(F.max(F.array_contains("fields", name)), F.lit(False)) for name in fields]
    refused = further
    for absent in missing:
        refused = refused | absent
    return parsed.groupBy(day).agg(refused.alias("refused"))


def _by_day(limits: dict[dt.date, dt.date | None], day: str) -> Column:
    """The limit of a row's day, NULL where there is none."""
    pairs = [F.lit(x) for item in limits.items() for x in item if item[1] is not None]
    return F.create_map(*pairs)[F.col(day)] if pairs else F.lit(None).cast("date")


def within(limits: dict[dt.date, dt.date | None], date: str, day: str) -> Column:
    """True for records that the load of their day takes."""
    limit = _by_day(limits, day)
    return limit.isNull() | (F.col(date) >= limit)


def replay_bounds(records: DataFrame, stored: DataFrame | None, days: Sequence[dt.date], key: str, date: str,
                  order: Sequence[str], day: str, lookback_days: int) -> dict[dt.date, dt.date | None]:
    """The oldest ``date`` that the load of each of ``days`` takes; None for no limit.

    ``days`` are loaded in order into a table that keeps, per ``key``, the record that is
    greatest by ``order``. ``stored`` is that table before the first of them (None or
    empty if new), with ``key``, ``date`` and the first column of ``order``; its rows lose ties.
    Only one date per day reaches this process.
    """
    days = sorted(days)
    before = stored.agg(F.max(date)).first()[0] if stored is not None else None
    back = dt.timedelta(days=lookback_days)
    limits: dict = dict.fromkeys(days)
    if not days:
        return limits
    limits[days[0]] = before and before - back
    if len(days) == 1:
        return limits
    version = F.struct(*order, date)
    rows = records.select(key, date, day, version.alias("version"))
    if stored is not None:
        old = [F.col(c) if c == order[0] else F.lit(None).cast(records.schema[c].dataType).alias(c) for c in order]
        rows = rows.unionByName(stored.select(key, date, F.lit(days[0] - dt.timedelta(days=1)).alias(day), F.struct(*old, date).alias("version")))
    earlier = Window.partitionBy(key).orderBy(day)
    later_days = F.array(*map(F.lit, days))
    for _ in days:
        best = rows.where(within(limits, date, day)).groupBy(key, day).agg(F.max("version").alias("version"))
        held = best.select(F.col(day).alias("since"), F.lead(day).over(earlier).alias("until"),
                           F.max("version").over(earlier)[date].alias("newest"))
        spans = held.groupBy("since", "until").agg(F.max("newest").alias("newest"))
        seen = F.filter(later_days, lambda d: (d > F.col("since")) & (F.col("until").isNull() | (d <= F.col("until"))))
        newest = dict(spans.select(F.explode(seen).alias("day"), "newest").groupBy("day").agg(F.max("newest")).collect())
        found = {d: newest[d] - back if newest.get(d) else None for d in days}
        if found == limits:
            break
        limits = found
    return limits
