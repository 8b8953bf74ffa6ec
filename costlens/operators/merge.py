"""Incremental filters and merge strategies as pure DataFrame functions.

Each merge takes the current table state ``tgt`` and incoming rows ``src`` and
returns the next state; :mod:`costlens.sources.writer` applies them to stored
tables, rewriting only the partitions a batch touches.

Keys use plain equality, as a warehouse MERGE does: a NULL key never matches,
so such rows are inserted again on every run (pass ``null_safe=True`` to match
NULL to NULL instead).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.columns import date_lit, to_date, day_start
from costlens.operators.windows import asc, desc, top_per_group


def _newest(tgt: DataFrame, col: str) -> Column | None:
    """The greatest ``col`` of ``tgt`` as a literal, so that a filter on it reaches the scan."""
    kind = tgt.schema[col].dataType
    if isinstance(kind, T.TimestampType):  # as a number: no time zone of this process is involved
        micros = tgt.agg(F.unix_micros(F.max(col))).first()[0]
        return None if micros is None else F.timestamp_micros(F.lit(micros))
    value = tgt.agg(F.max(col)).first()[0]
    return None if value is None else F.lit(value).cast(kind)


def high_water_filter(src: DataFrame, tgt: DataFrame, col: str) -> DataFrame:
    """Rows of ``src`` strictly newer than the newest ``col`` in ``tgt``.

    The bound is looked up first and pushed to the scan of ``src``. An empty
    target lets every row through, so a first run loads everything.
    """
    newest = _newest(tgt, col)
    return src if newest is None else src.where(F.col(col) > newest)


def lookback_filter(src: DataFrame, tgt: DataFrame, col: str, days: int = 3,
                    inclusive: bool = True) -> DataFrame:
    """Rows of ``src`` at or after (``inclusive``) the target's newest ``col``
    minus ``days``. Works for DATE and TIMESTAMP columns; an empty target lets
    every row through.
    """
    dtype = src.schema[col].dataType
    newest = _newest(tgt, col)
    if newest is None:
        return src
    if isinstance(dtype, T.DateType):
        bound = F.date_sub(newest, days)
    else:
        bound = newest - F.expr(f"INTERVAL {int(days)} DAYS")
    return src.where(F.col(col) >= bound if inclusive else F.col(col) > bound)


def fixed_lookback_filter(src: DataFrame, col: str, as_of, days: int = 3) -> DataFrame:
    """Rows with ``col`` on or after midnight of ``as_of`` minus ``days`` (no target)."""
    dtype = src.schema[col].dataType
    if isinstance(dtype, T.DateType):
        bound = date_lit(to_date(as_of) - dt.timedelta(days=days))
    else:
        bound = F.lit(day_start(as_of, days))
    return src.where(F.col(col) >= bound)


def _key_match(keys: Sequence[str], left: str, right: str, null_safe: bool):
    conds = []
    for k in keys:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, conds)


def _anti(tgt: DataFrame, src_keys: DataFrame, keys: Sequence[str], null_safe: bool) -> DataFrame:
    if not null_safe:
        return tgt.join(src_keys, list(keys), "left_anti")
    return tgt.alias("t").join(src_keys.alias("s"), _key_match(keys, "t", "s", True), "left_anti")


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: greatest by the ``order`` columns (all descending)."""
    return top_per_group(df, keys, [desc(c) for c in order])


def merge_upsert(tgt: DataFrame, src: DataFrame, keys: Sequence[str],
                 order: Sequence[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Upsert ``src`` into ``tgt`` on ``keys``.

    With ``order`` (e.g. ``["updated_at", "_loaded_at"]``) the newest version
    wins across source *and* target, so a late, older source row never replaces
    a newer stored one and re-running the same batch changes nothing; a stored
    and an incoming row that tie on it leave the incoming one. Without
    ``order`` every matched row takes the source values; the source must then
    hold each key once.
    """
    if order:
        incoming = src.select(*tgt.columns).withColumn("__incoming", F.lit(True))
        union = tgt.withColumn("__incoming", F.lit(False)).unionByName(incoming)
        order = [*order, "__incoming"]
        if null_safe:
            return newest_per_key(union, keys, order).drop("__incoming")
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        keyed = newest_per_key(union.where(~has_null), keys, order)
        return keyed.unionByName(union.where(has_null)).drop("__incoming")
    src_keys = src.select(*keys).distinct()
    return _anti(tgt, src_keys, keys, null_safe).unionByName(src.select(*tgt.columns))


def merge_composite(tgt: DataFrame, src: DataFrame, keys: Sequence[str],
                    order: Sequence[str] | None = None) -> DataFrame:
    """Upsert on a conjunction of key equalities (see :func:`merge_upsert`)."""
    return merge_upsert(tgt, src, keys, order)


def merge_columns(tgt: DataFrame, src: DataFrame, keys: Sequence[str],
                  update_cols: Sequence[str]) -> DataFrame:
    """Matched rows change only ``update_cols``; new keys insert whole rows.

    A full outer join with presence flags decides per column. ``coalesce``
    would be wrong here: it would drop an update that sets a value to NULL.
    ``src`` must hold each key once.
    """
    t = tgt.withColumn("__in_t", F.lit(True)).alias("t")
    s = src.select(*tgt.columns).withColumn("__in_s", F.lit(True)).alias("s")
    joined = t.join(s, _key_match(keys, "t", "s", False), "full_outer")
    in_t = F.col("t.__in_t").isNotNull()
    in_s = F.col("s.__in_s").isNotNull()
    out = []
    for c in tgt.columns:
        if c in keys:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        elif c in update_cols:
            value = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def delete_insert(tgt: DataFrame, src: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every target row whose key occurs in ``src``, then insert all of
    ``src`` as it is (repeats included, no uniqueness check)."""
    src_keys = src.select(*keys).distinct()
    return tgt.join(src_keys, list(keys), "left_anti").unionByName(src.select(*tgt.columns))


def append_rows(tgt: DataFrame, src: DataFrame) -> DataFrame:
    """Insert without matching: a rerun of the same batch duplicates it."""
    return tgt.unionByName(src.select(*tgt.columns))


def replace_partitions(tgt: DataFrame, src: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Every partition value present in ``src`` is replaced by ``src``'s rows;
    partitions absent from ``src`` stay untouched."""
    parts = src.select(*partition_cols).distinct()
    return tgt.join(parts, list(partition_cols), "left_anti").unionByName(src.select(*tgt.columns))


def merge_surrogate(tgt: DataFrame, src: DataFrame, natural_keys: Sequence[str], date_col: str,
                    order: Sequence[str], days: int = 3, key_name: str = "surrogate_key") -> DataFrame:
    """Upsert on a hashed key of ``natural_keys``, reprocessing a lookback window.

    Source rows dated within ``days`` of the target's newest ``date_col`` get
    the key (MD5 of the key columns as text, NULL as empty, joined by ``-``)
    and are upserted on it, the newest by ``order`` winning.
    """
    from costlens.functions.columns import surrogate_key
    recent = lookback_filter(src, tgt, date_col, days)
    keyed = recent.withColumn(key_name, surrogate_key(*natural_keys))
    return merge_upsert(tgt, keyed.select(*tgt.columns), [key_name], order)


__all__ = [
    "high_water_filter", "lookback_filter", "fixed_lookback_filter", "merge_upsert",
    "merge_composite", "merge_columns", "delete_insert", "append_rows", "replace_partitions",
    "merge_surrogate", "newest_per_key", "top_per_group", "asc", "desc",
]
