"""Deduplication, ranking and ordered-window operators.

Top-1-per-key deduplication is written as ``row_number() == 1`` so Spark plans
it with a partial ``WindowGroupLimit`` below the shuffle: each map task keeps
at most one row per key before anything moves, which also defuses hot keys.

Operators over one *global* order (rolling sums) never use an unpartitioned
window, which would run in a single task. They cut the ordered rows into
range partitions ("blocks"), copy the few rows a frame needs across each block
boundary and window within blocks. Ranking and previous-value per key use the
same blocks, so a key holding a third of all rows is spread over many tasks;
the per-block carry between blocks is a table of one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.columns import col


def _order(cols: Sequence) -> list[Column]:
    """Columns to ORDER BY; strings sort ascending with NULLs last."""
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def desc(c: str) -> Column:
    """Descending with NULLs last, so a NULL never wins a 'newest' pick."""
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def settle_ties(df: DataFrame, keys: Sequence = ()) -> list[Column]:
    """Descending (NULLs last) ordering on every other sortable column of ``df``.

    Appended after the meaningful ordering, it makes a pick deterministic even
    when two rows tie on it without being exact copies; only the comparison of
    tied rows ever reaches these columns.
    """
    skip = {k for k in keys if isinstance(k, str)}
    out = []
    for f in df.schema.fields:
        if f.name in skip or isinstance(f.dataType, (T.MapType, T.VariantType)):
            continue
        out.append(F.col(f.name).desc_nulls_last())
    return out


def top_per_group(df: DataFrame, keys: Sequence, order: Sequence, n: int = 1) -> DataFrame:
    """The first ``n`` rows of each key group by ``order``.

    Rows tied on ``order`` are then ordered by the remaining columns
    (:func:`settle_ties`), so the pick is the same on every run.
    """
    full = list(_order(order)) + settle_ties(df, keys)
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*full)
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") <= n)
              .drop("__rn"))


def dedup_latest(df: DataFrame, keys: Sequence[str], ts: str,
                 tie_break: Sequence[str] = ()) -> DataFrame:
    """Newest row per key by ``ts`` (then ``tie_break``, all descending)."""
    return top_per_group(df, keys, [desc(ts)] + [desc(c) for c in tie_break])


def dedup_first(df: DataFrame, keys: Sequence[str], ts: str,
                tie_break: Sequence[str] = ()) -> DataFrame:
    """Earliest row per key by ``ts`` (then ``tie_break``, all ascending)."""
    return top_per_group(df, keys, [asc(ts)] + [asc(c) for c in tie_break])


def dedup_highest(df: DataFrame, keys: Sequence[str], value, tie_break: Sequence = ()) -> DataFrame:
    """Highest-valued row per key; ``value`` may be a column name or expression."""
    value_col = F.col(value) if isinstance(value, str) else value
    return top_per_group(df, keys, [value_col.desc_nulls_last()] + list(tie_break))


def dedup_daily(df: DataFrame, keys: Sequence[str], ts: str, day_col: str = "update_day",
                tie_break: Sequence[str] = ()) -> DataFrame:
    """Newest row per key and UTC calendar day of ``ts``; adds ``day_col``."""
    with_day = df.withColumn(day_col, F.to_date(F.col(ts)))
    return dedup_latest(with_day, list(keys) + [day_col], ts, tie_break)


def dedup_filtered(df: DataFrame, predicate: Column, keys: Sequence[str], ts: str,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Filter first, then keep the newest row per key (the filter never sees a loser)."""
    return dedup_latest(df.where(predicate), keys, ts, tie_break)


def partition_totals(df: DataFrame, keys: Sequence[str], value: str,
                     count_name: str = "group_count", sum_name: str = "group_total") -> DataFrame:
    """Attach each key group's row count and value sum to every row (window form).

    Equivalent to :func:`costlens.operators.marts.aggregate_join_back`; the
    window form sorts every row of a group in one task, the join form
    aggregates with a map-side combine and is the one to prefer at scale.
    """
    w = Window.partitionBy(*keys)
    return (df.withColumn(count_name, F.count(F.lit(1)).over(w))
              .withColumn(sum_name, F.sum(value).over(w)))


def _numbered_blocks(df: DataFrame, blocks: int, order: list[Column]) -> DataFrame:
    """Rows in contiguous blocks of ``order``, numbered in ``__blk``, written once.

    Range cuts come from a sample, and a second use of the plan may sample anew
    and cut elsewhere. Every branch must therefore read the same written rows.
    """
    from costlens.sources.writer import new_location
    path = new_location(df.sparkSession, "ordered_blocks")
    ranged = df.repartitionByRange(blocks, *order).withColumn("__blk", F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def _key_struct(keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys])


def _ranged_blocks(df: DataFrame, keys: Sequence[str], order: Sequence, blocks: int | None):
    """Rows range-partitioned on (keys, order) into contiguous, balanced blocks.

    The range sampler splits on the full sort key, so a key holding a third of
    all rows is spread over many blocks instead of landing in one task.
    Returns the rows with ``__blk`` and the tiny per-block edge table
    (``__blk``, ``__first`` and ``__last`` key, one row per non-empty block).
    """
    n = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_first() for k in keys] + _order(order)
    ranged = _numbered_blocks(df, n, sort)
    edges = ranged.groupBy("__blk").agg(F.min(_key_struct(keys)).alias("__first"),
                                        F.max(_key_struct(keys)).alias("__last"))
    return ranged, edges


def _carry_in(ranged: DataFrame, edges: DataFrame, keys: Sequence[str], extra_aggs=()) -> DataFrame:
    """Per block: whether its first key continues from the previous block, and the
    rows of that key in all earlier blocks.

    Only a block's last key can continue into the next block, so everything
    here has one row per block: the count (and ``extra_aggs``) of each block's
    last-key rows, then a running sum and a lag over blocks.
    """
    last_rows = (ranged.join(F.broadcast(edges.select("__blk", "__last")), "__blk")
                       .where(_key_struct(keys).eqNullSafe(F.col("__last"))))
    tails = last_rows.groupBy("__blk").agg(F.count(F.lit(1)).alias("__n_last"), *extra_aggs)
    per_block = edges.join(tails, "__blk")
    by_last = Window.partitionBy("__last").orderBy("__blk").rowsBetween(Window.unboundedPreceding, 0)
    per_block = per_block.withColumn("__cum_last", F.sum("__n_last").over(by_last))
    in_order = Window.orderBy("__blk")
    out = per_block.select(
        "__blk", "__first",
        F.lag("__last").over(in_order).alias("__prev_last"),
        F.lag("__cum_last").over(in_order).alias("__prev_cum"),
        *[F.lag(a).over(in_order).alias("__prev_" + a[2:]) for a in
          [c for c in per_block.columns if c.startswith("__tail_")]])
    continues = F.coalesce(F.col("__prev_last").eqNullSafe(F.col("__first")), F.lit(False))
    return out.withColumn("__continues", continues)


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence,
                  name: str = "rank", blocks: int | None = None) -> DataFrame:
    """Gap-free row number within each key group, safe for hot keys.

    Rows are range-partitioned on (key, order) into balanced blocks, numbered
    within (block, key), and shifted by the rows of the same key in earlier
    blocks. Only a key that straddles a block boundary needs a shift, so the
    shift table has at most one row per block and is broadcast.
    """
    ranged, edges = _ranged_blocks(df, keys, order, blocks)
    local = Window.partitionBy("__blk", *keys).orderBy(*_order(order))
    numbered = ranged.withColumn("__local", F.row_number().over(local))
    carry = _carry_in(numbered, edges, keys)
    shift = F.when(F.col("__continues") & _key_struct(keys).eqNullSafe(F.col("__first")),
                   F.col("__prev_cum")).otherwise(F.lit(0))
    return (numbered.join(F.broadcast(carry), "__blk", "left")
                    .withColumn(name, (F.col("__local") + shift).cast("int"))
                    .drop(*[c for c in numbered.columns if c.startswith("__")],
                          *[c for c in carry.columns if c.startswith("__")]))


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   name: str = "previous_value", blocks: int | None = None) -> DataFrame:
    """The value of the previous row within each key group (NULL for the first),
    in ascending order of the ``order`` columns; safe for hot keys.

    As :func:`rank_in_group`: blocks of the range-partitioned rows, a lag
    within (block, key), and for a key that continues from the previous block
    the value of that block's last row, from a table of one row per block.
    """
    ascending = [F.col(c).asc_nulls_first() for c in order]
    ranged, edges = _ranged_blocks(df, keys, ascending, blocks)
    local = Window.partitionBy("__blk", *keys).orderBy(*ascending)
    lagged = (ranged.withColumn("__local", F.row_number().over(local))
                    .withColumn("__lag", F.lag(value).over(local)))
    tail = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("__tail_value")
    carry = _carry_in(lagged, edges, keys, [tail])
    from_before = (F.col("__continues") & (F.col("__local") == 1)
                   & _key_struct(keys).eqNullSafe(F.col("__first")))
    out = (lagged.join(F.broadcast(carry), "__blk", "left")
                 .withColumn(name, F.when(from_before, F.col("__prev_tail_value"))
                             .otherwise(F.col("__lag"))))
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def rolling_sum(df: DataFrame, order: Sequence[str], value: str, rows: int = 7,
                name: str = "rolling_sum", blocks: int | None = None) -> DataFrame:
    """Sum of ``value`` over each row and the ``rows - 1`` rows before it in one
    global order (``order`` must be a total order, e.g. ending in a unique id).

    The rows are range-partitioned on ``order`` into contiguous blocks. The last
    ``rows - 1`` rows of every block (a tiny table: ``rows - 1`` per block) are
    copied into the following blocks as context, the frame is evaluated inside
    each block, and the copies are dropped. No step puts all rows in one task.
    """
    spark = df.sparkSession
    if blocks is None:
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = rows - 1
    ordered = _order(order)
    ranged = _numbered_blocks(df, blocks, ordered)
    body = ranged.withColumn("__ctx", F.lit(False))
    if back > 0:
        # the last `back` rows of each block: at most `back` per block
        from_end = Window.partitionBy("__blk").orderBy(*_reverse(order))
        tails = (ranged.withColumn("__rev", F.row_number().over(from_end))
                       .where(F.col("__rev") <= back)
                       .select("__blk", *dict.fromkeys([*order, value])))
        # Number the tails in global order (a tiny table). The `back` rows that
        # precede block b globally are the tails just before b's first tail.
        tails = tails.withColumn("__g", F.row_number().over(Window.orderBy(*ordered)))
        starts = tails.groupBy("__blk").agg(F.min("__g").alias("__start"))
        context = (tails.drop("__blk")
                        .withColumn("__k", F.explode(F.sequence(F.lit(1), F.lit(back))))
                        .withColumn("__start", F.col("__g") + F.col("__k"))
                        .join(starts, "__start")
                        .select("__blk", *dict.fromkeys([*order, value]))
                        .withColumn("__ctx", F.lit(True)))
        body = body.unionByName(context, allowMissingColumns=True)
    frame = Window.partitionBy("__blk").orderBy(*ordered).rowsBetween(-back, 0)
    return (body.withColumn(name, F.sum(value).over(frame))
                .where(~F.col("__ctx"))
                .drop("__blk", "__ctx"))


def _reverse(order: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in order]


def above_average(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean over all rows.

    The mean is a scalar subquery: computed once by its own aggregate (with a
    map-side partial) and compared per row, with no join.
    """
    mean = df.agg(F.avg(value)).scalar()
    return df.where(F.col(value) > mean)


def running_total_cap(df: DataFrame, date_col: str, value: str, cap,
                      name: str = "running_total") -> DataFrame:
    """Rows whose running total (over all rows dated at or before theirs) is <= cap.

    Rows of one date share one total (a RANGE frame). The running sum is taken
    over the per-date totals - one row per calendar day - and joined back, so
    the ordered window never sees the raw rows. That table is bounded by the
    number of days in the data (a few thousand rows for a decade), so it is
    broadcast: the rows are never shuffled by date, and a date holding a
    third of them stays spread over the scan tasks.
    """
    per_day = df.groupBy(date_col).agg(F.sum(value).alias("__day_total"))
    running = per_day.withColumn(
        name,
        F.sum("__day_total").over(Window.orderBy(date_col)
                                  .rowsBetween(Window.unboundedPreceding, 0)),
    ).select(date_col, name)
    return (df.join(F.broadcast(running), date_col, "inner")
              .where(F.col(name) <= F.lit(cap)))


def share_of_total(grouped: DataFrame, value: str, order: Sequence,
                   share: str = "share", cumulative: str = "cumulative_share") -> DataFrame:
    """Each row's share of the column total and the cumulative share in ``order``.

    Meant for already-aggregated rows (one per group), so the unpartitioned
    windows run over a handful of rows.
    """
    everything = Window.partitionBy()
    running = Window.orderBy(*_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(value).over(everything)
    return (grouped.withColumn(share, F.col(value).cast("double") / total.cast("double"))
                   .withColumn(cumulative, F.sum(F.col(value)).over(running).cast("double")
                               / total.cast("double")))
