"""Incremental loads: reruns change nothing, incremental runs equal a full refresh,
streams equal the batch load, and stale rows never win."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from costlens.functions.columns import to_instant
from costlens.operators import marts as mt
from costlens.plans import loads
from costlens.sources import writer as W
from costlens.sources.tables import SCHEMAS, read_table
from costlens.streaming.loads import read_stream, stream_append_dedup, stream_upsert
from tests.compare import spark_rows

CUTOFF = to_instant("2026-11-15 00:00:00")


def same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_orders_upsert_rerun_changes_nothing(spark, sf_dir, scratch_dir):
    path = f"{scratch_dir}/orders"
    first = spark_rows(loads.orders_upsert(spark, sf_dir, path))
    second = loads.orders_upsert(spark, sf_dir, path)
    assert sorted(first, key=repr) == sorted(spark_rows(second), key=repr)
    assert second.select("order_id").distinct().count() == second.count()


def test_incremental_upsert_equals_full_refresh(spark, sf_dir, scratch_dir):
    feed = read_table(spark, sf_dir, "shop_orders")
    early = feed.where(F.col("_loaded_at") < F.lit(CUTOFF))
    late = feed.where(F.col("_loaded_at") >= F.lit(CUTOFF))
    path = f"{scratch_dir}/orders"
    W.upsert_table(early, path, ["order_id"], list(mt.ORDER_VERSION), "order_date")
    incremental = W.upsert_table(late, path, ["order_id"], list(mt.ORDER_VERSION), "order_date")
    full = W.upsert_table(feed, f"{scratch_dir}/full", ["order_id"], list(mt.ORDER_VERSION),
                          "order_date")
    same(incremental, full)


@pytest.mark.parametrize("table, job, keys, order, partition, loaded", [
    ("shop_orders", loads.orders_upsert, ["order_id"], mt.ORDER_VERSION, "order_date", "_loaded_at"),
    ("shop_customers", loads.customers_upsert, ["customer_id"], mt.ORDER_VERSION, None, "_loaded_at"),
    ("order_lines", loads.order_lines_composite_merge, mt.LINE_KEY, mt.LINE_VERSION, "order_date",
     "updated_at")])
def test_lookback_run_of_the_job_equals_full_refresh(spark, sf_dir, scratch_dir, table, job, keys,
                                                     order, partition, loaded):
    feed = read_table(spark, sf_dir, table)
    path = f"{scratch_dir}/{table}"
    W.upsert_table(feed.where(F.col(loaded) < F.lit(CUTOFF)), path, list(keys), list(order), partition)
    refreshed = sorted(spark_rows(job(spark, sf_dir, path)), key=repr)
    assert refreshed == sorted(spark_rows(job(spark, sf_dir, f"{scratch_dir}/{table}_full")), key=repr)
    assert sorted(spark_rows(job(spark, sf_dir, path)), key=repr) == refreshed


@pytest.mark.parametrize("table, job, key", [("query_history", loads.query_history_load, ["query_id"]),
                                              ("warehouse_metering", loads.metering_load,
                                               ["warehouse_name", "start_time"])])
def test_insert_only_lookback_run_equals_full_load(spark, sf_dir, scratch_dir, table, job, key):
    rows = (read_table(spark, sf_dir, table).where(F.col("start_time") < F.lit(CUTOFF))
            .withColumn("start_date", F.to_date("start_time")))
    path = f"{scratch_dir}/{table}"
    W.insert_new_rows(rows, path, key, "start_date")
    later = sorted(spark_rows(job(spark, sf_dir, path)), key=repr)
    assert later == sorted(spark_rows(job(spark, sf_dir, f"{scratch_dir}/{table}_full")), key=repr)
    assert sorted(spark_rows(job(spark, sf_dir, path)), key=repr) == later


def test_older_row_never_replaces_newer_stored_row(spark, sf_dir, scratch_dir):
    feed = read_table(spark, sf_dir, "shop_orders")
    path = f"{scratch_dir}/orders"
    current = W.upsert_table(feed, path, ["order_id"], list(mt.ORDER_VERSION), "order_date")
    # a replay of the oldest version of every order, arriving late
    oldest = mt.top_per_group(feed, ["order_id"], [F.col("updated_at").asc(), F.col("_loaded_at").asc()])
    before = spark_rows(current)
    after = W.upsert_table(oldest, path, ["order_id"], list(mt.ORDER_VERSION), "order_date")
    assert sorted(before, key=repr) == sorted(spark_rows(after), key=repr)


def test_other_loads_rerun_changes_nothing(spark, sf_dir, scratch_dir):
    for job in (loads.customers_upsert, loads.order_lines_composite_merge,
                loads.events_incremental_load, loads.query_history_load, loads.metering_load,
                loads.fct_order_items):
        path = f"{scratch_dir}/{job.__name__}"
        first = spark_rows(job(spark, sf_dir, path))
        second = spark_rows(job(spark, sf_dir, path))
        assert sorted(first, key=repr) == sorted(second, key=repr), job.__name__


def test_fct_lookback_run_picks_up_corrections(spark, sf_dir, scratch_dir):
    lines = read_table(spark, sf_dir, "order_lines")
    cut = F.lit(to_instant("2026-12-20 00:00:00"))
    orders = mt.current_orders(read_table(spark, sf_dir, "shop_orders"))
    products = read_table(spark, sf_dir, "product_catalog")
    path = f"{scratch_dir}/fct"
    fact = mt.fct_order_items(mt.current_lines(lines.where(F.col("updated_at") < cut)), orders, products)
    W.upsert_table(fact, path, ["order_item_key"], ["updated_at", "quantity"], "order_date")
    refreshed = loads.fct_order_items(spark, sf_dir, path)
    full = loads.fct_order_items(spark, sf_dir, f"{scratch_dir}/fct_full")
    same(refreshed, full)


def test_emptied_partition_is_cleared(spark, scratch_dir):
    schema = "k long, d date, v string"
    # made-up rows: key 1 moves from day 1 to day 2, leaving day 1 empty
    first = spark.createDataFrame([(1, dt.date(2026, 1, 1), "a"), (2, dt.date(2026, 1, 3), "b")], schema)
    moved = spark.createDataFrame([(1, dt.date(2026, 1, 2), "c")], schema)
    path = f"{scratch_dir}/t"
    W.materialize_table(first, path, ["d"])
    out = W.upsert_table(moved, path, ["k"], ["v"], "d")
    assert sorted(spark_rows(out)) == [(1, dt.date(2026, 1, 2), "c"), (2, dt.date(2026, 1, 3), "b")]


def _split_feed(spark, sf_dir, name, scratch_dir, col, parts=4):
    """Write the raw table as several files, oldest loads first, to feed a stream."""
    feed = read_table(spark, sf_dir, name)
    folder = f"{scratch_dir}/{name}_files"
    bounds = feed.agg(F.min(col), F.max(col)).first()
    step = (bounds[1] - bounds[0]) / parts
    for i in range(parts):
        lo = bounds[0] + step * i
        hi = bounds[0] + step * (i + 1)
        cond = (F.col(col) >= F.lit(lo)) & ((F.col(col) < F.lit(hi)) if i < parts - 1 else F.lit(True))
        feed.where(cond).coalesce(1).write.mode("append").parquet(folder)
    return feed, folder


def test_stream_upsert_equals_batch_with_restart(spark, sf_dir, scratch_dir):
    feed, folder = _split_feed(spark, sf_dir, "shop_orders", scratch_dir, "_loaded_at")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    assert len(files) == 4
    dest, ckpt = f"{scratch_dir}/orders", f"{scratch_dir}/ckpt"
    # first run sees only half of the files, then the query stops
    half = f"{scratch_dir}/half"
    os.makedirs(half)
    for f in files[:2]:
        os.link(f"{folder}/{f}", f"{half}/{f}")
    q = stream_upsert(read_stream(spark, half, SCHEMAS["shop_orders"], 1), dest, ["order_id"],
                      list(mt.ORDER_VERSION), ckpt, "order_date")
    q.awaitTermination()
    for f in files[2:]:
        os.link(f"{folder}/{f}", f"{half}/{f}")
    q = stream_upsert(read_stream(spark, half, SCHEMAS["shop_orders"], 1), dest, ["order_id"],
                      list(mt.ORDER_VERSION), ckpt, "order_date")
    q.awaitTermination()
    streamed = W.read_stored(spark, dest, feed)
    batch = loads.orders_upsert(spark, sf_dir, f"{scratch_dir}/batch")
    same(streamed, batch)


def test_stream_dedup_keeps_first_copies_within_lateness(spark, sf_dir, scratch_dir):
    feed, folder = _split_feed(spark, sf_dir, "app_events", scratch_dir, "loaded_at")
    dest = f"{scratch_dir}/events"
    q = stream_append_dedup(read_stream(spark, folder, SCHEMAS["app_events"], 1), dest, "event_id",
                            "loaded_at", f"{scratch_dir}/ckpt", lateness_days=3)
    q.awaitTermination()
    out = spark.read.parquet(dest).select(*feed.columns)
    # every stored row is a real row
    assert out.exceptAll(feed).count() == 0
    # every event id arrives, and each first copy is kept
    first = feed.groupBy("event_id").agg(F.min("loaded_at").alias("loaded_at"))
    assert first.join(out, ["event_id", "loaded_at"], "left_anti").count() == 0
    # copies of an id kept twice lie more than three days apart
    pairs = (out.alias("a").join(out.alias("b"), "event_id")
             .where(F.col("a.loaded_at") < F.col("b.loaded_at"))
             .where(F.col("b.loaded_at") <= F.col("a.loaded_at") + F.expr("INTERVAL 3 DAYS")))
    assert pairs.count() == 0


def test_watermark_dedup_keeps_each_event_once_within_lateness(spark, sf_dir, scratch_dir):
    from costlens.streaming.loads import stream_dedup_watermark
    feed, folder = _split_feed(spark, sf_dir, "app_events", scratch_dir, "loaded_at")
    dest = f"{scratch_dir}/events_wm"
    q = stream_dedup_watermark(read_stream(spark, folder, SCHEMAS["app_events"], 1), dest, "event_id",
                               "loaded_at", f"{scratch_dir}/ckpt_wm", "3 days")
    q.awaitTermination()
    out = spark.read.parquet(dest).select(*feed.columns)
    assert out.exceptAll(feed).count() == 0
    assert out.select("event_id").distinct().count() == feed.select("event_id").distinct().count()
    pairs = (out.alias("a").join(out.alias("b"), "event_id")
             .where(F.col("a.loaded_at") < F.col("b.loaded_at"))
             .where(F.col("b.loaded_at") <= F.col("a.loaded_at") + F.expr("INTERVAL 3 DAYS")))
    assert pairs.count() == 0


def test_hot_partition_value_is_written_by_several_tasks(spark):
    from costlens.sources.writer import _by_partition
    hot = dt.date(2026, 1, 1)
    # made-up rows: one day holds a third of them
    df = spark.range(60_000).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit(hot))
               .otherwise(F.date_add(F.lit(dt.date(2026, 2, 1)), (F.col("id") % 50).cast("int"))).alias("d"))
    laid = _by_partition(df, ["d"]).withColumn("task", F.spark_partition_id())
    assert laid.where(F.col("d") == F.lit(hot)).select("task").distinct().count() >= 2
    assert laid.drop("task").exceptAll(df).count() == 0 and df.exceptAll(laid.drop("task")).count() == 0


def test_stream_dedup_lists_only_the_reachable_day_folders(spark, scratch_dir):
    from costlens.streaming.loads import _day_folders
    dest = f"{scratch_dir}/events"
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    rows = spark.createDataFrame([(i, d, 0) for i, d in enumerate(days) if d.day % 7],
                                 "event_id long, __load_day date, __batch_id long")
    rows.write.partitionBy("__load_day", "__batch_id").parquet(dest)
    got = _day_folders(spark, dest, "__load_day", dt.date(2026, 1, 5), dt.date(2026, 1, 9))
    # day 7 holds no rows, so it has no folder
    assert [g.rsplit("=", 1)[1] for g in got] == ["2026-01-05", "2026-01-06", "2026-01-08", "2026-01-09"]


def test_command_line_finds_jobs_and_their_table_argument():
    import inspect
    from costlens.__main__ import jobs
    found = jobs()
    assert {"orders_upsert", "expensive_models", "lineage_closure", "fct_order_items"} <= found.keys()
    assert "out_dir" in inspect.signature(found["orders_upsert"]).parameters
    assert "out_dir" not in inspect.signature(found["expensive_models"]).parameters


ORDER_SHAPE = "order_id long, day date, total long, updated_at long"


def _orders(spark, *rows):
    return spark.createDataFrame(list(rows), ORDER_SHAPE)


def _upsert(batch, path, **more):
    return W.upsert_table(batch, path, ["order_id"], ["updated_at"], "day", **more)


def test_late_rows_and_null_partitions_survive_later_runs(spark, scratch_dir):
    path, day = f"{scratch_dir}/t", dt.date(2026, 5, 1)
    _upsert(_orders(spark, (1, day, 1, 100), (2, None, 1, 100), (3, None, 1, 100)), path)
    late = _orders(spark, (4, dt.date(2020, 1, 1), 1, 1), (5, None, 1, 1))
    got = {r.order_id for r in _upsert(late, path).collect()}
    assert got == {1, 2, 3, 4, 5}
    W.insert_new_rows(_orders(spark, (6, None, 1, 1), (2, None, 9, 9)), path, ["order_id"], "day")
    assert sorted(r.order_id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5, 6]


def test_changed_columns_need_a_full_refresh(spark, scratch_dir):
    path, day = f"{scratch_dir}/t", dt.date(2026, 5, 1)
    _upsert(_orders(spark, (1, day, 1, 1)), path)
    narrow = _orders(spark, (1, day, 1, 2)).drop("total")
    with pytest.raises(ValueError, match="total"):
        _upsert(narrow, path)
    assert spark.read.parquet(path).first().total == 1
    assert "total" not in _upsert(narrow, path, full_refresh=True).columns


def test_interrupted_first_load_starts_over(spark, scratch_dir):
    path, day = f"{scratch_dir}/t", dt.date(2026, 5, 1)
    # what a load that was stopped leaves behind: some rows and no marker
    (_orders(spark, (1, day, 1, 1)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
                                   .partitionBy("day").parquet(path))
    assert not W.load_completed(spark, path)
    W.run_incremental(_orders(spark, (1, day, 1, 1), (2, dt.date(2020, 1, 1), 1, 1)), path, ["order_id"], ["updated_at"],
                      "day", 3, "merge", "day")
    assert spark.read.parquet(path).count() == 2


def test_incoming_row_wins_a_tie(spark, scratch_dir):
    path, day = f"{scratch_dir}/t", dt.date(2026, 5, 1)
    _upsert(_orders(spark, (1, day, 900, 5)), path)
    assert _upsert(_orders(spark, (1, day, 100, 5)), path).first().total == 100


def test_rejected_rows_are_kept_once(spark, scratch_dir):
    bad = _orders(spark, (None, None, 1, 1), (None, None, 1, 1), (None, None, 2, 1))
    for _ in range(2):
        W.quarantine(bad, f"{scratch_dir}/q")
    assert spark.read.parquet(f"{scratch_dir}/q").count() == 2
