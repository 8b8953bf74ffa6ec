"""Upserts through the stored key index: right rows, few files read."""

import datetime as dt
import random

from pyspark.sql import functions as F

from costlens.operators import merge as M
from costlens.sources import key_index
from costlens.sources import writer as W

SCHEMA = "id long, day date, version int"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n)


def test_batches_through_the_index_equal_one_load(spark, scratch_dir):
    rng = random.Random(8)
    path, rows = f"{scratch_dir}/t", []
    for number in range(5):
        batch = [(rng.randint(1, 60), rng.choice([None, *map(day, range(8))]), rng.randint(0, 50)) for _ in range(25)]
        batch.append((1000, day(number), number))  # moves on and leaves an empty partition behind
        rows += batch
        stored = W.upsert_table(table(spark, batch), path, ["id"], ["version"], "day", key_index=True)
        expected = M.newest_per_key(table(spark, rows), ["id"], ["version"])
        assert {r.id: r.version for r in stored.collect()} == {r.id: r.version for r in expected.collect()}
        assert stored.count() == expected.count()


def test_small_batch_reads_its_buckets_and_partitions_only(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    W.upsert_table(table(spark, [(i, day(i % 30), 0) for i in range(3000)]), path, ["id"], ["version"], "day")
    W.upsert_table(table(spark, [(7, day(7), 1)]), path, ["id"], ["version"], "day", key_index=True)
    batch = table(spark, [(11, day(12), 2)])
    pairs = key_index.read_for(batch, path, ["id"], "day")
    files = {r[0] for r in pairs.select(F.input_file_name()).distinct().collect()}
    assert len(files) == 1 and 0 < pairs.count() < 1000
    before = set(spark.read.parquet(path).inputFiles())
    W.upsert_table(batch, path, ["id"], ["version"], "day", key_index=True)
    gone = before - set(spark.read.parquet(path).inputFiles())
    assert {f.split("day=")[1][:10] for f in gone} == {"2026-01-12", "2026-01-13"}


def test_writes_past_the_index_make_a_new_one(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    W.upsert_table(table(spark, [(1, day(1), 0), (2, day(2), 0)]), path, ["id"], ["version"], "day")
    W.upsert_table(table(spark, [(1, day(1), 1)]), path, ["id"], ["version"], "day", key_index=True)
    W.replace_partitions_table(table(spark, [(3, day(2), 0)]), path, "day")
    W.append_table(table(spark, [(4, day(3), 0)]), path, ["day"])
    stored = W.upsert_table(table(spark, [(3, day(5), 1), (4, day(5), 1)]), path, ["id"], ["version"], "day", key_index=True)
    assert sorted(map(tuple, stored.collect())) == [(1, day(1), 1), (3, day(5), 1), (4, day(5), 1)]


def test_timestamp_lookback_replaces_whole_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    rows = spark.createDataFrame([(i, dt.datetime(2026, 1, 1 + i // 4, 6 * (i % 4)), day(i // 4)) for i in range(20)],
                                 "id long, at timestamp, day date")
    kinds = {"date_col": "at", "lookback_days": 1, "strategy": "insert_overwrite", "partition_by": "day"}
    W.run_incremental(rows, path, **kinds)
    again = W.run_incremental(rows.where("id < 19"), path, **kinds)
    assert again.count() == 19 and again.select("id").distinct().count() == 19
