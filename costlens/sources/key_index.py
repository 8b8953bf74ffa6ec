"""A stored map from keys to the partitions of a table that may hold them.

An upsert must find the partitions in which its keys are stored. Scanning the keys of
the whole table for that costs the same for a small batch as for a large one. The index
keeps one pair of key hash and partition value per stored key, in folders by ranges of
the hash, so a batch reads only the folders its own keys fall into.

Pairs are only ever added. A key that moved to another partition leaves its old pair
behind, and two keys may share a hash; either costs a look into a partition that holds
nothing, never a missed row. An index belongs to one full load of its table: a later
full load, or a write that doesn't add its keys, makes a new one necessary. The folder
of the old one then stays beside it, unused, until someone removes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys that a folder of a new index holds, roughly, and the least number of folders.
KEYS_PER_BUCKET = 20_000_000
LEAST_BUCKETS = 16


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _location(spark: SparkSession, table: str) -> str:
    """Where the index of the table's latest full load belongs."""
    fs, marker = _file_system(spark, f"{table.rstrip('/')}/_SUCCESS")
    return f"{table.rstrip('/')}__keys/load-{fs.getFileStatus(marker).getModificationTime()}"


def _buckets(spark: SparkSession, index: str) -> int | None:
    """Number of folders over which a complete index is spread, None if there is none."""
    fs, folder = _file_system(spark, index)
    if not fs.exists(folder):
        return None
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("buckets-") and fs.exists(_file_system(spark, f"{index}/{name}/_SUCCESS")[1]):
            return int(name.removeprefix("buckets-"))
    return None


def forget(spark: SparkSession, table: str) -> None:
    """Make the index of ``table`` invalid, after a write that didn't add its keys."""
    fs, marker = _file_system(spark, f"{table.rstrip('/')}/_SUCCESS")
    if fs.exists(marker):
        before = fs.getFileStatus(marker).getModificationTime()
        fs.setTimes(marker, before + 1, -1)


def _pairs(rows: DataFrame, keys: Sequence[str], partition: str, buckets: int) -> DataFrame:
    """Distinct pairs with their bucket. NULL keys match nothing and are left out."""
    known: Column = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    found = rows.where(known).select(F.xxhash64(*keys).alias("hash"), F.col(partition).alias("value")).distinct()
    return found.withColumn("bucket", F.pmod("hash", F.lit(buckets)))


def _add(pairs: DataFrame, index: str, buckets: int, mode: str) -> None:
    (pairs.repartition("bucket").sortWithinPartitions("bucket", "hash")
          .write.mode(mode).partitionBy("bucket").parquet(f"{index}/buckets-{buckets}"))


def read_for(batch: DataFrame, table: str, keys: Sequence[str], partition: str) -> DataFrame | None:
    """The pairs of the buckets that hold keys of ``batch``; None without a valid index."""
    spark = batch.sparkSession
    index = _location(spark, table)
    buckets = _buckets(spark, index)
    if buckets is None:
        return None
    own = [r[0] for r in _pairs(batch, keys, partition, buckets).select("bucket").distinct().collect()]
    kind = batch.schema[partition].dataType.simpleString()
    pairs = spark.read.schema(f"hash long, value {kind}, bucket long").parquet(f"{index}/buckets-{buckets}")
    return pairs.where(F.col("bucket").isin(own))


def partitions_of(batch: DataFrame, table: str, keys: Sequence[str], partition: str) -> DataFrame:
    """The partitions of ``table`` that may hold keys of ``batch``, as its only column.

    Builds the index from the table if there is no valid one, and adds the pairs of
    ``batch`` to it. This comes before the batch is written, so that a load which stops
    in between leaves pairs too many and never one too few.
    """
    spark = batch.sparkSession
    pairs = read_for(batch, table, keys, partition)
    if pairs is None:
        stored = spark.read.parquet(table).select(*keys, partition)
        buckets = max(LEAST_BUCKETS, stored.count() // KEYS_PER_BUCKET)
        _add(_pairs(stored, keys, partition, buckets), _location(spark, table), buckets, "overwrite")
        pairs = read_for(batch, table, keys, partition)
    index, buckets = _location(spark, table), _buckets(spark, _location(spark, table))
    own = _pairs(batch, keys, partition, buckets)
    matched = pairs.join(own.select("hash"), "hash", "left_semi").select(F.col("value").alias(partition)).distinct()
    values = matched.collect()
    fresh = own.join(pairs.select("hash", "value"), (own["hash"] == pairs["hash"]) & own["value"].eqNullSafe(pairs["value"]),
                     "left_anti")
    _add(fresh, index, buckets, "append")
    return spark.createDataFrame(values, matched.schema)
