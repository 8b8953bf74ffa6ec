"""Structured Streaming versions of the two load patterns that suit streams.

Both run each micro-batch through ``foreachBatch`` with a checkpoint, so a
restarted query resumes at the first uncommitted batch. ``foreachBatch`` may
replay a batch after a failure; both writers are idempotent per batch, so a
replay neither loses nor doubles rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.operators.windows import asc, top_per_group
from costlens.sources import writer as W


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet dataset read as a stream with a declared schema.

    ``path`` is a folder that receives new files, or a single file (read as a
    one-file stream, for replays and tests).
    """
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_upsert(stream: DataFrame, dest: str, keys: Sequence[str], order: Sequence[str],
                  checkpoint: str, partition_by: str | None = None, available_now: bool = True):
    """Upsert every micro-batch into the table at ``dest``.

    Within a batch and across batches the newest row per key by ``order``
    wins, and an older late row never replaces a newer stored one, so the
    final table equals the batch upsert of the whole feed whatever the batch
    split. The stored keys are looked up in an index, so a micro-batch reads only
    what its own keys need. The checkpoint takes the place of a high-water mark: no row is
    skipped because it arrived late. Returns the started query.
    """
    def apply(batch: DataFrame, epoch_id: int) -> None:
        W.upsert_table(batch, dest, keys, order, partition_by, key_index=partition_by is not None)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_append_dedup(stream: DataFrame, dest: str, key: str, ts: str, checkpoint: str,
                        lateness_days: int = 3, available_now: bool = True):
    """Append immutable events, dropping redeliveries of a key that arrive
    within ``lateness_days`` of an earlier copy.

    Per micro-batch: keep the earliest copy of each key in the batch, drop
    those with a stored copy of the same key no more than ``lateness_days``
    older (the stored scan is pruned to the load days that can hold one), and
    append the rest. Rows are stored partitioned by load day and batch id;
    a replayed batch overwrites exactly its own partitions, so it is not
    appended twice. Stored state is read only for the lateness window.
    """
    day_col, batch_col = "__load_day", "__batch_id"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        # the batch feeds a bounds aggregate, the dedup and the write: read it once
        batch = batch.persist()
        try:
            _append_fresh(batch, epoch_id)
        finally:
            batch.unpersist()

    def _append_fresh(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        bound = F.expr(f"INTERVAL {int(lateness_days)} DAYS")
        first = top_per_group(batch, [key], [asc(ts), asc(key)])
        fresh = first
        lower_day, upper_day = batch.agg(F.to_date(F.min(ts) - bound), F.to_date(F.max(ts) + bound)).first()
        if lower_day is None:
            return
        folders = _day_folders(spark, dest, day_col, lower_day, upper_day)
        if folders:
            # only the day folders the lateness window reaches are listed, not
            # every (day, batch) folder the stream has ever written
            stored = (spark.read.option("basePath", dest).parquet(*folders)
                      .where(F.col(batch_col) != epoch_id)
                      .select(F.col(key).alias("__k"), F.col(ts).alias("__t")))
            seen = fresh.join(stored, (F.col(key) == F.col("__k"))
                              & (F.col("__t") <= F.col(ts) + bound)
                              & (F.col("__t") >= F.col(ts) - bound),
                              "left_semi")
            fresh = fresh.join(seen.select(key), [key], "left_anti")
        out = fresh.withColumn(day_col, F.to_date(ts)).withColumn(batch_col, F.lit(int(epoch_id)))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col, batch_col).parquet(dest))

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _day_folders(spark: SparkSession, dest: str, day_col: str, first: dt.date, last: dt.date) -> list[str]:
    """Existing ``day_col=<day>`` folders of ``dest`` for the days first..last."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for i in range((last - first).days + 1):
        folder = f"{dest.rstrip('/')}/{day_col}={first + dt.timedelta(days=i)}"
        hpath = jvm.org.apache.hadoop.fs.Path(folder)
        if hpath.getFileSystem(conf).exists(hpath):
            out.append(folder)
    return out


def read_appended(spark: SparkSession, dest: str, like: DataFrame) -> DataFrame:
    """The appended events as stored, in the stream's columns."""
    return spark.read.parquet(dest).select(*like.columns)


def stream_dedup_watermark(stream: DataFrame, dest: str, key: str, ts: str, checkpoint: str,
                           lateness: str = "3 days", available_now: bool = True):
    """Append events, dropping redeliveries of a key within ``lateness`` of the
    first copy seen, with Spark's state store.

    ``withWatermark`` bounds the state: a key is remembered until the
    watermark passes its first copy plus ``lateness``. This suits feeds that
    arrive in load order; within one micro-batch the first copy seen is kept,
    which is not necessarily the earliest (use :func:`stream_append_dedup`
    when that matters). The Parquet sink with a checkpoint is exactly-once.
    """
    deduped = (stream.withWatermark(ts, lateness)
                     .dropDuplicatesWithinWatermark([key]))
    writer = (deduped.writeStream.format("parquet").option("path", dest)
                     .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
