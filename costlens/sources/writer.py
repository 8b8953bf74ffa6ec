"""Writing model outputs: views, tables and incremental (partition-scoped) loads.

Tables are plain Parquet directories. An incremental load never rewrites the
whole table: it works out which partitions a batch touches (those of the
incoming rows plus those still holding an older version of an incoming key),
merges only those and overwrites just them in dynamic mode. Only the list of
touched partition values reaches the driver.

This is a single-writer scheme and not atomic across partitions. Lost executors
cost repeated tasks only, since new files take their place when all are written.
If the driver stops while they do, load the table anew with a full refresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.operators import merge as M
from costlens.sources import key_index as keys_in


# ------------------------------------------------------------------ locations

def storage_root(spark: SparkSession) -> str:
    """The shared folder for tables, staging and stream checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` when set, else the session's
    checkpoint directory, else the SQL warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of table ``name``."""
    return f"{storage_root(spark)}/costlens/{name}/run-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (any visible file or partition folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
        if not hidden or name == "_SUCCESS":
            return True
    return False


def read_stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table back; with ``like``, in that schema and column order."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


# --------------------------------------------------------------- sinks

def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view: no rows stored, readers see current data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      cluster_by: Sequence[str] = ()) -> DataFrame:
    """Create or wholly replace a table at ``path`` and return it as stored.

    With ``cluster_by`` the rows are laid out as :func:`write_clustered` does.
    """
    if cluster_by:
        return write_clustered(df, path, cluster_by, partition_by)
    return _replace_table(_by_partition(df, partition_by), path, partition_by)


def _replace_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(df.sparkSession, path, df)


def write_clustered(df: DataFrame, path: str, cluster_by: Sequence[str],
                    partition_by: Sequence[str] = (), files: int | None = None) -> DataFrame:
    """Lay rows out by commonly filtered columns: range-partition on the
    partition and cluster columns so each file covers a narrow key range, then
    sort within files, so Parquet min/max statistics let later filters skip
    files and row groups. The cluster columns also spread a large partition
    value over several files."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (df.repartitionByRange(n, *partition_by, *cluster_by)
                  .sortWithinPartitions(*partition_by, *cluster_by))
    return _replace_table(laid_out, path, partition_by)


#: Rows that one file of a table laid out by several columns holds, roughly, and the least files.
ROWS_PER_FILE = 5_000_000
LEAST_FILES = 16


def _slab(column: Column, bounds: Sequence) -> Column:
    """How many of the ascending ``bounds`` lie below a value, by halving; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    half = len(bounds) // 2
    return F.when(column > bounds[half], half + 1 + _slab(column, bounds[half + 1:])).otherwise(_slab(column, bounds[:half]))


def write_interleaved(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None) -> DataFrame:
    """Replace a table, laid out so that a filter on any one of ``columns`` skips files.

    Each column (a number, date or timestamp) is cut into slabs of equal row counts, which
    makes a grid of cells. Rows are ordered along a curve that visits neighbouring cells one
    after the other, and cut into ``files`` even pieces. So each file covers a few
    neighbouring cells and is narrow in every column, where sorting by one column
    after the other would scatter all but the first over all files. A value that
    fills many cells spreads over several files. The curve turns back at the end of
    every row of cells, as a jump would give a file the whole range of a column.
    """
    numbers = {c: F.unix_micros(c) if isinstance(df.schema[c].dataType, T.TimestampType)
               else F.unix_date(c) if isinstance(df.schema[c].dataType, T.DateType) else F.col(c) for c in columns}
    cuts = [i / 256 for i in range(1, 256)]
    found = df.agg(F.count("*").alias("rows"), *[F.percentile_approx(number, cuts).alias(c) for c, number in numbers.items()]).first()
    files = files or max(LEAST_FILES, -(-found["rows"] // ROWS_PER_FILE))
    slabs = min(256, max(2, round(files ** (1 / len(columns)))))
    place, back = F.lit(0).cast("long"), F.lit(False)
    for column, number in numbers.items():
        bounds = sorted({found[column][round(256 * i / slabs) - 1] for i in range(1, slabs)}) if found[column] else []
        slab = _slab(number, bounds)
        place = place * slabs + F.when(back, slabs - 1 - slab).otherwise(slab)
        back = place % 2 == 1
    laid_out = (df.withColumn("__place", place).repartitionByRange(files, "__place", *columns, _row_hash(df))
                  .sortWithinPartitions("__place", *columns).drop("__place"))
    return _replace_table(laid_out, path, ())


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Insert rows without matching; a rerun of the same batch duplicates them."""
    writer = _by_partition(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(df.sparkSession, path, df)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace exactly the partitions present in ``df``; others keep their files.

    Rows are brought together by partition value in tasks of even size: a large
    partition is split over several, many small ones share one.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).parquet(path))


def _empty_partitions(spark: SparkSession, path: str, like: DataFrame,
                      partition_col: str, values) -> None:
    """Overwrite each listed partition with an empty file of the table schema."""
    body = like.drop(partition_col)
    for value in values:
        part = f"{path}/{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        (spark.createDataFrame([], body.schema).coalesce(1).write.mode("overwrite")
              .option("partitionOverwriteMode", "static").parquet(part))


def _row_hash(df: DataFrame) -> Column:
    """A deterministic hash of a row's hashable columns (maps and variants are skipped)."""
    cols = [F.col(f.name) for f in df.schema.fields
            if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    return F.xxhash64(*cols) if cols else F.lit(0)


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Range-partition rows on the table's partition columns before a write, so
    each task writes a contiguous run of partition values (one or two files per
    partition instead of one per task and partition).

    Equal range keys always share a task, so a hash of the row is the last
    range key: the sampler then cuts a partition value holding a large share of
    the rows into several tasks (several files in its folder). The hash is
    deterministic, so a retried task gets the same rows.
    """
    if not partition_by:
        return df
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *partition_by, _row_hash(df))


def stage_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """Write the merge result to a fresh staging folder beside the table.

    The table is then overwritten from the staged copy, never from a plan that
    still reads the table itself; until that succeeds the copy allows a replay.
    """
    stage = f"{path.rstrip('/')}__staging/{uuid.uuid4().hex}"
    df = _by_partition(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(stage)
    return read_stored(df.sparkSession, stage, df), stage


def drop_own_folder(spark: SparkSession, stage: str) -> None:
    """Remove a folder this run wrote itself (a staging copy or a scratch
    table), once nothing reads it any more. Never pass a table path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(stage)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def load_completed(spark: SparkSession, path: str) -> bool:
    """True when the first load of the table ended: it writes a ``_SUCCESS`` marker last.

    Without it the table is what an interrupted load left behind, and the next
    run starts over.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def table_has_rows(spark: SparkSession, path: str, like: DataFrame, stored: DataFrame | None = None) -> bool:
    """True when a first load of the table was completed and it has rows
    (``stored`` is the table as read before, if it was).

    Raises ValueError when the table's columns differ from those of ``like``:
    a changed feed needs a full refresh, or its new fields would get lost.
    """
    if not load_completed(spark, path):
        return False
    table = spark.read.parquet(path) if stored is None else stored
    if table.select(*[c for c in like.columns if c in table.columns][:1]).isEmpty():
        return False
    stored, incoming = set(table.columns), set(like.columns)
    if stored != incoming:
        raise ValueError(f"columns changed at {path}: {sorted(stored ^ incoming)}; run a full refresh")
    return True


def _in_partitions(partition_by: str, values: Sequence) -> Column:
    """True for rows in the listed partitions, the NULL partition included."""
    listed = F.col(partition_by).isin([v for v in values if v is not None])
    return listed | F.col(partition_by).isNull() if None in values else listed


def _files(spark: SparkSession, path: str, partition_by: str, value) -> set[str]:
    """Names of the files in one partition of a table."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(
        f"{path.rstrip('/')}/{partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {status.getPath().getName() for status in fs.listStatus(folder)} if fs.exists(folder) else set()


def merge_into_table(batch: DataFrame, path: str, keys: Sequence[str],
                     merge: Callable[[DataFrame, DataFrame], DataFrame],
                     partition_by: str | None = None, key_index: bool = False,
                     stored: DataFrame | None = None) -> DataFrame:
    """Apply ``merge(current_rows, batch)`` to the stored table at ``path``.

    With ``partition_by``, only the touched partitions are read, merged and
    overwritten: the partitions of the batch rows plus those holding a stored
    row whose key is in the batch. The latter are found by scanning the stored
    keys, or with ``key_index`` in the table's stored index of keys
    (:mod:`costlens.sources.key_index`), which suits small batches into large
    tables. Spark moves the new files into place when all of them are written,
    so the merge reads the table it writes and each row is written once. A
    touched partition left empty by the merge is overwritten with an empty file.
    Without ``partition_by`` the whole table is merged and rewritten through
    staging. ``stored`` is the table as read before, which saves listing its
    files again.
    """
    spark = batch.sparkSession
    like = batch
    tgt = read_stored(spark, path, like) if stored is None else stored.select(*like.columns)
    if not partition_by:
        staged, staged_at = stage_rows(merge(tgt, batch), path)
        out = materialize_table(staged, path)
        drop_own_folder(spark, staged_at)
        return out
    # the batch feeds the touched-partition scan and the merge: stage it once
    # so its plan (joins, de-duplication) runs once and its lineage is cut
    batch, staged_at = stage_rows(batch, path)
    if key_index:
        matched = keys_in.partitions_of(batch, path, keys, partition_by)
    else:
        matched = (tgt.select(*keys, partition_by)
                      .join(batch.select(*keys).distinct(), list(keys), "left_semi").select(partition_by))
    own = batch.select(partition_by, F.lit(True).alias("own")).distinct()
    touched = dict(own.unionByName(matched.distinct().withColumn("own", F.lit(False)))
                      .groupBy(partition_by).agg(F.max("own")).collect())
    if touched:
        # a partition that gets no rows keeps its old files, and then has to be emptied
        before = {value: _files(spark, path, partition_by, value) for value, filled in touched.items() if not filled}
        current = tgt.where(_in_partitions(partition_by, list(touched)))
        overwrite_partitions(merge(current, batch), path, partition_by)
        _empty_partitions(spark, path, like, partition_by, [
            value for value, files in before.items() if files and files == _files(spark, path, partition_by, value)])
    drop_own_folder(spark, staged_at)
    return read_stored(spark, path, like)


def upsert_table(src: DataFrame, path: str, keys: Sequence[str], order: Sequence[str],
                 partition_by: str | None = None, full_refresh: bool = False,
                 key_index: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """Upsert ``src`` into the table at ``path`` on ``keys``; newest by ``order`` wins.

    A missing or empty table, or ``full_refresh``, loads the newest row per key
    from ``src`` as the whole table. Otherwise only touched partitions are
    merged and overwritten. A stored row newer than an incoming one is kept,
    so re-running a batch (or replaying an older one) changes nothing.
    ``key_index`` and ``stored`` work as in :func:`merge_into_table`.
    """
    spark = src.sparkSession
    batch = M.newest_per_key(src, keys, order)
    if not full_refresh and stored is None and load_completed(spark, path):
        stored = spark.read.parquet(path)
    if full_refresh or not table_has_rows(spark, path, src, stored):
        return materialize_table(batch, path, [partition_by] if partition_by else [])
    return merge_into_table(batch, path, keys,
                            lambda tgt, b: M.merge_upsert(tgt, b, keys, order), partition_by, key_index, stored)


def delete_insert_table(batch: DataFrame, path: str, keys: Sequence[str],
                        partition_by: str | None = None) -> DataFrame:
    """Delete stored rows whose key occurs in ``batch``, then insert the whole batch."""
    spark = batch.sparkSession
    if not table_has_rows(spark, path, batch):
        return materialize_table(batch, path, [partition_by] if partition_by else [])
    return merge_into_table(batch, path, keys, lambda tgt, b: M.delete_insert(tgt, b, keys),
                            partition_by)


def merge_columns_table(batch: DataFrame, path: str, keys: Sequence[str],
                        update_cols: Sequence[str], partition_by: str | None = None) -> DataFrame:
    """Matched stored rows take only ``update_cols`` from ``batch``; new keys insert whole rows."""
    spark = batch.sparkSession
    if not table_has_rows(spark, path, batch):
        return materialize_table(batch, path, [partition_by] if partition_by else [])
    return merge_into_table(batch, path, keys,
                            lambda tgt, b: M.merge_columns(tgt, b, keys, update_cols), partition_by)


def replace_partitions_table(batch: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Reload whole partitions: each partition value present in ``batch`` is
    replaced by the batch's rows; other partitions keep their files."""
    overwrite_partitions(batch, path, partition_by)
    keys_in.forget(batch.sparkSession, path)
    return read_stored(batch.sparkSession, path, batch)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Keep rejected rows at ``path``, each distinct row once however often a load runs."""
    spark = rejected.sparkSession
    new = rejected.distinct()
    if table_exists(spark, path):
        new = new.exceptAll(read_stored(spark, path, rejected).distinct())
    if not new.isEmpty():
        staged, stage = stage_rows(new, path, [])
        append_table(staged, path)
        drop_own_folder(spark, stage)


def insert_new_rows(src: DataFrame, path: str, keys: Sequence[str],
                    partition_by: str | None = None) -> DataFrame:
    """Insert-only load: rows whose key is not stored yet (one per key).

    Meant for immutable facts whose copies are identical (query logs,
    metering). With ``partition_by`` the key scan of the stored table is
    limited to the partitions the batch falls in.
    """
    spark = src.sparkSession
    parts = [partition_by] if partition_by else []
    fresh = src.dropDuplicates(list(keys))
    if not table_has_rows(spark, path, src):
        return materialize_table(fresh, path, parts)
    tgt = read_stored(spark, path, src)
    fresh_stage = None
    if partition_by:
        # the de-duplicated batch feeds the partition list and the anti join: stage it once
        fresh, fresh_stage = stage_rows(fresh, path, [])
        touched = [r[0] for r in fresh.select(partition_by).distinct().collect()]
        tgt = tgt.where(_in_partitions(partition_by, touched))
    new_rows = fresh.join(tgt.select(*keys), list(keys), "left_anti")
    staged, stage = stage_rows(new_rows, path, parts)
    out = append_table(staged, path, parts)
    drop_own_folder(spark, stage)
    if fresh_stage:
        drop_own_folder(spark, fresh_stage)
    return out


#: Load strategies understood by :func:`run_incremental`.
STRATEGIES = ("merge", "delete+insert", "append", "insert_overwrite")


def run_incremental(src: DataFrame, path: str, keys: Sequence[str] = (),
                    order: Sequence[str] = (), date_col: str | None = None,
                    lookback_days: int | None = 3, strategy: str = "merge",
                    partition_by: str | None = None, full_refresh: bool = False) -> DataFrame:
    """Load ``src`` into the table at ``path`` the way an incremental model does.

    A missing or empty table, or ``full_refresh``, loads everything (newest
    row per key when keys are given). Otherwise rows are first limited to
    those with ``date_col`` on or after the table's newest ``date_col`` minus
    ``lookback_days`` (no limit when either is None), then applied with the
    strategy: ``merge`` (upsert, newest by ``order`` wins), ``delete+insert``
    (replace every stored row of a batch key), ``append`` (no matching) or
    ``insert_overwrite`` (replace whole ``partition_by`` partitions).
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    spark = src.sparkSession
    parts = [partition_by] if partition_by else []
    if full_refresh or not table_has_rows(spark, path, src):
        rows = M.newest_per_key(src, keys, order) if keys and order else src
        return materialize_table(rows, path, parts)
    batch = src
    if date_col and lookback_days is not None:
        batch = M.lookback_filter(src, read_stored(spark, path, src), date_col, lookback_days)
        if strategy == "insert_overwrite" and partition_by:
            # the filter may cut into a partition, which is then replaced as a whole
            whole = batch.select(partition_by).distinct()
            batch = src.join(whole, src[partition_by].eqNullSafe(whole[partition_by]), "left_semi")
    if strategy == "merge":
        return upsert_table(batch, path, keys, order, partition_by)
    if strategy == "delete+insert":
        return delete_insert_table(batch, path, keys, partition_by)
    if strategy == "append":
        return append_table(batch, path, parts)
    if not partition_by:
        raise ValueError("insert_overwrite needs partition_by")
    return replace_partitions_table(batch, path, partition_by)
