"""Row count, size and last change of stored Parquet tables, from file metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_stats(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """One row per table in ``tables`` (name -> path): rows, bytes, files and last change.

    Rows are counted from the scan (Parquet answers counts from footers);
    bytes and modification times come from the file metadata column, so no
    data column is read. Files are summed once each.
    """
    parts = []
    for name, path in tables.items():
        files = (spark.read.parquet(path)
                 .select(F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_size").alias("file_size"),
                         F.col("_metadata.file_modification_time").alias("modified"))
                 .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"),
                                           F.first("file_size").alias("file_size"),
                                           F.first("modified").alias("modified")))
        parts.append(files.agg(F.sum("rows").alias("row_count"), F.sum("file_size").alias("bytes"),
                               F.count(F.lit(1)).alias("files"), F.max("modified").alias("last_altered"))
                          .select(F.lit(name).alias("table_name"), "row_count", "bytes", "files",
                                  "last_altered"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
