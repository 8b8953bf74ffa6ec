"""Build a query-history table from Spark's own event logs.

Spark writes one JSON event per line (``spark.eventLog.enabled``). This
module turns those logs into the same columns as the warehouse query log, so
every workload report also runs on Spark workloads:

* one row per SQL execution of an application (``query_id`` = app id and
  execution id), timed by the execution start and end events;
* the execution's description is the statement text; a JSON job description
  (set with ``SparkContext.setJobDescription``) becomes the query tag, and the
  call site then stands for the text;
* task metrics are joined to stages, stages to jobs and jobs to executions,
  then summed: bytes read, records written and bytes spilled to disk;
* the wait from execution start to its first task launch is the queued time;
* the application name stands for the warehouse and the user for the user.

Credits, remote spill and partition counts have no Spark counterpart: credits
and partitions are NULL, remote spill is 0. Everything runs as joins and
aggregates over the log lines; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.sources.tables import QUERY_HISTORY

_L, _S = T.LongType(), T.StringType()

#: The event fields used, across the event kinds (missing fields read as NULL).
EVENT_SCHEMA = T.StructType([
    T.StructField("Event", _S),
    T.StructField("App Name", _S), T.StructField("App ID", _S), T.StructField("User", _S),
    T.StructField("Timestamp", _L),
    T.StructField("executionId", _L), T.StructField("description", _S),
    T.StructField("details", _S), T.StructField("physicalPlanDescription", _S),
    T.StructField("time", _L), T.StructField("errorMessage", _S),
    T.StructField("Job ID", _L), T.StructField("Submission Time", _L),
    T.StructField("Stage IDs", T.ArrayType(_L)),
    T.StructField("Properties", T.MapType(_S, _S)),
    T.StructField("Stage ID", _L),
    T.StructField("Task Info", T.StructType([
        T.StructField("Launch Time", _L), T.StructField("Finish Time", _L)])),
    T.StructField("Task Metrics", T.StructType([
        T.StructField("Executor Run Time", _L),
        T.StructField("Disk Bytes Spilled", _L), T.StructField("Memory Bytes Spilled", _L),
        T.StructField("Input Metrics", T.StructType([
            T.StructField("Bytes Read", _L), T.StructField("Records Read", _L)])),
        T.StructField("Output Metrics", T.StructType([
            T.StructField("Bytes Written", _L), T.StructField("Records Written", _L)])),
    ])),
])

_SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
_SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"


def read_events(spark: SparkSession, log_dir: str) -> DataFrame:
    """The event lines of every log file under ``log_dir``, tagged with their file."""
    return (spark.read.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").json(log_dir)
                 .withColumn("log_file", F.col("_metadata.file_path")))


def parse_events(lines: DataFrame) -> DataFrame:
    """The events of a table of log lines (app_id, line_no, event), repeated lines once.

    The line on which a killed application broke off is no event.
    """
    parsed = (lines.dropDuplicates(["app_id", "line_no"])
                   .select(F.from_json("event", EVENT_SCHEMA).alias("e"), F.col("app_id").alias("log_file")))
    return parsed.select("e.*", "log_file").where(F.col("Event").isNotNull())


def _statement_type(plan: F.Column) -> F.Column:
    return (F.when(plan.contains("CreateDataSourceTableAsSelect") | plan.contains("CreateTableAsSelect"),
                   "CREATE_TABLE_AS_SELECT")
             .when(plan.contains("InsertIntoHadoopFsRelationCommand") | plan.contains("WriteFiles"),
                   "INSERT")
             .when(plan.isNull(), "UNKNOWN")
             .otherwise("SELECT"))


def history_from_event_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """A query-history table (the warehouse log's columns) from Spark event logs."""
    return history_from_events(read_events(spark, log_dir))


def history_from_events(events: DataFrame) -> DataFrame:
    """A query-history table from events; ``log_file`` tells the applications apart."""
    apps = (events.where(F.col("Event") == "SparkListenerApplicationStart")
                  .select("log_file", F.col("App ID").alias("app_id"),
                          F.col("App Name").alias("app_name"), F.col("User").alias("app_user")))
    starts = (events.where(F.col("Event") == _SQL_START)
                    .select("log_file", "executionId", "description", "details",
                            "physicalPlanDescription", F.col("time").alias("start_ms")))
    ends = (events.where(F.col("Event") == _SQL_END)
                  .select("log_file", "executionId", F.col("time").alias("end_ms"), "errorMessage"))
    jobs = (events.where(F.col("Event") == "SparkListenerJobStart")
                  .select("log_file",
                          F.col("Properties")["spark.sql.execution.id"].cast("long").alias("executionId"),
                          F.col("Properties")["spark.job.description"].alias("job_description"),
                          F.explode("Stage IDs").alias("stage_id"))
                  .where(F.col("executionId").isNotNull()))
    tasks = (events.where(F.col("Event") == "SparkListenerTaskEnd")
                   .select("log_file", F.col("Stage ID").alias("stage_id"),
                           F.col("Task Info.Launch Time").alias("launch_ms"),
                           F.col("Task Metrics.Input Metrics.Bytes Read").alias("bytes_read"),
                           F.col("Task Metrics.Output Metrics.Records Written").alias("records_written"),
                           F.col("Task Metrics.Disk Bytes Spilled").alias("disk_spilled")))
    # a later job may list a stage whose results it reuses: the first execution ran it
    stage_exec = jobs.groupBy("log_file", "stage_id").agg(F.min("executionId").alias("executionId"))
    per_exec = (tasks.join(stage_exec, ["log_file", "stage_id"])
                     .groupBy("log_file", "executionId")
                     .agg(F.min("launch_ms").alias("first_launch_ms"),
                          F.sum("bytes_read").alias("bytes_read"),
                          F.sum("records_written").alias("records_written"),
                          F.sum("disk_spilled").alias("disk_spilled")))
    tags = (jobs.where(F.col("job_description").startswith("{"))
                .groupBy("log_file", "executionId").agg(F.min("job_description").alias("tag")))
    q = (starts.join(apps, "log_file", "left")
               .join(ends, ["log_file", "executionId"], "left")
               .join(per_exec, ["log_file", "executionId"], "left")
               .join(tags, ["log_file", "executionId"], "left"))
    status = (F.when(F.col("end_ms").isNull(), "RUNNING")
               .when(F.coalesce(F.col("errorMessage"), F.lit("")) == "", "SUCCESS")
               .otherwise("FAIL"))
    out = q.select(
        F.concat_ws("-", F.coalesce("app_id", F.lit("app")), F.col("executionId").cast("string"))
        .alias("query_id"),
        F.when(F.col("description").startswith("{"), F.coalesce("details", "description"))
         .otherwise(F.col("description")).alias("query_text"),
        _statement_type(F.col("physicalPlanDescription")).alias("query_type"),
        F.col("tag").alias("query_tag"),
        status.alias("execution_status"),
        F.col("app_user").alias("user_name"),
        F.col("app_name").alias("warehouse_name"),
        F.lit(None).cast("string").alias("warehouse_size"),
        F.lit(None).cast("string").alias("database_name"),
        F.lit(None).cast("string").alias("schema_name"),
        F.timestamp_millis("start_ms").alias("start_time"),
        F.timestamp_millis("end_ms").alias("end_time"),
        F.coalesce(F.col("end_ms") - F.col("start_ms"), F.lit(0)).alias("total_elapsed_time"),
        F.greatest(F.coalesce(F.col("first_launch_ms") - F.col("start_ms"), F.lit(0)), F.lit(0))
        .alias("queued_overload_time"),
        F.coalesce("bytes_read", F.lit(0)).alias("bytes_scanned"),
        F.coalesce("records_written", F.lit(0)).alias("rows_produced"),
        F.coalesce("disk_spilled", F.lit(0)).alias("bytes_spilled_to_local_storage"),
        F.lit(0).cast("long").alias("bytes_spilled_to_remote_storage"),
        F.lit(None).cast("long").alias("partitions_scanned"),
        F.lit(None).cast("long").alias("partitions_total"),
        F.lit(None).cast("decimal(38,9)").alias("credits_used_cloud_services"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in QUERY_HISTORY.fields])
