"""Query history built from Spark event logs."""

import json

from costlens.sources.eventlog import history_from_event_logs
from costlens.sources.tables import QUERY_HISTORY

SQL = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecution"


def _write_log(folder):
    # a made-up event log: one application, two SQL executions, three tasks
    tag = json.dumps({"model": "fct_orders", "materialized": "table"})
    events = [
        {"Event": "SparkListenerApplicationStart", "App Name": "NIGHTLY_WH", "App ID": "app-1",
         "Timestamp": 1000, "User": "etl"},
        {"Event": SQL + "Start", "executionId": 0, "description": tag, "details": "save at job.py:10",
         "physicalPlanDescription": "== Physical Plan ==\nExecute InsertIntoHadoopFsRelationCommand",
         "time": 10_000},
        {"Event": SQL + "Start", "executionId": 1, "description": "SELECT 1",
         "physicalPlanDescription": "== Physical Plan ==\nScan", "time": 20_000},
        {"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [0, 1],
         "Properties": {"spark.sql.execution.id": "0", "spark.job.description": tag}},
        {"Event": "SparkListenerJobStart", "Job ID": 1, "Stage IDs": [2],
         "Properties": {"spark.sql.execution.id": "1"}},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Task Info": {"Launch Time": 10_500},
         "Task Metrics": {"Disk Bytes Spilled": 7, "Input Metrics": {"Bytes Read": 100},
                          "Output Metrics": {"Records Written": 0}}},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 1, "Task Info": {"Launch Time": 11_000},
         "Task Metrics": {"Disk Bytes Spilled": 0, "Input Metrics": {"Bytes Read": 50},
                          "Output Metrics": {"Records Written": 40}}},
        {"Event": "SparkListenerTaskEnd", "Stage ID": 2, "Task Info": {"Launch Time": 20_100},
         "Task Metrics": {"Input Metrics": {"Bytes Read": 5}}},
        {"Event": SQL + "End", "executionId": 0, "time": 14_000},
        {"Event": SQL + "End", "executionId": 1, "time": 21_000, "errorMessage": "boom"},
    ]
    with open(f"{folder}/app-1", "w") as fh:
        fh.write("\n".join(json.dumps(e) for e in events) + "\n")


def test_history_from_event_logs(spark, scratch_dir):
    _write_log(scratch_dir)
    out = history_from_event_logs(spark, scratch_dir)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in QUERY_HISTORY]
    rows = {r.query_id: r for r in out.collect()}
    a, b = rows["app-1-0"], rows["app-1-1"]
    assert (a.query_type, a.execution_status, a.warehouse_name, a.user_name) == \
        ("INSERT", "SUCCESS", "NIGHTLY_WH", "etl")
    assert a.query_text == "save at job.py:10" and a.query_tag.startswith("{")
    assert (a.total_elapsed_time, a.queued_overload_time, a.bytes_scanned, a.rows_produced,
            a.bytes_spilled_to_local_storage) == (4000, 500, 150, 40, 7)
    assert (b.query_type, b.execution_status, b.query_text, b.query_tag, b.bytes_scanned) == \
        ("SELECT", "FAIL", "SELECT 1", None, 5)
