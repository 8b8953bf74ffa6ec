"""Spark session defaults for running costlens jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Settings every costlens job relies on: UTC session time (all input times are
#: UTC instants and every date or hour bucket is a UTC bucket), ANSI mode so bad
#: casts fail loudly, and adaptive execution for runtime re-planning of joins,
#: skewed partitions and partition coalescing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "costlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` is only for local runs; on a cluster leave it ``None`` and let
    the submitter choose.  ``shuffle_partitions`` should be sized so one
    shuffle partition holds roughly 100-200 MB at the target data volume.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
