"""Report jobs over the warehouse logs and catalog: ``job(spark, base_dir, ...)``.

Each job reads the raw tables under ``base_dir`` with their declared schemas
and returns the report as a DataFrame (nothing is collected). Defaults follow
the operators in :mod:`costlens.operators.workload`, :mod:`.tags`,
:mod:`.lateness` and :mod:`.freshness`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.operators import freshness as fr
from costlens.operators import lateness as lt
from costlens.operators import tags as tg
from costlens.operators import workload as wl
from costlens.sources.eventlog import history_from_events, parse_events
from costlens.sources.tables import read_table


def _qh(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "query_history")


def _mh(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warehouse_metering")


def _cat(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "relation_catalog")


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_events")


# ---------------------------------------------------------- build statements

def expensive_models(spark, base_dir, as_of="2027-01-01", days=30, limit=20):
    """Models and warehouses that spend the most build time."""
    return wl.expensive_models(_qh(spark, base_dir), as_of, days, limit=limit)


def top_build_statements(spark, base_dir, as_of="2027-01-01", days=30, limit=20):
    """Longest table-building statements."""
    return wl.top_build_statements(_qh(spark, base_dir), as_of, days, limit)


def scan_to_output_ratio(spark, base_dir, as_of="2027-01-01", days=7, limit=20):
    """Table builds scanning the most GB per million rows produced."""
    return wl.scan_to_output_ratio(_qh(spark, base_dir), as_of, days, limit=limit)


def wide_row_scans(spark, base_dir, as_of="2027-01-01", days=7, limit=20):
    """Table builds scanning many bytes per output row."""
    return wl.wide_row_scans(_qh(spark, base_dir), as_of, days, limit=limit)


def slowest_builds(spark, base_dir, as_of="2027-01-01", days=7, limit=20):
    """Slowest table builds with size and warehouse."""
    return wl.slowest_builds(_qh(spark, base_dir), as_of, days, limit)


def spilling_queries(spark, base_dir, as_of="2027-01-01", days=7, limit=20):
    """Table builds that spilled to local or remote storage."""
    return wl.spilling_queries(_qh(spark, base_dir), as_of, days, limit)


def poor_pruning(spark, base_dir, as_of="2027-01-01", days=7, limit=20):
    """Table builds scanning more than half of many partitions."""
    return wl.poor_pruning(_qh(spark, base_dir), as_of, days, limit=limit)


def model_run_types(spark, base_dir, model="FCT_ORDERS", as_of="2027-01-01", days=7, limit=20):
    """Recent runs of one model labelled incremental, full refresh or unknown."""
    return wl.model_run_types(_qh(spark, base_dir), model, as_of, days, limit)


def model_recent_scans(spark, base_dir, model="FCT_ORDERS", as_of="2027-01-01", days=7, limit=20):
    """Per-run scan volume, rows and time of one model's recent builds."""
    return wl.model_recent_scans(_qh(spark, base_dir), model, as_of, days, limit)


def model_daily_efficiency(spark, base_dir, model="FCT_ORDERS", as_of="2027-01-01", days=30):
    """Daily runs, mean scan and mean duration of one model's builds."""
    return wl.model_daily_efficiency(_qh(spark, base_dir), model, as_of, days)


def incremental_scan_ratio(spark, base_dir, schema="MARTS", as_of="2027-01-01", days=7):
    """Whether merges scan only a small share of their target tables."""
    return wl.incremental_scan_ratio(_qh(spark, base_dir), _cat(spark, base_dir), schema, as_of, days)


# ---------------------------------------------------------- queueing

def queue_summary(spark, base_dir, as_of="2027-01-01", days=7):
    """Per warehouse queueing summary."""
    return wl.queue_summary(_qh(spark, base_dir), as_of, days)


def queue_advice(spark, base_dir, as_of="2027-01-01", days=7):
    """Overloaded, spare or balanced label per warehouse."""
    return wl.queue_advice(_qh(spark, base_dir), as_of, days)


def queue_by_hour(spark, base_dir, as_of="2027-01-01", days=7):
    """Hourly queueing of build traffic, only hours that queued."""
    return wl.queue_by_hour(_qh(spark, base_dir), as_of, days)


def queue_by_time_of_day(spark, base_dir, as_of="2027-01-01", days=7):
    """Queued queries by hour of day and warehouse."""
    return wl.queue_by_time_of_day(_qh(spark, base_dir), as_of, days)


def queued_only_summary(spark, base_dir, as_of="2027-01-01", days=7):
    """Mean and maximum wait of queued queries on DBT warehouses."""
    return wl.queued_only_summary(_qh(spark, base_dir), as_of, days)


def queue_hotspots(spark, base_dir, warehouse="DBT_PROD_WH", as_of="2027-01-01", days=7):
    """Hours in which one warehouse waited more than a second on average."""
    return wl.queue_hotspots(_qh(spark, base_dir), warehouse, as_of, days)


def concurrent_queries(spark, base_dir, as_of="2027-01-01", days=1, limit=20):
    """Minutes with the most distinct overlapping queries on build warehouses."""
    return wl.concurrent_queries(_qh(spark, base_dir), as_of, days, limit=limit)


# ---------------------------------------------------------- trends

def weekly_compute(spark, base_dir, as_of="2027-01-01", days=90):
    """Weekly compute hours, count and mean seconds per warehouse."""
    return wl.weekly_compute(_qh(spark, base_dir), as_of, days)


def weekly_models(spark, base_dir, as_of="2027-01-01", days=30):
    """Weekly build minutes and runs per model."""
    return wl.weekly_models(_qh(spark, base_dir), as_of, days)


def week_over_week(spark, base_dir, as_of="2027-01-01", days=30):
    """Compute hours per warehouse against the previous calendar week."""
    return wl.week_over_week(_qh(spark, base_dir), as_of, days)


def weekly_credits(spark, base_dir, as_of="2027-01-01", days=90):
    """Metered credits per week and warehouse."""
    return wl.weekly_credits(_mh(spark, base_dir), as_of, days)


def monthly_credits(spark, base_dir, as_of="2027-01-01", days=180):
    """Credits per month with the change from the previous month present."""
    return wl.monthly_credits(_mh(spark, base_dir), as_of, days)


# ---------------------------------------------------------- environments

def credits_by_environment(spark, base_dir, as_of="2027-01-01", days=30):
    """Metered credits and share per environment class."""
    return wl.credits_by_environment(_mh(spark, base_dir), as_of, days)


def warehouse_breakdown(spark, base_dir, as_of="2027-01-01", days=30):
    """Per warehouse: class, credits and mean compute credits."""
    return wl.warehouse_breakdown(_mh(spark, base_dir), as_of, days)


def dev_credits_by_hour(spark, base_dir, as_of="2027-01-01", days=30):
    """Credits of dev warehouses per hour of day."""
    return wl.dev_credits_by_hour(_mh(spark, base_dir), as_of, days)


def credits_by_warehouse(spark, base_dir, as_of="2027-01-01", days=30):
    """Unrounded metered credits per warehouse."""
    return wl.credits_by_warehouse(_mh(spark, base_dir), as_of, days)


def dev_query_types(spark, base_dir, as_of="2027-01-01", days=7):
    """Development queries by kind of command."""
    return wl.dev_query_types(_qh(spark, base_dir), as_of, days)


def top_dev_users(spark, base_dir, as_of="2027-01-01", days=7, limit=20):
    """Users who spend the most development query time."""
    return wl.top_dev_users(_qh(spark, base_dir), as_of, days, limit)


def selective_build_savings(spark, base_dir, as_of="2027-01-01", days=7):
    """Share of full dev builds and minutes selective builds would save."""
    return wl.selective_build_savings(_qh(spark, base_dir), as_of, days)


# ---------------------------------------------------------- spikes and status

def hourly_cost(spark, base_dir, warehouse="TRANSFORMING_WH", as_of="2027-01-01", days=7):
    """Minutes and terabytes per hour on one warehouse."""
    return wl.hourly_cost(_qh(spark, base_dir), warehouse, as_of, days)


def spike_culprits(spark, base_dir, start="2026-12-01 00:00:00", end="2026-12-02 00:00:00", limit=20):
    """Queries that scanned the most bytes within a time range."""
    return wl.spike_culprits(_qh(spark, base_dir), start, end, limit)


def running_queries(spark, base_dir, user="DBT_PROD_SVC"):
    """Statements of one user that are still running."""
    return wl.running_queries(_qh(spark, base_dir), user)


def blocked_queries(spark, base_dir):
    """All columns of blocked statements."""
    return wl.blocked_queries(_qh(spark, base_dir))


# ---------------------------------------------------------- catalog

def source_table_stats(spark, base_dir):
    """Row count, size and last change per undeleted table."""
    return wl.source_table_stats(_cat(spark, base_dir))


def table_size(spark, base_dir, schema="MARTS", name="FCT_ORDERS"):
    """Row count and size of one named table."""
    return wl.table_size(_cat(spark, base_dir), schema, name)


def largest_sources(spark, base_dir, database="ANALYTICS", limit=50):
    """Largest undeleted tables of one database."""
    return wl.largest_sources(_cat(spark, base_dir), database, limit)


def join_key_types(spark, base_dir, schema="MARTS"):
    """Id-like columns and their types, flagging names typed more than one way."""
    return wl.join_key_types(_cat(spark, base_dir), schema)


def history_from_event_logs(spark, base_dir):
    """Query history of the compute cluster's own applications, built from their event logs."""
    return history_from_events(parse_events(read_table(spark, base_dir, "job_event_log")))


def materialization_advice(spark, base_dir, as_of="2027-01-01", days=30):
    """Advise view, table or incremental per model."""
    changes = wl.daily_changes(read_table(spark, base_dir, "check_results"), as_of, days)
    return wl.materialization_advice(_cat(spark, base_dir), _qh(spark, base_dir), changes, as_of, days)


def incremental_full_scans(spark, base_dir, as_of="2027-01-01", days=7):
    """Incremental models whose newest builds keep scanning close to their maximum."""
    return wl.incremental_full_scans(_qh(spark, base_dir), as_of, days)


def concurrency_advice(spark, base_dir):
    """Peak number of simultaneous statements per warehouse against the range for its size."""
    return wl.concurrency_advice(_qh(spark, base_dir))


# ---------------------------------------------------------- tags

def cost_by_tag(spark, base_dir, as_of="2027-01-01", days=30):
    """Count, minutes and terabytes per raw query tag."""
    return tg.cost_by_tag(_qh(spark, base_dir), as_of, days)


def tagged_model_runs(spark, base_dir, as_of="2027-01-01", days=7):
    """Runs and mean seconds per model and materialization from JSON tags."""
    return tg.tagged_model_runs(_qh(spark, base_dir), as_of, days)


def cost_by_model(spark, base_dir, as_of="2027-01-01", days=30, limit=50):
    """Build cost per tagged model and materialization."""
    return tg.cost_by_model(_qh(spark, base_dir), as_of, days, limit)


def incremental_vs_full(spark, base_dir, as_of="2027-01-01", days=30):
    """Incremental models' runs split by whether the run was incremental."""
    return tg.incremental_vs_full(_qh(spark, base_dir), as_of, days)


def cost_by_invocation(spark, base_dir, as_of="2027-01-01", days=7, limit=50):
    """Cost of each build invocation and target."""
    return tg.cost_by_invocation(_qh(spark, base_dir), as_of, days, limit)


def cost_by_target(spark, base_dir, as_of="2027-01-01", days=30):
    """Count, hours and terabytes per tagged target."""
    return tg.cost_by_target(_qh(spark, base_dir), as_of, days)


def cost_by_materialization(spark, base_dir, as_of="2027-01-01", days=30):
    """Count, minutes, mean seconds and gigabytes per tagged materialization."""
    return tg.cost_by_materialization(_qh(spark, base_dir), as_of, days)


# ---------------------------------------------------------- lateness

def lateness_histogram(spark, base_dir, as_of="2027-01-01", days=30):
    """Distribution of days late for recent event loads."""
    return lt.lateness_histogram(_events(spark, base_dir), as_of=as_of, days=days)


def lateness_by_source(spark, base_dir, as_of="2027-01-01", days=30, min_rows=100):
    """Row counts per source system and days late, for large groups."""
    return lt.lateness_by_source(_events(spark, base_dir), as_of=as_of, days=days, min_rows=min_rows)


def lateness_percentiles(spark, base_dir, as_of="2027-01-01", days=30):
    """Exact p95, p99, p99.9 and maximum days late."""
    return lt.lateness_percentiles(_events(spark, base_dir), as_of=as_of, days=days)


def lateness_percentiles_approx(spark, base_dir, as_of="2027-01-01", days=30):
    """One-pass estimates of the lateness percentiles."""
    return lt.lateness_percentiles_approx(_events(spark, base_dir), as_of=as_of, days=days)


def lookback_cost(spark, base_dir, as_of="2027-01-01", days=30):
    """Rows a lookback of 1, 3 or 7 days reprocesses per run."""
    return lt.lookback_cost(_events(spark, base_dir), as_of=as_of, days=days)


def missed_by_lookback(spark, base_dir, lookback_days=3, as_of="2027-01-01", days=30):
    """Per load week, rows arriving later than the lookback catches."""
    return lt.missed_by_lookback(_events(spark, base_dir), lookback_days, as_of=as_of, days=days)


def daily_active_users_approx(spark, base_dir):
    """Approximate distinct users per event date."""
    return lt.daily_active_users_approx(_events(spark, base_dir))


def daily_user_sketches(spark, base_dir):
    """One mergeable HLL sketch of distinct users per event date, for rollups."""
    return lt.daily_user_sketches(_events(spark, base_dir))


# ------------------------------------------------- what to charge, tune and drop

def credits_by_model(spark, base_dir):
    """Credits of every warehouse by the models whose statements used them, adding up to the bill."""
    return tg.credits_by_model(_qh(spark, base_dir), _mh(spark, base_dir))


def model_tuning_worklist(spark, base_dir, as_of="2027-01-01", days=30):
    """What wastes the build time of each model: spilling, pruning, wide rows, queueing, full rebuilds."""
    return tg.model_tuning_worklist(_qh(spark, base_dir), as_of, days)


def unread_models(spark, base_dir):
    """Relations that are built, with how often and when last anything read them."""
    return wl.unread_models(_qh(spark, base_dir), _cat(spark, base_dir))


def warehouse_size_costs(spark, base_dir):
    """What a production build of each model costs per warehouse size, and the cheapest size."""
    return tg.warehouse_size_costs(_qh(spark, base_dir))


def deployment_impact(spark, base_dir):
    """Whether production builds of a changed model got cheaper or dearer with its deployment."""
    return tg.deployment_impact(_qh(spark, base_dir), read_table(spark, base_dir, "model_manifests"))


# ---------------------------------------------------------- freshness

def source_sla_misses(spark, base_dir, as_of="2027-01-01 00:00:00"):
    """Raw tables by how often and how far the gaps between their loads passed the limits."""
    return fr.load_gaps(wl.source_loads(_qh(spark, base_dir)), as_of)


def staleness_report(spark, base_dir, as_of="2027-01-01 00:00:00"):
    """Hours since the newest load per source, stalest first."""
    return fr.staleness_report(fr.check_freshness(_events(spark, base_dir), as_of=as_of))


def source_updates(spark, base_dir, database="RAW", as_of="2027-01-01", days=7):
    """Per raw table: last load end, hours since and load count."""
    return wl.source_updates(_qh(spark, base_dir), database, as_of, days)


def slow_freshness_checks(spark, base_dir, as_of="2027-01-01", days=7, limit=20):
    """Slowest freshness queries of the last week."""
    return wl.slow_freshness_checks(_qh(spark, base_dir), as_of, days, limit)
