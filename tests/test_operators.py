"""Operators on small rows built here (odd rows included) and on the sample tables."""

import datetime as dt
import random
from collections import deque
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.functions.columns import exact_ratio, exact_ratio_decimal, surrogate_key
from costlens.operators import lineage as lg
from costlens.operators import marts as mt
from costlens.operators import merge as M
from costlens.operators import quality as qc
from costlens.operators import windows as wn
from costlens.plans import reports, shop
from costlens.sources.tables import read_table
from tests.compare import spark_rows


def rows(df):
    return sorted(spark_rows(df), key=repr)


# ------------------------------------------------------------------ functions

def test_exact_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-25, 10), (125, 1000), (1, 3), (5, 0), (None, 2)],
                               "n long, d long")
    got = [r[0] for r in df.select(exact_ratio("n", "d", 2)).collect()]
    assert got == [1.01, -2.5, 0.13, 0.33, None, None]
    half = [r[0] for r in df.select(exact_ratio("n", "d", 0)).collect()]
    assert half[:4] == [1.0, -3.0, 0.0, 0.0]
    dec = [r[0] for r in df.select(exact_ratio_decimal("n", "d", 2)).collect()]
    assert dec[:4] == [Decimal("1.01"), Decimal("-2.50"), Decimal("0.13"), Decimal("0.33")]


def test_surrogate_key_treats_null_as_empty(spark):
    df = spark.createDataFrame([(1, None), (1, 2)], "a long, b long")
    got = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    import hashlib
    assert got == [hashlib.md5(b"1-").hexdigest(), hashlib.md5(b"1-2").hexdigest()]


# ------------------------------------------------------------------ merges

def test_merge_columns_keeps_updates_to_null(spark):
    schema = "k long, a string, b string"
    tgt = spark.createDataFrame([(1, "x", "keep"), (2, "y", "keep")], schema)
    src = spark.createDataFrame([(1, None, "new"), (3, "z", "ins")], schema)
    out = M.merge_columns(tgt, src, ["k"], ["a"])
    assert rows(out) == sorted([(1, None, "keep"), (2, "y", "keep"), (3, "z", "ins")], key=repr)


def test_merge_upsert_plain_keys_never_match_null(spark):
    schema = "k long, v long, ts long"
    tgt = spark.createDataFrame([(None, 1, 1), (1, 1, 1)], schema)
    src = spark.createDataFrame([(None, 2, 2), (1, 2, 2)], schema)
    out = M.merge_upsert(tgt, src, ["k"], ["ts"])
    assert rows(out) == sorted([(None, 1, 1), (None, 2, 2), (1, 2, 2)], key=repr)
    safe = M.merge_upsert(tgt, src, ["k"], ["ts"], null_safe=True)
    assert rows(safe) == sorted([(None, 2, 2), (1, 2, 2)], key=repr)


def test_delete_insert_keeps_batch_repeats(spark):
    schema = "k long, v long"
    tgt = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], schema)
    src = spark.createDataFrame([(1, 9), (1, 9)], schema)
    assert rows(M.delete_insert(tgt, src, ["k"])) == [(1, 9), (1, 9), (2, 1)]


def test_high_water_and_lookback_on_empty_target_pass_everything(spark):
    src = spark.createDataFrame([(dt.date(2026, 1, 1),), (dt.date(2026, 1, 5),)], "d date")
    empty = src.limit(0)
    assert M.high_water_filter(src, empty, "d").count() == 2
    assert M.lookback_filter(src, empty, "d", 3).count() == 2
    tgt = spark.createDataFrame([(dt.date(2026, 1, 4),)], "d date")
    assert [r[0] for r in M.high_water_filter(src, tgt, "d").collect()] == [dt.date(2026, 1, 5)]
    assert M.lookback_filter(src, tgt, "d", 3).count() == 2


# ------------------------------------------------------------------ windows

@pytest.mark.parametrize("blocks", [1, 3, 8, 40])
def test_blocked_rolling_sum_equals_global_window(spark, sf_dir, blocks):
    cur = mt.current_orders(read_table(spark, sf_dir, "shop_orders")).select(
        "order_id", "order_date", "order_total")
    blocked = wn.rolling_sum(cur, ["order_date", "order_id"], "order_total", 7, "r", blocks=blocks)
    naive = cur.withColumn("r", F.sum("order_total").over(
        Window.orderBy("order_date", "order_id").rowsBetween(-6, 0)))
    assert rows(blocked) == rows(naive)


def test_rolling_sum_on_tiny_and_tied_input(spark):
    # made-up rows: one date holds most rows, one row has a NULL value
    data = [(i, dt.date(2026, 1, 1 if i < 9 else 2), None if i == 4 else Decimal(i)) for i in range(12)]
    df = spark.createDataFrame(data, "id long, d date, v decimal(18,2)")
    blocked = wn.rolling_sum(df, ["d", "id"], "v", 3, "r", blocks=5)
    naive = df.withColumn("r", F.sum("v").over(Window.orderBy("d", "id").rowsBetween(-2, 0)))
    assert rows(blocked) == rows(naive)


def test_window_and_join_back_totals_agree(spark, sf_dir):
    cur = mt.current_orders(read_table(spark, sf_dir, "shop_orders")).select(
        "order_id", "customer_id", "order_total")
    joined = mt.aggregate_join_back(cur).where(F.col("customer_id").isNotNull())
    window = wn.partition_totals(cur.where(F.col("customer_id").isNotNull()), ["customer_id"],
                                 "order_total", "customer_order_count", "customer_lifetime_value")
    window = window.withColumn("customer_lifetime_value",
                               F.col("customer_lifetime_value").cast("decimal(38,2)"))
    assert rows(joined) == rows(window)


def test_semi_join_reduction_gives_the_same_rows(spark, sf_dir):
    orders = mt.current_orders(read_table(spark, sf_dir, "shop_orders"))
    customers = mt.current_customers(read_table(spark, sf_dir, "shop_customers"))
    for day in ("2026-12-31", "2026-12-15"):
        assert rows(mt.filtered_left_join(orders, customers, day)) == \
            rows(mt.semi_join_reduce(orders, customers, day))


def test_running_total_cap_readmits_after_negative_total(spark):
    # made-up rows: a refund on day 3 brings the running total back under the cap
    data = [(1, dt.date(2026, 1, 1), Decimal("60")), (2, dt.date(2026, 1, 2), Decimal("50")),
            (3, dt.date(2026, 1, 3), Decimal("-30")), (4, dt.date(2026, 1, 3), Decimal("5"))]
    df = spark.createDataFrame(data, "id long, d date, v decimal(18,2)")
    out = wn.running_total_cap(df, "d", "v", 100)
    assert sorted(r.id for r in out.collect()) == [1, 3, 4]


# ------------------------------------------------------------------ lineage

def _bfs(edges, seeds):
    depth = {s: 0 for s in seeds}
    todo = deque(seeds)
    while todo:
        n = todo.popleft()
        for p, c in edges:
            if p == n and c not in depth:
                depth[c] = depth[n] + 1
                todo.append(c)
    return depth


def test_lineage_closure_matches_breadth_first_search(spark, scratch_dir):
    rng = random.Random(7)
    # made-up acyclic graph with diamonds and repeated edges
    edges = [(a, b) for a in range(30) for b in range(a + 1, 30) if rng.random() < 0.08]
    edges += edges[:5]
    df = spark.createDataFrame(edges, "parent_id long, child_id long")
    seeds = [0, 3]
    down = {r.node_id: r.depth for r in lg.lineage_closure(df, seeds, "downstream",
                                                           workdir=f"{scratch_dir}/d").collect()}
    assert down == _bfs(edges, seeds)
    up = {r.node_id: r.depth for r in lg.lineage_closure(df, [29], "upstream",
                                                         workdir=f"{scratch_dir}/u").collect()}
    assert up == _bfs([(c, p) for p, c in edges], [29])
    both = {r.node_id: r.depth for r in lg.lineage_closure(df, [10], "both",
                                                           workdir=f"{scratch_dir}/b").collect()}
    expected = _bfs(edges, [10])
    for n, d in _bfs([(c, p) for p, c in edges], [10]).items():
        expected[n] = min(d, expected.get(n, d))
    assert both == expected
    capped = lg.lineage_closure(df, seeds, "downstream", max_depth=1, workdir=f"{scratch_dir}/c")
    assert max(r.depth for r in capped.collect()) <= 1


def test_state_diff_labels(spark):
    schema = "name string, body string, config string"
    prev = spark.createDataFrame([("a", "x", "t"), ("b", "x", "t"), ("c", "x", "t")], schema)
    curr = spark.createDataFrame([("a", "x", "t"), ("b", "y", "t"), ("d", "x", "t")], schema)
    out = {r.name: (r.state, list(r.changed_groups))
           for r in lg.state_diff(prev, curr, ["name"], {"body": ["body"], "config": ["config"]}).collect()}
    assert out == {"a": ("unchanged", []), "b": ("modified", ["body"]), "c": ("removed", []),
                   "d": ("new", [])}


def test_select_nodes_set_algebra(spark):
    nodes = spark.createDataFrame([(1, "MARTS", "FCT_A", "VIEW"), (2, "MARTS", "DIM_B", "TABLE"),
                                   (3, "STAGING", "FCT_C", "TABLE"), (4, "RAW", "X", "TABLE")],
                                  "table_id long, table_schema string, table_name string, table_type string")
    out = lg.select_nodes(nodes, include=[F.col("table_schema") == "MARTS",
                                          F.col("table_name").startswith("FCT_")],
                          require=[F.col("table_id") < 4], exclude=[F.col("table_type") == "VIEW"])
    assert sorted(r.table_id for r in out.collect()) == [2, 3]


# ------------------------------------------------------------------ checks

def test_check_suite_finds_planted_faults(spark):
    # made-up rows with one duplicate key, one NULL, one orphan and one bad status
    orders = spark.createDataFrame(
        [(1, 10, "pending"), (1, 10, "pending"), (2, None, "shipped"), (3, 99, "lost")],
        "order_id long, customer_id long, order_status string")
    customers = spark.createDataFrame([(10,)], "customer_id long")
    checks = {"o": [qc.Check("uniq", "unique", "order_id", ("keys",)),
                    qc.Check("nn", "not_null", "customer_id", ("nulls",), severity="warn"),
                    qc.Check("rel", "relationship", "customer_id", ("keys",), parent="c",
                             parent_field="customer_id"),
                    qc.Check("acc", "accepted_values", "order_status", ("values",),
                             values=("pending", "shipped"))]}
    out = {r.check_name: (r.failures, r.status)
           for r in qc.check_suite({"o": orders, "c": customers}, checks).collect()}
    assert out == {"uniq": (1, "fail"), "nn": (1, "warn"), "rel": (1, "fail"), "acc": (1, "fail")}
    keys_only = qc.check_suite({"o": orders, "c": customers}, checks, tags=["keys"])
    assert sorted(r.check_name for r in keys_only.collect()) == ["rel", "uniq"]


def test_summarize_results_counts_per_run(spark):
    results = spark.createDataFrame(
        [("r1", "pass", None), ("r1", "fail", "b broke"), ("r1", "error", "a broke"), ("r2", "skipped", None)],
        "run_id string, status string, message string")
    out = {r.run_id: (r.passed, r.failed, r.skipped, list(r.failure_messages))
           for r in qc.summarize_results(results).collect()}
    assert out == {"r1": (1, 2, 0, ["a broke", "b broke"]), "r2": (0, 0, 1, [])}


# ------------------------------------------------------------------ estimates and samples

def test_approximate_distinct_users_within_five_percent(spark, sf_dir):
    approx = {r.event_date: r.active_users for r in reports.daily_active_users_approx(spark, sf_dir).collect()}
    exact = {r.event_date: r.n for r in read_table(spark, sf_dir, "app_events")
             .groupBy("event_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approximate_percentiles_within_one_percent_of_rank(spark, sf_dir):
    approx = reports.lateness_percentiles_approx(spark, sf_dir).first()
    events = read_table(spark, sf_dir, "app_events")
    from costlens.operators.lateness import recent_loads
    late = sorted(r.days_late for r in recent_loads(events).select("days_late").collect())
    n = len(late)
    for q, v in ((0.95, approx.p95), (0.99, approx.p99), (0.999, approx.p999)):
        lo, hi = late[max(0, int((q - 0.01) * n))], late[min(n - 1, int((q + 0.01) * n))]
        assert lo <= v <= hi
    assert approx.max_days_late == late[-1]


def test_sample_dev_is_a_binomial_subset(spark, sf_dir):
    events = read_table(spark, sf_dir, "app_events")
    n = events.count()
    kept = shop.sample_dev(spark, sf_dir)
    k = kept.count()
    assert abs(k - n * 0.1) <= 5 * (n * 0.1 * 0.9) ** 0.5
    assert kept.exceptAll(events).count() == 0
    assert shop.sample_dev(spark, sf_dir, target="PROD").count() == n


def test_hash_sample_keeps_whole_keys_repeatably(spark, sf_dir):
    orders = read_table(spark, sf_dir, "shop_orders")
    first = shop.hash_sample(spark, sf_dir)
    assert rows(first) == rows(shop.hash_sample(spark, sf_dir))
    recent = orders.where(F.col("order_date") >= F.lit(dt.date(2026, 12, 2)))
    kept_keys = first.select("order_id").distinct()
    assert recent.join(kept_keys, "order_id", "left_semi").count() == first.count()
    assert shop.hash_sample(spark, sf_dir, target="ci").count() == orders.count()


# ------------------------------------------------------------------ plans

def test_report_scan_is_pruned_and_pushed_down(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = reports.expensive_models(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(start_time,2026-12-02" in plan
    assert "ReadSchema: struct<query_id:string,query_text:string,execution_status:string" in plan
    assert "bytes_spilled" not in plan
    for name in ("concurrent_queries", "rolling_order_sum", "order_lifecycle", "weekly_compute"):
        text = getattr(reports if hasattr(reports, name) else shop, name)(spark, sf_dir) \
            ._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _hot_key_rows(spark):
    # made-up rows: key 7 holds a third of all rows, some values NULL, ties in the order
    rng = random.Random(3)
    data = []
    for i in range(600):
        key = 7 if i % 3 == 0 else rng.randrange(40)
        data.append((i, key, rng.randrange(50), None if i % 17 == 0 else Decimal(rng.randrange(1000))))
    return spark.createDataFrame(data, "id long, k long, d long, v decimal(18,2)")


@pytest.mark.parametrize("blocks", [1, 4, 16])
def test_rank_and_previous_value_match_plain_windows_with_a_hot_key(spark, blocks):
    df = _hot_key_rows(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    ranked = wn.rank_in_group(df, ["k"], order, "r", blocks=blocks)
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert rows(ranked) == rows(plain)
    prev = wn.previous_value(df, ["k"], ["d", "id"], "v", "p", blocks=blocks)
    plain_prev = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("d", "id")))
    assert rows(prev) == rows(plain_prev)


def test_merge_surrogate_upserts_recent_rows_on_the_hash(spark):
    from costlens.functions.columns import surrogate_key
    schema = "a long, b long, d date, v long"
    src = spark.createDataFrame([(1, 1, dt.date(2026, 1, 10), 5), (2, None, dt.date(2026, 1, 1), 9)], schema)
    tgt = (spark.createDataFrame([(1, 1, dt.date(2026, 1, 9), 1)], schema)
           .withColumn("surrogate_key", surrogate_key("a", "b")))
    out = M.merge_surrogate(tgt, src, ["a", "b"], "d", ["d"], days=3)
    assert [(r.a, r.v) for r in out.collect()] == [(1, 5)]


def test_run_incremental_strategies(spark, scratch_dir):
    from costlens.sources import writer as W
    schema = "k long, d date, v long"
    day = dt.date(2026, 1, 1)
    first = spark.createDataFrame([(1, day, 1), (2, day, 1)], schema)
    later = spark.createDataFrame([(1, day, 2), (3, dt.date(2026, 1, 2), 1)], schema)
    merged = W.run_incremental(first, f"{scratch_dir}/m", ["k"], ["v"], "d", 3, "merge", "d")
    merged = W.run_incremental(later, f"{scratch_dir}/m", ["k"], ["v"], "d", 3, "merge", "d")
    assert sorted((r.k, r.v) for r in merged.collect()) == [(1, 2), (2, 1), (3, 1)]
    W.run_incremental(first, f"{scratch_dir}/a", strategy="append")
    appended = W.run_incremental(first, f"{scratch_dir}/a", strategy="append", date_col=None)
    assert appended.count() == 4
    W.run_incremental(first, f"{scratch_dir}/o", strategy="insert_overwrite", partition_by="d")
    over = W.run_incremental(later.where("k = 1"), f"{scratch_dir}/o", date_col="d",
                             strategy="insert_overwrite", partition_by="d")
    assert sorted((r.k, r.v) for r in over.collect()) == [(1, 2)]


def test_freshness_overrides_and_missing_sources(spark):
    import datetime as d2
    utc = d2.timezone.utc
    # made-up load times: feed a is 13 hours old, feed b 30 hours old
    rows_ = [("a", d2.datetime(2026, 12, 31, 11, tzinfo=utc)), ("b", d2.datetime(2026, 12, 30, 18, tzinfo=utc))]
    df = spark.createDataFrame(rows_, "source_system string, loaded_at timestamp")
    from costlens.operators.freshness import check_freshness
    out = {r.source_system: r.status for r in check_freshness(
        df, as_of="2027-01-01 00:00:00", overrides={"a": (24, None), "b": (None, 48)},
        expected_sources=["a", "b", "c"]).collect()}
    assert out == {"a": "pass", "b": "warn", "c": "error"}


def test_table_stats_from_file_metadata(spark, scratch_dir):
    from costlens.sources.catalog import table_stats
    spark.range(100).repartition(3).write.parquet(f"{scratch_dir}/t")
    row = table_stats(spark, {"t": f"{scratch_dir}/t"}).first()
    assert (row.table_name, row.row_count, row.files) == ("t", 100, 3) and row.bytes > 0


# ------------------------------------------------------------------ tags, sketches and advice

def test_build_tag_round_trips_and_shares_one_invocation(spark, sf_dir):
    from costlens.functions.columns import tag_fields
    from costlens.plans import governance
    catalog = read_table(spark, sf_dir, "relation_catalog").where(F.col("deleted").isNull())
    tags = governance.build_tag(spark, sf_dir)
    parsed = tags.select("table_name", "table_id", *tag_fields()).cache()
    assert parsed.count() == catalog.count()
    assert parsed.select("invocation_id").distinct().count() == 1
    assert parsed.where(F.col("model") != F.lower("table_name")).count() == 0
    typed = parsed.join(catalog.select("table_id", "table_type"), "table_id")
    expected_mat = (F.when(F.col("table_type") == "VIEW", "view")
                     .when(F.col("table_type") == "TRANSIENT", "incremental").otherwise("table"))
    assert typed.where(F.col("materialized") != expected_mat).count() == 0
    assert typed.where(F.col("is_incremental") != (F.col("materialized") == "incremental")).count() == 0
    parsed.unpersist()
    full = governance.build_tag(spark, sf_dir, invocation_id="run-1", full_refresh=True)
    again = full.select(*tag_fields())
    assert again.where(F.col("is_incremental")).count() == 0
    assert [r[0] for r in again.select("invocation_id").distinct().collect()] == ["run-1"]


def test_daily_sketches_merge_into_period_estimates(spark, sf_dir):
    from costlens.operators.lateness import daily_user_sketches
    events = read_table(spark, sf_dir, "app_events")
    sketches = reports.daily_user_sketches(spark, sf_dir).cache()
    per_day = {r.event_date: r.n for r in
               sketches.select("event_date", F.hll_sketch_estimate("users_sketch").alias("n")).collect()}
    dau = {r.event_date: r.active_users for r in reports.daily_active_users_approx(spark, sf_dir).collect()}
    assert per_day == dau
    # a month's estimate from unioned day sketches, against the exact distinct count
    month = F.trunc("event_date", "month")
    merged = {r.m: r.n for r in sketches.groupBy(month.alias("m"))
              .agg(F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("n")).collect()}
    exact = {r.m: r.n for r in events.groupBy(month.alias("m"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert merged.keys() == exact.keys()
    assert all(abs(merged[m] - exact[m]) <= 0.05 * max(exact[m], 1) for m in exact)
    sketches.unpersist()
    # made-up odd rows: a day with only NULL users keeps an empty sketch
    odd = spark.createDataFrame([(dt.date(2026, 1, 1), None), (dt.date(2026, 1, 2), 7),
                                 (dt.date(2026, 1, 2), 7), (dt.date(2026, 1, 2), 8)],
                                "event_date date, user_id long")
    est = {r.event_date: r.n for r in daily_user_sketches(odd)
           .select("event_date", F.hll_sketch_estimate("users_sketch").alias("n")).collect()}
    assert est == {dt.date(2026, 1, 1): 0, dt.date(2026, 1, 2): 2}


def test_materialization_advice_bands(spark):
    from costlens.operators.workload import materialization_advice
    tables = spark.createDataFrame(
        [(1, "MARTS", "SMALL_FAST", "TABLE", 500, None),
         (2, "MARTS", "SMALL_SLOW", "TABLE", 500, None),
         (3, "MARTS", "MID", "TABLE", 5_000_000, None),
         (4, "MARTS", "BIG_QUIET", "TABLE", 100_000_000, None),
         (5, "MARTS", "BIG_CHURN", "TABLE", 100_000_000, None),
         (6, "MARTS", "BIG_BETWEEN", "TABLE", 100_000_000, None),
         (7, "MARTS", "NEVER_BUILT", "TABLE", 100, None),
         (8, "MARTS", "GONE", "TABLE", 100, dt.datetime(2026, 12, 1)),
         (9, "MARTS", "A_VIEW", "VIEW", None, None)],
        "table_id long, table_schema string, table_name string, table_type string, "
        "row_count long, deleted timestamp")
    t = dt.datetime(2026, 12, 20, 10)

    def build(qid, name, ms, rows, status="SUCCESS", kind="CREATE_TABLE_AS_SELECT"):
        text = (f"create or replace transient table analytics.marts.{name.lower()} as select 1"
                if kind == "CREATE_TABLE_AS_SELECT" else f"merge into analytics.marts.{name.lower()} using x")
        return (qid, text, kind, status, t, ms, rows)

    # made-up build statements; q1 is repeated as a copy, q9 failed and is ignored
    builds = [build("q1", "SMALL_FAST", 1_000, 500), build("q1", "SMALL_FAST", 1_000, 500),
              build("q2", "SMALL_SLOW", 120_000, 500),
              build("q3", "MID", 5_000, 5_000_000),
              build("q4", "BIG_QUIET", 60_000, 100_000_000),
              build("q5", "BIG_CHURN", 60_000, 90_000_000),
              build("q6", "BIG_BETWEEN", 60_000, 40_000_000),
              build("q9", "BIG_QUIET", 60_000, 100_000_000, status="FAILED_WITH_ERROR")]
    qh = spark.createDataFrame(builds, "query_id string, query_text string, query_type string, "
                                       "execution_status string, start_time timestamp, "
                                       "total_elapsed_time long, rows_produced long")
    # changed rows in 30 days as a daily mean; a full rebuild that writes equal rows has none
    changes = spark.createDataFrame([(4, 1_000_000.0), (5, 90_000_000.0), (6, 40_000_000.0)],
                                    "table_id long, changed_rows double")
    out = {r.table_name: (r.builds, r.advice)
           for r in materialization_advice(tables, qh, changes, as_of="2027-01-01", days=30).collect()}
    assert out == {"SMALL_FAST": (1, "view"), "SMALL_SLOW": (1, "review"), "MID": (1, "table"),
                   "BIG_QUIET": (1, "incremental"), "BIG_CHURN": (1, "table"),
                   "BIG_BETWEEN": (1, "review"), "NEVER_BUILT": (0, "review")}


@pytest.mark.parametrize("seed", [1, 2])
def test_concurrent_queries_equal_brute_force_pairs(spark, seed):
    from costlens.operators.workload import concurrent_queries
    rnd = random.Random(seed)
    base = dt.datetime(2026, 12, 31, 10)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(seconds=rnd.randrange(0, 30 * 60))
        end = start + dt.timedelta(seconds=rnd.choice([0, 1, 5, 59, 60, 61, 150, 900]))
        rows.append((f"q{i}", rnd.choice(["DBT_WH", "dbt_small", "ADHOC"]), start, end, "SUCCESS"))
    # made-up odd rows: an end before the start, a NULL end, a failed query and a repeated copy
    rows += [("bad_end", "DBT_WH", base + dt.timedelta(minutes=3), base + dt.timedelta(minutes=2), "success"),
             ("lonely_bad_end", "dbt_lonely", base, base - dt.timedelta(seconds=1), "SUCCESS"),
             ("no_end", "DBT_WH", base + dt.timedelta(minutes=4), None, "SUCCESS"),
             ("failed", "DBT_WH", base, base + dt.timedelta(hours=1), "FAILED"),
             rows[0]]
    qh = spark.createDataFrame(rows, "query_id string, warehouse_name string, start_time timestamp, "
                                     "end_time timestamp, execution_status string")
    got = {r.minute: r.concurrent for r in concurrent_queries(qh, "2027-01-01", 1, limit=10_000).collect()}
    kept = {r[0]: r for r in rows if r[4].lower() == "success" and "dbt" in r[1].lower() and r[3] is not None}
    want = {}
    for q in kept.values():
        minute = q[2].replace(second=0, microsecond=0)
        partners = {p[0] for p in kept.values() if p[1] == q[1] and p[2] <= q[2] <= p[3]}
        want.setdefault(minute, set()).update(partners)
    # a start whose only candidate partner ended before it began pairs with nothing
    assert got == {m: len(ps) for m, ps in want.items() if ps}


# ------------------------------------------------------------------ projections, casts, layout

def test_standardize_types_safe_and_strict(spark):
    from pyspark.errors import PySparkException
    # made-up rows: one id and flag are not what their rules expect
    df = spark.createDataFrame([("12", "true", "3.456"), ("x", "maybe", None)],
                               "id string, flag string, amount string")
    rules = {"id": "bigint", "flag": "boolean", "amount": "decimal(10,2)"}
    out = [tuple(r) for r in mt.standardize_types(df, rules).collect()]
    assert out == [(12, True, Decimal("3.46")), (None, None, None)]
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        mt.standardize_types(df, rules, safe=False).collect()


def test_type_aligned_join_matches_text_to_numbers(spark):
    # made-up rows: a non-numeric text key must not fail the join, only miss
    left = spark.createDataFrame([("1",), ("2",), ("abc",), (None,)], "k string")
    right = spark.createDataFrame([(1, "one"), (3, "three")], "id long, name string")
    out = mt.type_aligned_join(left, right, F.col("k"), F.col("id"), "left")
    assert sorted((r.k, r.name) for r in out.collect() if r.k is not None) == [("1", "one"), ("2", None),
                                                                               ("abc", None)]


def test_project_filter_and_view_keep_rows(spark):
    from costlens.sources.writer import materialize_view
    df = spark.createDataFrame([(1, "a", 10), (2, "b", None), (3, "a", 30)], "id long, g string, v long")
    picked = mt.project_filter(df, ["id", "v"], F.col("g") == "a")
    assert picked.columns == ["id", "v"] and sorted(tuple(r) for r in picked.collect()) == [(1, 10), (3, 30)]
    view = materialize_view(picked, "picked_rows")
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM picked_rows").collect()) == [(1, 10), (3, 30)]
    assert view.count() == 2


def test_write_clustered_lays_out_narrow_key_ranges(spark, scratch_dir):
    from costlens.sources.writer import write_clustered
    df = spark.range(20_000).select((F.col("id") % 3).alias("d"), ((F.col("id") * 7919) % 20_000).alias("k"))
    out = write_clustered(df, f"{scratch_dir}/clustered", ["k"], partition_by=["d"], files=4)
    assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0
    spans = (out.groupBy(F.input_file_name().alias("f"), "d")
                .agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect())
    by_day = {}
    for r in spans:
        by_day.setdefault(r.d, []).append((r.lo, r.hi))
    for ranges in by_day.values():
        ranges.sort()
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_block_windows_equal_plain_windows_on_large_input(spark):
    """Enough rows for the range cuts to be sampled, a hot key, and a column that is only carried."""
    from pyspark.sql import Window
    n = 400_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.xxhash64("id"), F.lit(5000))).alias("k"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(10 ** 9)).alias("v"), F.col("id").alias("u"),
        F.sha2(F.col("id").cast("string"), 256).alias("carried"))
    path = wn_scratch(spark)
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    order = Window.partitionBy("k").orderBy("v", "u")
    plain = (rows.withColumn("r", F.row_number().over(order)).withColumn("p", F.lag("v").over(order))
                 .withColumn("s", F.sum("v").over(Window.orderBy("v", "u").rowsBetween(-6, 0))).select("u", "r", "p", "s"))
    ranked = wn.rank_in_group(rows, ["k"], [F.col("v").asc(), F.col("u").asc()], "r2", blocks=16)
    before = wn.previous_value(rows, ["k"], ["v", "u"], "v", "p2", blocks=16).select("u", "p2")
    rolling = wn.rolling_sum(rows, ["v", "u"], "v", 7, "s2", blocks=16).select("u", "s2")
    joined = plain.join(ranked, "u").join(before, "u").join(rolling, "u")
    assert joined.count() == n
    assert joined.where("r != r2 OR NOT p <=> p2 OR s != s2").count() == 0


def wn_scratch(spark):
    from costlens.sources.writer import new_location
    return new_location(spark, "test_rows")


def test_incremental_bound_reaches_the_scan(spark, scratch_dir):
    day = F.date_add(F.lit(dt.date(2026, 1, 1)), F.col("id").cast("int"))
    rows = spark.range(50).select("id", day.alias("d"), day.cast("timestamp").alias("t"))
    rows.write.parquet(f"{scratch_dir}/src")
    src = spark.read.parquet(f"{scratch_dir}/src")
    target = rows.where("id < 40")
    for column, frame, count in (("d", M.lookback_filter(src, target, "d", 3), 14),
                                 ("t", M.lookback_filter(src, target, "t", 3), 14),
                                 ("t", M.high_water_filter(src, target, "t"), 10)):
        assert frame.count() == count
        pushed = frame._jdf.queryExecution().executedPlan().toString().split("PushedFilters:")[1].split("]")[0]
        assert "GreaterThan" in pushed and f"({column}," in pushed


def test_version_picks_read_only_needed_columns(spark, sf_dir):
    from costlens.plans import shop
    for job, unwanted in ((shop.customer_metrics, "order_status"), (shop.first_event_per_user_type, "event_properties")):
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert unwanted not in plan.split("ReadSchema:")[1].split(">")[0]


def test_mean_order_value_by_hand(spark):
    customers = spark.createDataFrame([(1, "a", None, None), (2, "b", None, None), (3, "c", None, None)],
                                      "customer_id long, customer_name string, email string, segment string")
    orders = spark.createDataFrame(
        [(1, Decimal(x), "completed", dt.date(2026, 12, 30)) for x in ("100.00", "80.00", "0.20")]
        + [(2, Decimal("-0.01"), "completed", dt.date(2026, 12, 31)), (2, Decimal("0.00"), "completed", dt.date(2026, 12, 1)),
           (3, Decimal("5.00"), "pending", dt.date(2026, 12, 1))],
        "customer_id long, order_total decimal(18,2), order_status string, order_date date")
    found = {r.customer_id: (r.total_orders, r.lifetime_value, r.avg_order_value, r.days_since_last_order)
             for r in mt.dim_customers(customers, orders).collect()}
    assert found == {1: (3, Decimal("180.20"), Decimal("60.07"), 2), 2: (2, Decimal("-0.01"), Decimal("-0.01"), 1),
                     3: (0, Decimal("0.00"), None, None)}
