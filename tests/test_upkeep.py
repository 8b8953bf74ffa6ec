"""Views on views, failing tables, load gaps, size costs, deployments and category sales on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from costlens.operators import freshness as fr
from costlens.operators import lineage as lg
from costlens.operators import marts as mt
from tests.test_costs_and_plans import T0, table

EDGES = "parent_id long, child_id long"


def hours(n):
    return T0 + dt.timedelta(hours=n)


def test_all_above_covers_deep_trees_and_ends_on_cycles(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(None, 0), (3, 4)], EDGES)
    assert sorted(map(tuple, lg.all_above(chain).collect())) == [(c, p) for c in range(1, 21) for p in range(c)]
    loop = spark.createDataFrame([(1, 2), (2, 1)], EDGES)
    assert sorted(map(tuple, lg.all_above(loop).collect())) == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert lg.all_above(chain.limit(0)).count() == 0


def test_a_view_reached_twice_runs_once(spark):
    kinds = {1: "BASE TABLE", 2: "VIEW", 3: "VIEW", 4: "VIEW", 5: "VIEW", 6: "VIEW", 7: None, 8: "VIEW"}
    catalog = table(spark, "relation_catalog", [{"table_id": i, "table_type": k, "deleted": T0 if i == 6 else None} for i, k in kinds.items()])
    edges = spark.createDataFrame([(1, 2), (2, 3), (2, 4), (3, 5), (4, 5), (4, 5), (6, 8), (7, 3), (5, 7)], EDGES)
    found = {tuple(r) for r in lg.stacked_views(catalog, edges).collect()}
    assert found == {(3, 2, 2), (4, 2, 1), (5, 4, 2)}


def test_failing_since_the_last_other_result(spark):
    def check(table_id, name, *statuses):
        return [{"table_id": table_id, "check_name": f"{name}{table_id}", "run_id": i, "started_at": hours(i), "status": s}
                for i, s in enumerate(statuses)]

    rows = [*check(1, "a", "fail", "pass", "error", "skipped", "fail"), *check(1, "b", "pass", "pass", "pass", "fail"),
            *check(2, "a", "fail", "warn"), *check(3, "a", "fail", "fail"), *check(5, "a", "fail", "skipped")]
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 4), (4, 2), (3, 5), (3, 3)], EDGES)
    found = {tuple(r)[:2] + (r.failing_since.hour, r.upstream_distance)
             for r in lg.failing_tables(table(spark, "check_results", [*rows, rows[2]]), edges).collect()}
    assert found == {(1, 2, 2, None), (3, 1, 0, 2), (5, 1, 0, 1)}


def test_gaps_within_and_between_hours(spark):
    loads = [("often", hours(40 + m / 60)) for m in (0, 50, 61)] + [("rare", hours(h)) for h in (0, 12, 24.5, 48.5, 73)]
    found = {r.table_name: tuple(r)[1:] for r in fr.load_gaps(
        spark.createDataFrame([*loads, ("future", hours(90)), (None, hours(1))], "table_name string, end_time timestamp"),
        hours(73.5)).collect()}
    assert found["rare"] == pytest.approx((5, 2, 1, 0.5, 24.5))
    assert found["often"] == pytest.approx((3, 0, 1, 73.5 - 40 - 61 / 60 - 24, 73.5 - 40 - 61 / 60)) and len(found) == 2
    close = spark.createDataFrame([("t", hours(m / 60)) for m in (0, 50, 65)], "table_name string, end_time timestamp")
    assert fr.load_gaps(close, hours(70 / 60)).first().longest_gap == pytest.approx(50 / 60)


BUILD = {"query_type": "merge", "execution_status": "Success", "bytes_scanned": 10, "queued_overload_time": 500,
         "query_tag": '{"model": "m", "target": "prod", "is_incremental": true}'}


def test_a_line_counts_for_every_category_above(spark):
    day = dt.date(2026, 5, 17)
    lines = table(spark, "order_lines", [
        {"order_id": o, "line_item_number": i, "product_id": p, "quantity": 2, "unit_price": Decimal("1.50"), "discount_amount": d, "order_date": day}
        for i, (o, p, d) in enumerate([(1, 1, None), (1, 2, Decimal("0.25")), (2, 1, None), (2, 9, None), (3, None, None), (3, 3, None)])])
    products = table(spark, "product_catalog", [{"product_id": p, "category_id": c} for p, c in [(1, 11), (2, 12), (3, None), (1, 11)]])
    above = spark.createDataFrame([(11, 10), (12, 10), (11, 7), (12, 7), (10, 7)], "node_id long, above_id long")
    found = {r.category_id: (r.month, r.orders, r.quantity, r.net_total) for r in mt.monthly_category_sales(lines, products, above).collect()}
    first = day.replace(day=1)
    assert found == {11: (first, 2, 4, Decimal("6.00")), 12: (first, 1, 2, Decimal("2.75")), 10: (first, 2, 6, Decimal("8.75")),
                     7: (first, 2, 6, Decimal("8.75")), None: (first, 2, 6, Decimal("9.00"))}
