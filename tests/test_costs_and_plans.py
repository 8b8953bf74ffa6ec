"""Cost shares, tuning issues, unread relations and build plans on small made-up tables."""

import datetime as dt
import random

import pytest

from costlens.operators import lineage as lg
from costlens.operators import workload as wl
from costlens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 12, 20, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    """Rows given as dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_only_whole_names_are_read(spark):
    catalog = table(spark, "relation_catalog", [
        {"table_id": i, "table_catalog": "DB", "table_schema": "S", "table_name": name, "deleted": T0 if i == 5 else None}
        for i, name in enumerate(["A", "AB", "B", "C", "D", "A"])])
    texts = [("create_table_as_select", "create table db.s.a as select * from DB.S.AB join db.s.ab, db.s.b.x, x.db.s.c, db.s.d_"),
             ("MERGE", "merge into gone.s.t using Db.S.B; db.s.c"), ("MERGE", "merge into db.s.d using db.s.d"),
             ("SELECT", "select 1 from (db.s.a)"), ("SELECT", "select 'edb.s.d', db.s.d.'"), ("SELECT", "select \"db.s.c\""),
             ("INSERT", "insert into db.s.a select * from db.s.d"), ("SELECT", "select 1 from db.s.ab"), ("MERGE", None)]
    rows = [{"query_id": str(i), "query_type": kind, "query_text": text, "execution_status": "SUCCESS",
             "start_time": T0 + dt.timedelta(hours=i), "total_elapsed_time": 60_000} for i, (kind, text) in enumerate(texts)]
    rows += [rows[0], {**rows[3], "query_id": "failed", "execution_status": "FAIL"}]
    found = {r.table_id: tuple(r)[1:4] + (r.last_read and r.last_read.hour, r.unread)
             for r in wl.unread_models(table(spark, "query_history", rows), catalog).collect()}
    assert found == {0: (1, 1.0, 1, 3, False), 2: (1, 1.0, 0, None, True), 4: (1, 1.0, 0, None, True)}


def test_selection_combines_tags_folders_and_lineage(spark):
    nodes = spark.createDataFrame(
        [(1, "marts", ["a"]), (2, "marts/x", None), (3, "martsy", ["a", "b"]), (4, None, ["b"]), (5, "raw", ["b"]), (6, "raw", [])],
        "node_id long, folder string, tags array<string>")
    below = spark.createDataFrame([(2, 1), (3, 1), (3, 2), (4, 1), (9, 1)], "id long, depth int")

    def chosen(**sets):
        return sorted(r.node_id for r in lg.select_nodes(nodes, key="node_id", **sets).collect())

    assert chosen() == [1, 2, 3, 4, 5, 6]
    assert chosen(include=[lg.has_tag("b"), lg.in_folder("marts")]) == [1, 2, 3, 4, 5]
    assert chosen(include=[lg.has_tag("b"), lg.in_folder("marts/")], require=[below], exclude=[lg.has_tag("a")]) == [2, 4]
    assert chosen(include=[below], exclude=[below.where("id = 3")]) == [2, 4]


def plan(old, new, edges):
    """Search from every changed node, breadth first."""
    def same(a, b):
        return a[:4] == b[:4] and set(a[4] or ()) == set(b[4] or ())

    depth = {n: 0 for n in new if n not in old or not same(old[n], new[n])}
    changed, level = dict(depth), list(depth)
    while level:
        level = [c for c in dict.fromkeys(c for p, c in edges if p in level) if c in new and c not in depth]
        depth |= dict.fromkeys(level, max(depth.values()) + 1)
    return {(n, f"n{n}", ("modified" if n in old else "new") if n in changed else "upstream", d) for n, d in depth.items()}


@pytest.mark.parametrize("deployments", [1, 3])
def test_build_plan_on_a_graph_with_removed_nodes_and_cycles(spark, deployments):
    rng = random.Random(deployments)

    def node():
        return ("sql" + "x" * (rng.random() < .1), rng.choice([None, "macro"]) if rng.random() < .1 else None,
                "view", "S", rng.choice([None, [], ["a", "b"], ["b", "a", "a"]]) if rng.random() < .2 else ["a", "b"])

    versions = [{n: node() for n in range(60) if rng.random() < .9} for _ in range(deployments)]
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    rows = [{"node_id": n, "deployed_at": T0 + dt.timedelta(days=i), "node_name": f"n{n}", "raw_code": v[0], "macro_code": v[1],
             "materialized": v[2], "schema_name": v[3], "tags": v[4]} for i, nodes in enumerate(versions) for n, v in nodes.items()]
    found = lg.build_plan(table(spark, "model_manifests", [*rows, rows[-1]]),
                          spark.createDataFrame([*edges, edges[0]], "parent_id long, child_id long"))
    assert {tuple(r) for r in found.collect()} == plan(versions[-2] if deployments > 1 else {}, versions[-1], edges)
