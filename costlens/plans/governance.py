"""Jobs for lineage impact, model selection, catalog diffs, query tags and data
check suites: ``job(spark, base_dir, ...)`` returning a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import to_instant
from costlens.operators import lineage as lg
from costlens.operators import quality as qc
from costlens.operators import tags as tg
from costlens.operators.quality import Check
from costlens.operators.windows import top_per_group
from costlens.plans.shop import ACCEPTED_ORDER_STATUSES
from costlens.sources.tables import read_table


def lineage_closure(spark, base_dir, seeds=(1, 2, 3, 4, 5), direction="downstream",
                    max_depth=None) -> DataFrame:
    """Seeds plus every relation downstream (or upstream, or both) with the
    shortest depth, over the deduplicated lineage edges."""
    edges = read_table(spark, base_dir, "model_edges")
    return lg.lineage_closure(edges, list(seeds), direction, max_depth)


def select_nodes(spark, base_dir, schemas=("MARTS",), name_prefix="FCT_",
                 exclude_types=("VIEW",)) -> DataFrame:
    """Undeleted relations in any of ``schemas`` or named with ``name_prefix``,
    excluding the listed table types."""
    nodes = read_table(spark, base_dir, "relation_catalog").where(F.col("deleted").isNull())
    nodes = nodes.select("table_id", "table_catalog", "table_schema", "table_name", "table_type")
    include = [F.col("table_schema").isin(list(schemas)), F.col("table_name").startswith(name_prefix)]
    exclude = [F.col("table_type").isin(list(exclude_types))]
    return lg.select_nodes(nodes, include=include, exclude=exclude)


def state_diff(spark, base_dir, cutoff="2026-10-01") -> DataFrame:
    """Compare the catalog as it stood at ``cutoff`` with the catalog now.

    A snapshot holds the objects created before its time and not yet dropped;
    each (catalog, schema, name) keeps its newest version. Objects are labelled
    new, removed, modified (body = columns, config = type) or unchanged.
    """
    cat = read_table(spark, base_dir, "relation_catalog")
    at = F.lit(to_instant(cutoff))
    keys = ["table_catalog", "table_schema", "table_name"]
    prev = cat.where((F.col("created") < at) & (F.col("deleted").isNull() | (F.col("deleted") >= at)))
    curr = cat.where(F.col("deleted").isNull())
    newest = [F.col("created").desc(), F.col("table_id").desc()]
    prev = top_per_group(prev, keys, newest)
    curr = top_per_group(curr, keys, newest)
    groups = {"body": ["columns"], "config": ["table_type"]}
    return lg.state_diff(prev, curr, keys, groups)


def select_project_nodes(spark, base_dir, tag="critical", folder="marts", downstream_of="staging",
                         exclude_materialized=("ephemeral",)) -> DataFrame:
    """Nodes of the newest deployment that carry ``tag`` or lie in ``folder``, and depend on
    any node in the folder ``downstream_of``; nodes that build nothing are left out."""
    manifests = read_table(spark, base_dir, "model_manifests")
    newest = manifests.agg(F.max(F.unix_micros("deployed_at"))).first()[0]
    nodes = manifests.where(F.unix_micros("deployed_at") == newest).dropDuplicates(["node_id"]).select(
        "node_id", "node_name", "folder", "materialized", "tags")
    below = lg.lineage_closure(read_table(spark, base_dir, "model_edges"), nodes.where(lg.in_folder(downstream_of)).select("node_id"))
    return lg.select_nodes(nodes, include=[lg.has_tag(tag), lg.in_folder(folder)], require=[below.where("depth > 0")],
                           exclude=[F.col("materialized").isin(list(exclude_materialized))], key="node_id")


def ci_build_plan(spark, base_dir) -> DataFrame:
    """What a change-only build must run: nodes changed by the newest deployment, and
    everything downstream of them."""
    return lg.build_plan(read_table(spark, base_dir, "model_manifests"), read_table(spark, base_dir, "model_edges"))


def stacked_views(spark, base_dir) -> DataFrame:
    """Views on top of views, with how many views and tables a read of each one touches."""
    return lg.stacked_views(read_table(spark, base_dir, "relation_catalog"), read_table(spark, base_dir, "model_edges"))


def failing_tables(spark, base_dir) -> DataFrame:
    """Tables whose data checks fail now, since when, and how far upstream another one fails."""
    return lg.failing_tables(read_table(spark, base_dir, "check_results"), read_table(spark, base_dir, "model_edges"))


def build_tag(spark, base_dir, project="shop_analytics", target="prod", invocation_id=None,
              full_refresh=False) -> DataFrame:
    """The JSON tag each model run would carry, for every undeleted model.

    Materialization follows the relation type: views are views, transient
    tables are built incrementally, other tables are tables. All models of one
    build share its invocation id; without one, a fresh id is drawn once for
    the whole build (a per-row ``uuid()`` would give every model its own).
    """
    rel = read_table(spark, base_dir, "relation_catalog").where(F.col("deleted").isNull())
    materialized = (F.when(F.col("table_type") == "VIEW", "view")
                     .when(F.col("table_type") == "TRANSIENT", "incremental")
                     .otherwise("table"))
    invocation = F.lit(invocation_id or str(uuid.uuid4()))
    tag = tg.build_tag(F.lower("table_name"), materialized, F.lit(project), F.lit(target),
                       invocation, F.lit(bool(full_refresh)))
    return rel.select("table_id", "table_schema", "table_name", tag.alias("query_tag"))


#: Declared checks of the order and customer feeds, with their tags.
SHOP_CHECKS = {
    "shop_orders": [
        Check("unique_order_id", "unique", "order_id", ("orders", "keys")),
        Check("not_null_customer_id", "not_null", "customer_id", ("orders", "nulls"),
              severity="warn"),
        Check("not_null_order_date", "not_null", "order_date", ("orders", "nulls")),
        Check("relationship_customer_id", "relationship", "customer_id", ("orders", "keys"),
              parent="shop_customers", parent_field="customer_id"),
        Check("accepted_order_status", "accepted_values", "order_status", ("orders", "values"),
              values=ACCEPTED_ORDER_STATUSES),
    ],
    "shop_customers": [
        Check("not_null_customer_id", "not_null", "customer_id", ("customers", "nulls")),
        Check("not_null_email", "not_null", "email", ("customers", "nulls"), severity="warn"),
    ],
}


def check_suite(spark, base_dir, tags=None) -> DataFrame:
    """Run the tagged shop checks and report failures and status per check."""
    tables = {"shop_orders": read_table(spark, base_dir, "shop_orders"),
              "shop_customers": read_table(spark, base_dir, "shop_customers")}
    return qc.check_suite(tables, SHOP_CHECKS, tags)


def check_incremental_builds(spark, base_dir, pattern="FCT_ORDERS", as_of="2027-01-01", days=7,
                             max_ratio=0.5) -> DataFrame:
    """Fail a model whose recent builds scan close to their maximum."""
    return qc.check_incremental(read_table(spark, base_dir, "query_history"), pattern, as_of, days,
                                max_ratio=max_ratio)


def summarize_results(spark, base_dir) -> DataFrame:
    """Per run of the data checks: passed, failed, skipped and warned checks, and which
    ones failed with what message. A run that repeats a result counts it once."""
    results = read_table(spark, base_dir, "check_results").dropDuplicates(["run_id", "check_name"])
    return qc.summarize_results(results.withColumn("message", F.concat_ws(": ", "check_name", "message")))
