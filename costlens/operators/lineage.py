"""Lineage impact analysis over node and edge tables of any size.

The closure is a breadth-first search written as DataFrame joins: each round
joins the current frontier to the edges, drops nodes already reached
(``left_anti``) and adds the rest at the next depth. Every level is written to
the shared storage folder and read back, which cuts the lineage of the plan so
round ``k`` does not re-run rounds ``1..k-1``. The loop runs once per graph
level; only the frontier's emptiness reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.sources.writer import drop_own_folder, new_location


def _oriented(edges: DataFrame, direction: str, parent: str, child: str) -> DataFrame:
    """Edges as (src, dst) for walking ``direction`` (downstream: parent -> child)."""
    pairs = edges.select(F.col(parent).alias("src"), F.col(child).alias("dst"))
    if direction == "upstream":
        pairs = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


#: A frontier with at most this many nodes (a count observed on the previous
#: write, so a proven bound) is broadcast: the edges are then joined map-side
#: and never shuffled.
BROADCAST_FRONTIER_ROWS = 2_000_000


def _next_level(frontier: DataFrame, known: DataFrame, edges: DataFrame,
                frontier_rows: int | None = None) -> DataFrame:
    """Nodes one edge beyond ``frontier`` that are not in ``known``.

    Candidates and known nodes meet in one aggregate (one shuffle with a
    map-side partial): a node is new when no known row carries it.
    """
    src = frontier.withColumnRenamed("node_id", "src")
    if frontier_rows is not None and frontier_rows <= BROADCAST_FRONTIER_ROWS:
        src = F.broadcast(src)
    candidates = (src.join(edges, "src")
                          .select(F.col("dst").alias("node_id"), F.lit(1).alias("fresh")))
    return (candidates.unionByName(known.select("node_id", F.lit(0).alias("fresh")))
                      .groupBy("node_id").agg(F.min("fresh").alias("fresh"))
                      .where(F.col("fresh") == 1).select("node_id"))


def _walk(seeds: DataFrame, pairs: DataFrame, max_depth: int | None, workdir: str,
          levels_per_write: int = 3) -> DataFrame:
    """Breadth-first levels stored as partitions ``depth=k`` of ``workdir``.

    The edges are de-duplicated and written once. Each round plans
    ``levels_per_write`` levels lazily on top of the stored ones (their
    repeated sub-plans share exchanges), writes them in one job and reads the
    folder back, which cuts the plan so it never grows with the graph depth.
    Per-level row counts come from an observation on that write, so no extra
    job checks for an empty frontier.
    """
    spark = seeds.sparkSession
    edges_path = f"{workdir}__edges"
    pairs.write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    seed_count = Observation("seeds")
    (seeds.select(F.col("node_id")).distinct().observe(seed_count, F.count(F.lit(1)).alias("n"))
          .write.mode("overwrite").parquet(f"{workdir}/depth=0"))
    frontier_rows = seed_count.get["n"]
    depth = 0
    while max_depth is None or depth < max_depth:
        reached = spark.read.parquet(workdir)
        known = reached.select("node_id")
        frontier = reached.where(F.col("depth") == depth).select("node_id")
        planned = []
        for _ in range(levels_per_write):
            if max_depth is not None and depth + len(planned) >= max_depth:
                break
            level = _next_level(frontier, known, edges, frontier_rows if not planned else None)
            planned.append(level.withColumn("depth", F.lit(depth + len(planned) + 1)))
            known = known.unionByName(level)
            frontier = level
        chunk = planned[0]
        for level in planned[1:]:
            chunk = chunk.unionByName(level)
        seen = Observation(f"levels-{depth}")
        counts = [F.count_if(F.col("depth") == depth + i + 1).alias(f"n{i}") for i in range(len(planned))]
        chunk.observe(seen, *counts).write.mode("append").partitionBy("depth").parquet(workdir)
        depth += len(planned)
        frontier_rows = seen.get[f"n{len(planned) - 1}"]
        if frontier_rows == 0:
            break
    # the de-duplicated edges were written by this walk and are not read again
    drop_own_folder(spark, edges_path)
    return spark.read.parquet(workdir).select("node_id", F.col("depth").cast("int"))


def lineage_closure(edges: DataFrame, seeds: Sequence[int] | DataFrame, direction: str = "downstream",
                    max_depth: int | None = None, parent: str = "parent_id",
                    child: str = "child_id", workdir: str | None = None) -> DataFrame:
    """Seeds plus every node upstream, downstream or ``both``, with the fewest
    edges from any seed as ``depth`` (seeds at 0).

    ``both`` is the union of the two directions keeping the smaller depth, so
    siblings (a parent's other children) are not included.
    """
    spark = edges.sparkSession
    if isinstance(seeds, DataFrame):
        seed_df = seeds.select(F.col(seeds.columns[0]).cast("bigint").alias("node_id"))
    else:
        schema = T.StructType([T.StructField("node_id", T.LongType())])
        seed_df = spark.createDataFrame([(int(s),) for s in seeds], schema)
    workdir = workdir or new_location(spark, "lineage")
    if direction == "both":
        down = _walk(seed_df, _oriented(edges, "downstream", parent, child), max_depth, workdir + "/down")
        up = _walk(seed_df, _oriented(edges, "upstream", parent, child), max_depth, workdir + "/up")
        return down.unionByName(up).groupBy("node_id").agg(F.min("depth").alias("depth"))
    if direction not in ("downstream", "upstream"):
        raise ValueError(f"direction must be upstream, downstream or both, not {direction!r}")
    return _walk(seed_df, _oriented(edges, direction, parent, child), max_depth, workdir)


def has_tag(tag: str, tags: str = "tags") -> Column:
    """Nodes that carry ``tag`` (exact text)."""
    return F.coalesce(F.array_contains(tags, tag), F.lit(False))


def in_folder(path: str, folder: str = "folder") -> Column:
    """Nodes in a folder or in any below it; ``mart`` does not match ``marts``."""
    return F.concat(F.col(folder), F.lit("/")).startswith(f"{path.strip('/')}/")


def select_nodes(nodes: DataFrame, include: Sequence[Column | DataFrame] = (), require: Sequence[Column | DataFrame] = (),
                 exclude: Sequence[Column | DataFrame] = (), key: str = "table_id") -> DataFrame:
    """Pick nodes by predicates and other sets, and combine them.

    The result is the union of the ``include`` sets (all nodes when empty),
    intersected with every ``require`` set, minus every ``exclude`` set. A set is
    a Column over ``nodes`` (schema, name prefix, :func:`has_tag`, :func:`in_folder`),
    or a DataFrame whose first column holds keys, such as a :func:`lineage_closure`.
    Predicates are tested in the scan of the nodes; only sets of keys need a join.
    """
    def member(sets: Sequence, found: DataFrame, mark: str) -> tuple[DataFrame, list[Column]]:
        tests = []
        for i, one in enumerate(sets):
            if isinstance(one, Column):
                tests.append(F.coalesce(one, F.lit(False)))
            else:
                name = f"__{mark}{i}"
                keys = one.select(F.col(one.columns[0]).alias(key)).distinct().withColumn(name, F.lit(True))
                found = found.join(keys, key, "left")
                tests.append(F.col(name).isNotNull())
        return found, tests

    found, included = member(include, nodes, "include")
    found, required = member(require, found, "require")
    found, excluded = member(exclude, found, "exclude")
    chosen = reduce(lambda a, b: a | b, included, F.lit(not included))
    chosen = reduce(lambda a, b: a & b, required, chosen)
    return found.where(reduce(lambda a, b: a & ~b, excluded, chosen)).select(*nodes.columns)


def state_diff(prev: DataFrame, curr: DataFrame, keys: Sequence[str],
               column_groups: dict[str, Sequence[str]]) -> DataFrame:
    """Label nodes of two snapshots ``new``, ``removed``, ``modified`` or ``unchanged``.

    ``column_groups`` names groups of compared columns (for instance body and
    config); a modified node lists the groups that changed. Comparison is
    NULL-safe, and struct or array columns compare as whole values.
    """
    p = prev.select(*keys, *[F.struct(*cols).alias(f"__p_{g}") for g, cols in column_groups.items()],
                    F.lit(True).alias("__in_p"))
    c = curr.select(*keys, *[F.struct(*cols).alias(f"__c_{g}") for g, cols in column_groups.items()],
                    F.lit(True).alias("__in_c"))
    j = p.join(c, list(keys), "full_outer")
    changed = [F.when(~F.col(f"__p_{g}").eqNullSafe(F.col(f"__c_{g}")), F.lit(g))
               for g in column_groups]
    groups = F.filter(F.array(*changed), lambda x: x.isNotNull())
    state = (F.when(F.col("__in_p").isNull(), "new")
              .when(F.col("__in_c").isNull(), "removed")
              .when(F.size(groups) > 0, "modified")
              .otherwise("unchanged"))
    return j.select(*keys, state.alias("state"),
                    F.when(state == "modified", groups)
                    .otherwise(F.array().cast("array<string>")).alias("changed_groups"))


#: What makes a node of the model project differ from its earlier deployment.
NODE_CODE = ("raw_code", "macro_code", "materialized", "schema_name")


def build_plan(manifests: DataFrame, edges: DataFrame) -> DataFrame:
    """The nodes that a build of only what changed must run, after the newest deployment.

    A node is ``new`` if the deployment before lacks it, ``modified`` if its code,
    materialization, schema or set of tags differ, and ``upstream`` if it is only reached
    from such nodes, along edges between nodes of the newest deployment. ``depth`` is the
    fewest edges from a changed node. Removed nodes are neither listed nor passed.
    """
    newest = [r[0] for r in manifests.select(F.unix_micros("deployed_at").alias("at")).where("at is not null")
                                     .distinct().orderBy(F.desc("at")).limit(2).collect()]
    tags = F.array_sort(F.array_distinct(F.coalesce("tags", F.array().cast("array<string>"))))

    def deployment(n: int) -> DataFrame:
        at = F.timestamp_micros(F.lit(newest[n])) if n < len(newest) else F.lit(None).cast("timestamp")
        return manifests.where(F.col("deployed_at") == at).dropDuplicates(["node_id"]).withColumn("tags", tags)

    current = deployment(0) if newest else manifests.limit(0)
    states = state_diff(deployment(1), current, ["node_id"], {"code": [*NODE_CODE, "tags"]})
    changed = states.where(F.col("state").isin("new", "modified")).select("node_id", "state")
    nodes = current.select("node_id", "node_name")
    inner = (edges.select("parent_id", "child_id")
                  .join(nodes.select(F.col("node_id").alias("parent_id")), "parent_id", "left_semi")
                  .join(nodes.select(F.col("node_id").alias("child_id")), "child_id", "left_semi"))
    reached = lineage_closure(inner, changed.select("node_id"))
    return (reached.join(nodes, "node_id").join(changed, "node_id", "left")
                   .select("node_id", "node_name", F.coalesce("state", F.lit("upstream")).alias("reason"), "depth"))


def all_above(edges: DataFrame, parent: str = "parent_id", child: str = "child_id") -> DataFrame:
    """Every node with every node above it, however far: (node_id, above_id), each pair once.

    Known pairs are joined with themselves, which doubles the distance covered, so a tree of
    any depth takes few joins. The size of the result is the number of such pairs: meant for
    category trees and parts of a graph, not for a whole lineage. A cycle ends too; its nodes
    are then above themselves.
    """
    spark = edges.sparkSession
    pairs = (edges.select(F.col(child).alias("node_id"), F.col(parent).alias("above_id"))
                  .where("node_id is not null and above_id is not null").distinct())
    count = -1
    while True:
        path = new_location(spark, "all_above")
        pairs.write.parquet(path)
        known = spark.read.schema(pairs.schema).parquet(path)
        before, count = count, known.count()  # from the files' footers
        if count == before or count == 0:
            return known
        further = known.withColumnRenamed("above_id", "via").join(
            known.select(F.col("node_id").alias("via"), "above_id"), "via")
        pairs = known.unionByName(further.select("node_id", "above_id")).distinct()


def stacked_views(relations: DataFrame, edges: DataFrame) -> DataFrame:
    """Views that read other views: how many views one read of them runs, itself included,
    and how many stored relations those read. Dropped relations are passed over."""
    live = (relations.where(F.col("deleted").isNull() & F.col("table_id").isNotNull()).groupBy("table_id")
                     .agg(F.max(F.coalesce(F.col("table_type") == "VIEW", F.lit(False))).alias("is_view")))
    views = live.where("is_view").select(F.col("table_id").alias("child_id"))
    reads = (edges.select("parent_id", "child_id").where("parent_id != child_id").distinct().join(views, "child_id")
                  .join(live.withColumnRenamed("table_id", "parent_id"), "parent_id"))
    beneath = all_above(reads.where("is_view"))
    runs = beneath.unionByName(beneath.select("node_id", F.col("node_id").alias("above_id"))).distinct()
    tables = reads.where("not is_view").select(F.col("child_id").alias("above_id"), "parent_id")
    read = runs.join(tables, "above_id").groupBy("node_id").agg(F.count_distinct("parent_id").alias("tables_read"))
    return (runs.groupBy("node_id").agg(F.count(F.lit(1)).alias("views_run")).join(read, "node_id", "left")
                .select(F.col("node_id").alias("table_id"), "views_run", F.coalesce("tables_read", F.lit(0)).alias("tables_read")))


def failing_tables(results: DataFrame, edges: DataFrame) -> DataFrame:
    """Tables with a check that fails now: how many do, since when, and how many edges
    upstream the nearest other failing table is (NULL: the fault starts here).

    A check fails since the first failure after its last result of another kind; skipped
    runs say nothing. One walk downstream from all failing tables at once gives every node
    its distance to the nearest, and a table asks its parents. The lineage has no cycles.
    """
    key, at = ["table_id", "check_name"], F.struct("started_at", "run_id")
    rows = (results.where(F.coalesce(F.col("status") != "skipped", F.lit(True)) & F.col("table_id").isNotNull())
                   .select(*key, "run_id", "started_at", F.coalesce(F.col("status").isin("fail", "error"), F.lit(False)).alias("fails"))
                   .dropDuplicates(["check_name", "run_id"]))
    fine = rows.where("not fails").groupBy(*key).agg(F.max(at).alias("last_fine")).alias("f")
    failing = (rows.where("fails").alias("r")
                   .join(fine, (F.col("r.table_id") == F.col("f.table_id")) & F.col("r.check_name").eqNullSafe(F.col("f.check_name")), "left")
                   .where(F.col("last_fine").isNull() | (F.struct("r.started_at", "r.run_id") > F.col("last_fine")))
                   .groupBy("r.table_id", "r.check_name").agg(F.min("started_at").alias("since")))
    path = new_location(results.sparkSession, "failing_tables")
    (failing.groupBy("table_id").agg(F.count(F.lit(1)).alias("failing_checks"), F.min("since").alias("failing_since"))
            .write.parquet(path))
    tables = results.sparkSession.read.parquet(path)
    reached = lineage_closure(edges.where("parent_id != child_id"), tables.select("table_id"))
    nearest = (edges.where("parent_id != child_id").join(reached.withColumnRenamed("node_id", "parent_id"), "parent_id")
                    .groupBy(F.col("child_id").alias("table_id")).agg((F.min("depth") + 1).alias("upstream_distance")))
    return tables.join(nearest, "table_id", "left").select("table_id", "failing_checks", "failing_since", "upstream_distance")
