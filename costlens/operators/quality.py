"""Data-quality checks. Each check returns its violating rows: empty means pass.

Key checks (uniqueness, relationships) aggregate or anti-join with a
map-side partial, so a hot key costs one partial row per task. Row-level checks
of a suite are fused into one pass with ``count_if``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.columns import contains_ci, is_success, is_table_build
from costlens.operators.workload import recent_queries


def check_unique(df: DataFrame, cols: Sequence[str], count_name: str = "occurrences") -> DataFrame:
    """Key values (non-NULL) that occur in more than one row, with their counts."""
    keyed = df.where(F.lit(True))
    for c in cols:
        keyed = keyed.where(F.col(c).isNotNull())
    return (keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
                 .where(F.col(count_name) > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row."""
    keys = child.select(col).where(F.col(col).isNotNull()).distinct()
    parents = parent.select(F.col(field_name).alias(col))
    return keys.join(parents, col, "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Sequence,
                          count_name: str = "occurrences") -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive), with counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(col).agg(F.count(F.lit(1)).alias(count_name)))


def check_scoped(check, df: DataFrame, where: Column, *args, **kwargs) -> DataFrame:
    """Run ``check`` on the rows of ``df`` that meet ``where`` (e.g. recent rows).

    Other inputs of the check (such as the parent side of a relationship
    check) stay whole.
    """
    return check(df.where(where), *args, **kwargs)


def check_incremental(qh: DataFrame, pattern: str = "FCT_ORDERS", as_of="2027-01-01", days: int = 7,
                      runs: int = 10, min_runs: int = 3, max_ratio: float = 0.5,
                      dedup: bool = True) -> DataFrame:
    """Fail a model whose recent builds scan close to their maximum.

    Takes the newest ``runs`` successful table builds whose text contains
    ``pattern``; fails when there are at least ``min_runs`` and the mean over
    the maximum bytes scanned exceeds ``max_ratio``. Always one row.
    """
    rows = recent_queries(qh, as_of, days, is_success(), is_table_build(),
                          contains_ci("query_text", pattern), dedup=dedup)
    newest = rows.select("query_id", "start_time", "bytes_scanned") \
                 .orderBy(F.col("start_time").desc(), "query_id").limit(runs)
    g = newest.agg(F.count(F.lit(1)).alias("runs"),
                   (F.avg("bytes_scanned") / F.max("bytes_scanned")).cast("double").alias("ratio"))
    failed = (F.col("runs") >= min_runs) & F.coalesce(F.col("ratio") > max_ratio, F.lit(False))
    return g.select("runs", "ratio", failed.alias("failed"))


# ------------------------------------------------------------------ suites

@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is unique, not_null, relationship or accepted_values."""
    name: str
    kind: str
    column: str
    tags: tuple[str, ...] = ()
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    severity: str = "error"
    where: str | None = None
    extra: dict = field(default_factory=dict)


def check_suite(tables: dict[str, DataFrame], checks: dict[str, Sequence[Check]],
                tags: Sequence[str] | None = None) -> DataFrame:
    """Run every check carrying one of ``tags`` (all when ``None``).

    Returns one row per selected check: table, check, kind, failures and status
    (``pass``, or ``fail``/``warn`` by severity). Row-level checks on a table
    (not-null, accepted values) are fused into a single aggregate pass over it;
    key checks run as their own aggregate or anti join. The result is a handful
    of rows, one per check.
    """
    spark = next(iter(tables.values())).sparkSession
    wanted = set(tags) if tags else None
    parts = []
    for table, table_checks in checks.items():
        df = tables[table]
        chosen = [c for c in table_checks if wanted is None or wanted & set(c.tags)]
        fused = [c for c in chosen if c.kind in ("not_null", "accepted_values")]
        if fused:
            aggs = []
            for c in fused:
                scoped = F.expr(c.where) if c.where else F.lit(True)
                if c.kind == "not_null":
                    bad = F.col(c.column).isNull()
                else:
                    bad = F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(c.values))
                aggs.append(F.count_if(scoped & bad).alias(c.name))
            counts = df.agg(*aggs)
            stack = ", ".join(f"'{c.name}', `{c.name}`" for c in fused)
            parts.append(counts.selectExpr(f"stack({len(fused)}, {stack}) as (check_name, failures)")
                               .withColumn("table_name", F.lit(table)))
        for c in chosen:
            scoped_df = df.where(F.expr(c.where)) if c.where else df
            if c.kind == "unique":
                bad = check_unique(scoped_df, [c.column])
            elif c.kind == "relationship":
                bad = check_relationship(scoped_df, c.column, tables[c.parent], c.parent_field)
            else:
                continue
            parts.append(bad.agg(F.count(F.lit(1)).alias("failures"))
                            .select(F.lit(c.name).alias("check_name"), "failures")
                            .withColumn("table_name", F.lit(table)))
    meta_rows = [(table, c.name, c.kind, c.column, list(c.tags), c.severity)
                 for table, cs in checks.items() for c in cs
                 if wanted is None or wanted & set(c.tags)]
    meta_schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()), T.StructField("kind", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("severity", T.StringType()),
    ])
    meta = spark.createDataFrame(meta_rows, meta_schema)
    if not parts:
        return meta.withColumn("failures", F.lit(None).cast("bigint")) \
                   .withColumn("status", F.lit("skipped"))
    results = parts[0]
    for p in parts[1:]:
        results = results.unionByName(p)
    status = (F.when(F.col("failures") == 0, "pass")
               .when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return (results.join(meta, ["table_name", "check_name"])
                   .select("table_name", "check_name", "kind", "column_name", "tags",
                           F.col("failures").cast("bigint").alias("failures"), "severity",
                           status.alias("status")))


def summarize_results(results: DataFrame, run_col: str = "run_id", status_col: str = "status",
                      message_col: str = "message") -> DataFrame:
    """Per run: passed, failed (``error`` or ``fail``) and skipped counts, plus the
    failure messages in a stable order."""
    status = F.lower(F.col(status_col))
    is_failure = status.isin("error", "fail")
    return (results.groupBy(run_col)
                   .agg(F.count_if(status.isin("pass", "success")).alias("passed"),
                        F.count_if(is_failure).alias("failed"),
                        F.count_if(status == "skipped").alias("skipped"),
                        F.count_if(status == "warn").alias("warned"),
                        F.array_sort(F.collect_list(F.when(is_failure, F.col(message_col))))
                        .alias("failure_messages"))
                   .orderBy(run_col))
