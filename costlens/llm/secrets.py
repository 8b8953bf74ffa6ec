"""Credentials in text, judged by who else in the corpus owns a copy.

Patterns find candidates. A value that many owners share is an example copied from
documentation; a value known to one owner looks live. Only hashes of the values leave
the documents. Strings that merely look random count as findings when their ownership
says so, in addition to those that a pattern names outright.

Everything is built-in functions: the text is read once, and what follows works on
positions and hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from costlens.llm.tables import stage

#: Kinds of findings in the order in which they are reported, with their patterns.
#: The first three are reported wherever they match.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{28,}+",
}
NAMED = ("assign", "access", "hex")


def _value(kind: str, match: Column) -> Column:
    """The credential within a match; NULL drops the match."""
    if kind == "assign":
        value = F.regexp_extract(match, PATTERNS[kind], 2)
        return F.when(F.length(value) >= 6, value)
    if kind == "opaque":
        mixed = match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
        return F.when(mixed, match)
    return match


def _candidates(rows: DataFrame) -> DataFrame:
    """Matches of every kind as arrays of (characters since the last match, length, hash)."""
    found = rows.withColumns({f"{kind}_found": F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
                              for kind, pattern in PATTERNS.items()})

    def hits(kind: str) -> Column:
        between = F.split("text", PATTERNS[kind], -1)
        pairs = F.zip_with(f"{kind}_found", between, lambda match, gap: F.struct(
            F.length(gap).alias("gap"), F.length(match).alias("size"), F.sha2(_value(kind, match), 256).alias("value")))
        return F.when(F.size(f"{kind}_found") > 0, pairs)

    return found.select("row", "key", "owner", "repository", *[hits(kind).alias(kind) for kind in PATTERNS])


def find_secrets(docs: DataFrame, owner: str, repository: str, key: str = "doc_id", text: str = "text",
                 shared: int = 3) -> DataFrame:
    """Findings of every document.

    Returns ``key`` and findings, an array of (start, kind, end, value, owners,
    repositories, live) by start, then kind. Positions count characters, ends are
    exclusive. A value with ``shared`` or more distinct owners is an example and not
    live. Opaque strings are findings only if live and not part of another finding.

    A NULL or empty text has no findings. NULL owners count as one owner. Repeated rows
    are reported once each and own a value once; an empty table gives no rows; other
    columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                       F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                       F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    marked = stage(_candidates(rows), "secret_candidates")

    upto = Window.partitionBy("row", "kind").orderBy("pos")
    spans = None
    for number, kind in enumerate(PATTERNS):
        one = marked.where(F.col(kind).isNotNull()).select(
            "row", "owner", "repository", F.lit(number).alias("kind"), F.posexplode(kind).alias("pos", "hit"))
        spans = one if spans is None else spans.unionByName(one)
    end = F.sum(F.col("hit.gap") + F.col("hit.size")).over(upto)
    spans = stage(spans.withColumn("end", end).where(F.col("hit.value").isNotNull())
                       .select("row", "owner", "repository", "kind", (F.col("end") - F.col("hit.size")).alias("start"), "end",
                               F.col("hit.value").alias("value")), "secret_spans")

    owned = (spans.groupBy("value", "owner", "repository").count()
                  .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
                  .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = spans.join(owned, "value").withColumn("live", F.col("owners") < shared)

    covered = F.max(F.when(F.col("kind") < len(NAMED), F.col("end"))).over(
        Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0))
    names = F.array(*map(F.lit, PATTERNS))
    kept = (judged.withColumn("covered", F.coalesce(covered, F.lit(0)))
                  .where((F.col("kind") < len(NAMED)) | (F.col("live") & (F.col("end") > F.col("covered")))))
    findings = kept.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind", "end", "value", "owners", "repositories", "live"))).alias("findings"))
    named = F.transform("findings", lambda f: f.withField("kind", names[f["kind"]]))
    return (marked.select("row", F.col("key").alias(key)).join(findings, "row", "left")
                  .select(key, F.coalesce(named, F.array().cast(
                      "array<struct<start:bigint,kind:string,end:bigint,value:string,owners:bigint,"
                      "repositories:bigint,live:boolean>>")).alias("findings")))
