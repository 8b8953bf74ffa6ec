"""The corpus jobs: each applies one operator to a whole table under ``base_dir``.

Every function takes (spark, base_dir), where ``base_dir`` holds one Parquet
dataset per table, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import (
    fingerprints, language, leaks, line_runs, neighbours, packing, phrases, quality, rules, secrets, surrogates, toxicity,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


LANGUAGES = ("de", "en", "es", "fr")

#: Markup and code of a web page that is no text.
_MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page from its text, declared language, address and host."""
    host = F.regexp_extract("url", r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)
    pages = _table(spark, base_dir, "pages").select(
        "page_id", F.regexp_replace("html", _MARKUP, " ").alias("text"), host.alias("host"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z-]+)", 1).alias("markup"))
    return language.detect(pages, LANGUAGES, "page_id", "text", markup=F.col("markup"),
                           suffix=F.substring_index("host", ".", -1), host=F.col("host"),
                           domain=F.substring_index("host", ".", -2))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, sources mixed in corpus proportions.

    ``TOKENIZER_DIR`` names the folder of the tokenizer definition.
    """
    pieces = packing.pack(_table(spark, base_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def _fold(key: str, folds: int, held: int):
    """True for the rows of a reproducible fold that training never sees."""
    return F.crc32(F.col(key).cast("string")) % folds == held


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the quality labels."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = quality.fit(docs, labels.where(~_fold("doc_id", 4, 2)), "quality")
    return quality.score(docs, model).select(
        "doc_id", _fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the toxicity labels.

    ``flagged`` applies the cut of the document's language instead of the common 0.7.
    """
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    network = toxicity.fit(docs, labels.where(~_fold("doc_id", 3, 1)), "toxic")
    return toxicity.score(docs, network).select(
        "doc_id", _fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "flagged")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = fingerprints.near_copies(_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest embeddings by cosine for every fiftieth vector, out of all vectors."""
    return neighbours.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document; sources are the owners, documents their repositories.

    ``n_live`` counts findings that few sources share, ``n_examples`` widely copied ones.
    """
    found = secrets.find_secrets(_table(spark, base_dir, "documents"), "source", "doc_id")

    def count(condition):
        return F.size(F.filter("findings", condition)).cast("long")

    def of_kind(kind):
        return lambda f: f["kind"] == kind

    def written(findings):
        return F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(
            ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))))

    named = F.filter("findings", lambda f: f["kind"].isin(*secrets.NAMED))
    return found.select(
        "doc_id", *[count(of_kind(kind)).alias(f"n_{kind}") for kind in secrets.NAMED],
        F.sha2(written(named), 256).alias("base_sha256"), written("findings").alias("spans"),
        count(lambda f: f["live"]).alias("n_live"), count(lambda f: ~f["live"]).alias("n_examples"))


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by consistent stand-ins.

    ``SURROGATE_KEY`` in the environment keys the stand-ins; set it outside of trials.
    """
    return surrogates.replace_personal_data(_table(spark, base_dir, "documents"),
                                            os.environ.get("SURROGATE_KEY", "trial"))


def documents_without_repeated_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the line runs of 40 words or more that an earlier one holds."""
    return line_runs.remove_repeated_runs(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item they hold."""
    return leaks.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def phrases_that_belong_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest word pairs and triples of every language in the documents."""
    return phrases.collocations(_table(spark, base_dir, "documents"))


def documents_by_quality_rules(spark: SparkSession, base_dir: str, policy: str = "web-2") -> DataFrame:
    """Measurements of every document, the rules it fails as bits, and the policy's verdict.

    base_failed is the verdict of the basic policy, which every later one includes.
    """
    judged = rules.ledger(_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         rules.fails(rules.POLICIES["basic"]).alias("base_failed"),
                         (~rules.fails(rules.POLICIES[policy])).alias("kept"), "failures")
