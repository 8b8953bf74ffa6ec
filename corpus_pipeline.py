"""From raw documents to packed training sequences.

``run(spark, base_dir)`` applies ``STAGES`` in order to the table ``documents`` under
``base_dir``. A stage is a function of (spark, docs, base_dir); all but the last return
the columns of ``documents``. Every result is written to shared storage and read back,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import fingerprints, language, leaks, line_runs, packing
from costlens.llm.queries import LANGUAGES
from costlens.llm.tables import stage


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``. These are written first: then Spark knows
    their size, and a short list needs no shuffle of the texts."""
    return docs.join(stage(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def _once(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per id. Only rows whose id is repeated are shuffled."""
    repeated = stage(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    return _without(docs, repeated).unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in none of the known languages, among them those without words."""
    found = language.detect(docs, LANGUAGES, "doc_id", "text", markup=F.col("lang"), host=F.col("source"))
    return _without(docs, found.where(F.col("language") == language.UNKNOWN))


def first_copies_of_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete repeated runs of lines but for their first copy, and documents of which
    nothing is left; n_chars follows the text."""
    cleaned = line_runs.remove_repeated_runs(docs)
    changed = F.col("removed_lines") > 0
    cleaned = cleaned.where(~changed | F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(
        docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies, and one row of it."""
    docs = _once(docs)
    return _without(docs, fingerprints.near_copies(docs).where("doc_id != component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return _without(docs, leaks.find_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sequences of 2048 tokens with the sources mixed in corpus proportions."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", known_language),
    ("line_dedup", first_copies_of_lines),
    ("simhash_dedup", one_of_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of all documents under ``base_dir`` that pass the stages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, base_dir), f"corpus_{name}")
    return docs
