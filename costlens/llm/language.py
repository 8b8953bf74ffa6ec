"""Language of a text by Bayesian fusion of several kinds of evidence.

Character n-grams give the likelihood of the text in each language. To it come the
language that the markup declares, the suffix of the address, and how the other texts
of the same host are written. How far the markup and the suffix can be trusted is
measured in the corpus itself, and a host with few texts leans on its domain, as a
domain with few texts leans on the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.subwords import word_ngrams
from costlens.llm.tables import plain_words, slices, stage, sum_by_text

NGRAMS, BITS = (1, 2, 3), 14
UNKNOWN = "und"
#: n-grams of one text overlap and repeat, so their joint likelihood counts only in part.
TEMPER = 0.15
#: Log-probability of an n-gram in a language without examples: no other evidence makes up for it.
NEVER = -1e6
#: Texts that the level above stands for in the priors of a host and of a domain.
LEAN = 20.0


def _counts(batches: Iterator[pa.RecordBatch], languages: Sequence[str]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(languages), 1 << BITS))
    for batch in slices(batches):
        offsets, codes, words = plain_words(batch.column("text"))
        word, bucket = word_ngrams(words, NGRAMS, BITS)
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        labels = np.array([languages.index(x) for x in batch.column("label").to_pylist()])
        for i in range(len(languages)):
            times = np.bincount(codes[labels[row] == i], minlength=len(words))
            total[i] += np.bincount(bucket, times[word], 1 << BITS)
    language, bucket = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(total[language, bucket])],
                                     ["language", "bucket", "times"])


def learn_ngrams(rows: DataFrame, languages: Sequence[str], per_language: int = 400) -> np.ndarray:
    """Log-probability of each hashed n-gram in each language, from at most
    ``per_language`` texts (columns key, text, label) that declare it. The last column
    is a language nobody knows, in which all n-grams are equally likely. A language that no
    text declares can't be told from others and is never the likeliest."""
    sample = None
    for language in languages:
        one = (rows.where(F.col("label") == language).select("key", "label")
                   .orderBy(F.xxhash64("key"), "key").limit(per_language))
        sample = one if sample is None else sample.unionByName(one)
    chosen = rows.join(F.broadcast(sample.distinct()), ["key", "label"]).select("text", "label")
    counts = np.full((1 << BITS, len(languages) + 1), 0.1)
    for r in (chosen.mapInArrow(partial(_counts, languages=list(languages)), "language long, bucket long, times double")
                    .groupBy("language", "bucket").agg(F.sum("times").alias("times")).collect()):
        counts[r["bucket"], r["language"]] += r["times"]  # at most 2 ** BITS rows for each language
    counts[:, -1] = 1
    table = np.log(counts / counts.sum(axis=0))
    table[:, (counts < 1).all(axis=0)] = NEVER
    return table


def _likelihoods(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=1 << 20):
        offsets, codes, words = plain_words(batch.column("text"))
        word, bucket = word_ngrams(words, NGRAMS, BITS)
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
        each = np.stack([np.bincount(word, column[bucket], len(words)) for column in table.T], axis=1) * real[:, None]
        total = TEMPER * sum_by_text(each[codes], offsets)
        held = sum_by_text(real[codes].astype(float), offsets).astype(np.int64)
        total -= total.max(axis=1, keepdims=True)
        lists = pa.ListArray.from_arrays(np.arange(0, total.size + 1, total.shape[1]).astype(np.int32), pa.array(total.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("evidence"), lists, pa.array(held)],
                                         ["key", "evidence", "likelihoods", "words"])


def _rates(rows: DataFrame, evidence: str, languages: Sequence[str]) -> DataFrame:
    """``evidence`` and log P(value | language) for each value that occurs, in order of ``languages``."""
    counts = rows.where(F.col(evidence).isNotNull()).groupBy(evidence).agg(
        *[F.sum((F.col("best") == x).cast("double")).alias(f"n{i}") for i, x in enumerate(languages)])
    totals = rows.where(F.col(evidence).isNotNull()).agg(
        *[F.sum((F.col("best") == x).cast("double")).alias(x) for x in languages]).first()
    return counts.select(evidence, F.array(*[F.log((F.col(f"n{i}") + 0.5) / ((totals[x] or 0) + 10))
                                             for i, x in enumerate(languages)]).alias(f"{evidence}_odds"))


def _priors(rows: DataFrame, languages: Sequence[str]) -> DataFrame:
    """``host`` and log P(language | host), smoothed by its domain and the corpus."""
    sums = [F.sum((F.col("best") == x).cast("double")).alias(f"n{i}") for i, x in enumerate(languages)]
    hosts = rows.groupBy("host", "domain").agg(*sums)
    corpus = hosts.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]).first()
    whole = sum(n or 0 for n in corpus) + len(languages)
    domains = hosts.groupBy("domain").agg(*[F.sum(f"n{i}").alias(f"d{i}") for i in range(len(languages))])
    own, above = (sum((F.col(f"{c}{i}") for i in range(len(languages))), F.lit(0.0)) for c in "nd")
    shares = []
    for i in range(len(languages)):
        domain = (F.col(f"d{i}") + LEAN * ((corpus[i] or 0) + 1) / whole) / (above + LEAN)
        shares.append(F.log((F.col(f"n{i}") + LEAN * domain) / (own + LEAN)))
    return hosts.join(domains, "domain").select("host", "domain", F.array(*shares).alias("prior"))


def detect(rows: DataFrame, languages: Sequence[str], key: str, text: str, markup: Column | None = None,
           suffix: Column | None = None, host: Column | None = None, domain: Column | None = None) -> DataFrame:
    """``key``, language, confidence and text_language (by the text alone) of every row.

    ``markup`` is the declared language, ``suffix`` the end of the address, ``host``
    and ``domain`` who serves the text; each may be missing or NULL and then counts
    for nothing. What a language looks like is learned from the texts that declare it, so
    one that no text declares is never found. A text without words, or unlike every one of
    ``languages``, is "und"; of two equally likely languages the first one counts. Texts may
    have any length.
    Repeated rows stay; an empty table gives no rows; other columns are ignored.
    """
    def given(value: Column | None) -> Column:
        return F.lit(None).cast("string") if value is None else F.nullif(F.lower(F.trim(value.cast("string"))), F.lit(""))

    languages = tuple(languages)
    code = F.regexp_extract(given(markup), "^[a-z]+", 0)
    source = rows.select(
        F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.struct(F.when(code != "", code).alias("markup"), given(suffix).alias("suffix"),
                 F.coalesce(given(host), F.lit("")).alias("host"),
                 F.coalesce(given(domain), given(host), F.lit("")).alias("domain")).alias("evidence"))
    kind, shape = (source.schema[c].dataType.simpleString() for c in ("key", "evidence"))
    table = learn_ngrams(source.select("key", "text", F.col("evidence.markup").alias("label")), languages)
    scored = source.mapInArrow(partial(_likelihoods, table=table),
                               f"key {kind}, evidence {shape}, likelihoods array<double>, words long")
    all_languages = F.array(*map(F.lit, (*languages, UNKNOWN)))
    best = all_languages[F.array_position("likelihoods", F.array_max("likelihoods")).cast("int") - 1]
    scored = stage(scored.select("key", "evidence.*", "likelihoods", "words",
                                 F.when(F.col("words") > 0, best).otherwise(UNKNOWN).alias("best")), "language_likelihoods")

    joined = (scored.join(stage(_rates(scored, "markup", languages), "markup_rates"), "markup", "left")
                    .join(stage(_rates(scored, "suffix", languages), "suffix_rates"), "suffix", "left")
                    .join(stage(_priors(scored, languages), "host_priors"), ["host", "domain"], "left"))
    none = F.array(*[F.lit(0.0)] * len(languages))
    parts = [F.coalesce(c, none) for c in ("markup_odds", "suffix_odds", "prior")]
    odds = [F.col("likelihoods")[i] + sum(p[i] for p in parts) for i in range(len(languages))]
    # the unknown language has no hosts or markup of its own: it gets the mean of the others' evidence
    unknown = F.col("likelihoods")[len(languages)] + F.lit(float(np.log(0.01))) + sum(
        F.aggregate(p, F.lit(0.0), lambda a, b: a + b) / len(languages) for p in parts[:2])
    fused = joined.select("key", "words", "best", F.array(*odds, unknown).alias("odds"))
    top = F.array_max("odds")
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + F.exp(b - F.array_max("odds")))
    known = F.col("words") > 0
    return fused.select(
        F.col("key").alias(key),
        F.when(known, all_languages[F.array_position("odds", top).cast("int") - 1]).otherwise(UNKNOWN).alias("language"),
        F.when(known, 1 / total).otherwise(0.0).alias("confidence"), F.col("best").alias("text_language"))
