"""Phrases whose words belong together, mined by the sampling algorithm of Toivonen.

A phrase is frequent only if every phrase inside it is. A sample of the texts therefore
proposes phrases, and one pass over all texts counts these and their negative border:
the phrases that were not proposed although everything inside them was. If a phrase of
the border turns out frequent, longer ones around it may have been missed. A further pass
then counts just those, until no new frequent phrase turns up. The sample decides how
many passes there are, never what comes out.

These passes count hashes, since most of what they see is rare. A last one counts the
phrases themselves, of those that can be frequent, so chance matches of hashes do no harm.
Tasks test membership in a bit table of fixed size. There too a phrase can only seem to
be a member by chance: a table too small for its corpus costs time and no results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from costlens.llm.tables import slices, split_words, stage

_MIX = np.uint64(0xC2B2AE3D27D4EB4F)

#: What ends a piece of text; no phrase reaches across.
_PIECE_END = r"[.,;:!?\n-\r]+"

def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the bit table, whose length is a power of 2."""
    at = hashes >> np.uint64(64 - (len(bits) * 8 - 1).bit_length())
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Texts:
    """The words of texts of one language, and the phrases in them."""

    def __init__(self, lang: str, texts: pa.Array):
        self.offsets, codes, self.words = split_words(
            pc.replace_substring_regex(pc.ascii_lower(texts), _PIECE_END, " . "))
        self.codes = codes.astype(np.int64)
        seed = xxhash.xxh64_intdigest(lang)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words.to_pylist()),
                                  np.uint64, len(self.words))
        breaks = pc.index(self.words, ".").as_py()
        ends = np.union1d(np.flatnonzero(self.codes == breaks), self.offsets[1:])
        #: Words from each one to the end of its piece.
        self.left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(self.codes))
        self.left[self.codes == breaks] = 0

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For 1 to ``longest`` words: the size, where phrases begin, the hash of the phrase at
        every word, and those of one word less."""
        shorter = hashes = self.hashes[self.codes] & ~np.uint64(1)
        for size in range(1, longest + 1):
            if size > 1:
                last = np.roll(self.hashes[self.codes], 1 - size)
                shorter, hashes = hashes, (hashes ^ (hashes >> np.uint64(29))) * _MIX + last
                hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX & ~np.uint64(1)
            yield size, np.flatnonzero(self.left >= size), hashes, shorter

    def names(self, places: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words at ``places``."""
        return pc.binary_join_element_wise(*[self.words.take(pa.array(self.codes[places + k])) for k in range(size)], " ")


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Texts]]:
    for batch in slices(batches):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            yield lang, _Texts(lang, batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))


def _count_hashes(batches: Iterator[pa.RecordBatch], longest: int, known: np.ndarray | None,
                  before: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """How often phrases occur, by hash; an odd hash marks one of ``longest`` words.

    Without ``known`` every phrase is counted. Otherwise a longer phrase needs both
    phrases of one word less inside it in ``known``, and what ``before`` admitted too was
    counted earlier.
    """
    for _, texts in _by_language(batches):
        for size, places, hashes, shorter in texts.phrases(longest):
            if size > 1 and known is not None:
                fits = _has(known, shorter)
                if before is not None:
                    old = _has(before, shorter)
                    places = places[~(old[places] & old[places + 1])]
                places = places[fits[places] & fits[places + 1]]
            elif before is not None:
                continue
            found, count = np.unique(hashes[places] | np.uint64(size == longest), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], ["hash", "count"])


def _count_phrases(batches: Iterator[pa.RecordBatch], longest: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often the phrases whose hashes are in ``frequent`` occur, and all words as size 0."""
    for lang, texts in _by_language(batches):
        for size, places, hashes, _ in texts.phrases(longest):
            total = len(places)
            places = places[_has(frequent, hashes[places])]
            counts = texts.names(places, size).value_counts()
            names, count = counts.field("values"), counts.field("counts")
            if size == 1:
                names, count = pa.concat_arrays([names, pa.array([""])]), pa.concat_arrays([count, pa.array([total])])
            sizes = np.full(len(names), size, np.int32)
            sizes[len(counts):] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names), pa.string()), pa.array(sizes), names, count],
                ["lang", "size", "phrase", "count"])


def _frequent_hashes(rows: DataFrame, least: int, longest: int, known: np.ndarray | None = None,
                     before: np.ndarray | None = None) -> DataFrame:
    """Hashes of phrases with ``least`` occurrences in all of ``rows``, written to a table."""
    found = rows.mapInArrow(partial(_count_hashes, longest=longest, known=known, before=before), "hash long, count long")
    return stage(found.groupBy("hash").agg(F.sum("count").alias("count")).where(F.col("count") >= least), "phrase_hashes")


def _bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """A table of 2 ** ``bits`` bits with one set per hash; at most an eighth of a byte per
    bit reaches the driver, however many phrases there are."""
    place = F.shiftrightunsigned("hash", 64 - bits)
    words = (hashes.select(F.shiftright(place, 6).alias("word"), F.expr("1L").alias("one"), (place % 64).cast("int").alias("bit"))
                    .select("word", F.expr("shiftleft(one, bit)").alias("bits"))
                    .groupBy("word").agg(F.bit_or("bits").alias("bits"))).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.astype("<i8").view(np.uint8)


def frequent_phrases(rows: DataFrame, least: int, longest: int, sample: float, bits: int) -> DataFrame:
    """Every phrase of 1 to ``longest`` words with ``least`` occurrences in its language, as
    (lang, size, phrase, count), and the number of all words as the phrase of size 0.

    ``rows`` has lang and text, neither NULL.
    """
    inside = F.col("hash") % 2 == 0
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(sample * 1_000_000))
    known = _bit_table(_frequent_hashes(drawn, max(2, int(least * sample)), longest).where(inside), bits)
    hashes = _frequent_hashes(rows, least, longest, known)
    frequent = _bit_table(hashes, bits)
    while (missed := _bit_table(hashes.where(inside), bits) & ~known).any():
        hashes = _frequent_hashes(rows, least, longest, known | missed, known)
        frequent |= _bit_table(hashes, bits)
        known |= missed
    counted = rows.mapInArrow(partial(_count_phrases, longest=longest, frequent=frequent),
                              "lang string, size int, phrase string, count long")
    return stage(counted.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
                        .where((F.col("count") >= least) | (F.col("size") == 0)), "phrases")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, inside_percent: int = 50, top: int = 2000,
                 sample: float = 0.1, bits: int = 26, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose words belong together.

    A phrase with a occurrences, cut into parts with l and r, scores
    floor(1000000 * a * a / (l * r)); its lowest cut counts, the earliest of equal ones. A
    phrase is left out if a longer one around it has ``inside_percent`` of its occurrences.
    Letters A to Z count in lower case. Phrases end at . , ; : ! ? and line breaks.

    Returns lang, rank, phrase, a, l, r, n (words in the language) and score, by score,
    occurrences and phrase. A NULL language counts as ``und``; NULL and empty texts have no
    words; repeated rows count each; an empty table gives no rows; other columns are ignored.
    ``sample`` is the share of texts that proposes phrases, ``bits`` sets the size of the bit
    table (2 ** bits); neither changes the result.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = frequent_phrases(rows, least, longest, sample, bits)
    words = F.split("phrase", " ")
    phrases = found.where("size > 1").withColumn("words", words)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "phrase", "words", F.col("count").alias("a"),
                          F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"))
    counts = found.where(F.col("size").between(1, longest - 1))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
                .join(counts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000 "
                   "div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
                .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))

    around = phrases.where("size > 2").select(
        "lang", "words", "count", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")).select(
        "lang", "words", "count", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = (around.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "count")
                    .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    kept = (best.join(around, ["lang", "phrase"], "left")
                .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    total = found.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(F.broadcast(total), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
