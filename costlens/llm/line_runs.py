"""Repeated runs of lines: the first copy in the corpus stays, later ones are deleted.

A text is a sequence of line ids, and prefix doubling sorts all suffixes of all texts:
the rank of 2n lines follows from the ranks of its halves. Each round is a few joins, in
which Spark groups equal pairs of ranks, sorts the groups and numbers them in that order.
A group is an interval of the suffix array with a common prefix of that length. One that
holds a single suffix can't be part of a repeated run and leaves the search, so later
rounds only see what repeats.

The intervals that matter are those whose common prefix just reaches ``min_words`` words,
read forwards from every line and backwards to every line. Any longer repeated run is a
union of such. Their lengths lie between two rounds, and the ranks of two overlapping
halves identify them.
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

from costlens.llm.tables import slices, stage


def shortest_runs(words: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the shortest runs with ``min_words`` words from and to every
    line. ``words`` has the words in each line of all texts, which begin at ``offsets``."""
    total = np.concatenate([[0], np.cumsum(words)])
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    here = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + min_words)
    forward = end <= offsets[1:][text_of]
    start = np.searchsorted(total, total[1:] - min_words, "right") - 1
    backward = (start >= offsets[:-1][text_of]) & (total[1:] >= min_words)
    spans = np.unique(np.concatenate([np.stack([here[forward], end[forward]], 1),
                                      np.stack([start[backward], here[backward] + 1], 1)]), axis=0)
    return spans[:, 0], spans[:, 1]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with the halves of its 128-bit id and its number of words."""
    for batch in slices(batches):
        lists = pc.split_pattern(pc.fill_null(batch.column("text"), ""), "\n")
        offsets, lines = lists.offsets.to_numpy().astype(np.int64), pc.ascii_trim_whitespace(lists.flatten())
        offsets = offsets - offsets[0]
        words = np.where(pc.equal(lines, "").to_numpy(zero_copy_only=False), 0,
                         pc.list_value_length(pc.ascii_split_whitespace(lines)).to_numpy())
        digest = xxhash.xxh3_128_digest
        ids = np.frombuffer(b"".join([digest(x) for x in lines.to_pylist()]), np.int64).reshape(-1, 2)
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[:, 0]), pa.array(ids[:, 1]), batch.column("key").take(pa.array(row)),
             batch.column("text_id").take(pa.array(row)), pa.array((np.arange(len(lines)) - offsets[row]).astype(np.int32)),
             pa.array(words.astype(np.int32))], ["a", "b", "key", "text_id", "first", "words"])


def _pairs(batches: Iterator[pa.RecordBatch], size: int, min_words: int) -> Iterator[pa.RecordBatch]:
    """Runs of more than ``size`` and up to twice as many lines, named by the ranks of their
    first and last ``size`` lines: the shortest runs with enough words (``whole``), and the
    parts of longer ones that the next round needs."""
    for batch in batches:
        lines, ranked = batch.column("lines"), batch.column("ranked")
        numbers = lines.flatten().field("first").to_numpy()
        ends = lines.offsets.to_numpy() - lines.offsets[0].as_py()
        height = np.maximum.reduceat(numbers, ends[:-1]) + 1 if len(numbers) else np.zeros(0, np.int64)
        offsets = np.concatenate([[0], np.cumsum(height, dtype=np.int64)])
        words = np.full(offsets[-1], min_words, np.int64)  # lines found nowhere else end every run
        words[np.repeat(offsets[:-1], np.diff(ends)) + numbers] = lines.flatten().field("words").to_numpy()
        rank = np.full(offsets[-1] + 1, -1, np.int64)
        rank[np.repeat(offsets[:-1], pc.list_value_length(ranked).to_numpy())
             + ranked.flatten().field("first").to_numpy()] = ranked.flatten().field("rank").to_numpy()
        first, end = shortest_runs(words, offsets, min_words)
        length = end - first
        whole = (length > size) & (length <= 2 * size)
        # parts of longer runs: every start in [first, end - 2 * size]
        longer = length > 2 * size
        depth = np.zeros(offsets[-1] + 1, np.int64)
        np.add.at(depth, first[longer], 1)
        np.add.at(depth, end[longer] - 2 * size + 1, -1)
        part = np.flatnonzero(np.cumsum(depth) > 0)
        start = np.concatenate([first[whole], part])
        last = np.concatenate([end[whole], part + 2 * size]) - size
        a, b = rank[start], rank[last]
        kept = (a >= 0) & (b >= 0)
        start, last = start[kept], last[kept]
        row = np.searchsorted(offsets, start, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(a[kept]), pa.array(b[kept]), batch.column("key").take(pa.array(row)),
             batch.column("text_id").take(pa.array(row)), pa.array((start - offsets[row]).astype(np.int32)),
             pa.array((last + size - start).astype(np.int32)), pa.array((np.arange(len(kept)) < whole.sum())[kept])],
            ["a", "b", "key", "text_id", "first", "length", "whole"])


def _ranked(runs: DataFrame, name: str) -> DataFrame:
    """The runs that occur at several places, with their rank among all and whether an
    earlier place has the same."""
    place = F.struct("key", "text_id", "first")
    groups = (runs.groupBy("a", "b", "length").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                  .where("kept != last").orderBy("a", "b", "length")
                  .select("a", "b", "length", "kept", F.monotonically_increasing_id().alias("rank")))
    found = runs.join(groups, ["a", "b", "length"])
    return stage(found.select(*[c for c in runs.columns if c not in "ab"], "rank", (place != F.col("kept")).alias("later")), name)


def repeated_runs(rows: DataFrame, min_words: int) -> DataFrame:
    """Later copies of the shortest repeated runs with ``min_words`` words: text_id, first
    line and end. ``rows`` has key, text_id and text."""
    kind = rows.schema["key"].dataType.simpleString()
    lines = stage(rows.mapInArrow(_lines, f"a long, b long, key {kind}, text_id long, first int, words int"), "lines")
    found = _ranked(lines.withColumn("length", F.lit(1)), "ranked_lines")
    texts = stage(found.groupBy("text_id").agg(F.first("key").alias("key"), F.collect_set(F.struct("first", "words")).alias("lines")),
                  "repeated_lines")
    cuts = found.where(F.col("later") & (F.col("words") >= min_words)).select("text_id", "first", "length")
    size = 1
    while not found.isEmpty():
        ranked = found.where(F.col("length") == size).groupBy("text_id").agg(F.collect_set(F.struct("first", "rank")).alias("ranked"))
        runs = stage(texts.join(ranked, "text_id").mapInArrow(
            partial(_pairs, size=size, min_words=min_words),
            f"a long, b long, key {kind}, text_id long, first int, length int, whole boolean"), "line_runs")
        found = _ranked(runs, "ranked_runs")
        cuts = cuts.unionByName(found.where("whole and later").select("text_id", "first", "length"))
        size *= 2
    return cuts.select("text_id", "first", (F.col("first") + F.col("length")).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, runs in zip(batch.column("text"), batch.column("runs")):
            text, runs = text.as_py(), runs.as_py()
            count = 0
            if runs:
                lines = text.split("\n")
                depth = np.zeros(len(lines) + 1, np.int64)
                np.add.at(depth, [r["first"] for r in runs], 1)
                np.add.at(depth, [r["end"] for r in runs], -1)
                keep = np.cumsum(depth[:-1]) == 0
                text, count = "\n".join(x for x, k in zip(lines, keep) if k), int((~keep).sum())
            texts.append(text)
            removed.append(count)
        yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string()),
                                          pa.array(removed, pa.int32())], ["rest", "text", "removed_lines"])


def remove_repeated_runs(docs: DataFrame, min_words: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted, and removed_lines.

    A run is repeated if the same lines (white space at their ends aside) with
    ``min_words`` words or more follow each other elsewhere, in another text or earlier
    in the same one. The copy with the least key, then the first in its text, stays.
    All rows stay: a text that is a copy throughout becomes empty, a NULL or empty text
    remains as it is. Rows equal in key and text get the same result. Other columns are
    passed on, except that removed_lines replaces a column of that name.
    """
    text_id = F.xxhash64(key, text)
    rows = docs.select(F.col(key).alias("key"), text_id.alias("text_id"), F.col(text).cast("string").alias("text"))
    cuts = repeated_runs(rows, min_words).groupBy("text_id").agg(F.collect_set(F.struct("first", "end")).alias("runs"))
    others = [c for c in docs.columns if c not in (text, "removed_lines")]
    whole = docs.select(F.struct(*others).alias("rest"), F.col(text).cast("string").alias("text"), text_id.alias("text_id"))
    rest = whole.schema["rest"].dataType.simpleString()
    done = (whole.join(cuts, "text_id", "left").select("rest", "text", "runs")
                 .mapInArrow(_cut, f"rest {rest}, text string, removed_lines int"))
    return done.select(*[F.col("text").alias(text) if c == text else F.col("rest")[c].alias(c)
                         for c in docs.columns if c != "removed_lines"], "removed_lines")
