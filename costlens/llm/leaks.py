"""Benchmark passages inside documents, reworded ones included.

Documents are read as overlapping passages of words that the benchmark uses. A
randomised singular value decomposition of their TF-IDF matrix gives a latent space in
which passages close to a benchmark item are found by cosine. Each candidate is then
compared word by word: the longest common subsequence must cover most of the item, and
a reworded passage must also hold the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from costlens.llm.tables import plain_words, slices
from costlens.sources.writer import drop_own_folder, new_location

PASSAGE, STEP = 32, 16  # words
#: One comparison also covers the passages that start up to so many words later.
AHEAD = 64
RANK, SKETCH = 64, 80
#: Words that make up more than this share of the corpus carry no weight in the space,
#: unless an item needs them: the rarest words of each item, half of it, always have weight.
COMMON = 0.001
#: Characters of the items searched at once.
BLOCK_CHARS = 16 << 20
#: Cosines of passages and items worked out at once.
COSINES = 4 << 20

#: What is found of an item, the number of the item first.
FOUND = "item int, shared_words double, shared_answer double, word long"


@dataclass
class Space:
    """Benchmark items as word ids, the latent vector of every word, and of every item."""

    items: list[list[int]]
    answers: list[list[int]]
    words: np.ndarray
    vectors: np.ndarray
    near: float
    same: float
    reworded: float


def _to_ids(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array, width: str) -> Iterator[pa.RecordBatch]:
    """Each text as the ids of its words: 0 for a word the benchmark lacks."""
    for batch in slices(batches):
        offsets, codes, words = plain_words(batch.column("text"))
        ids = pc.fill_null(pc.add(pc.index_in(words, vocabulary), 1), 0).to_numpy(zero_copy_only=False).astype(width)
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)[codes]
        ids, offsets = ids[codes][real], np.concatenate([[0], np.cumsum(real)])[offsets]
        packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
            None, pa.py_buffer((offsets * ids.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))])
        yield pa.RecordBatch.from_arrays([batch.column("key"), packed], ["key", "ids"])


def _count(batches: Iterator[pa.RecordBatch], size: int, width: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            total += np.bincount(np.frombuffer(ids.as_buffer(), width), minlength=size)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["word", "times"])


def _sketch(batches: Iterator[pa.RecordBatch], weights: np.ndarray, width: str) -> Iterator[pa.RecordBatch]:
    """This partition's part of (passages' matrix)' x (passages' matrix) x (random matrix)."""
    random = _random(len(weights)) * weights[:, None]
    total = np.zeros((len(weights), SKETCH), np.float32)
    for batch in slices(batches, text="ids", size=2 << 20):
        texts = [np.frombuffer(ids.as_buffer(), width) for ids in batch.column("ids")]
        sizes, words = np.array([len(t) for t in texts]), np.concatenate(texts)
        passages = -(-sizes // PASSAGE)
        held = np.flatnonzero(weights[words])
        text = np.searchsorted(np.cumsum(sizes), held, "right")
        passage = (np.cumsum(passages) - passages)[text] + (held - (np.cumsum(sizes) - sizes)[text]) // PASSAGE
        words = words[held]
        for at in range(0, len(words), 1 << 17):
            part, rows = words[at:at + (1 << 17)], passage[at:at + (1 << 17)]
            heads = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            projected = np.add.reduceat(random[part], heads, axis=0)
            projected = projected[np.cumsum(np.concatenate([[0], rows[1:] != rows[:-1]]))]
            order = np.argsort(part, kind="stable")
            firsts = np.flatnonzero(np.concatenate([[True], np.diff(part[order].astype(np.int64)) != 0]))
            total[part[order][firsts]] += np.add.reduceat(projected[order], firsts, axis=0)
    used = np.flatnonzero(total.any(axis=1))
    values = pa.ListArray.from_arrays(np.arange(0, len(used) * SKETCH + 1, SKETCH).astype(np.int32),
                                      pa.array((total[used] * weights[used, None]).astype(np.float64).ravel()))
    yield pa.RecordBatch.from_arrays([pa.array(used), values], ["word", "part"])


def _random(size: int) -> np.ndarray:
    return np.random.default_rng(17).normal(size=(size, SKETCH)).astype(np.float32)


def word_weights(items: list[list[int]], counts: np.ndarray) -> np.ndarray:
    """The weight of every word from its count in the corpus (word 0 has none).

    A passage copied into many documents makes its own words common, so at least half of
    each item keeps its weight, rarest words first.
    """
    total = max(counts.sum(), 1)
    rare = counts <= max(COMMON * total, 20)
    used = rare.copy()
    for item in items:
        ids = np.array(item)
        if 2 * rare[ids].sum() < len(ids):
            ids = ids[np.lexsort((ids, counts[ids]))]
            used[ids[:(len(ids) + 1) // 2]] = True
    used[0] = False
    return np.where(used, np.log1p(total / (counts + 1)), 0).astype(np.float32)


class ItemMatrix:
    """The weighted word counts of all items, a row for each, without its zeros."""

    def __init__(self, items: list[list[int]], weights: np.ndarray):
        self.words, self.weights = np.concatenate([np.array(x) for x in items]), weights.astype(np.float64)[:, None]
        self.item = np.repeat(np.arange(len(items)), [len(x) for x in items])
        self.heads = np.flatnonzero(np.diff(self.item, prepend=-1))

    def times(self, right: np.ndarray) -> np.ndarray:
        right = right * self.weights
        return np.stack([np.add.reduceat(column[self.words], self.heads) for column in right.T], axis=1)

    def transposed_times(self, right: np.ndarray) -> np.ndarray:
        """The transposed matrix x ``right``."""
        return self.weights * np.stack([np.bincount(self.words, column[self.item], len(self.weights))
                                        for column in right.T], axis=1)


def leading_vectors(product: np.ndarray, random: np.ndarray) -> np.ndarray:
    """Leading singular directions of a matrix A from one product A'A x ``random``."""
    shift = 1e-6 * np.linalg.norm(product) + 1e-12
    product = product + shift * random
    small = random.T @ product
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    keep = values > values.max() * 1e-9
    left = np.linalg.svd(product @ (vectors[:, keep] / np.sqrt(values[keep])), full_matrices=False)[0]
    return left[:, :RANK]


def places(item: list[int]) -> dict[int, int]:
    """The places of each word of ``item``, as bits."""
    out: dict[int, int] = {}
    for i, word in enumerate(item):
        out[word] = out.get(word, 0) | 1 << i
    return out


def common_words(item: dict[int, int], size: int, text: list[int], least: int = 0) -> int:
    """Length of the longest common subsequence of an item (its ``places``) and a text, one
    machine operation for each word they share; 0 if it can't reach ``least``."""
    within = 0
    for word in item.keys() & set(text):
        within |= item[word]
    if within.bit_count() < least:
        return 0
    full = left = (1 << size) - 1
    for word in text:
        if word in item:
            match = item[word] & left
            left = ((left + match) | (left - match)) & full
    return size - left.bit_count()


def _latent(texts: list[np.ndarray], space: Space, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Latent vectors of all passages with weighted words, with their text and first word.

    A passage is two neighbouring blocks of ``STEP`` words; each text ends in an empty block.
    """
    sizes = np.array([len(t) for t in texts])
    blocks = -(-sizes // STEP) + 1
    first, ids = np.cumsum(blocks) - blocks, np.concatenate(texts)
    held = np.flatnonzero(weights[ids])
    text = np.searchsorted(np.cumsum(sizes), held, "right")
    block = first[text] + (held - (np.cumsum(sizes) - sizes)[text]) // STEP
    heads = np.flatnonzero(np.diff(block, prepend=-1))
    sums, count = np.zeros((blocks.sum() + 1, space.words.shape[1]), np.float32), np.bincount(block, minlength=blocks.sum() + 1)
    if len(heads):
        sums[block[heads]] = np.add.reduceat(space.words[ids[held]], heads, axis=0)
    own = np.ones(len(sums), bool)
    own[first + blocks - 1] = own[-1] = False
    start = np.flatnonzero(own[:-1] & (count[:-1] + count[1:] > 0))
    text = np.searchsorted(first, start, "right") - 1
    return sums[start] + sums[start + 1], text, (start - first[text]) * STEP


def _find(batches: Iterator[pa.RecordBatch], space: Space, weights: np.ndarray, width: str) -> Iterator[pa.RecordBatch]:
    longest = max(map(len, space.items))

    @cache
    def compared_words(i: int) -> tuple[dict[int, int], int, dict[int, int], int]:
        return places(space.items[i]), len(space.items[i]), places(space.answers[i]), len(space.answers[i])

    vectors = space.vectors.T.astype(np.float32)
    for batch in slices(batches, text="ids", size=2 << 20):
        texts, found = [np.frombuffer(ids.as_buffer(), width) for ids in batch.column("ids")], []
        compared: dict[tuple[int, int], float] = {}  # up to which word a text was compared with an item
        latent, text, begin = _latent(texts, space, weights)
        at_once = max(1, COSINES // len(space.items))
        for at in range(0, len(latent), at_once):
            part = latent[at:at + at_once]
            length = np.maximum(np.linalg.norm(part, axis=1), 1e-9)
            passage, item = np.nonzero(part @ vectors >= space.near * length[:, None])
            for p, i in zip((at + passage).tolist(), item.tolist()):
                row, word = int(text[p]), int(begin[p])
                if word <= compared.get((row, i), -1):
                    continue
                near = texts[row][max(0, word - longest):word + AHEAD + PASSAGE + longest].tolist()
                compared[row, i] = word + AHEAD
                words, size, answer_words, answer_size = compared_words(i)
                share = common_words(words, size, near, int(space.reworded * size)) / size
                if share >= space.reworded:
                    answer = common_words(answer_words, answer_size, near) / answer_size
                    if share >= space.same or answer >= space.same:
                        found.append((row, i, share, answer, word))
                        compared[row, i] = np.inf
        rows, item, shares, held, words = zip(*found) if found else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(rows, pa.int64())), pa.array(item, pa.int32()), pa.array(shares, pa.float64()),
             pa.array(held, pa.float64()), pa.array(words, pa.int64())],
            ["key", "item", "shared_words", "shared_answer", "word"])


def _blocks(benchmark: DataFrame, max_items: int) -> Iterator[list[Row]]:
    """The rows of ``benchmark`` in lists of bounded length and text size, one list at a time."""
    block, chars = [], 0
    for row in benchmark.toLocalIterator():
        block.append(row)
        chars += len(row["text"] or "") + len(row["answer"] or "")
        if len(block) >= max_items or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", answer: str | None = None, near: float = 0.45, same: float = 0.85,
               reworded: float = 0.65, max_items: int = 20_000) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns ``key``, ``item_key``, shared_words (the share of the item's words that the
    document has in order), shared_answer and word (where about). A passage counts if
    it shares ``same`` of the item, or ``reworded`` of it and ``same`` of the answer.
    The answer is the column ``answer``, or the last fifth of the item's text.

    A benchmark of any size is searched in blocks of ``max_items`` rows at most, each of
    which travels to every task and reads the documents once. Items without words and
    documents without text match nothing. Repeated rows are reported once each; an empty
    table on either side gives no rows; other columns are ignored.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).cast("string").alias("text"),
                             (F.col(answer).cast("string") if answer else F.lit(None).cast("string")).alias("answer"))
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    path = new_location(docs.sparkSession, "llm/leaks")
    found = docs.sparkSession.createDataFrame([], f"key {source.schema['key'].dataType.simpleString()}, {FOUND}")
    found = found.withColumn("item", F.col("item").cast(items.schema["item"].dataType))
    found.write.parquet(path)
    for block in _blocks(items, max_items):
        _search(source, block, items.schema["item"].dataType, near, same, reworded, path)
    return docs.sparkSession.read.schema(found.schema).parquet(path).select(
        F.col("key").alias(key), F.col("item").alias(item_key), "shared_words", "shared_answer", "word")


def _search(source: DataFrame, rows: list[Row], item_kind: DataType, near: float, same: float, reworded: float,
            path: str) -> None:
    """Add to the table at ``path`` what the documents hold of one block of items."""
    def words_of(values: list[str | None]) -> list[list[str]]:
        offsets, codes, words = plain_words(pa.array(values, pa.string()))
        names = words.to_pylist()
        return [[names[c] for c in codes[a:b] if names[c]] for a, b in zip(offsets[:-1], offsets[1:])]

    texts, answers = words_of([r["text"] for r in rows]), words_of([r["answer"] for r in rows])
    used = [i for i, t in enumerate(texts) if t]
    names = sorted({w for i in used for w in texts[i] + answers[i]})
    if not used:
        return
    spark, kind = source.sparkSession, source.schema["key"].dataType.simpleString()
    number = {w: i + 1 for i, w in enumerate(names)}
    items = [[number[w] for w in texts[i]] for i in used]
    ends = [[number[w] for w in answers[i]] or items[n][-max(1, len(items[n]) // 5):] for n, i in enumerate(used)]
    size, width = len(names) + 1, "<u2" if len(names) < 1 << 16 else "<u4"

    words = new_location(spark, "llm/benchmark_words")
    source.mapInArrow(partial(_to_ids, vocabulary=pa.array(names, pa.string()), width=width),
                      f"key {kind}, ids binary").write.parquet(words)
    ids = spark.read.schema(f"key {kind}, ids binary").parquet(words)
    counts = np.zeros(size)
    for r in (ids.mapInArrow(partial(_count, size=size, width=width), "word long, times long")
                 .groupBy("word").agg(F.sum("times").alias("times")).collect()):  # one row per benchmark word
        counts[r["word"]] = r["times"]
    weights = word_weights(items, counts)

    product = np.zeros((size, SKETCH))
    sums = [F.sum(F.col("part")[i]).alias(f"c{i}") for i in range(SKETCH)]
    for r in (ids.mapInArrow(partial(_sketch, weights=weights, width=width), "word long, part array<double>")
                 .groupBy("word").agg(*sums).collect()):
        product[r[0]] = r[1:]
    random = _random(size).astype(np.float64)
    own = ItemMatrix(items, weights)
    known = own.transposed_times(own.times(random))
    boost = max(np.linalg.norm(product, 2), 1) / max(np.linalg.norm(known, 2), 1e-9)
    basis = leading_vectors(product + boost * known, random)  # the items belong to the space
    vectors = own.times(basis)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    space = Space(items, ends, (basis * weights[:, None]).astype(np.float32), vectors, near, same, reworded)
    found = ids.mapInArrow(partial(_find, space=space, weights=weights, width=width), f"key {kind}, {FOUND}")
    numbered = spark.createDataFrame([(n, rows[i]["item"]) for n, i in enumerate(used)],
                                     StructType([StructField("item", IntegerType()), StructField("item_id", item_kind)]))
    found.join(F.broadcast(numbered), "item").select(
        "key", F.col("item_id").alias("item"), "shared_words", "shared_answer", "word").write.mode("append").parquet(path)
    drop_own_folder(spark, words)
