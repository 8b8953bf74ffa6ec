"""Toxic text by a small convolutional network over hashed word embeddings.

A word's vector is the sum of two hashed ones, for the word and for its first letters,
so that unseen endings of a known stem are understood. Filters of several widths slide
over the word vectors of a text, each keeps its highest response (max pooling), and a
logistic layer turns these into a score. One toxic phrase therefore counts the same in
a short and in a very long text. Cuts are calibrated for each language, with the common
cut where a language has few labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.subwords import calibrate, hash_words, sigmoid
from costlens.llm.tables import labelled_sample, slices, split_words, training_texts

BITS = 15
WIDTHS = (1, 2, 3)
GAP = max(WIDTHS) - 1
#: The bucket of the blanks between texts; its vector stays zero.
BLANK = 0
#: Letters of a word that its stem bucket sees.
STEM = 4


@dataclass
class Network:
    """Word vectors, one (width, size, filters) kernel per width, their biases, the output layer."""

    words: np.ndarray
    kernels: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    shift: float = 0.0
    slope: float = 1.0
    cut: float = 0.7
    cuts: dict[str, float] = field(default_factory=dict)


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, in lower case and without marks, ``GAP`` blanks after
    each text; and the offsets of the texts.

    The upper bits are the word's bucket, the lower ``BITS`` that of its stem."""
    offsets, codes, words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, STEM), "-", "")
    buckets = np.maximum(hash_words(plain, BITS), BLANK + 1) << BITS | np.maximum(hash_words(stems, BITS), BLANK + 1)
    starts = offsets + GAP * np.arange(len(offsets))
    out = np.full(starts[-1], BLANK, np.int64)
    out[np.arange(len(codes)) + GAP * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = buckets[codes]
    return out, starts


def _vectors(words: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return words[buckets >> BITS] + words[buckets & (1 << BITS) - 1]


def _pooled(net: Network, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Highest response of every filter in each text, 0 at least.

    Only windows that begin at a word of the text count: one that begins in the blanks
    behind it would see the next text.
    """
    ends = np.maximum(starts[1:] - GAP, starts[:-1] + 1)
    spans, blank = np.stack([starts[:-1], ends], 1).ravel(), ends > starts[1:] - GAP
    used, codes = np.unique(buckets, return_inverse=True)
    vectors, parts = _vectors(net.words, used), []
    for kernel, bias in zip(net.kernels, net.biases):
        total = None
        for i, tap in enumerate(kernel):  # the response of a window is a sum over its places
            response = (vectors @ tap)[codes[i:len(codes) - GAP + i]]
            total = response if total is None else np.add(total, response, out=total)
        total += bias
        total = np.concatenate([total, np.zeros((GAP, total.shape[1]), np.float32)])
        top = np.maximum.reduceat(total, spans, axis=0)[::2]
        top[blank] = bias
        parts.append(np.maximum(top, 0))
    return np.concatenate(parts, axis=1)


def train(texts: list[np.ndarray], labels: np.ndarray, size: int = 10, filters: int = 6, epochs: int = 14,
          rate: float = 0.1, batch: int = 16, seed: int = 5) -> Network:
    """Fit the network to hashed texts (each ending in blanks) with adaptive gradient steps.

    Only the window that gives a filter its maximum gets a gradient, so a step
    changes a few word vectors.
    """
    random = np.random.default_rng(seed)
    net = Network(random.normal(0, 0.02, (1 << BITS, size)).astype(np.float32),
                  [random.normal(0, 0.4, (w, size, filters)).astype(np.float32) for w in WIDTHS],
                  [np.zeros(filters, np.float32) for _ in WIDTHS],
                  random.normal(0, 0.3, filters * len(WIDTHS)).astype(np.float32))
    net.words[BLANK] = 0
    seen = {id(x): np.full(x.shape, 1e-2, np.float32) for x in (net.words, net.out, *net.kernels, *net.biases)}

    def step(values: np.ndarray, slope: np.ndarray, at=slice(None)) -> None:
        squares = seen[id(values)]
        squares[at] += slope ** 2
        values[at] -= rate * slope / np.sqrt(squares[at])

    for _ in range(epochs):
        order = random.permutation(len(texts))
        for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
            lengths = [len(texts[i]) for i in chosen]
            words, starts = np.concatenate([texts[i] for i in chosen]), np.concatenate([[0], np.cumsum(lengths)])
            vectors = _vectors(net.words, words)
            tops, wheres = [], []
            for kernel, bias in zip(net.kernels, net.biases):
                n = len(words) - GAP
                total = sum(vectors[i:n + i] @ tap for i, tap in enumerate(kernel)) + bias
                where = np.array([a + np.argmax(total[a:max(b - GAP, a + 1)], axis=0)
                                  for a, b in zip(starts[:-1], starts[1:])])
                wheres.append(where)
                tops.append(np.take_along_axis(total, where, axis=0))
            pooled = np.maximum(np.concatenate(tops, axis=1), 0)
            error = (sigmoid(pooled @ net.out + net.shift) - labels[chosen]) / len(chosen)
            back = (error[:, None] * net.out) * (pooled > 0)
            step(net.out, error @ pooled)
            net.shift -= rate * float(error.sum())
            changes = np.zeros((0, size), np.float32)
            touched = np.zeros(0, np.int64)
            for k, (kernel, bias, where) in enumerate(zip(net.kernels, net.biases, wheres)):
                part = back[:, k * filters:(k + 1) * filters]
                taps = np.zeros_like(kernel)
                for i in range(len(kernel)):
                    taps[i] = np.einsum("df,dfs->sf", part, vectors[where + i])
                    changes = np.concatenate([changes, (part[..., None] * kernel[i].T[None]).reshape(-1, size)])
                    touched = np.concatenate([touched, words[where + i].ravel()])
                step(kernel, taps)
                step(bias, part.sum(0))
            touched = np.concatenate([touched >> BITS, touched & (1 << BITS) - 1])
            changes = np.concatenate([changes, changes])
            used, codes = np.unique(touched, return_inverse=True)
            total = np.zeros((len(used), size), np.float32)
            np.add.at(total, codes, changes)
            total[used == BLANK] = 0
            step(net.words, total, used)
    return net


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        buckets, starts = word_buckets(batch.column("text"))
        words = [buckets[a:b].astype("<u4").tobytes() for a, b in zip(starts[:-1], starts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("lang"), pa.array(words, pa.binary())],
                                         ["label", "lang", "words"])


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        lang: str = "lang", rows_per_class: int = 2000, max_chars: int = 200_000, cut: float = 0.7, least: int = 40) -> Network:
    """Train on at most ``2 * rows_per_class`` labelled texts and calibrate on a fifth of them.

    Texts of more than ``max_chars`` characters are scored, but teach nothing.

    The common cut lies at a score of ``cut``. A language with at least ``least``
    held-back examples gets a cut of its own; it is used only for flagging, never
    for the score.
    """
    chosen = labelled_sample(labels, label, key, rows_per_class)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                        F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"))
    rows = (training_texts(texts, chosen, max_chars).select("label", "lang", "text")
                 .mapInArrow(_examples, "label int, lang string, words binary").toPandas())
    rows = rows.sort_values(["words", "label", "lang"]).sample(frac=1, random_state=3)
    words = [np.frombuffer(w, "<u4").astype(np.int64) for w in rows["words"]]
    y, languages = rows["label"].to_numpy(), rows["lang"].to_numpy()
    held = np.arange(len(rows)) % 5 == 0
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        return Network(np.zeros((1 << BITS, 1), np.float32), [np.zeros((1, 1, 1), np.float32)],
                       [np.zeros(1, np.float32)], np.zeros(1, np.float32), cut=cut)
    used = ~held & np.array([len(w) > GAP for w in words])  # a text without words teaches nothing
    net = train([w for w, u in zip(words, used) if u], y[used])
    tests = [w for w, h in zip(words, held) if h]
    raw = np.concatenate([_pooled(net, w, np.array([0, len(w)])) for w in tests]) @ net.out
    net.slope, net.shift = calibrate(raw, y[held], cut)
    net.cut = cut
    for name in np.unique(languages):
        own = languages[held] == name
        if own.sum() >= least and len(set(y[held][own])) == 2:
            slope, shift = calibrate(raw[own], y[held][own], 0.5)
            net.cuts[name] = float(sigmoid(np.array(net.slope * -shift / slope + net.shift)))
    return net


def _score(batches: Iterator[pa.RecordBatch], net: Network) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=4 << 20):
        buckets, starts = word_buckets(batch.column("text"))
        score = sigmoid((_pooled(net, buckets, starts) @ net.out).astype(float) * net.slope + net.shift)
        cuts = np.array([net.cuts.get(x, net.cut) for x in batch.column("lang").to_pylist()])
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score), pa.array(score >= cuts)],
                                         ["key", "score", "flagged"])


def score(docs: DataFrame, net: Network, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``flagged`` (at or above its language's cut) of every text.

    A NULL or empty text has the score of a text without evidence; a NULL language
    uses the common cut. Repeated rows stay; an empty table gives no rows; other
    columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                       F.col(lang).cast("string").alias("lang"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(partial(_score, net=net), f"key {kind}, score double, flagged boolean")
                .withColumnRenamed("key", key))
