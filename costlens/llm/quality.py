"""Text quality from supervised subword embeddings.

Every word stands for itself and its character n-grams, each hashed to a learned
vector; a word that repeats the one before it adds a mark with a vector of its own. A document is the average of these vectors, and a softmax over it gives the
classes. Averaging and softmax are linear before the last step, so scoring needs one
number per hashed feature and reads each distinct word only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.subwords import calibrate, sigmoid, word_ngrams
from costlens.llm.tables import labelled_sample, slices, split_words, sum_by_text, training_texts

NGRAMS = (2, 3, 4)
BITS = 16

#: The bucket that marks a repeated word, and how many n-grams a mark weighs.
REPEAT, REPEAT_WEIGHT = 0, 16


def _repeats(offsets: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Marks per text, weighted: words equal to the word before them."""
    same = np.zeros(len(codes))
    same[1:] = codes[1:] == codes[:-1]
    same[offsets[:-1][offsets[:-1] < len(codes)]] = 0
    return REPEAT_WEIGHT * sum_by_text(same, offsets)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each text with their share of all its features."""
    for batch in slices(batches):
        offsets, codes, words = split_words(batch.column("text"))
        word, bucket = word_ngrams(words, NGRAMS, BITS)
        order = np.argsort(word, kind="stable")
        bucket, ends = bucket[order], np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])
        buckets, shares = [], []
        for start, end, marks in zip(offsets[:-1], offsets[1:], _repeats(offsets, codes)):
            used, times = np.unique(codes[start:end], return_counts=True)
            size = ends[used + 1] - ends[used]
            at = np.repeat(ends[used] - np.cumsum(size) + size, size) + np.arange(size.sum())
            total = np.bincount(bucket[at], np.repeat(times, size), 1 << BITS)
            total[REPEAT] = marks
            held = np.flatnonzero(total)
            buckets.append(held.astype("<u2").tobytes())
            shares.append((total[held] / max(total.sum(), 1)).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(buckets, pa.binary()),
                                          pa.array(shares, pa.binary())], ["label", "buckets", "shares"])


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], size: int = 12, epochs: int = 12,
          rate: float = 0.4, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Feature vectors and softmax weights by stochastic gradient descent.

    An example is (buckets, their shares, label). The step is divided by the sum of
    squared shares, so long texts with thousands of features learn as fast as short ones.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    weights = random.normal(0, 0.5, (size, 2)).astype(np.float32)
    steps, done = max(1, epochs * len(examples)), 0
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            buckets, shares, label = examples[i]
            now = rate * (1 - done / steps)
            done += 1
            if not len(buckets):
                continue
            mean = shares @ vectors[buckets]
            logits = mean @ weights
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            back = weights @ error
            weights -= now * 0.2 * np.outer(mean, error)
            vectors[buckets] -= (now / float(shares @ shares) * shares)[:, None] * back
    return vectors, weights


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        rows_per_class: int = 1500, max_chars: int = 200_000, cut: float = 0.7) -> tuple[np.ndarray, float]:
    """Log-odds of label 1 for each hashed feature, and a constant.

    Trains on at most ``2 * rows_per_class`` labelled texts of up to ``max_chars``
    characters (longer ones are scored, but teach nothing), a fifth of them held
    back to put the best cut between the classes at a score of ``cut``. Without
    examples of both labels every text scores 0.5.
    """
    chosen = labelled_sample(labels, label, key, rows_per_class)
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = (training_texts(texts, chosen, max_chars).select("label", "text")
                 .mapInArrow(_features, "label int, buckets binary, shares binary").toPandas())
    examples = [(np.frombuffer(b, "<u2").astype(np.int64), np.frombuffer(s, "<f4"), int(y))
                for y, b, s in rows.itertuples(index=False)]
    examples.sort(key=lambda e: (e[1].sum(), e[0].sum(), len(e[0]), e[2]))
    order = np.random.default_rng(3).permutation(len(examples))
    held, kept = [examples[i] for i in order[::5]], [examples[i] for n, i in enumerate(order) if n % 5]
    if len({e[2] for e in kept}) < 2 or len({e[2] for e in held}) < 2:
        return np.zeros(1 << BITS, np.float32), 0.0
    vectors, weights = train(kept)
    odds = vectors @ (weights[:, 1] - weights[:, 0])
    slope, shift = calibrate(np.array([s @ odds[b] for b, s, _ in held]), np.array([e[2] for e in held]), cut)
    return (slope * odds).astype(np.float32), shift


def _score(batches: Iterator[pa.RecordBatch], odds: np.ndarray, shift: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        offsets, codes, words = split_words(batch.column("text"))
        word, bucket = word_ngrams(words, NGRAMS, BITS)
        word, bucket = word[bucket != REPEAT], bucket[bucket != REPEAT]
        value = np.bincount(word, odds[bucket], len(words))
        count, marks = np.bincount(word, minlength=len(words)), _repeats(offsets, codes)
        mean = ((sum_by_text(value[codes], offsets) + marks * odds[REPEAT])
                / np.maximum(sum_by_text(count[codes], offsets) + marks, 1))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sigmoid(mean + shift))], ["key", "score"])


def score(docs: DataFrame, model: tuple[np.ndarray, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher: label 1 likelier) of every text.

    A NULL or empty text has the score of a text without evidence. Repeated rows
    stay; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(partial(_score, odds=model[0], shift=model[1]), f"key {kind}, score double")
                .withColumnRenamed("key", key))
