"""Hashed character n-grams of words, and the calibration of a two-class score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _STEP
    return (mixed >> np.uint64(64 - bits)).astype(np.int32)


def hash_words(words: pa.Array, bits: int) -> np.ndarray:
    """A bucket below ``2 ** bits`` for each word, the same in every process."""
    word, bucket = word_ngrams(words, (), bits)
    out = np.zeros(len(words), np.int64)
    out[word] = bucket
    return out


def word_ngrams(words: pa.Array, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of distinct words: each word whole, and its n-grams of UTF-8 bytes.

    n-grams see a mark at either end of the word. Returns the word's index and the
    bucket (below ``2 ** bits``) of each feature, the whole words first.
    """
    marked = pc.binary_join_element_wise("\x02", words, "\x03", "")
    data = np.frombuffer(marked.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset:marked.offset + len(words) + 1] \
        if len(words) else np.zeros(1, np.int64)
    data, ends = data[ends[0]:ends[-1]].astype(np.uint64), (ends - ends[0]).astype(np.int64)
    word_of = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends))
    # polynomial hash of a whole word: positions count from its start
    place = np.arange(len(data)) - ends[word_of] if len(data) else np.zeros(0, np.int64)
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, _STEP, np.uint64), dtype=np.uint64)
    total = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[place], dtype=np.uint64)])
    found = [(np.arange(len(words), dtype=np.int32), _buckets(total[ends[1:]] - total[ends[:-1]], bits))]
    rolling, size = data.copy(), 1
    for wanted in sorted(sizes):
        while size < wanted:
            rolling = rolling[:-1] * _STEP + data[size:] + np.uint64(1)
            size += 1
        inside = word_of[:len(rolling)] == word_of[size - 1:]
        found.append((word_of[:len(rolling)][inside], _buckets(rolling[inside] + np.uint64(size), bits)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def calibrate(scores: np.ndarray, labels: np.ndarray, target: float) -> tuple[float, float]:
    """Slope and shift that turn raw scores into log-odds whose best cut lies at ``target``.

    The best cut has the highest mean of the two classes' accuracies; among equal
    cuts it is the middle one. The slope makes the spread between the class means
    six units, so that scores keep their order and don't saturate.
    """
    if len(np.unique(labels)) < 2:
        return 1.0, 0.0
    order = np.argsort(scores, kind="stable")
    ranked, ones = scores[order], labels[order]
    low_zero = np.concatenate([[0], np.cumsum(1 - ones)]) / max(1, (1 - ones).sum())
    low_one = np.concatenate([[0], np.cumsum(ones)]) / max(1, ones.sum())
    gain = low_zero - low_one
    best = np.flatnonzero(gain >= gain.max() - 1e-9)
    at = best[len(best) // 2]
    cut = (ranked[max(at - 1, 0)] + ranked[min(at, len(ranked) - 1)]) / 2
    spread = scores[labels == 1].mean() - scores[labels == 0].mean()
    slope = 6 / max(spread, 1e-6)
    return float(slope), float(np.log(target / (1 - target)) - slope * cut)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
