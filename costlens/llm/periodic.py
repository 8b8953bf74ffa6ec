"""Periodic runs: stretches of text in which the same words come round again and again.

The suffixes of a text in sorted order, with the length of the prefix that neighbours
share, form a tree of intervals. Worked through from the longest shared prefixes down,
every node holds the places of one repeated passage, each classed by the word to its
left. Two places from different children with different left words are a maximal pair:
the passage can't be extended on either side. If such a pair lies at a distance of a
small part of the passage, its copies overlap and the stretch they cover is exactly one
run, whose period is the distance. Nothing has to be extended or checked afterwards.

Places so close to each other follow at equal steps, so the nearest ones of a node
suffice, and nodes keep their places in text order instead of one list per left word.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import slices, split_words

_MIX = np.uint64(0x9E3779B97F4A7C15)

#: Places of a node that stand in one list; adding one moves no more than these.
_BLOCK = 2000


class _Places:
    """Word numbers in ascending order, in blocks, so that adding to a long list is cheap."""

    def __init__(self, first: int):
        self.blocks, self.tops, self.size = [[first]], [first], 1

    def __iter__(self):
        for block in self.blocks:
            yield from block

    def around(self, place: int) -> tuple[int | None, int | None]:
        """The nearest places before and after one that is not in the list."""
        at = bisect_left(self.tops, place)
        if at == len(self.blocks):
            return self.tops[-1], None
        block = self.blocks[at]
        i = bisect_left(block, place)
        return (block[i - 1] if i else self.tops[at - 1] if at else None), block[i]

    def add(self, place: int) -> None:
        at = min(bisect_left(self.tops, place), len(self.blocks) - 1)
        block = self.blocks[at]
        insort(block, place)
        if len(block) > _BLOCK:
            half = len(block) // 2
            self.blocks[at:at + 1] = [block[:half], block[half:]]
            self.tops[at:at + 1] = [block[half - 1], block[-1]]
        else:
            self.tops[at] = block[-1]
        self.size += 1


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``words`` by prefix doubling, and the length of the prefix
    each suffix shares with the one before it. All suffixes must differ before their ends."""
    names = [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    size = 1
    while names[-1].max(initial=0) < len(words) - 1:
        later = np.zeros(len(words), np.int64)
        later[:-size] = names[-1][size:] + 1
        pairs = names[-1].astype(np.int64) * (len(words) + 1) + later
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        size *= 2
    order = np.empty(len(words), np.int64)
    order[names[-1]] = np.arange(len(words))
    left, right = order[:-1].copy(), order[1:].copy()
    for level in range(len(names) - 1, -1, -1):
        inside = np.maximum(left, right) < len(words)
        same = inside & (names[level][np.where(inside, left, 0)] == names[level][np.where(inside, right, 0)])
        left += same.astype(np.int64) << level
        right += same.astype(np.int64) << level
    return order, np.concatenate([[0], left - order[:-1]])


def _close_pairs(order: list[int], shared: list[int], before: list[int], times: int,
                 least: int) -> Iterator[tuple[int, int, int]]:
    """Runs (start, length, period) from the maximal pairs below one node of the tree.

    ``order`` and ``shared`` are the node's part of the suffix array. ``before`` has the
    left word of every place. A pair counts if its passage is ``times`` as long as its
    distance and covers ``least`` words with it.
    """
    def joined(one: _Places, other: _Places, length: int):
        if one.size < other.size:
            one, other = other, one
        for place in other:
            for near in one.around(place):
                if near is not None:
                    distance = abs(place - near)
                    if distance * times <= length and length + distance >= least and before[place] != before[near]:
                        yield min(place, near), length + distance, distance
        for place in other:
            one.add(place)
        nodes.append(one)

    nodes, lengths = [_Places(order[0])], []
    for place, length in zip(order[1:], shared[1:]):
        while lengths and lengths[-1] > length:
            yield from joined(nodes.pop(), nodes.pop(), lengths.pop())
        nodes.append(_Places(place))
        lengths.append(length)
    while lengths:
        yield from joined(nodes.pop(), nodes.pop(), lengths.pop())


def _may_have_runs(words: np.ndarray, offsets: np.ndarray, times: int, passage: int) -> np.ndarray:
    """False for texts that can't have a run.

    Inside a run of period q every window of ``passage`` words comes again within q
    words, and at least ``times * q - passage + 1`` such windows follow each other.
    """
    n = np.diff(offsets)
    text_of = np.repeat(np.arange(len(n)), n)
    starts = len(words) - passage + 1
    if starts < 1:
        return np.zeros(len(n), bool)
    hashes = text_of[:starts].astype(np.uint64)
    for k in range(passage):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX + words[k:starts + k].astype(np.uint64)
    whole = text_of[:starts] == text_of[passage - 1:]
    order = np.flatnonzero(whole)
    order = order[np.argsort(hashes[order], kind="stable")]
    again = hashes[order[1:]] == hashes[order[:-1]]
    step = np.zeros(starts + 1, np.int64)
    step[order[:-1][again]] = (order[1:] - order[:-1])[again]
    found = np.flatnonzero(step)
    if not len(found):
        return np.zeros(len(n), bool)
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(text_of[found]) > 0)]))
    nearest = np.minimum.reduceat(step[found], heads)
    count = np.diff(np.concatenate([heads, [len(found)]]))
    may = np.zeros(len(n), bool)
    may[text_of[found[heads[count + passage - 1 >= times * nearest]]]] = True
    return may


def runs_of_texts(words: np.ndarray, offsets: np.ndarray, min_length: int,
                  min_repeats: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs (start, length, period) of every text that has one, in order.

    ``words`` has the word numbers of all texts, which begin at ``offsets``.
    """
    times = min_repeats - 1
    passage = min(max(min_length - period, times * period) for period in range(1, min_length + 1))
    chosen = np.flatnonzero(_may_have_runs(words, offsets, times, passage))
    if not len(chosen):
        return {}
    # every text has words of its own and one more at its end, so no passage spans two texts
    sizes, kinds = np.diff(offsets)[chosen], int(words.max()) + 2
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    text_of = np.repeat(np.arange(len(chosen)), sizes + 1)
    inner = np.ones(starts[-1], bool)
    inner[starts[1:] - 1] = False
    symbols = text_of * kinds + kinds - 1
    symbols[inner] += words[np.flatnonzero(inner) + (offsets[chosen] - starts[:-1])[text_of[inner]]] - kinds + 1

    order, shared = _sorted_suffixes(symbols)
    before = np.where(np.concatenate([[True], ~inner[:-1]]), -1, np.roll(symbols, 1)).tolist()
    heads = np.flatnonzero(shared < passage)
    ends = np.concatenate([heads[1:], [len(order)]])
    found: dict[int, dict[tuple[int, int], int]] = {}
    for head, end in zip(heads[ends - heads > 1].tolist(), ends[ends - heads > 1].tolist()):
        text = int(text_of[order[head]])
        for start, length, period in _close_pairs(order[head:end].tolist(), shared[head:end].tolist(), before,
                                                  times, min_length):
            runs = found.setdefault(int(chosen[text]), {})
            place = (start - int(starts[text]), length)
            runs[place] = min(period, runs.get(place, period))
    return {text: sorted((start, length, period) for (start, length), period in runs.items())
            for text, runs in found.items()}


def _find(batches: Iterator[pa.RecordBatch], min_length: int, min_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        offsets, codes, distinct = split_words(batch.column("text"))
        codes = codes.astype(np.int64)
        runs = runs_of_texts(codes, offsets, min_length, min_repeats)
        steps = np.zeros(len(codes) + 1, np.int32)
        for text, spans in runs.items():
            start, length, period = (np.array(x, np.int64) + offsets[text] * (i == 0) for i, x in enumerate(zip(*spans)))
            np.add.at(steps, start + period, 1)
            np.add.at(steps, start + length, -1)
        kept = np.cumsum(steps[:-1]) == 0
        ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
        words = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), distinct.take(pa.array(codes[kept])))
        spans = pa.array([[{"start": s, "length": n, "period": p} for s, n, p in runs.get(i, ())]
                          for i in range(batch.num_rows)],
                         pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(offsets)), spans, pc.binary_join(words, " ")],
            ["key", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text with each run cut to its first period.

    A run is a stretch of words with smallest period q, at least ``min_length`` words and
    ``min_repeats`` periods long (2 or more), that no word next to it continues. Words are
    what stands between ASCII white space.

    Returns ``key``, n_words, runs (start, length and period in words, by start, then
    period) and collapsed, the words that stay, joined by single spaces. A NULL or empty
    text has no runs and collapses to an empty one. Repeated rows are worked through once
    each, an empty table gives no rows, other columns are ignored. A text needs memory in
    proportion to its length times the logarithm of its longest repeated passage.
    """
    if min_repeats < 2:
        raise ValueError(f"min_repeats must be 2 or more, not {min_repeats}")
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        partial(_find, min_length=min_length, min_repeats=min_repeats),
        f"key {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, "
        "collapsed string").withColumnRenamed("key", key)
