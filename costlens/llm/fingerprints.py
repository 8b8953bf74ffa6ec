"""Near copies by SimHash, compared at the anchor points of a covering code.

A fingerprint has 64 bits. Two that differ in at most ``distance`` bits differ in at
most one bit in some part of the fingerprint, when there are ``distance // 2 + 1``
parts. In every part a covering code serves as anchors: each value lies within one bit
of exactly one anchor, its home. So a fingerprint is stored at its home, visits every
anchor within two bits, and meets all its partners there. Links are reduced to one per
fingerprint where they are found, so a large group of near copies costs its size and not
its square.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.tables import slices, stage

CHECKED = 14  # bits 0 to 14 of a part carry the code, any others must match the anchor
#: Fingerprints stored at one anchor before its visitors are spread over several tasks.
CROWD = 20_000
_PAIRS = 1 << 22
_TEXT_PIECE = 1 << 20


# ------------------------------------------------------------ fingerprints

def shingle_hashes(text: str, size: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of every run of ``size`` words, A-Z in lower case, in bounded pieces."""
    data, at, carry, found = text.encode("utf-8", "surrogatepass").lower(), 0, [], False
    while at < len(data) or (carry and not found):
        end = at + _TEXT_PIECE
        while end < len(data) and data[end] not in b" \t\n\v\f\r":
            end += 1
        words = carry + data[at:end].split()
        at = end
        if len(words) < size:
            carry = words
            if at < len(data) or found or not words:
                continue
            yield np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)], np.uint64)
            return
        found, carry = True, words[len(words) - size + 1:]
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:len(words) - size].tolist()]
        digest = xxhash.xxh64_intdigest
        yield np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], np.uint64)


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, size: int) -> int:
    """Bits set in over half of the shingle hashes, as a signed 64-bit number; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or "", size):
        total += len(hashes)
        octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
        for i in range(8):
            ones[8 * i:8 * i + 8] += np.bincount(octets[:, i], minlength=256) @ _BITS
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _hash_texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes = pa.array([simhash(t.as_py(), size) for t in batch.column("text")], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("key"), hashes], ["key", "fingerprint"])


# ------------------------------------------------------------ anchors

def _syndrome(values: np.ndarray) -> np.ndarray:
    """Which of the 15 coded bits to flip (from 1) to reach the nearest anchor; 0 at an anchor."""
    out = np.zeros(len(values), np.uint64)
    for bit in range(CHECKED + 1):
        out ^= (values >> np.uint64(bit) & np.uint64(1)) * np.uint64(bit + 1)
    return out.astype(np.int64)


def parts_of(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each part of the fingerprint."""
    cuts = np.linspace(0, 64, distance // 2 + 2).round().astype(int)
    return list(zip(cuts[:-1].tolist(), np.diff(cuts).tolist()))


def _to_anchors(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    steps = {}
    for _, width in parts_of(distance):
        flips = np.array([sum(1 << b for b in bits) for n in range(3) for bits in itertools.combinations(range(width), n)],
                         np.uint64)
        steps[width] = [flips[_syndrome(flips) == s] for s in range(CHECKED + 2)]
    for batch in batches:
        for start in range(0, batch.num_rows, 20_000):
            prints = batch.column("fingerprint").slice(start, 20_000).to_numpy().astype(np.int64).view(np.uint64)
            for number, (first, width) in enumerate(parts_of(distance)):
                value = prints >> np.uint64(first) & np.uint64((1 << width) - 1)
                syndrome, mark = _syndrome(value), np.uint64(number << 60)
                places, found, home = [], [], []
                for s in np.unique(syndrome):
                    own = syndrome == s
                    anchors = value[own][:, None] ^ steps[width][s][None]
                    nearest = value[own] ^ np.uint64(1 << int(s) - 1 if s else 0)
                    places.append((anchors | mark).ravel())
                    found.append(np.repeat(prints[own], anchors.shape[1]))
                    home.append((anchors == nearest[:, None]).ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(places).view(np.int64)), pa.array(np.concatenate(found).view(np.int64)),
                     pa.array(np.concatenate(home))], ["place", "fingerprint", "home"])


# ------------------------------------------------------------ links

def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections with one link per node at most: from it to the least of its group."""
    nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = codes[:len(a)], codes[len(a):]
    group = np.arange(len(nodes))
    while True:
        least = np.minimum(group[left], group[right])
        new = group.copy()
        np.minimum.at(new, group[left], least)
        np.minimum.at(new, group[right], least)
        new = new[new]
        new = np.minimum(new, new[group])
        if (new == group).all():
            break
        group = new
    moved = group != np.arange(len(nodes))
    return nodes[moved], nodes[group[moved]]


def _meet(place: np.ndarray, prints: np.ndarray, home: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of whole anchors."""
    order = np.lexsort((~home, place))
    place, prints, home = place[order], prints[order], home[order]
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    stored = np.add.reduceat(home.astype(np.int64), starts)
    sizes = np.diff(np.concatenate([starts, [len(place)]]))
    begin, count = np.repeat(starts, sizes), np.repeat(stored, sizes)
    busy = np.flatnonzero(count)
    before = np.cumsum(count[busy])
    links = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = 0
    while at < len(busy):
        done = before[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(before, done + _PAIRS, "right")))
        rows = busy[at:end]
        n = count[rows]
        ends = np.cumsum(n)
        other = np.repeat(begin[rows] - ends + n, n) + np.arange(ends[-1])
        row = np.repeat(rows, n)
        differing = np.bitwise_count(prints[row].view(np.uint64) ^ prints[other].view(np.uint64))
        near = (differing <= distance) & (differing > 0)
        links = forest(np.concatenate([links[0], prints[row[near]]]), np.concatenate([links[1], prints[other[near]]]))
        at = end
    return links


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links from rows sorted by anchor; an anchor may run over several batches."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        a, b = _meet(*(np.concatenate(x) for x in zip(*rows)), distance)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        rows = (batch.column("place").to_numpy(), batch.column("fingerprint").to_numpy(),
                batch.column("home").to_numpy(zero_copy_only=False))
        if not len(rows[0]):
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        if last:
            yield flush([*held, tuple(x[:last] for x in rows)])
            held = []
        held.append(tuple(x[last:].copy() for x in rows))
        if len(held) > 1 and held[0][0][0] != held[-1][0][0]:
            yield flush(held[:-1])
            held = held[-1:]
    if held:
        yield flush(held)


def link_fingerprints(prints: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Columns a and b: enough links between distinct fingerprints to connect all that
    differ in at most ``distance`` bits, directly or through others."""
    at = prints.mapInArrow(partial(_to_anchors, distance=distance), "place long, fingerprint long, home boolean")
    crowded = (at.where("home").groupBy("place").count().where(F.col("count") > crowd)
                 .select("place", F.ceil(F.col("count") / crowd).cast("int").alias("tasks")))
    spread = (at.join(F.broadcast(stage(crowded, "crowded_anchors")), "place", "left")
                .withColumn("tasks", F.coalesce("tasks", F.lit(1)))
                .withColumn("task", F.explode(F.when(F.col("home"), F.sequence(F.lit(0), F.col("tasks") - 1))
                                               .otherwise(F.array(F.pmod(F.xxhash64("fingerprint"), F.col("tasks")).cast("int"))))))
    sides = spread.repartition("place", "task").sortWithinPartitions("place", "task")
    return sides.select("place", "fingerprint", "home").mapInArrow(partial(_links, distance=distance), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Columns node and component (its least node) for every node of ``links`` (a, b).

    Each round joins every node to its least neighbour, follows these joins to their
    ends, and goes on with the links between the ends, at most half as many each time.
    """
    found, links = None, stage(links.where("a != b").distinct(), "links")
    while found is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("top")), "parents")
        while True:
            over = up.select(F.col("a").alias("top"), F.col("top").alias("next"))
            higher = stage(up.join(over, "top").select("a", F.col("next").alias("top"), (F.col("next") < F.col("top")).alias("moved")),
                           "parents")
            up = higher.drop("moved")
            if higher.where("moved").isEmpty():
                break
        if found is None:
            found = up.select(F.col("a").alias("node"), F.col("top").alias("component"))
        else:
            found = (found.join(up.withColumnRenamed("a", "component"), "component", "left")
                          .select("node", F.coalesce("top", "component").alias("component")))
        tops = [up.select(F.col("a").alias(c), F.col("top").alias(f"{c}_top")) for c in "ab"]
        links = stage(links.join(tops[0], "a").join(tops[1], "b").where("a_top != b_top")
                           .select(F.least("a_top", "b_top").alias("a"), F.greatest("a_top", "b_top").alias("b"))
                           .distinct(), "links")
    return found


def near_copies(docs: DataFrame, size: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, fingerprint (long) and component_id of every document.

    The fingerprint covers all runs of ``size`` words of the whole text, repeats
    included; a text with fewer words has one run, and a NULL, empty or blank text
    has fingerprint 0, which links like any other. Documents whose fingerprints differ
    in at most ``distance`` bits are linked, and component_id is the least key that
    links lead to. Repeated rows stay; an empty table gives no rows; other columns
    are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    hashed = stage(rows.mapInArrow(partial(_hash_texts, size=size), f"key {kind}, fingerprint long"), "fingerprints")
    classes = hashed.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = components(link_fingerprints(classes.select("fingerprint"), distance))
    joined = (classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                     .withColumn("component", F.coalesce("component", "fingerprint")))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = joined.join(least, "component").select("fingerprint", "component_id")
    return hashed.join(ids, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
