"""Nearest neighbours by cosine from randomly rotated one-bit codes.

A unit vector is turned by a fixed random rotation into ``BITS`` numbers of which only
the signs are kept. With one correction scalar, the signs give an unbiased estimate of
the cosine with any query, and the scalar also bounds the estimate's error. Only
vectors whose upper bound reaches a query's best exact values are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from costlens.llm.tables import stage

BITS = 128
#: Standard deviations that the error bound allows.
WIDTH = 3.0
VECTORS, QUERIES = 8192, 2048  # rows of one block of either side


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A ``size`` x ``max(BITS, size)`` matrix that keeps lengths and angles."""
    wide = max(BITS, size + -size % 8)
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(wide, size)))[0].T


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _encode(batches: Iterator[pa.RecordBatch], turn: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = _matrix(batch.column("vector"))
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        turned = vectors @ turn / np.linalg.norm(vectors, axis=1, keepdims=True)
        codes = np.packbits(turned > 0, axis=1)
        aligned = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("vector"), pa.array([c.tobytes() for c in codes], pa.binary()),
             pa.array(aligned)], ["id", "vector", "code", "aligned"])


def _unit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled by their largest part (so that squares stay finite), and their lengths."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled, np.sqrt((scaled * scaled).sum(axis=1))


def _search(stored: pa.Table, queries: pa.Table, turn: np.ndarray, k: int) -> pa.Table:
    """The ``k`` nearest stored vectors of each query within one pair of blocks."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    if not stored.num_rows or not queries.num_rows:
        return schema.empty_table()
    ids, query_ids = stored["id"].to_numpy(), queries["id"].to_numpy()
    vectors, lengths = _unit(_matrix(stored["vector"]))
    wanted, wanted_lengths = _unit(_matrix(queries["vector"]))
    codes = np.frombuffer(b"".join(stored["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    aligned = stored["aligned"].to_numpy()
    wide = signs.shape[1]
    signs /= (aligned * np.sqrt(wide)).astype(np.float32)[:, None]
    error = (WIDTH * np.sqrt(np.maximum(1 / aligned ** 2 - 1, 0) / (wide - 1))).astype(np.float32)
    turned = ((wanted / wanted_lengths[:, None]) @ turn).astype(np.float32)

    def exact(query: np.ndarray, row: np.ndarray) -> np.ndarray:
        out = np.empty(len(row))
        for at in range(0, len(row), 1 << 16):
            part = slice(at, at + (1 << 16))
            out[part] = (wanted[query[part]] * vectors[row[part]]).sum(axis=1)
        return out / (wanted_lengths[query] * lengths[row])

    found = []
    for at in range(0, len(query_ids), 256):
        estimate = turned[at:at + 256] @ signs.T
        estimate[query_ids[at:at + 256, None] == ids[None]] = -np.inf  # a query is no candidate of its own
        few = min(k, len(ids))
        best = np.argpartition(estimate, len(ids) - few, axis=1)[:, len(ids) - few:]
        rows = np.repeat(np.arange(len(best)), few)
        reached = exact(at + rows, best.ravel()).reshape(-1, few)
        reached[np.take_along_axis(estimate, best, axis=1) == -np.inf] = -np.inf
        query, row = np.nonzero((estimate + error >= reached.min(axis=1, keepdims=True).astype(np.float32) - 1e-5)
                                & (estimate > -np.inf))
        score = exact(at + query, row)
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < k
        found.append((query_ids[at + query[keep]], ids[row[keep]], score[keep]))
    return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], schema=schema)


def nearest(table: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of highest cosine for each row that satisfies ``queries``.

    Every row is indexed and every query meets every block of the index. Returns
    query_id, rank (from 1), vec_id and score, the cosine of the original vectors in
    double precision; ties go to the smaller id. A query is no candidate of its own.
    Vectors that are NULL, zero, or hold NULL or non-finite parts take no part, nor do
    vectors of another length than the most common one. A repeated id counts once, with the least of its vectors. An empty
    table gives no rows.

    Of equal vectors only the ``k + 1`` smallest ids can ever be answers, so a vector
    that fills much of the table is searched only so many times.
    """
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        queries.alias("query"))
    sound = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0))
    sizes = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = sizes[0]["size"] if sizes else 1
    sound = (sound.where(F.size("vector") == size).groupBy("id")
                  .agg(F.min("vector").alias("vector"), F.max("query").alias("query")))
    turn = rotation(size)

    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    index = stage(sound.withColumn("place", place).where(F.col("place") <= k + 1).select("id", "vector")
                       .mapInArrow(partial(_encode, turn=turn), "id long, vector array<double>, code binary, aligned double"),
                  "vector_index")
    asked = stage(sound.where("query").select("id", "vector"), "queries")
    blocks, query_blocks = (max(1, -(-t.count() // n)) for t, n in ((index, VECTORS), (asked, QUERIES)))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = (index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                   .withColumn("query_block", numbers(query_blocks)))
    sought = (asked.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
                   .withColumn("block", numbers(blocks)))
    found = (stored.groupBy("block", "query_block").cogroup(sought.groupBy("block", "query_block"))
                   .applyInArrow(partial(_search, turn=turn, k=k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
