"""Helpers the operators share: staged tables, word arrays and bounded label samples."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.sources.writer import new_location

#: Texts of one Arrow batch are worked through in slices of at most this many bytes.
SLICE_BYTES = 8 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    This cuts the lineage, so a lost executor costs a re-read and not the work
    that led here.
    """
    path = new_location(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _free_unused() -> None:
    """Return memory that this process holds but doesn't use (with the GNU C library)."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in pieces of bounded text size; one row at least.

    Spark keeps its Python workers for later tasks, so what a batch has used goes back
    to the system before the next one.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        del batch
        _free_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: word offsets per text (one more than texts),
    each word's index into the distinct words, and the distinct words.

    NULL and empty texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    offsets = offsets - offsets[0]
    blank = pc.equal(words, "").to_numpy(zero_copy_only=False)
    if blank.any():  # texts that begin or end with white space
        keep = ~blank[codes]
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        codes = codes[keep]
    return offsets, codes, words


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """As ``split_words``, in lower case and without marks; the empty word stands for marks alone."""
    offsets, codes, words = split_words(texts)
    return offsets, codes, pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each text's run of ``values`` (0 for a text without any)."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def labelled_sample(labels: DataFrame, label: str, key: str, rows_per_class: int) -> DataFrame:
    """Up to ``rows_per_class`` keys of either label, chosen by a hash of the key.

    Rows whose label is NULL or not 0 or 1 are left out. A key with both labels
    counts as 1. The result has at most ``2 * rows_per_class`` rows.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
                   .groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label")))
    classes = [known.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(rows_per_class)
               for value in (0, 1)]
    return classes[0].unionByName(classes[1])


def training_texts(texts: DataFrame, chosen: DataFrame, max_chars: int) -> DataFrame:
    """The texts of a labelled sample, each key once: a bounded amount for the driver.

    ``texts`` has key and text. Texts of more than ``max_chars`` characters are no examples;
    one that repeats a key with another text counts by the lesser hash.
    """
    found = texts.join(F.broadcast(chosen), "key").where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
    others = [c for c in found.columns if c != "key"]
    least = F.min_by(F.struct(*others), F.struct(F.xxhash64(*others), F.length("text"))).alias("row")
    return found.groupBy("key").agg(least).select("key", "row.*")
