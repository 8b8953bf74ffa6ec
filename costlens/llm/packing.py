"""Pack tokenized documents into fixed-length sequences at target source proportions.

Every source is a queue of tokens, sent in runs of ``run`` tokens. A deficit round-robin
serves the queues: with every token laid down, each queue is owed its share of it, and a
queue sends its next run when it is owed half a run. What it is owed, or has had too much,
is never reset, so deficits carry from sequence to sequence and from task to task, and a
source of a few documents is spread over the whole corpus.

When each run falls due follows from its number and the queue's share alone. So the place
of any run is a sum over the queues of the tokens due before it, which each task works
out on its own, in whole numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from costlens.llm.tables import slices, split_words, stage

#: Text encoded at once; the more, the fewer words are encoded again.
ENCODE_BYTES = 32 << 20


#: A letter and the ASCII mark behind it. In lower case İ ends in a combining dot, which
#: belongs to what follows.
_LETTER_AND_MARK = r"([^\PLİ])([!-/:-@\[-`{-~])"


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition (JSON text), on one thread: Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] .. starts[i] + counts[i] - 1``, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if total + int(starts.max(initial=0)) < 1 << 31 else np.int64
    return np.repeat((starts - ends + counts).astype(kind), counts) + np.arange(total, dtype=kind)


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``words`` in one array, and the number of ids of each."""
    counts, flat = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for at in range(0, len(words), 50_000):
        ids = [e.ids for e in tokenizer.encode_batch_fast(words[at:at + 50_000].to_pylist(), add_special_tokens=False)]
        counts.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        flat.append(np.fromiter((i for word in ids for i in word), np.uint32, int(counts[-1].sum())))
    return np.concatenate(flat), np.concatenate(counts)


def encode(texts: pa.Array, tokenizer: Tokenizer, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, each text followed by ``end_id``, and the
    offsets of the texts.

    The tokenizer must lower-case, split at white space and drop it, and split
    letters from the marks that follow. Then the ids of a text are those of its
    words, the ids of a word those of its parts, and a part is encoded only once.
    """
    offsets, codes, words = split_words(texts)
    parts = pc.replace_substring_regex(pc.ascii_lower(words), _LETTER_AND_MARK, r"\1 \2")
    parts = pc.if_else(pc.match_substring(words, "<|"), words, parts)  # may name a special token
    part_offsets, part_codes, distinct = split_words(parts)
    flat, counts = _encode_words(distinct, tokenizer)
    flat = flat[_ragged((np.cumsum(counts) - counts)[part_codes], counts[part_codes])]
    ends = np.concatenate([[0], np.cumsum(counts[part_codes])])[part_offsets]
    counts = np.diff(ends)
    before = np.concatenate([[0], np.cumsum(counts[codes])])[offsets] + np.arange(len(offsets))
    out = np.full(before[-1], end_id, np.uint32)
    is_word = np.ones(len(out), bool)
    is_word[before[1:] - 1] = False
    out[is_word] = flat[_ragged(ends[codes], counts[codes])]
    return out, before


def _encode_partition(batches: Iterator[pa.RecordBatch], definition: str, end_id: int,
                      width: str) -> Iterator[pa.RecordBatch]:
    part, seen, tokenizer = TaskContext.get().partitionId(), {}, load_tokenizer(definition)
    for batch in slices(batches, size=ENCODE_BYTES):
        ids, offsets = encode(batch.column("text"), tokenizer, end_id)
        ids, counts = ids.astype(width), np.diff(offsets)
        before = np.empty(len(counts), np.int64)
        for i, (queue, n) in enumerate(zip(batch.column("queue").to_pylist(), counts.tolist())):
            before[i] = seen.get(queue, 0)
            seen[queue] = int(before[i]) + n
        packed = pa.Array.from_buffers(pa.large_binary(), len(counts), [
            None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("queue"), pa.array(np.full(len(counts), part, np.int32)),
             pa.array(before), pa.array(counts), packed.cast(pa.binary())],
            ["doc_id", "queue", "part", "before", "doc_tokens", "ids"])


class Schedule:
    """Where each run of every queue lands, if all queues are served at once by their shares.

    Run ``r`` of a queue with weight ``w`` falls due at ``(2 * r + 1) / w``. At one time the
    earlier queue comes first. A queue that runs out is skipped from then on, and the
    others move up.
    """

    def __init__(self, totals: np.ndarray, weights: np.ndarray, run: int):
        self.totals, self.run = totals, run
        self.runs = -(-totals // run)
        # as exact as the products of weights and run numbers allow in 64 bits
        scale = min(1 << 40, (1 << 61) // (2 * int(self.runs.max(initial=0)) + 1))
        self.weights = np.maximum(1, np.round(weights / max(weights.sum(), 1e-300) * scale)).astype(np.int64)

    def place(self, queue: int, runs: np.ndarray) -> np.ndarray:
        """Position, over all sequences, of the first token of each run of a queue."""
        own, place = self.weights[queue], np.zeros(len(runs), np.int64)
        earlier = np.arange(len(self.weights)) < queue
        step = max(1, 4_000_000 // len(self.weights))
        for at in range(0, len(runs), step):
            due = (2 * runs[at:at + step, None].astype(np.int64) + 1) * self.weights
            sent = np.minimum((due + own - 1 + earlier) // (2 * own), self.runs)
            place[at:at + step] = np.minimum(sent * self.run, self.totals).sum(1)
        return place


def _cut(batches: Iterator[pa.RecordBatch], schedule: Schedule, length: int,
         width: str) -> Iterator[pa.RecordBatch]:
    run = schedule.run
    for batch in batches:
        queue_of = batch.column("queue_no").to_numpy()
        first, tokens = batch.column("position").to_numpy(), batch.column("doc_tokens").to_numpy()
        for queue in np.unique(queue_of):
            rows = np.flatnonzero(queue_of == queue)
            low = first[rows] // run
            runs = _ragged(low, (first[rows] + tokens[rows] - 1) // run - low + 1)
            row = np.repeat(rows, (first[rows] + tokens[rows] - 1) // run - low + 1)
            begin = np.maximum(runs * run, first[row])
            end = np.minimum(runs * run + run, first[row] + tokens[row])
            place = schedule.place(queue, runs) + begin - runs * run
            over = np.flatnonzero(place // length != (place + end - begin - 1) // length)
            cut = begin[over] + length - place[over] % length  # a run that crosses into the next sequence
            row, begin, place, end = (np.concatenate(x) for x in (
                (row, row[over]), (begin, cut), (place, place[over] + cut - begin[over]), (end, end[over])))
            end[over] = cut
            order = np.lexsort((begin, row))
            row, begin, place, end = row[order], begin[order], place[order], end[order]
            joins = ((row[1:] == row[:-1]) & (place[1:] == place[:-1] + end[:-1] - begin[:-1])
                     & (place[1:] % length != 0))
            heads = np.flatnonzero(np.concatenate([[True], ~joins]))
            end = end[np.concatenate([heads[1:], [len(end)]]) - 1]
            row, begin, place = row[heads], begin[heads], place[heads]
            start = begin - first[row]
            ids = batch.column("ids")
            pieces, at, current = [], -1, None
            for r, a, b in zip(row.tolist(), start.tolist(), (start + end - begin).tolist()):
                if r != at:
                    at, current = r, np.frombuffer(ids[r].as_buffer(), width).astype("<u4")
                pieces.append(current[a:b].tobytes())
            table = pa.table({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": start, "length": end - begin,
                "doc_tokens": tokens[row], "sequence_id": place // length, "offset": place % length,
                "source": batch.column("queue").take(pa.array(row)), "ids": pa.array(pieces, pa.binary())})
            yield from table.to_batches(max_chunksize=20_000)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1, run: int = 256,
         key: str = "doc_id", text: str = "text", source: str = "source",
         targets: dict[str, float] | None = None, max_queues: int = 4096) -> DataFrame:
    """Cut ``docs`` into pieces and lay them into sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer definition that splits at white space.
    ``targets`` maps sources to weights; by default each source has its share of
    the corpus, so all queues run out together; with ``targets``, other sources come
    last. The sources in ``targets`` and the largest others have queues of their own,
    ``max_queues`` in all. Any sources beyond that share one queue, at their common share.
    Only the last sequence can be short.

    Returns one row per piece: doc_id, start (its document's tokens before it),
    length, doc_tokens (with ``end_id``), sequence_id, offset, source and ids
    (unsigned little-endian 32-bit). A NULL or empty text is the single token
    ``end_id``, a NULL source counts as ''. Repeated rows are packed once each; an
    empty table gives no rows. Other columns are ignored.
    """
    if length % run:
        raise ValueError(f"length {length} is not a multiple of run {run}")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    width = "<u2" if max(load_tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("queue"),
                       F.col(text).cast("string").alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()
    encoded = stage(rows.mapInArrow(
        partial(_encode_partition, definition=definition, end_id=end_id, width=width),
        f"doc_id {key_type}, queue string, part int, before long, doc_tokens long, ids binary"), "packing_ids")

    sums = stage(encoded.groupBy("part", "queue").agg(F.sum("doc_tokens").alias("tokens")), "packing_sums")
    wanted = F.col("queue").isin(list(targets or {}))
    largest = (sums.groupBy("queue").agg(F.sum("tokens").alias("tokens"))
                   .orderBy(wanted.desc(), F.desc("tokens"), "queue").limit(max_queues).collect())
    everything = sums.agg(F.sum("tokens")).first()[0] or 0
    names = [r["queue"] for r in largest]
    totals = np.array([r["tokens"] for r in largest] + [everything - sum(r["tokens"] for r in largest)], np.int64)
    if totals[-1] == 0:
        totals = totals[:-1]
    weights = totals.astype(float)
    if targets is not None:
        weights = np.array([targets.get(n, 0) for n in names] + [0.0] * (len(totals) - len(names)), float)
    schedule = Schedule(totals, weights, run)

    numbers = docs.sparkSession.createDataFrame(list(enumerate(names)), "queue_no int, queue string")
    in_queue = Window.partitionBy("queue_no").orderBy("part", "queue").rowsBetween(Window.unboundedPreceding, -1)
    numbered = sums.join(F.broadcast(numbers), "queue", "left").withColumn("queue_no", F.coalesce("queue_no", F.lit(len(names))))
    # written first: Spark then knows its size, and a short table needs no shuffle of the ids
    begins = stage(numbered.select("part", "queue", "queue_no",
                                   F.coalesce(F.sum("tokens").over(in_queue), F.lit(0)).alias("begin")), "packing_begins")
    placed = (encoded.join(begins, ["part", "queue"])
                     .select("doc_id", "queue", "queue_no", (F.col("begin") + F.col("before")).alias("position"),
                             "doc_tokens", "ids"))
    return placed.mapInArrow(
        partial(_cut, schedule=schedule, length=length, width=width),
        f"doc_id {key_type}, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "source string, ids binary")
