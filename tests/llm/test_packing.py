import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from costlens.llm.packing import Schedule, encode, pack

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer")


def ids_of(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for k, t in texts.items()}


def test_pieces_restore_every_document(documents):
    random = np.random.default_rng(1)
    words = ["Don't", "Überall,", "x9", "the", "end.", "éte", "!!", "<|startoftext|>", "\t", "naïve…"]
    texts = {i: " ".join(random.choice(words, random.integers(0, 400))) for i in range(40)}
    texts |= {40: None, 41: "", 42: "a" * 5000, 43: " \n "}
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}") for k, t in texts.items()]
    pieces = pack(documents(rows), PATH, length=256, run=32).collect()
    want, got, places = ids_of(texts), defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got[p.doc_id]) and p.doc_tokens == len(want[p.doc_id])
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence_id].append((p.offset, p.length))
    assert got == want
    fills = {}
    for sequence, spans in places.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        fills[sequence] = end
    assert sorted(fills) == list(range(len(fills))) and all(fills[s] == 256 for s in list(sorted(fills))[:-1])


def test_sources_keep_their_proportions(documents):
    rows = [(i, "the " * 99, "big" if i % 4 else "small") for i in range(400)]
    pieces = pack(documents(rows), PATH, length=512, run=64).toPandas()
    shares = pieces[pieces.source == "small"].groupby("sequence_id").length.sum() / 512
    assert shares[:-1].between(0.12, 0.38).all() and abs(shares.mean() - 0.25) < 0.02


def test_repeated_rows_and_empty_table(documents):
    assert len(pack(documents([(1, "a b"), (1, "a b")]), PATH).collect()) == 2
    assert pack(documents([]), PATH).collect() == []


def test_targets_and_shared_queue(documents):
    rows = [(i, "word " * 63, f"s{i % 10}") for i in range(100)]
    pieces = pack(documents(rows), PATH, length=128, run=32, targets={"s0": 3, "s1": 1}, max_queues=4).toPandas()
    assert pieces.length.sum() == 100 * 64
    early = pieces[pieces.sequence_id < 6].groupby("source").length.sum()
    assert early["s0"] > 2 * early["s1"]


def test_deficits_carry_over_however_small_a_source():
    totals = np.concatenate([[40_000_000, 400], np.random.default_rng(2).integers(1, 9_000, 1000)])
    schedule = Schedule(totals, totals.astype(float), 32)
    spans = []
    for queue, total in enumerate(totals.tolist()):
        runs = np.arange(-(-total // 32))
        place = schedule.place(queue, runs)
        spans.append(np.stack([place, place + np.minimum(32, total - 32 * runs)], 1))
        owed = place * (total / totals.sum()) - 32 * runs
        assert np.abs(owed).max() <= (64 if queue else 16 * len(totals))  # the largest gives way to all others
    assert spans[1][-1, 0] > 0.9 * totals.sum()  # 13 runs among 1.4 million last to the end
    order = np.concatenate(spans)
    order = order[np.argsort(order[:, 0])]
    assert order[0, 0] == 0 and order[-1, 1] == totals.sum() and (order[1:, 0] == order[:-1, 1]).all()


def test_ids_equal_those_of_the_tokenizer_on_any_characters():
    random = np.random.default_rng(4)
    marks, letters = "!-/:@[`{~.'", "aZéßİıǅﬁΣ字かأ"
    other = [chr(c) for c in random.integers(33, 0x2FFF, 400) if not chr(c).isspace()]
    texts = ["".join(random.choice([*marks, *letters, " ", *random.choice(other, 8)], random.integers(1, 60)))
             for _ in range(1500)] + ["İ.", "xİ-İ!", "i\u0307."]
    tokenizer = Tokenizer.from_file(PATH)
    ids, offsets = encode(pa.array(texts), tokenizer, 1)
    for text, start, end in zip(texts, offsets[:-1], offsets[1:]):
        assert ids[start:end - 1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
