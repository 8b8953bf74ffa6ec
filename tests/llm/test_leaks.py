import random

import numpy as np

from costlens.llm.leaks import ItemMatrix, common_words, find_leaks, places

random.seed(9)
WORDS = ["".join(random.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]


def text(n):
    return " ".join(random.choice(WORDS) for _ in range(n))


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
    return row[-1]


def test_longest_common_subsequence():
    for _ in range(200):
        a, b = ([random.randint(1, 6) for _ in range(random.randint(1, 20))] for _ in range(2))
        assert common_words(places(a), len(a), b) == longest_common(a, b)


def test_finds_whole_and_reworded_passages_only(spark, documents):
    items = [text(random.randint(15, 50)) for _ in range(20)]
    rows, want = [(i, text(random.randint(1, 400))) for i in range(100)], set()
    for i, item in enumerate(items):
        whole = item.split()
        changed = [w if n % 6 else random.choice(WORDS) for n, w in enumerate(whole[:-6])] + whole[-6:]
        rows += [(1000 + i, f"{text(70)} {item.upper()}! {text(70)}"), (2000 + i, f"{text(9)} {' '.join(changed)} {text(90)}"),
                 (3000 + i, f"{text(50)} {' '.join(whole[:5])} {text(50)}")]
        want |= {(1000 + i, i), (2000 + i, i)}
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "...")], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in find_leaks(documents([*rows, (5000, None), (5001, "")]), benchmark).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_a_reworded_passage_needs_the_answer(spark, documents):
    item = text(30).split()
    half = [w if n % 4 else "other" for n, w in enumerate(item)]
    table = spark.createDataFrame([(1, " ".join(item), "forty two")], "item_id long, text string, answer string")
    docs = documents([(1, f"{text(40)} {' '.join(half)} forty two {text(40)}"), (2, f"{text(40)} {' '.join(half)} {text(40)}")])
    assert [r.doc_id for r in find_leaks(docs, table, answer="answer").collect()] == [1]


def test_an_item_copied_into_a_third_of_the_documents(spark, documents):
    items = [text(30), text(30)]
    rows = [(i, f"{text(40)} {items[0]} {text(40)}" if i % 3 == 0 else text(110)) for i in range(900)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()]
    assert sorted(found) == [(i, 0) for i in range(0, 900, 3)]


def test_an_item_of_common_words_only(spark, documents):
    common, item = WORDS[:40], " ".join(WORDS[:20])
    rows = [(i, " ".join(random.choice(common if n % 2 else WORDS) for n in range(200))) for i in range(300)]
    rows += [(1000, f"{text(50)} {item} {text(50)}")]
    benchmark = spark.createDataFrame([(0, item), (1, text(30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()] == [(1000, 0)]


def test_a_benchmark_of_several_blocks(spark, documents):
    items = [text(30) for _ in range(7)]
    benchmark = spark.createDataFrame([*((f"i{i}", x) for i, x in enumerate(items)), (None, "...")], "item_id string, text string")
    docs = documents([(i, f"{text(40)} {item} {text(40)}") for i, item in enumerate(items)])
    found = find_leaks(docs, benchmark, max_items=3)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, f"i{i}") for i in range(7)]


def test_item_matrix_equals_the_dense_one():
    items, weights = [[1, 2, 2], [3], [5, 1]], np.array([0, 1, 2, 3, 4, 5], np.float32)
    dense = np.array([np.bincount(x, minlength=6) for x in items]) * weights
    matrix, right = ItemMatrix(items, weights), np.arange(12.0).reshape(6, 2)
    assert np.allclose(matrix.times(right), dense @ right)
    assert np.allclose(matrix.transposed_times(right[:3]), dense.T @ right[:3])


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "some words of a question")], "item_id long, text string")
    assert find_leaks(documents([]), benchmark).collect() == []
    assert find_leaks(documents([(1, "words")]), benchmark.limit(0)).collect() == []
