import random

import numpy as np
import pytest

from costlens.llm.periodic import _Places, find_runs, runs_of_texts


def brute(words, least, repeats):
    """Every run by trying every period from every start."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("least, repeats", [(6, 4), (4, 2), (2, 2), (9, 3)])
def test_equals_brute_force(least, repeats):
    random.seed(least)
    texts = [[random.randrange(kinds) for _ in range(random.randint(0, 40))]
             for kinds in (1, 2, 2, 3) for _ in range(150)]
    texts += [[random.randrange(3) for _ in range(p)] * random.randint(2, 9) + [random.randrange(3)]
              for p in range(1, 12) for _ in range(10)]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = runs_of_texts(np.array(sum(texts, [])), offsets, least, repeats)
    for i, words in enumerate(texts):
        assert found.get(i, []) == brute(words, least, repeats), words


def test_odd_rows(documents):
    long = "la " * 30_000
    rows = [(1, None), (2, ""), (3, " \n "), (4, "x a b\ta b a\nb a b y"), (4, "x a b\ta b a\nb a b y"), (5, long),
            (6, "no run in here at all"), (7, "z" * 300_000)]
    docs = documents(rows)
    found = sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect())
    four = (4, 10, [(1, 8, 2)], "x a b y")
    assert found == [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), four, four, (5, 30_000, [(0, 30_000, 1)], "la"),
                     (6, 6, [], "no run in here at all"), (7, 1, [], "z" * 300_000)]
    assert find_runs(documents([])).collect() == []
    words = rows[3][1].split()
    assert collapse(words, brute(words, 6, 4)) == "x a b y"


def test_places_stay_in_order():
    random.seed(2)
    numbers = random.sample(range(50_000), 9_000)
    places = _Places(numbers[0])
    for i, x in enumerate(numbers[1:], 1):
        if i % 500 == 0:
            seen = sorted(numbers[:i])
            assert places.around(x) == (max((y for y in seen if y < x), default=None),
                                        min((y for y in seen if y > x), default=None))
        places.add(x)
    assert list(places) == sorted(numbers)
