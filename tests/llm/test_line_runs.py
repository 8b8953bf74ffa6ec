import random

from costlens.llm.line_runs import remove_repeated_runs


def brute(rows, least):
    first, out = {}, {}
    texts = {k: (t or "").split("\n") for k, t in rows}
    runs = [(k, a, b) for k, lines in sorted(texts.items()) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1)
            if sum(len(x.split()) for x in lines[a:b]) >= least]
    for k, a, b in runs:
        first.setdefault(tuple(texts[k][a:b]), (k, a))
    for k, lines in texts.items():
        cut = {i for n, a, b in runs if n == k and first[tuple(lines[a:b])] != (k, a) for i in range(a, b)}
        out[k] = "\n".join(x for i, x in enumerate(lines) if i not in cut), len(cut)
    return out


def test_equals_brute_force(documents):
    random.seed(6)
    rows = [(i, "\n".join(random.choice(["a b", "c", "d e f", "", "g h i j"]) for _ in range(random.randint(0, 14))))
            for i in range(60)]
    docs = documents([*rows, (60, None)])
    found = remove_repeated_runs(docs, min_words=8)
    assert found.columns == [*docs.columns, "removed_lines"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in found.collect()}
    assert got.pop(60) == (None, 0)
    assert got == brute(rows, 8)


def test_copies_repeated_rows_and_empty_table(documents):
    text = "one two three four\nfive six"
    rows = [(2, text), (1, text), (1, text), (3, "short"), (4, "short")]
    found = sorted((r.doc_id, r.text) for r in remove_repeated_runs(documents(rows), min_words=5).collect())
    assert found == [(1, text), (1, text), (2, ""), (3, "short"), (4, "short")]
    assert remove_repeated_runs(documents([])).collect() == []
