import numpy as np
import xxhash

from costlens.llm.fingerprints import components, forest, link_fingerprints, near_copies, simhash


def groups_of(prints, distance):
    """Least member reachable by links, by comparing all pairs."""
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def plain_simhash(text, size):
    words = text.lower().split() if text else []
    runs = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_equals_its_definition():
    random = np.random.default_rng(2)
    for n in (0, 1, 3, 4, 5, 300):
        text = " ".join(random.choice(["Ab", "c", "dé", "F\n", "x\ty"], n))
        assert simhash(text, 4) == plain_simhash(text, 4)
    long = " ".join(map(str, range(400_000)))  # several pieces
    assert simhash(long, 4) == plain_simhash(long, 4)


def test_all_near_pairs_are_connected(spark):
    random = np.random.default_rng(3)
    prints = set()
    for base in random.integers(-2 ** 63, 2 ** 63 - 1, 12):
        for _ in range(12):
            flips = sum(1 << int(b) for b in random.choice(64, random.integers(0, 7), replace=False))
            value = (int(base) ^ flips) & (1 << 64) - 1
            prints.add(value - (1 << 64) if value >> 63 else value)
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for distance, crowd in ((4, 20_000), (4, 2), (2, 20_000), (7, 20_000)):
        found = {r.node: r.component for r in components(link_fingerprints(frame, distance, crowd)).collect()}
        assert {p: found.get(p, p) for p in prints} == groups_of(prints, distance)


def test_long_chains_and_forest(spark):
    order = np.random.default_rng(4).permutation(200).tolist()
    links = spark.createDataFrame([(order[i], order[i + 1]) for i in range(199)], "a long, b long")
    assert {r.component for r in components(links).collect()} == {0}
    a, b = forest(np.array([5, 5, 9]), np.array([7, 9, 2]))
    assert dict(zip(a.tolist(), b.tolist())) == {5: 2, 7: 2, 9: 2}


def test_copies_blank_texts_and_repeated_rows(documents):
    text = "one two three four five six seven"
    rows = [(3, text), (1, text.upper()), (8, None), (9, ""), (7, " \n"), (5, "alone in a quiet corner here"), (3, text)]
    found = near_copies(documents(rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (3, 1), (3, 1), (5, 5), (7, 7), (8, 7), (9, 7)]
    assert near_copies(documents([])).collect() == []
