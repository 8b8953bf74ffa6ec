import random
import re

from costlens.llm import rules


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = {}
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    inside = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(inside))


def test_measurements_equal_brute_force(documents):
    random.seed(3)
    rows = [(i, "".join(random.choice(["a", "b ", "é\t", " | ", "\n", "\n\n", "c d e f g ", "x\x0b", "\U0001f600 "])
                        for _ in range(random.randint(0, 60)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, " \n "), (903, "a b c d e " * 4000), (904, "x" * 200_000), (905, "   ")]
    found = rules.ledger(documents([*rows, rows[0]]))
    got = sorted((r.doc_id, tuple(r)[1:7]) for r in found.collect())
    assert got == sorted((key, brute(text)) for key, text in [*rows, rows[0]])
    assert rules.ledger(documents([])).collect() == []


def test_policies_and_ablations(documents):
    plain = "the quick brown fox jumps over one lazy dog and runs away"
    rows = [(1, plain), (2, "too short"), (3, plain + " | | | |"), (4, "# " * 30), (5, plain.replace("fox", "f" * 200))]
    judged = rules.ledger(documents(rows))

    def kept(policy):
        return [r.doc_id for r in judged.where(~rules.fails(rules.POLICIES[policy])).orderBy("doc_id").collect()]

    assert kept("basic") == [1, 3, 5] and kept("web-1") == [1, 5] and kept("web-2") == [1]
    found = {r.rule: (r.failed, r.only, r.kept) for r in rules.ablations(judged, "web-2").collect()}
    assert found == {"few_words": (1, 1, 1), "repeated_passages": (1, 0, 1), "many_symbols": (2, 1, 1),
                     "repeated_lines": (0, 0, 1), "odd_word_length": (2, 1, 1)}


def test_every_text_is_read_once(documents):
    plan = rules.ledger(documents([(1, "a")]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") <= 4 and "Python" not in plan
