import random
import re
from collections import Counter

import pytest

from costlens.llm.phrases import collocations


def brute(rows, least, longest, inside, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    out = []
    for (lang, words), a in frequent.items():
        score, cut = min((10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words)))
        longer = max((b for (other, around), b in frequent.items() if other == lang and len(around) > len(words)
                      and any(around[i:i + len(words)] == words for i in range(len(around)))), default=0)
        if 100 * longer < inside * a:
            out.append((lang, -score, -a, " ".join(words), counts[lang, words[:cut]], counts[lang, words[cut:]]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out, key=lambda x: (*x[:3], x[3].encode())):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase, -a, l, r, total[lang], -score))
    return result


@pytest.mark.parametrize("sample, longest, bits", [(0.0, 3, 20), (0.2, 3, 8), (0.5, 4, 20), (1.0, 2, 20)])
def test_equals_brute_force_whatever_the_sample(documents, sample, longest, bits):
    random.seed(longest)
    words = ["The", "of", "é", "New", "York", "city", "a.b", "x,", "y!", "und", "\x1f", "z\n", "w\t"]
    rows = [(" ".join(random.choice(words[:random.randint(2, 13)]) for _ in range(random.randint(0, 30))),
             random.choice(["en", "de", None])) for _ in range(120)] + [(None, "en"), ("", "xx"), (" . ", None)]
    rows += [("Los Angeles", "en")] * 6
    docs = documents([(i, text) for i, (text, _) in enumerate(rows)]).drop("lang")
    langs = docs.sparkSession.createDataFrame([(i, lang) for i, (_, lang) in enumerate(rows)], "doc_id long, lang string")
    found = collocations(docs.join(langs, "doc_id"), 5, longest, 50, 40, sample=sample, bits=bits)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == brute(rows, 5, longest, 50, 40)


def test_empty_table_and_long_text(documents):
    assert collocations(documents([])).collect() == []
    found = collocations(documents([(1, "ping pong " * 40_000)])).collect()
    assert [tuple(r) for r in found] == brute([("ping pong " * 40_000, "en")], 10, 3, 50, 2000)
