import re

from costlens.llm.secrets import find_secrets

# credentials made up for the test
KEY, HEX, OPAQUE = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "aZ9" * 12


def found(documents, rows, **more):
    return {r.doc_id: [tuple(f)[:3] for f in r.findings] for r in
            find_secrets(documents(rows), "source", "doc_id", **more).collect()}


def test_named_kinds_equal_a_plain_search(documents):
    texts = [f'é password = "{HEX}" x', f"token=abc secret: token: abcdefgh {KEY}{KEY}", f"API_KEY:'a.b-c/d+e' {HEX}{HEX[:5]}",
             "Passwd =  12345 passwd=123456", "AKIA123 " + KEY.lower(), "𝒳 apikey:" + "=" * 8, "", None, HEX * 2000]
    got = found(documents, list(enumerate(texts)))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        text = text or ""
        want = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(f for f in got[i] if f[1] != "opaque") == sorted(want), text[:80]


def test_ownership_separates_examples_from_live_values(documents):
    rows = [(i, f"token={HEX}", f"s{i % 4}") for i in range(8)] + [(9, f"token={HEX[::-1]}", "s1"), (10, f"x {OPAQUE}", "s2")]
    rows += [(20 + i, OPAQUE[::-1], f"s{i}") for i in range(5)]
    findings = {r.doc_id: r.findings for r in find_secrets(documents(rows), "source", "doc_id").collect()}
    assert all(not f.live and f.owners == 4 and f.repositories == 8 for f in findings[0])
    assert all(f.live for f in findings[9])
    assert [f.kind for f in findings[10]] == ["opaque"] and findings[20] == []


def test_repeated_rows_null_owner_and_empty_table(documents):
    rows = find_secrets(documents([(1, KEY, None), (1, KEY, None), (None, KEY)]), "source", "doc_id").collect()
    assert len(rows) == 3 and all(len(r.findings) == 1 for r in rows)
    assert find_secrets(documents([]), "source", "doc_id").collect() == []
