import random

from pyspark.sql import functions as F

from costlens.llm.language import detect

random.seed(10)
WORDS = {"en": "the of and that with from this house water light never where".split(),
         "de": "der die und nicht mit von haus wasser licht immer wo über".split()}


def text(language, n):
    return " ".join(random.choice(WORDS[language]) for _ in range(n))


def test_evidence_is_fused(spark):
    rows = []
    for i in range(300):
        language = "en" if i % 3 else "de"
        declared = language if i % 10 else "en"  # a tenth of the markup says en whatever the text
        rows.append((i, text(language, 30), declared, f"{language}{i % 5}.site.test", "site.test"))
    rows += [(900, text("de", 40), "en", "en1.site.test", "site.test"), (901, "xx", "de", "de0.site.test", "site.test"),
             (902, None, "en", "en1.site.test", None), (903, " . ", None, None, None), (904, "漢字 仮名 交じり 文章 日本語 " * 9, None, None, None),
             (1, text("en", 9), None, "", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, markup string, host string, domain string")
    table = table.withColumns({c: F.lit(1) for c in ("key", "label", "best", "words", "suffix", "evidence")})
    found = detect(table, ("de", "en"), "doc_id", "text", markup=F.col("markup"), host=F.col("host"), domain=F.col("domain"))
    got = {r.doc_id: r for r in found.collect() if r.doc_id != 1}
    assert all(got[i].language == ("en" if i % 3 else "de") for i in range(300) if i != 1)
    assert got[900].language == "de"  # the text outweighs markup and host
    assert got[901].language == "de"  # two letters say nothing, the host does
    assert [got[i].language for i in (902, 903, 904)] == ["und"] * 3
    assert found.count() == len(rows)


def test_text_alone_and_empty_table(spark):
    table = spark.createDataFrame([(1, text("en", 5)), (2, None)], "doc_id long, text string")
    assert {r.doc_id for r in detect(table, ("de", "en"), "doc_id", "text").collect()} == {1, 2}
    assert detect(table.limit(0), ("de", "en"), "doc_id", "text").collect() == []


def test_without_examples_no_language_is_made_up(spark):
    rows = [(i, text("en", 30), "en" if i < 50 else None) for i in range(100)] + [(200, text("de", 40), None), (201, text("en", 200_000), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, markup string")
    assert {r.language for r in detect(table, ("de", "en"), "doc_id", "text").collect()} == {"und"}
    found = {r.doc_id: r.language for r in detect(table, ("de", "en"), "doc_id", "text", markup=F.col("markup")).collect()}
    assert {found[i] for i in (*range(100), 201)} == {"en"} and found[200] != "de"
