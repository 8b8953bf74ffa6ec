import random

import pytest
from pyspark.sql import functions as F

from costlens.llm import quality, toxicity
from costlens.llm.tables import training_texts

random.seed(8)
PLAIN = ["".join(random.choice("aeiou" if i % 2 else "bdfglmnrst") for i in range(random.randint(3, 8))) for _ in range(400)]


def text(n):
    return " ".join(random.choice(PLAIN) for _ in range(n))


@pytest.fixture(scope="module")
def corpora():
    """Texts made up for the test: junk carries marks or stutters, abuse holds one of a few made-up insults."""
    junk, abuse = [], []
    for i in range(400):
        clean = text(random.randint(5, 120))
        junk.append((i, clean if i % 2 else random.choice([clean.upper(), clean.replace(" ", "*** "), "so " * 90]), i % 2))
        words = text(random.randint(5, 120)).split()
        if i % 2:
            words.insert(random.randint(0, len(words)), random.choice(["Zworg!", "kvaxling", "kvaxheit", "zworg"]))
        abuse.append((i, " ".join(words), i % 2))
    return junk, abuse


def split(spark, documents, rows):
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, label int")
    return documents([(i, t) for i, t, _ in rows]), labels, {i: y for i, _, y in rows}


@pytest.mark.parametrize("module, number", [(quality, 0), (toxicity, 1)])
def test_held_out_accuracy(spark, documents, corpora, module, number):
    docs, labels, truth = split(spark, documents, corpora[number])
    model = module.fit(docs, labels.where(F.col("doc_id") % 4 != 0).unionByName(
        spark.createDataFrame([(1, None), (2, 5)], "doc_id long, label int")), "label")
    held = [r for r in module.score(docs, model).collect() if r.doc_id % 4 == 0 or r.doc_id % 4 == 3]
    right = [(r.score >= 0.7) == (truth[r.doc_id] == 1) for r in held]
    assert sum(right) / len(right) > 0.93


@pytest.mark.parametrize("module", [quality, toxicity])
def test_odd_texts_and_missing_labels(spark, documents, module):
    none = spark.createDataFrame([], "doc_id long, label int")
    docs = documents([(1, None), (1, None), (2, ""), (3, " \n "), (4, "word " * 200_000), (5, "x" * 300_000)])
    model = module.fit(docs, none, "label")
    found = module.score(docs, model).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3, 4, 5] and all(0 <= r.score <= 1 for r in found)
    assert module.score(documents([]), model).collect() == []


def test_a_text_scores_the_same_alone_and_beside_others(spark, documents, corpora):
    docs, labels, _ = split(spark, documents, corpora[1][:200])
    net = toxicity.fit(docs, labels, "label")
    texts = ["", "zworg", None, "kvaxheit", " ", "fine words", "zworg at the front", "at the end zworg", "", "zworg"]
    rows = list(enumerate(texts))

    def scores(chosen):
        return {r.doc_id: r.score for r in toxicity.score(documents(chosen).coalesce(1), net).collect()}

    alone = {key: scores([(key, text)])[key] for key, text in rows}
    assert scores(rows) == pytest.approx(alone, abs=1e-6) and scores(rows[::-1]) == pytest.approx(alone, abs=1e-6)


def test_training_texts_without_words(spark, documents):
    rows = [(i, None if i % 5 == 0 else "fine words here" if i % 2 else "zworg now", (i + 1) % 2) for i in range(80)]
    docs, labels, _ = split(spark, documents, rows)
    for module in (quality, toxicity):
        assert module.score(docs, module.fit(docs, labels, "label")).count() == 80


def test_training_takes_each_key_once_and_no_endless_texts(spark, documents):
    chosen = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 0)], "key long, label int")
    texts = documents([(1, "a"), (1, "a"), (1, "b"), (2, "x" * 50), (3, "x" * 51), (4, None), (5, "c")]).selectExpr("doc_id as key", "text")
    found = sorted((r.key, r.label, r.text) for r in training_texts(texts, chosen, 50).collect())
    assert [f[:2] for f in found] == [(1, 0), (2, 1), (4, 0)] and found[0][2] in "ab" and found[2][2] is None
