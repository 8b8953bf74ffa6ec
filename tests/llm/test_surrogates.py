import re

from costlens.llm import surrogates
from costlens.llm.surrogates import replace_personal_data

# all personal data here is made up for the test


def replaced(documents, texts):
    return {r.doc_id: r.text for r in replace_personal_data(documents(list(enumerate(texts))), "k").collect()}


def test_references_layout_and_everything_else_survive(documents):
    texts = ["Write to Jo.Doe@mail.test, or +1 (754) 555-3087.", "jo.doe@mail.test / +1 754 555 3087 / 10.1.2.3",
             "Card 4962 2512 1335 9604; version 2.0. of 1999", None, "", "no data\n" * 5]
    got = replaced(documents, texts)
    mail = re.search(r"\S+@\S+\.example", got[0])[0]
    assert mail in got[1] and "doe" not in (got[0] + got[1]).lower()
    assert re.fullmatch(r"Write to \S+@\S+\.example, or \+1 \(\d{3}\) \d{3}-\d{4}\.", got[0])
    digits = [re.sub(r"\D", "", t) for t in (re.search(r"\+1 \(.*\d", got[0])[0], re.search(r"\+1 [\d ]+\d", got[1])[0])]
    assert digits[0] == digits[1] != "17545553087"
    assert re.fullmatch(r"Card 4\d{3} \d{4} \d{4} \d{4}; version 2\.0\. of 1999", got[2]) and "4962" not in got[2]
    assert [got[i] for i in (3, 4, 5)] == texts[3:]


def test_names_keep_title_gender_and_script(documents):
    got = replaced(documents, ["Frau Anna Schmidt met Mr. Schmidt.", "господин Иван Петров"])
    title = re.fullmatch(r"Frau (\w+) (\w+) met Mr\. (\w+)\.", got[0])
    assert title[1] in surrogates.GIVEN["latin", "female"] and title[2] == title[3] != "Schmidt"
    other = re.fullmatch(r"господин (\w+) (\w+)", got[1])
    assert other[1] in surrogates.GIVEN["cyrillic", "male"] and re.fullmatch("[А-я]+", other[2])


def test_people_of_one_surname_stay_distinct(documents):
    names = ["Peter", "Paul", "Jan", "Karl", "Otto", "Emil", "Igor", "Ivo", "Max", "Tom", "Udo", "Kurt"]
    got = replaced(documents, [f"Mr. {name} Novak" for name in names] * 2)
    assert len(set(got.values())) == 12 and len({t.split()[-1] for t in got.values()}) == 1
    assert all(got[i] == got[i + 12] for i in range(12))


def test_later_mentions_and_more_titles(documents):
    got = replaced(documents, ["Mr. Peter Novak called. Novak's son saw Peter Novak; Peter left.", "Dr. Peter Novak",
                               "Herr Prof. Dr. Schmidt-Ott, Schmidt-Otts Haus, Schmidt-Ott", "Novak"])
    first = re.fullmatch(r"Mr\. (\w+) (\w+) called\. (\w+)'s son saw (\w+) (\w+); (\w+) left\.", got[0])
    assert first[1] == first[4] == first[6] != "Peter" and first[2] == first[3] == first[5] != "Novak"
    assert got[1] == f"Dr. {first[1]} {first[2]}" and got[3] == "Novak"
    other = re.fullmatch(r"Herr Prof\. Dr\. (\w+), (\w+)s Haus, (\w+)", got[2])
    assert other[1] == other[2] == other[3]


def test_more_number_forms(documents):
    texts = ["123-45-6789", "555.123.4567", "01 23 45 67 89", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00"]
    got = replaced(documents, [f"It is {t}." for t in texts])
    for i, t in enumerate(texts):
        assert got[i] != f"It is {t}." and re.sub(r"\d", "0", got[i]) == re.sub(r"\d", "0", f"It is {t}.")
    assert got[3] == got[4].replace(" ", "").replace("Itis", "It is ")


def test_stand_ins_stay_distinct_when_draws_collide(spark):
    # short numbers: 1000 stand-ins at most for 300 entities, so many first draws collide
    entities = spark.createDataFrame([("number", f"7{i:03d}") for i in range(300)], "kind string, name string")
    rows = surrogates.draw_stand_ins(entities, "k").collect()
    drawn = {r.stand_in for r in rows}
    assert len(rows) == len(drawn) == 300 and not drawn & {r.name for r in rows}


def test_repeated_rows_and_empty_table(documents):
    docs = documents([(1, "a@b.test"), (1, "a@b.test"), (None, "a@b.test")])
    assert len({r.text for r in replace_personal_data(docs, "k").collect()}) == 1
    assert replace_personal_data(docs, "k").count() == 3
    assert replace_personal_data(documents([]), "k").collect() == []


def test_very_long_words_and_names(documents):
    texts = ["Mr. A" + "b" * 300_000 + " and Mr. Novak", "Mr. A" + "-b" * 100_000, "x@" + "y." * 50_000 + "test",
             "Mr. " + "Novak " * 50_000, "1" * 300_000, "Mr. O'Brien's, Dr. D'Arc"]
    got = replaced(documents, texts)
    assert "Novak" not in got[0] and not got[0].startswith("Mr. Ab") and not got[1].startswith("Mr. A-b")
    assert "Novak" not in got[3] and got[4] == texts[4] and "Brien" not in got[5] and "Arc" not in got[5] and "'s, Dr." in got[5]


def test_draws_end_when_there_are_few_stand_ins(spark, monkeypatch):
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["bar"] * 16)
    names = [("person", name) for name in ("Adler", "Barth", "Conti", "Duval")] + [("number", str(i)) for i in range(10, 20)]
    drawn = surrogates.draw_stand_ins(spark.createDataFrame(names, "kind string, name string"), "k").collect()
    assert len({(r.kind, r.stand_in) for r in drawn}) == len(names) and all(r.stand_in != r.name for r in drawn)
