"""Personal data replaced by consistent stand-ins.

An entity gets the same stand-in wherever it occurs, so references survive, and no two
entities share one: stand-ins come from a keyed hash, are checked against each other
and against all real values, and are drawn again on a collision. They keep the type and
layout of the original: numbers keep their separators, addresses stay addresses, and a
name keeps its title, gender and script. Without the key nobody can recompute them.

Everything is built-in functions. Texts without personal data are never moved between
machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from costlens.llm.tables import stage

_MALE = "Mr|Mister|Sir|Herrn?|Monsieur|Señor|Sr|господин|г-н"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|Doctora|Dra|Professorin|госпожа|г-жа"
_EITHER = "Dr|Doctor|Doktor|Docteur|Prof|Professor|доктор|профессор"
_TITLE = rf"(?:(?:{_MALE}|{_FEMALE}|{_EITHER})\.? )++"
#: A capitalised word; the 's of a possessive is no part of it.
_JOINED = r"(?:['’-](?!s(?!\p{L}))\p{L}++)"
_WORD = rf"\p{{Lu}}(?:\p{{L}}++{_JOINED}*+|{_JOINED}++)"

#: What counts as an entity, tried in this order at every place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "number": r"(?<![\w.+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
              r"|[A-Z]{2}\d{2} ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{4}){0,5} ?[A-Z0-9]{1,4}"  # a bank account
              r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}|\d{3}-\d{2}-\d{4}|0\d(?:[ .-]\d{2}){4}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{10,11})(?!\w)",
    "person": rf"(?<!\p{{L}}){_TITLE}(?:{_WORD} )?{_WORD}",
}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names by script and gender; surnames are built from syllables of the script.
GIVEN = {
    ("latin", "male"): ["Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar"],
    ("latin", "female"): ["Alma", "Clara", "Elena", "Irma", "Julia", "Marta", "Nora", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Глеб", "Иван", "Марк", "Олег", "Павел", "Роман"],
    ("cyrillic", "female"): ["Алла", "Вера", "Дарья", "Инна", "Мария", "Нина", "Ольга", "Софья"],
}
SYLLABLES = {
    "latin": "bar dol fen gar hol kem lin mor nad pel ros sel tam ven wik zor".split(),
    "cyrillic": "бар дол фен гар хол кем лин мор над пел рос сел там вен вик зор".split(),
}


def _kind(match: Column) -> Column:
    return (F.when(match.contains("@"), "email").when(match.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
             .when(match.rlike(r"^(?:[+(]|[A-Z]{2})?\d"), "number").otherwise("person"))


def _canonical(kind: Column, match: Column) -> Column:
    """What identifies the entity: digits of a number, a surname, else the text in lower case."""
    return (F.when(kind == "number", F.regexp_replace(match, r"\D", ""))
             .when(kind == "person", F.substring_index(match, " ", -1)).otherwise(F.lower(match)))


def _titled(found: Column) -> Column:
    return F.array_distinct(F.filter(found, lambda m: m.rlike(f"^{_TITLE}")))


def _mentions(titled: Column) -> Column:
    """What to add to ``ENTITY`` so that it also finds people with a title elsewhere in the
    text by their full name, surname or given name alone, also before a genitive s; longer
    names come first."""
    names = F.transform(titled, lambda m: F.regexp_replace(m, f"^{_TITLE}", ""))
    names = F.array_distinct(F.concat(names, F.flatten(F.transform(names, lambda n: F.split(n, " ")))))
    names = F.array_sort(F.transform(names, lambda n: F.struct((-F.length(n)).alias("size"), n.alias("name"))))
    return F.when(F.size(titled) > 0, F.concat(
        F.lit(r"|(?<!\p{L})(?:"), F.array_join(names["name"], "|"), F.lit(r")(?=s?(?!\p{L}))"))).otherwise("")


def _introduced(match: Column, titled: Column) -> Column:
    """The match with a title that a match without one refers to; any other match itself."""
    def first(fits):
        return F.get(F.filter(titled, fits), F.lit(0))

    return F.coalesce(F.when(match.rlike(f"^{_TITLE}"), match), first(lambda t: t.endswith(F.concat(F.lit(" "), match))),
                      first(lambda t: t.contains(F.concat(F.lit(" "), match, F.lit(" ")))), match)


def _nibble(digest: Column, place: int) -> Column:
    return F.conv(F.substring(digest, place, 1), 16, 10).cast("int")


def _stand_in(kind: Column, name: Column, digest: Column, attempt: int) -> Column:
    """A stand-in of the same type from a hex digest.

    Later attempts have more to draw from, so that there is a stand-in for everyone: names
    get longer by a syllable each (a given name, whose kind is the gender and surname, is one
    of ``GIVEN`` at first and then gets a second part), addresses turn into ones of the newer,
    longer kind, and numbers get more digits.
    """
    digits = F.translate(digest, "abcdef", "274953")
    letters = F.translate(digest, "0123456789abcdef", "aeioubdfgklmnrst")
    octets = [F.conv(F.substring(digest, i, 2), 16, 10) for i in (1, 3, 5)]
    surname = F.when(name.rlike(r"\p{IsCyrillic}"), _surname("cyrillic", digest, attempt)).otherwise(
        _surname("latin", digest, attempt))
    address = F.concat_ws(".", (F.lit(240) + _nibble(digest, 9) % 15).cast("string"), *octets)
    if attempt >= 4:
        address = F.concat_ws(":", F.lit("2001:db8"), *[F.substring(digest, i, 4) for i in range(1, 25, 4)])
    return (F.when(kind == "email", F.concat(F.substring(letters, 1, 9), F.lit("."), F.substring(digits, 10, 3),
                                             F.lit("@"), F.substring(letters, 14, 5), F.lit(".example")))
             .when(kind == "ip", address)
             .when(kind == "number", F.concat(F.substring(name, 1, 1), F.substring(
                 digits, F.lit(1), F.length(name) - 1 + max(0, attempt - 8))))
             .when(kind == "person", surname)
             .otherwise(F.concat(_given(kind, name, digest), F.concat(F.lit("-"), surname) if attempt else F.lit(""))))


def _given(kind: Column, name: Column, digest: Column) -> Column:
    script, out = F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin"), F.lit("")
    for (one, gender), names in GIVEN.items():
        chosen = F.array(*map(F.lit, names))[_nibble(digest, 8) % 8]
        out = F.when((script == one) & kind.startswith(f"{gender} "), chosen).otherwise(out)
    return out


def _surname(script: str, digest: Column, attempt: int) -> Column:
    syllables = F.array(*map(F.lit, SYLLABLES[script]))
    return F.initcap(F.concat(*[syllables[_nibble(digest, i)] for i in range(1, 7 + min(attempt, 50))]))


def _in_place(kind: Column, match: Column, stand_in: Column, given: Column, alone: Column) -> Column:
    """The stand-in in the layout of the match: digits between the same separators, a
    surname after the same title and the stand-in ``given`` if there was a given name,
    or that one ``alone``."""
    digits = F.transform(F.sequence(F.lit(1), F.length(match)), lambda i: F.when(
        F.substring(match, i, F.lit(1)).rlike(r"\d"),
        F.substring(stand_in, F.length(F.regexp_replace(F.substring(match, F.lit(1), i), r"\D", "")), F.lit(1)))
        .otherwise(F.substring(match, i, F.lit(1))))
    title = F.regexp_extract(match, f"^{_TITLE}", 0)
    further = F.substring(stand_in, F.length(F.regexp_replace(match, r"\D", "")) + 1, F.length(stand_in))
    return (F.when(kind == "number", F.concat(F.array_join(digits, ""), further))
             .when(alone, given)
             .when(kind == "person", F.concat(title, F.when(given != "", F.concat(given, F.lit(" "))).otherwise(""), stand_in))
             .otherwise(stand_in))


def draw_stand_ins(entities: DataFrame, secret: str) -> DataFrame:
    """A stand-in for every (kind, name), all different and none equal to a real value.

    Rows whose draw is taken draw again with another attempt number until none is left.
    """
    settled, waiting, attempt = None, entities, 0
    first = Window.partitionBy("kind", "stand_in").orderBy("name")
    while settled is None or not waiting.isEmpty():
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(str(attempt)), "kind", "name"), 256)
        drawn = waiting.withColumn("stand_in", _stand_in(F.col("kind"), F.col("name"), digest, attempt))
        free = drawn.withColumn("turn", F.row_number().over(first)).where("turn = 1").drop("turn")
        free = free.join(entities.select("kind", F.col("name").alias("stand_in")), ["kind", "stand_in"], "left_anti")
        if settled is not None:
            free = free.join(settled.select("kind", "stand_in"), ["kind", "stand_in"], "left_anti")
        free = stage(free.select("kind", "name", "stand_in"), "stand_ins")
        waiting = stage(waiting.join(free, ["kind", "name"], "left_anti"), "waiting")
        settled = free if settled is None else settled.unionByName(free)
        attempt += 1
    return settled


def _with_stand_ins(entities: DataFrame, secret: str) -> DataFrame:
    """Distinct (kind, name, given, gender) with their stand_in and new_given ('' if there is no given name).

    Two people of one surname and gender never get the same given name. Where the title
    leaves the gender open, it is the one that the same name has elsewhere.
    """
    same = Window.partitionBy("kind", "name", "given")
    entities = entities.withColumn("known", F.when(F.col("gender") != "", F.col("gender")).otherwise(
        F.coalesce(F.max(F.nullif("gender", F.lit(""))).over(same), F.lit("female"))))
    family = F.concat_ws(" ", "known", "name")
    named = entities.where("given != ''").select(family.alias("kind"), F.col("given").alias("name"))
    drawn = stage(draw_stand_ins(stage(entities.select("kind", "name").unionByName(named).distinct(), "entities"), secret),
                  "drawn")
    given = drawn.select(F.col("kind").alias("family"), F.col("name").alias("given"), F.col("stand_in").alias("new_given"))
    return (entities.join(drawn, ["kind", "name"]).withColumn("family", family).join(given, ["family", "given"], "left")
                    .select("kind", "name", "given", "gender", "stand_in", F.coalesce("new_given", F.lit("")).alias("new_given")))


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text`` with every entity replaced, and replaced (how many were).

    Words and texts may be of any length. People are found by a title, and then wherever else the same text names them; names
    that have no title anywhere in a text stay. ``secret`` keys the stand-ins: the same secret gives the same ones in every run.
    A NULL text stays NULL. Repeated rows stay; an empty table gives no rows; other
    columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    holds = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    private = rows.where(holds).select(F.monotonically_increasing_id().alias("row"), "key", "text",
                                       _titled(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("titled"))
    private = private.withColumn("mentions", _mentions(F.col("titled")))
    pattern = F.concat(F.lit(ENTITY), "mentions")
    private = stage(private.withColumn("found", F.regexp_extract_all("text", pattern, F.lit(0))), "private_texts")
    found = private.select("row", "titled", F.posexplode("found").alias("pos", "match")).withColumn("kind", _kind(F.col("match")))
    person = F.col("kind") == "person"
    found = found.withColumn("whole", F.when(person, _introduced(F.col("match"), F.col("titled"))).otherwise(F.col("match")))
    found = found.withColumn("name", _canonical(F.col("kind"), F.col("whole")))
    given = F.regexp_extract("whole", rf"^{_TITLE}({_WORD}) ", 1)
    found = found.select("row", "pos", "match", "kind", "name",
        F.when(person & (F.col("match") != F.col("name")), given).otherwise("").alias("given"),
        F.when(~person, "").when(F.col("whole").rlike(rf"^(?:(?:{_EITHER})\.? )*(?:{_MALE})\.? "), "male")
         .when(F.col("whole").rlike(rf"^(?:(?:{_EITHER})\.? )*(?:{_FEMALE})\.? "), "female").otherwise("").alias("gender"))
    entity = ["kind", "name", "given", "gender"]
    stand_ins = stage(_with_stand_ins(stage(found.select(*entity).distinct(), "found_entities"), secret), "placed_stand_ins")
    placed = found.join(stand_ins, entity).select(
        "row", "pos", _in_place(F.col("kind"), F.col("match"), F.col("stand_in"), F.col("new_given"),
                                F.col("match") == F.col("given")).alias("new"))
    news = placed.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("pos", "new"))).alias("news"))
    whole = F.array_join(F.zip_with(F.split("text", pattern, -1), "news",
                                    lambda gap, new: F.concat(gap, F.coalesce(new["new"], F.lit("")))), "")
    changed = private.join(news, "row").select("key", whole.alias("text"), F.size("news").alias("replaced"))
    same = rows.where(~holds).select("key", "text", F.lit(0).alias("replaced"))
    return same.unionByName(changed).select(F.col("key").alias(key), F.col("text").alias(text), "replaced")
