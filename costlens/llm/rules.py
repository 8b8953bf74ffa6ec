"""Quality rules in a ledger: judge every text once, then apply any policy to the record.

Each rule owns one bit. The ledger keeps the measurements of a text and the bits of the
rules it fails, so a policy - a versioned list of rules - is one bitwise test, and what
each rule costs a policy follows from counts of the distinct bit patterns. A new policy
never needs the texts again.

Everything is built-in functions. Repeated passages are found by sorting the hashes of
a text's own windows, in time near-linear in its length, and only where a window repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
_SPACE = r"[\x20\x09-\x0D]+"

#: Words of a window that counts as a repeated passage when it occurs again.
WINDOW = 5

#: What makes a text fail, in terms of its measurements. The place in this list is the
#: rule's bit: only ever add rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 12 * n_words)",
}

#: Policies by version: the rules that a text must not fail.
POLICIES = {
    "basic": ("few_words", "repeated_passages"),
    "web-1": ("few_words", "repeated_passages", "many_symbols", "repeated_lines"),
    "web-2": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length"),
}


def mask(rules) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur twice or more in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(
            F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        again = F.filter(windows, lambda w, i: (F.coalesce(F.get(windows, i + 1)["hash"] == w["hash"], F.lit(False))
                                                | ((i > 0) & (F.get(windows, i - 1)["hash"] == w["hash"]))))
        return _with(F.sort_array(F.transform(again, lambda w: w["at"])), covered)

    def count(found: Column) -> Column:
        windows = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _with(F.sort_array(windows), repeated))

    return F.when(F.size(words) < WINDOW, 0).otherwise(_with(hashes, count))


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measurements and failed rules of every text.

    Returns ``key``, n_words, word_chars, n_symbols, n_lines and n_dup_lines (lines with a
    word, and those equal to an earlier line of the text), n_repeat_words and failures, the
    bits of the rules that fail. Characters are code points.

    A NULL text counts as an empty one: all measures are 0 and only few_words fails.
    Repeated rows are judged once each, an empty table gives no rows, other columns are
    ignored. Windows are compared by 64-bit hashes within one text.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    split = docs.select(F.col(key), whole.alias("__text"),
                        F.array_remove(F.split(whole, _SPACE, -1), "").alias("__words"),
                        F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"))
    measures = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.regexp_count("__text", F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": _repeated_words(F.col("__words")),
    }
    measured = split.select(key, *[value.cast("long").alias(name) for name, value in measures.items()])
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def fails(rules) -> Column:
    """True for rows of a ledger that fail any of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def ablations(judged: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does to a ledger: one row per rule.

    failed counts the texts that fail the rule, only those that fail no other one: they
    would be kept without it. kept counts the texts that the whole policy keeps. The
    texts are counted by their bits first, so at most one row per bit pattern is compared.
    """
    rules = POLICIES[policy]
    patterns = (judged.groupBy(F.col("failures").bitwiseAND(F.lit(mask(rules))).alias("bits"))
                      .agg(F.count("*").alias("texts")))
    counts = patterns.agg(
        F.coalesce(F.sum(F.when(F.col("bits") == 0, F.col("texts"))), F.lit(0)).alias("kept"),
        F.array(*[F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(mask([rule]))) != 0, F.col("texts"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == mask([rule]), F.col("texts"))), F.lit(0)).alias("only"))
            for rule in rules]).alias("rules"))
    return counts.select(F.explode("rules").alias("found"), "kept").select("found.*", "kept")
