"""Column-level helpers shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never crosses into Python per row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

#: Targets treated as production by the dev-subset helpers (compared lower-cased).
PRODUCTION_TARGETS = ("prod", "production", "prd")

#: Model name of a table build: the word after the last dot on the line that
#: says CREATE ... TABLE (case-insensitive, greedy, one line).
CREATE_MODEL_PATTERN = r"(?i)CREATE.*TABLE.*\.([A-Z0-9_]+)"
#: Model name of a merge: the word after the last dot on the MERGE INTO line.
MERGE_MODEL_PATTERN = r"(?i)MERGE INTO.*\.([A-Z0-9_]+)"
#: Table name of a load: the dotted word characters after the first INTO.
INTO_TABLE_PATTERN = r"(?i)INTO\s+([\w\.]+)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time windows

def to_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string and return its (UTC) date."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(UTC)
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_instant(value) -> dt.datetime:
    """Accept a date, datetime or ISO string and return a UTC-aware datetime.

    Naive values are taken as UTC. Aware values are what ``F.lit`` needs to make
    a TIMESTAMP literal that does not depend on the Python process time zone.
    """
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("T", " ")
    if len(text) <= 10:
        d = dt.date.fromisoformat(text)
        return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def day_start(as_of, days_back: int = 0) -> dt.datetime:
    """Midnight UTC of ``as_of``'s date minus ``days_back`` days."""
    d = to_date(as_of) - dt.timedelta(days=days_back)
    return dt.datetime(d.year, d.month, d.day, tzinfo=UTC)


def ts_lit(value) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(to_instant(value))


def date_lit(value) -> Column:
    return F.lit(to_date(value))


def since_day(c, as_of, days: int) -> Column:
    """``c`` on or after midnight of ``as_of``'s date minus ``days`` (no upper bound).

    The raw column is compared with a literal so the predicate reaches the
    Parquet scan as a pushed filter.
    """
    return col(c) >= F.lit(day_start(as_of, days))


def week_start(c) -> Column:
    """Monday (UTC) of the week holding timestamp or date ``c``, as a DATE."""
    return F.to_date(F.date_trunc("week", col(c)))


# ------------------------------------------------------------------ rounding

def _pow10(places: int) -> int:
    return 10 ** places


def _half_away_quotient(num, den, places: int):
    """(sign, |num/den| * 10^places rounded half up) as DECIMAL(38,0) columns."""
    dec = "decimal(38,0)"
    n = col(num).cast(dec)
    d = col(den).cast(dec)
    scale = F.lit(_pow10(places)).cast(dec)
    a = F.abs(n)
    b = F.abs(d)
    x = F.lit(2).cast(dec) * a * scale + b
    y = F.lit(2).cast(dec) * b
    quotient = ((x - F.pmod(x, y)) / y).cast(dec)
    negative = (n < 0) != (d < 0)
    return negative, quotient, d


def exact_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, exactly.

    ``num`` and ``den`` must be integer valued (counts, milliseconds, bytes, or
    decimals already scaled to integers). The quotient is formed with integer
    arithmetic in DECIMAL(38,0), so ties round the same way on every engine and
    no intermediate double can push a value across a rounding boundary.
    Returns a DOUBLE; NULL when ``den`` is zero or NULL.
    """
    negative, quotient, d = _half_away_quotient(num, den, places)
    sign = F.when(negative, F.lit(-1.0)).otherwise(F.lit(1.0))
    value = sign * quotient.cast("double") / F.lit(float(_pow10(places)))
    return F.when(d != 0, value)


def exact_ratio_decimal(num, den, places: int) -> Column:
    """Like :func:`exact_ratio` but returns DECIMAL(38, places) with no double step."""
    negative, quotient, d = _half_away_quotient(num, den, places)
    signed = F.when(negative, -quotient).otherwise(quotient)
    value = (signed.cast(f"decimal(38,{places})") / F.lit(_pow10(places))).cast(f"decimal(38,{places})")
    return F.when(d != 0, value)


def scaled_integer(c, scale: int) -> Column:
    """A DECIMAL with ``scale`` fraction digits as the exact integer c * 10^scale."""
    return (col(c) * F.lit(_pow10(scale))).cast("decimal(38,0)")


# ------------------------------------------------------------ query history

def is_success(c="execution_status") -> Column:
    """Statement finished successfully; the status is compared case-insensitively."""
    return F.lower(col(c)) == F.lit("success")


def contains_in_order(c, *parts: str, ignore_case: bool = True) -> Column:
    """``c LIKE '%p1%p2%...%'`` (or ILIKE) as a chain of substring searches.

    Each part is searched from the end of the previous match, which is what the
    pattern means, in time linear in the text. Spark runs a multi-wildcard LIKE
    as a backtracking regular expression, which is several times slower on
    long SQL texts. NULL text gives NULL, as LIKE does.
    """
    text = F.lower(col(c)) if ignore_case else col(c)
    cond = None
    start = F.lit(1)
    for part in parts:
        needle = part.lower() if ignore_case else part
        found = F.position(F.lit(needle), text, start)
        cond = (found > 0) if cond is None else (cond & (found > 0))
        start = found + F.lit(len(needle))
    return cond


def is_table_build(c="query_text") -> Column:
    """Text says CREATE and later TABLE, in any case (across lines)."""
    return contains_in_order(c, "create", "table")


def is_model_build(c="query_type") -> Column:
    """Statement creates a table from a query or merges into one, by its type in any case."""
    return F.upper(col(c)).isin("CREATE_TABLE_AS_SELECT", "MERGE")


def model_from_create(c="query_text") -> Column:
    """Model name of a CREATE ... TABLE statement, NULL when the pattern misses."""
    return F.nullif(F.regexp_extract(col(c), CREATE_MODEL_PATTERN, 1), F.lit(""))


def model_from_merge(c="query_text") -> Column:
    """Model name of a MERGE INTO statement, NULL when the pattern misses."""
    return F.nullif(F.regexp_extract(col(c), MERGE_MODEL_PATTERN, 1), F.lit(""))


def table_after_into(c="query_text") -> Column:
    """Dotted table name after the first INTO, NULL when there is none."""
    return F.nullif(F.regexp_extract(col(c), INTO_TABLE_PATTERN, 1), F.lit(""))


def contains_ci(c, needle: str) -> Column:
    """Case-insensitive substring test (``needle`` is plain text, not a pattern)."""
    return contains_in_order(c, needle)


def is_json_tag(c="query_tag") -> Column:
    """A query tag counts as JSON when its raw text starts with '{'."""
    return col(c).startswith("{")


def tag_fields(c="query_tag", fields=("model", "materialized", "target", "invocation_id",
                                      "project"),
               booleans=("is_incremental",)) -> list[Column]:
    """Typed fields of a JSON query tag, parsed once per row.

    Malformed JSON (or a tag that is not a JSON object) yields NULL fields.
    Returns one aliased column per field.
    """
    parsed = F.try_parse_json(col(c))
    out = [F.try_variant_get(parsed, f"$.{name}", "string").alias(name) for name in fields]
    out += [F.try_variant_get(parsed, f"$.{name}", "boolean").alias(name) for name in booleans]
    return out


# ------------------------------------------------------------------- keys

def surrogate_key(*cols, null_token: str = "", sep: str = "-") -> Column:
    """Lower-case hex MD5 of the columns as text, NULL as ``null_token``, joined by ``sep``."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def stable_hash(c) -> Column:
    """A repeatable 32-bit non-negative hash: the first 8 hex digits of MD5 of the text."""
    return F.conv(F.substring(F.md5(col(c).cast("string")), 1, 8), 16, 10).cast("bigint")


def is_production(target: str) -> bool:
    return (target or "").lower() in PRODUCTION_TARGETS


def any_of(*conds: Column) -> Column:
    return reduce(lambda a, b: a | b, conds)
