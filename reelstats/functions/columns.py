"""Column expressions for cleaning, typing and seeding values.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trailing "(dddd)" group, only white space after it (ASCII classes only).
YEAR_SUFFIX = r"\(([0-9]{4})\)\s*$"
# The same group together with the white space on both sides of it.
YEAR_SUFFIX_WITH_SPACE = r"\s*\([0-9]{4}\)\s*$"
# Placeholder the raw catalog uses for a movie without genres.
NO_GENRES = "(no genres listed)"
# An integer, surrounding white space and a sign allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A decimal number, surrounding white space and a sign allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Country codes a derived user profile is drawn from, in this order.
COUNTRIES = ["TR", "VN", "PL", "CA", "US", "DE", "SE", "GB", "RU", "UA", "KZ", "FR", "ES", "IT", "NL"]
# Inclusive age range of a derived user profile.
MIN_AGE, MAX_AGE = 18, 60



def epoch() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime | str) -> Column:
    """A naive UTC datetime as a ``TIMESTAMP_NTZ`` literal, free of session zones."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def parse_integer(c: str | Column) -> Column:
    """Integer text to BIGINT; anything else, including overflow, to null."""
    c = col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def parse_decimal(c: str | Column) -> Column:
    """Decimal-number text to DOUBLE; anything else to null."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def strict(parsed: Column, raw: str | Column, what: str) -> Column:
    """``parsed``, failing the query when present text did not parse."""
    raw = col(raw)
    return F.when(
        raw.isNotNull() & (raw != F.lit("")) & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), raw)),
    ).otherwise(parsed)


def extract_year(title: str | Column) -> Column:
    """The four digits of a ``(dddd)`` group that ends the title, else null."""
    return F.regexp_extract(F.coalesce(col(title), F.lit("")), YEAR_SUFFIX, 1).try_cast("int")


def clean_title(title: str | Column, year: str | Column) -> Column:
    """Drop the year suffix when the year has four significant digits.

    ``(0999)`` yields year 999, which cannot be the suffix rebuilt from the
    integer, so such titles stay exactly as given; so does any title without
    a suffix, untrimmed.
    """
    title = F.coalesce(col(title), F.lit(""))
    return F.when(col(year) >= 1000, F.regexp_replace(title, YEAR_SUFFIX_WITH_SPACE, "")).otherwise(title)


def split_genres(genres: str | Column) -> Column:
    """Pipe-split genres without empty tokens or the no-genres placeholder."""
    tokens = F.split(F.coalesce(col(genres), F.lit("")), r"\|")
    return F.filter(tokens, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES)))


def strip_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_preferences(genres: str | Column) -> Column:
    """Pipe-split favourite genres: drop empty tokens, then strip each one.

    A blank token therefore survives as ``""``, and the placeholder is kept.
    """
    tokens = F.split(F.coalesce(col(genres), F.lit("")), r"\|")
    return F.transform(F.filter(tokens, lambda g: g != F.lit("")), strip_spaces)


def join_genres(genres: str | Column) -> Column:
    """An array of genres as pipe-joined text; ``[]`` gives ``""``."""
    return F.array_join(col(genres), "|")


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def default_name(name: str | Column, user_id_text: str | Column) -> Column:
    """The name, or ``user_<id>`` when it is empty or absent."""
    return F.coalesce(empty_to_null(name), F.concat(F.lit("user_"), col(user_id_text).cast("string")))


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """UTC epoch seconds to a zone-free timestamp."""
    return F.timestamp_add("SECOND", col(seconds), epoch())


def timestamp_to_epoch(ts: str | Column) -> Column:
    """A zone-free timestamp to whole UTC epoch seconds."""
    return F.timestamp_diff("SECOND", epoch(), col(ts))


def epoch_to_date_text(seconds: str | Column) -> Column:
    return epoch_to_timestamp(seconds).cast("date").cast("string")


def parse_join_date(c: str | Column) -> Column:
    """Year-month-day with unpadded parts; empty gives null, invalid gives null."""
    return F.try_to_date(empty_to_null(c), "yyyy-M-d")


def seeded_hash(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A non-negative 60-bit hash of ``(seed, purpose, keys)``.

    The first 15 hex digits of an MD5 digest: the value depends only on the
    row's own keys, never on partitioning or order, and is reproducible in
    any engine that has MD5.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), *[col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def remapped_time(as_of: Column, seed: int, days: int, *keys: str | Column) -> Column:
    """``as_of`` minus a uniform whole number of seconds in ``[0, days*86400]``."""
    offset = F.pmod(seeded_hash(seed, "ts", *keys), F.lit(days * 86400 + 1))
    return F.timestamp_add("SECOND", -offset, as_of)


def seeded_country(seed: int, user_id: str | Column) -> Column:
    idx = F.pmod(seeded_hash(seed, "country", user_id), F.lit(len(COUNTRIES))).cast("int")
    return F.get(F.array(*[F.lit(c) for c in COUNTRIES]), idx)


def seeded_age(seed: int, user_id: str | Column) -> Column:
    span = MAX_AGE - MIN_AGE + 1
    return (F.lit(MIN_AGE) + F.pmod(seeded_hash(seed, "age", user_id), F.lit(span))).cast("int")


def age_band(age: str | Column) -> Column:
    """Age bands used by the demographic reports; null for null age."""
    a = col(age)
    return (F.when(a.between(18, 24), "18-24").when(a.between(25, 34), "25-34")
            .when(a.between(35, 44), "35-44").when(a.between(45, 60), "45-60"))


def utc_day(ts: str | Column) -> Column:
    return F.to_date(col(ts))


def round_binary(c: str | Column, digits: int) -> Column:
    """Round a double by its binary value, half away from zero.

    Spark's ``round`` rounds the shortest decimal text of the double, so
    18.365 (stored as 18.36499...) becomes 18.37; this rounds the scaled
    binary value as most engines do, giving 18.36.
    """
    scale = float(10 ** digits)
    x = col(c)
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / F.lit(scale)
