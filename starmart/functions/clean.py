"""Cleaning rules for dirty text extracts.

Every rule maps one raw column to one typed column and never drops a row: a value that
cannot be read becomes null.  All rules are plain Catalyst expressions, so they stay
inside whole-stage code generation and filters on their results can be pushed around
freely by the optimizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent,
# no thousands separator and no decimal comma.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# A full ISO calendar date, the only form accepted after the day-first form.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO date with an optional time of day; anything else is not a timestamp.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]*)?)?)?$"
# Day-first date pattern; single-digit days and months are accepted.
DAY_FIRST = "d/M/yyyy"
# Spellings of booleans, compared in lower case.
TRUE_WORDS = ("1", "true", "t")
FALSE_WORDS = ("0", "false", "f")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c: Column | str) -> Column:
    """Trimmed text; an empty string or the upper-case token ``NULL`` becomes null."""
    t = F.trim(_col(c).cast("string"))
    return F.when((t == "") | (t == "NULL"), F.lit(None).cast("string")).otherwise(t)


def _number_text(c: Column | str) -> Column:
    t = text(c)
    return F.when(t.rlike(PLAIN_NUMBER), t)


def integer(c: Column | str) -> Column:
    """Whole number read through three decimals and rounded half away from zero.

    ``'12.000'`` is 12 and ``'12.5'`` is 13; text that is not a plain number, or that is
    outside the 32-bit range, is null.
    """
    d = _number_text(c).try_cast("decimal(18,3)")
    return F.round(d, 0).try_cast("int")


def long_integer(c: Column | str) -> Column:
    """As :func:`integer`, for 64-bit ids delivered as text."""
    return F.round(_number_text(c).try_cast("decimal(38,3)"), 0).try_cast("bigint")


def money(c: Column | str) -> Column:
    """``decimal(18,2)``; extra places round half up, and a decimal comma gives null."""
    return _number_text(c).try_cast("decimal(18,2)")


def rate(c: Column | str) -> Column:
    """``decimal(18,3)`` for rates, percentages and weights."""
    return _number_text(c).try_cast("decimal(18,3)")


def double(c: Column | str) -> Column:
    """Double precision number; the only rule that reads a decimal comma as a point."""
    t = F.replace(text(c), F.lit(","), F.lit("."))
    return F.when(t.rlike(PLAIN_NUMBER), t).try_cast("double")


def date(c: Column | str) -> Column:
    """Day/month/year first, else a full ISO date, else null."""
    t = text(c)
    day_first = F.call_function("try_to_date", t, F.lit(DAY_FIRST))
    iso = F.when(t.rlike(ISO_DATE), t).try_cast("date")
    return F.coalesce(day_first, iso)


def timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from the first 26 characters, so a 7th fractional digit is cut."""
    t = F.substring(text(c), 1, 26)
    return F.when(t.rlike(ISO_TIMESTAMP), t).try_cast("timestamp_ntz")


def boolean(c: Column | str) -> Column:
    """``1/true/t`` and ``0/false/f`` in any case; anything else is null."""
    t = F.lower(text(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def identity(c: Column | str) -> Column:
    """Passes a column through unchanged."""
    return _col(c)


def bigint(c: Column | str) -> Column:
    """Identifier column, kept as given and typed as a 64-bit integer."""
    return _col(c).cast("bigint")


RULES: Mapping[str, Callable[[Column | str], Column]] = {
    "raw": identity,
    "id": bigint,
    "text": text,
    "int": integer,
    "long": long_integer,
    "money": money,
    "rate": rate,
    "double": double,
    "date": date,
    "timestamp": timestamp,
    "bool": boolean,
}


def conform(df: DataFrame, spec: Iterable[tuple[str, str] | tuple[str, str, str]]) -> DataFrame:
    """Renames and types a raw table in one projection.

    ``spec`` lists ``(output, rule)`` or ``(output, rule, source_column)`` in output order;
    ``rule`` is a key of :data:`RULES`.  Columns not listed are dropped, no row is.
    """
    cols = []
    for item in spec:
        out, rule = item[0], item[1]
        source = item[2] if len(item) > 2 else out
        cols.append(RULES[rule](source).alias(out))
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replaces nulls in descriptive attributes with a default such as ``'N/A'``."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value)) for name, value in defaults.items()})
