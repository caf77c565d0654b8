"""Typed readings of text that landed untyped: amounts, dates and keys.

Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored with six decimals; two would turn 0.004 into 0.00.
AMOUNT_TYPE = "decimal(28,6)"

# An amount, once trimmed of spaces: optional sign, digits, optional '.' and digits.
AMOUNT_SHAPE = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# A date written yyyy-MM-dd with ASCII digits and nothing around it.  Java's
# '$' would also match before a final newline, so the pattern uses \A and \z.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Text written in an audit column in place of a missing key.
NULL_KEY = "<NULL>"

# Dates before the floor or after the run date are not plausible purchases.
DEFAULT_FLOOR = dt.date(2000, 1, 1)
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_amount(c: str | Column) -> Column:
    """True when the text is a plain decimal number; NULL for NULL."""
    return F.trim(col(c)).rlike(AMOUNT_SHAPE)


def amount(c: str | Column) -> Column:
    """The text as a decimal, or NULL when it is not a plain number.

    The shape test comes first: a bare cast would accept tabs, exponents and
    other spellings that the cleaning rules treat as invalid.
    """
    t = F.trim(col(c))
    return F.when(t.rlike(AMOUNT_SHAPE), t.try_cast(AMOUNT_TYPE))


def _has_nonzero_digit(t: Column) -> Column:
    return t.rlike("[1-9]")


def is_positive_amount(c: str | Column) -> Column:
    """A plain number above zero.  Decided on the text, so no rounding."""
    t = F.trim(col(c))
    return t.rlike(AMOUNT_SHAPE) & ~t.startswith("-") & _has_nonzero_digit(t)


def is_negative_amount(c: str | Column) -> Column:
    """A plain number below zero."""
    t = F.trim(col(c))
    return t.rlike(AMOUNT_SHAPE) & t.startswith("-") & _has_nonzero_digit(t)


def is_non_positive_amount(c: str | Column) -> Column:
    """A plain number equal to or below zero."""
    t = F.trim(col(c))
    return t.rlike(AMOUNT_SHAPE) & (t.startswith("-") | ~_has_nonzero_digit(t))


def is_invalid_amount(c: str | Column) -> Column:
    """Not NULL and not a plain number above zero ('', '12,50', '0', '-5')."""
    c = col(c)
    return c.isNotNull() & ~F.coalesce(is_positive_amount(c), F.lit(False))


def is_date_shaped(c: str | Column) -> Column:
    return col(c).rlike(DATE_SHAPE)


def parse_day(c: str | Column) -> Column:
    """The calendar day a well-shaped text names, else NULL (2021-02-30, 2023-2-5)."""
    c = col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def valid_day(c: str | Column, floor: dt.date = DEFAULT_FLOOR,
              as_of: dt.date = DEFAULT_AS_OF) -> Column:
    """The day when the text is well shaped, real and within [floor, as_of]."""
    d = parse_day(c)
    return F.when(d.between(F.lit(floor), F.lit(as_of)), d)


def date_pair_text(earlier: str, later: str) -> Column:
    """'purchased_at: X, delivered_at: Y' with NULL shown as nothing."""
    return F.concat(F.lit(f"{earlier}: "), F.coalesce(F.col(earlier), F.lit("")),
                    F.lit(f", {later}: "), F.coalesce(F.col(later), F.lit("")))


def key_text(c: str | Column) -> Column:
    """A key for an audit row, with NULL written as '<NULL>'."""
    return F.coalesce(col(c), F.lit(NULL_KEY))


def run_timestamp(ts: dt.datetime = DEFAULT_RUN_TS) -> Column:
    """The run's time as a zone-less timestamp, like the audit columns.

    Built from its text, so neither the session's nor the Python process's
    time zone can shift it.
    """
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
