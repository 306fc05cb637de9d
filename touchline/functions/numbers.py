"""Strict parsing of typed-in numbers and null-safe arithmetic.

Form fields accept only plain ASCII notation: an optional sign and digits for
integers, plus an optional fraction and exponent for amounts.  ``1_000``,
``nan``, ``inf``, ``12,000`` and non-ASCII digits are rejected even where a
cast would take them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int(text: Column, dtype: T.DataType = T.LongType()) -> Column:
    """Integer value of ``text`` or NULL when it is not a sign and digits within range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def parse_amount(text: Column, dtype: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """Decimal amount rounded half up to the type's scale; NULL when malformed or too large."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(dtype))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast(T.DoubleType()), F.nullif(den, F.lit(0)).cast(T.DoubleType()))


def percentage(part: Column, total: Column) -> Column:
    """``part * 100.0 / total``, and 0 when the total is 0."""
    return F.coalesce(F.try_divide(part * F.lit(100.0), F.nullif(total, F.lit(0))), F.lit(0.0))


def match_result(home: Column, away: Column, home_score: Column, away_score: Column) -> Column:
    """Winner's team id, or 0 for a draw; NULL while a score is missing."""
    return (
        F.when(home_score > away_score, home)
        .when(away_score > home_score, away)
        .when(home_score == away_score, F.lit(0).cast(T.LongType()))
    )
