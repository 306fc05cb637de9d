"""Text clean-up and display helpers for raw form fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space: the separators (Zs, Zl, Zp) plus tab, line feed,
# vertical tab, form feed, carriage return and next line.
_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
# The same characters one by one: trimming a set of characters costs far less per field than a pattern.
_WS_CHARS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(_WS_CHARS))


def blank(c: Column) -> Column:
    """NULL or the empty string."""
    return c.isNull() | (c == F.lit(""))


def loose_name(c: Column) -> Column:
    """Name key that ignores case and trailing spaces, as a lenient collation would."""
    return F.lower(F.regexp_replace(c, r" +$", ""))


def plain_name(c: Column | str) -> Column:
    """A name without surrounding white space, with single spaces inside, in lower case."""
    return F.lower(F.regexp_replace(strip_ws(c), rf"{_WS}+", " "))


def two_decimals(x: Column, suffix: str = "") -> Column:
    """Fixed two-decimal text, half up on the shortest decimal form of the double."""
    shortest = x.cast(T.StringType()).cast(T.DecimalType(38, 12))
    text = F.round(shortest, 2).cast(T.DecimalType(38, 2)).cast(T.StringType())
    return F.concat(text, F.lit(suffix)) if suffix else text
