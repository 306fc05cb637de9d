"""Date and age expressions, and the ``as_of`` instant every report takes.

"Now" is an explicit instant without a zone.  Because it is a literal, the
date bounds derived from it are folded on the client, so comparisons stay
plain DATE predicates that Parquet scans can push down.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_AS_OF = "2024-12-01 12:00:00"


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month step, clamped at month end (31 Jan + 1 month = 28/29 Feb)."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


@dataclass(frozen=True)
class AsOf:
    """The instant a report is computed for."""

    ts: dt.datetime

    @classmethod
    def of(cls, value: "AsOf | str | dt.datetime | dt.date | None" = None) -> "AsOf":
        if value is None:
            value = DEFAULT_AS_OF
        if isinstance(value, AsOf):
            return value
        if isinstance(value, str):
            value = dt.datetime.fromisoformat(value)
        if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
            value = dt.datetime(value.year, value.month, value.day)
        return cls(value.replace(tzinfo=None))

    @property
    def date(self) -> dt.date:
        return self.ts.date()

    @property
    def year(self) -> int:
        return self.ts.year

    @property
    def first_day_after(self) -> dt.date:
        """Smallest date whose midnight is at or after the instant."""
        midnight = self.ts.time() == dt.time(0)
        return self.date if midnight else self.date + dt.timedelta(days=1)

    def lit(self) -> Column:
        return F.lit(self.ts.isoformat(sep=" ")).cast(T.TimestampNTZType())

    def date_lit(self) -> Column:
        return F.lit(self.date)

    def horizon(self, months: int) -> "AsOf":
        return AsOf(dt.datetime.combine(add_months(self.date, months), self.ts.time()))

    def active(self, start: Column, end: Column) -> Column:
        """Closed interval test ``start <= as_of <= end`` with dates read as midnight."""
        return (start <= F.lit(self.date)) & (end >= F.lit(self.first_day_after))


def age_calendar(dob: Column, as_of: AsOf) -> Column:
    """Year boundaries crossed since birth; the birthday itself is ignored."""
    return (F.lit(as_of.year) - F.year(dob)).cast(T.IntegerType())


def age_elapsed(dob: Column, as_of: AsOf) -> Column:
    """Days lived divided by 365.25, floored."""
    return F.floor(F.datediff(as_of.date_lit(), dob) / F.lit(365.25)).cast(T.IntegerType())


def add_years_clamped(day: Column, years: int) -> Column:
    """Step a date by whole years; 29 February becomes 28 February."""
    return F.add_months(day, 12 * years)
