"""Dates: strict parsing, day arithmetic and reporting periods."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorpool.functions import ColumnOrName, as_column

# The largest epoch day that a date column can hold, in the year 5,881,580.
MAX_EPOCH_DAY = 2**31 - 1

_ONE_DAY = timedelta(days=1)
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if it is invalid.

    A plain cast is too lenient for user input: it parses ``2024-09`` as the first of
    September.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def end_epoch_day(start: ColumnOrName = "sdate", days: ColumnOrName = "days") -> Column:
    """Return a booking's end date as an epoch day. Uses bigint because ``days`` is unbounded."""
    return F.unix_date(start).cast("bigint") + as_column(days)


def end_date(start: ColumnOrName = "sdate", days: ColumnOrName = "days") -> Column:
    """Return the date on which a booking ends and its car is due back.

    The result is clamped to the maximum date, whereas ``date_add`` would overflow.
    """
    day = end_epoch_day(start, days)
    return F.date_from_unix_date(
        F.when(day > MAX_EPOCH_DAY, MAX_EPOCH_DAY).otherwise(day).cast("int")
    )


def last_rental_day(
    start: ColumnOrName = "sdate", days: ColumnOrName = "days"
) -> Column:
    """Return a booking's last billable day, which is the day before it ends."""
    return end_date(start, as_column(days).cast("bigint") - 1)


def days_inclusive(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Count the days from ``first`` to ``last``, inclusive."""
    return F.datediff(last, first) + 1


def lead_days() -> Column:
    """Return the booking lead time in days."""
    return F.datediff("sdate", "bdate")


def age_on(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the age in completed years on ``as_of``."""
    as_of_mmdd, birth_mmdd = (
        F.month(value) * 100 + F.day(value) for value in (as_of, birth_date)
    )
    return F.year(as_of) - F.year(birth_date) - (as_of_mmdd < birth_mmdd).cast("int")


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01, matching ``unix_date``."""
    return (day - date(1970, 1, 1)).days


@dataclass(frozen=True)
class Period:
    """The date range that a report covers.

    The bounds follow SQL ``OVERLAPS`` semantics: reversed bounds are swapped, and a
    zero-length period represents that single day.
    """

    start: date
    end: date
    end_inclusive: bool = True

    def __post_init__(self) -> None:
        if type(self.start) is not date or type(self.end) is not date:
            raise ValueError(
                f"a period needs two dates, not {self.start!r} and {self.end!r}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``2024-01-15..2024-01-31``, or a single date for a one-day period."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end or start))

    @property
    def _stop(self) -> date:
        return self.end + _ONE_DAY if self.end_inclusive else self.end

    @property
    def first(self) -> date:
        """The first day included in the period."""
        return min(self.start, self._stop)

    @property
    def last(self) -> date:
        """The last day included in the period."""
        return max(self.first, max(self.start, self._stop) - _ONE_DAY)

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def without_end_day(self) -> Period:
        return Period(self.start, self.end, end_inclusive=False)

    def months(self) -> list[Period]:
        """Return a full-month period for each calendar month that this period overlaps."""
        months = []
        start = self.first.replace(day=1)
        while start <= self.last:
            next_start = (start + timedelta(days=31)).replace(day=1)
            months.append(Period(start, next_start - _ONE_DAY))
            start = next_start
        return months

    def includes(self, day: ColumnOrName) -> Column:
        return as_column(day).between(self.first, self.last)

    def touches(self, first: ColumnOrName, last: ColumnOrName) -> Column:
        """Test for overlap with ``[first, last]``. Plain columns allow predicate pushdown."""
        return (as_column(first) <= self.last) & (as_column(last) >= self.first)
