"""The four date interval predicates used by the rental rules.

The rules intentionally treat the end date differently: a car may be collected on the day
it is returned, but a driver cannot serve two bookings on one day. Each predicate returns null
if any of its dates is null.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorpool.functions import ColumnOrName, as_column
from motorpool.functions.dates import end_date

Interval = tuple[ColumnOrName, ColumnOrName]


def _when_bounds_not_null(
    interval: Interval, other: Interval, predicate: Column
) -> Column:
    return F.when(reduce(and_, map(F.isnotnull, (*interval, *other))), predicate)


def overlaps(interval: Interval, other: Interval) -> Column:
    """Evaluate SQL ``OVERLAPS``: half-open, bounds in either order, equal bounds as an instant."""
    start = F.least(*interval)
    stop = F.greatest(*interval)
    other_start = F.least(*other)
    other_stop = F.greatest(*other)
    intersects = (start < other_stop) & (other_start < stop)
    return _when_bounds_not_null(interval, other, (start == other_start) | intersects)


def overlaps_closed(interval: Interval, other: Interval) -> Column:
    """Test whether two intervals overlap, with both bounds inclusive."""
    first, last, other_first, other_last = map(as_column, (*interval, *other))
    return _when_bounds_not_null(
        interval, other, (first <= other_last) & (other_first <= last)
    )


def overlaps_turnaround(reserved: Interval, wanted: Interval) -> Column:
    """Like :func:`overlaps`, but extend ``reserved`` by one turnaround day to prepare the car."""
    start, end = reserved
    return overlaps((start, end_date(end, F.lit(1))), wanted)


def contains(outer: Interval, inner: Interval) -> Column:
    """Test whether ``inner`` starts no earlier and ends no later than ``outer``."""
    outer_first, outer_last, first, last = map(as_column, (*outer, *inner))
    return _when_bounds_not_null(
        outer, inner, (first >= outer_first) & (last <= outer_last)
    )
