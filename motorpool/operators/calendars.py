"""Operators for date spans and resource occupancy calendars.

A *span* is a row with the inclusive epoch days ``first_day`` and ``last_day``. The size of a
resource's calendar is bounded regardless of its span count. These operators pre-aggregate onto
that calendar, so no step after the shuffle grows with a hot resource's row count.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.functions import ColumnOrName
from motorpool.functions.dates import MAX_EPOCH_DAY, Period, to_epoch_day, end_epoch_day
from motorpool.operators.joins import (
    repartition_by_row_count,
    join_summary,
    union_by_name,
)
from motorpool.scratch import measure

# Calendars are split into pages. Each page is an integer bitmask with one bit per day.
PAGE_DAYS = 32

# Spans shorter than this are exploded to every page they overlap, without pruning.
_LONG_SPAN_DAYS = 4 * PAGE_DAYS

# Sentinel epoch days outside the valid date range, for open-ended gaps.
_MIN_DAY = -(2**32)
_MAX_DAY = 2**32


def with_span(df: DataFrame, start: ColumnOrName, end: ColumnOrName) -> DataFrame:
    """Add span columns for the inclusive date range from ``start`` to ``end``."""
    return df.withColumns(
        {
            "first_day": F.unix_date(start).cast("long"),
            "last_day": F.unix_date(end).cast("long"),
        }
    )


def with_booked_span(
    df: DataFrame, with_end_day: bool = False, prefix: str = ""
) -> DataFrame:
    """Add span columns derived from ``sdate`` and ``days``, whose names may have a ``prefix``."""
    start_col = f"{prefix}sdate"
    days_col = f"{prefix}days"
    last_day = end_epoch_day(start_col, days_col) - (0 if with_end_day else 1)
    return df.withColumns(
        {"first_day": F.unix_date(start_col).cast("long"), "last_day": last_day}
    )


def date_sql(day: str) -> str:
    """Return SQL that converts an epoch day to a date, capped at the maximum supported date."""
    return (
        f"date_from_unix_date(int(IF({day} > {MAX_EPOCH_DAY}, {MAX_EPOCH_DAY}, {day})))"
    )


def page_sql(day: str) -> str:
    """Return SQL for the page that contains an epoch day."""
    return f"floor({day} / {PAGE_DAYS})"


def mask_sql(first: str = "first_day", last: str = "last_day") -> str:
    """Return SQL for the bitmask of ``[first, last]`` on ``page``, which the range must overlap."""
    low_bit = f"greatest({first} - page * {PAGE_DAYS}, 0)"
    high_bit = f"least({last} - page * {PAGE_DAYS}, {PAGE_DAYS - 1})"
    return f"(shiftleft(2L, int({high_bit})) - shiftleft(1L, int({low_bit})))"


def materialize_with_start_pages(spans: DataFrame) -> tuple[DataFrame, set[int]]:
    """Materialize spans and collect their distinct start pages (at most 12 per year)."""
    materialized, pages = measure(
        spans, F.expr(f"collect_set({page_sql('first_day')})")
    )
    return materialized, set(pages)


def collect_start_pages(df: DataFrame, start_col: str) -> set[int]:
    """Collect the distinct pages of a date column, scanning only that column."""
    return set(
        df.agg(F.expr(f"collect_set({page_sql(f'unix_date({start_col})')})")).first()[0]
    )


def split_into_pages(spans: DataFrame, start_pages: Collection[int]) -> DataFrame:
    """Explode each span into one row per relevant ``page``, with a ``mask`` of its days there.

    Two overlapping spans always share the start day of the later one. A long span, even one of
    millions of years, is therefore only exploded to ``start_pages``, which must include the start
    page of every span being compared.
    """
    first_page = page_sql("first_day")
    last_page = page_sql("last_day")
    start_pages_sql = f"from_json('{sorted(start_pages)}', 'array<bigint>')"
    pages_sql = f"IF(last_day - first_day < {_LONG_SPAN_DAYS}, sequence({first_page}, {last_page}), {start_pages_sql})"
    exploded = spans.where("first_day <= last_day").selectExpr(
        "*", f"explode({pages_sql}) AS page"
    )
    return exploded.where(f"page BETWEEN {first_page} AND {last_page}").selectExpr(
        "*", f"{mask_sql()} AS mask"
    )


def filter_conflicting_groups(span_pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the groups with overlapping masks, adding the group size as ``n_contenders``."""
    conflicting_groups = (
        span_pages.groupBy(*keys)
        .agg(
            F.count("*").alias("n_contenders"),
            F.expr("sum(bit_count(mask)) > bit_count(bit_or(mask))").alias("shared"),
        )
        .where("shared")
        .drop("shared")
    )
    return join_summary(span_pages, conflicting_groups, keys)


def _with_prior_max_end(
    spans: DataFrame, keys: Sequence[str], n_spans: int = 0
) -> DataFrame:
    """Keep the longest span per key and start day, adding the maximum prior end as ``reach``."""
    by_start = repartition_by_row_count(spans, n_spans, *keys, "first_day").groupBy(
        *keys, "first_day"
    )
    longest = repartition_by_row_count(
        by_start.agg(F.max("last_day").alias("last_day")), n_spans, *keys
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    return longest.withColumn(
        "reach", F.coalesce(F.max("last_day").over(window), F.lit(_MIN_DAY))
    )


def busy_spans(spans: DataFrame, keys: Sequence[str], n_spans: int = 0) -> DataFrame:
    """Return non-overlapping spans that cover the same days as ``spans`` for each resource.

    Args:
        n_spans: Approximate row count, if known, used to choose the number of partitions.
    """
    extending_spans = _with_prior_max_end(spans, keys, n_spans).where(
        "last_day > reach"
    )
    return extending_spans.selectExpr(
        *keys, "greatest(first_day, reach + 1) AS first_day", "last_day"
    )


def idle_spans(resources: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Return the maximal gaps between each resource's spans, with the resource's columns.

    The first gap starts before any date and the last ends after any date, so a resource without
    spans has exactly one gap.
    """
    sentinels = resources.selectExpr(
        key, f"{_MAX_DAY} AS first_day", f"{_MAX_DAY} AS last_day"
    )
    padded_spans = spans.select(sentinels.columns).union(sentinels)
    gaps = _with_prior_max_end(padded_spans, [key]).where("first_day > reach + 1")
    gaps = gaps.selectExpr(key, "first_day - 1 AS last_day", "reach + 1 AS first_day")
    return gaps.join(resources, key)


def clip_spans(spans: DataFrame, period: Period) -> DataFrame:
    """Clip spans to ``period``, dropping those that do not overlap it."""
    first = to_epoch_day(period.first)
    last = to_epoch_day(period.last)
    return spans.where(f"first_day <= {last} AND last_day >= {first}").withColumns(
        {
            "first_day": F.greatest("first_day", F.lit(first)),
            "last_day": F.least("last_day", F.lit(last)),
        }
    )


def sum_by_day(
    spans: DataFrame,
    value_cols: Sequence[str],
    period: Period,
    groups: DataFrame | None = None,
) -> DataFrame:
    """For each ``on_date`` of the period, sum ``value_cols`` over the spans that cover it.

    Each span becomes two delta events, a start and an end, regardless of its length. Deltas are
    summed per day, so the running total processes one row per day of the period.

    Args:
        groups: The distinct keys to group by. A key without spans gets zeros.
    """
    groups = spans.sparkSession.range(1).select() if groups is None else groups
    keys = groups.columns
    first = to_epoch_day(period.first)
    last = to_epoch_day(period.last)
    calendar = groups.selectExpr(*keys, f"explode(sequence({first}L, {last}L)) AS day")
    events_sql = "stack(2, first_day, 1, last_day + 1, -1) AS (day, sign)"
    events = (
        clip_spans(spans, period)
        .selectExpr(*keys, *value_cols, events_sql)
        .where(f"day <= {last}")
    )
    daily_deltas = (
        union_by_name([events, calendar])
        .groupBy(*keys, "day")
        .agg(
            *(
                F.expr(f"coalesce(sum(sign * {name}), 0) AS {name}")
                for name in value_cols
            )
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("day")
    return daily_deltas.select(
        *keys,
        F.expr(date_sql("day")).alias("on_date"),
        *(F.sum(name).over(running_window).alias(name) for name in value_cols),
    )
