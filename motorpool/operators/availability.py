"""Count the units in a pool that are free for an entire span, without a span-by-unit join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorpool.operators.calendars import PAGE_DAYS, idle_spans, mask_sql, page_sql
from motorpool.operators.joins import join_summary, union_by_name


def with_free_units(
    requests: DataFrame,
    units: DataFrame,
    reservations: DataFrame,
    pool_cols: list[str],
    unit_col: str,
) -> DataFrame:
    """Add ``n_free`` and the lowest free unit, ``first_free``, to each requested span.

    A unit is free if one of its idle spans covers the request, and at most one can. It is
    therefore enough to know which idle spans contain each requested start day and when they
    end. Requests and idle spans are both reduced to their distinct dates before they are
    combined, so the pool size does not multiply the work.

    Args:
        requests: Spans with the ``pool_cols`` columns. Each is evaluated independently.
        units: One row per ``unit_col`` value, with the ``pool_cols`` columns.
        reservations: The spans during which a unit is occupied, keyed by ``unit_col``.
    """
    query_cols = [*pool_cols, "first_day", "last_day"]
    queries = requests.select(query_cols).distinct()
    gaps = idle_spans(units.select(unit_col, *pool_cols), reservations, unit_col)
    idle_counts = _summarize_idle_units(gaps, queries, pool_cols, unit_col)

    covering_window = Window.partitionBy(*pool_cols, "first_day").orderBy(
        F.desc("last_day")
    )
    availability = (
        union_by_name([idle_counts, queries])
        .withColumns(
            {
                "n_free": F.coalesce(F.sum("n_units").over(covering_window), F.lit(0)),
                "first_free": F.min(unit_col).over(covering_window),
            }
        )
        .where("n_units IS NULL")
        .select(*query_cols, "n_free", "first_free")
    )
    return requests.join(availability, query_cols)


def _summarize_idle_units(
    gaps: DataFrame, queries: DataFrame, pool_cols: list[str], unit_col: str
) -> DataFrame:
    """Count units idle from each requested ``first_day`` to a ``last_day``, and find the lowest."""
    requested_pages = (
        queries.selectExpr(*pool_cols, "first_day", f"{page_sql('first_day')} AS page")
        .groupBy(*pool_cols, "page")
        .agg(F.expr(f"bit_or({mask_sql('first_day', 'first_day')})").alias("asked"))
        .groupBy(*pool_cols)
        .agg(F.collect_list(F.struct("page", "asked")).alias("pages"))
    )
    overlap_sql = (
        f"p -> p.page >= {page_sql('first_day')} AND p.page <= {page_sql('last_day')}"
    )
    counts_by_mask = (
        join_summary(gaps, requested_pages, pool_cols)
        .selectExpr(
            *pool_cols,
            unit_col,
            "first_day",
            "last_day",
            f"inline(filter(pages, {overlap_sql}))",
        )
        .withColumn("asked", F.expr(f"asked & {mask_sql()}"))
        .where("asked != 0")
        .groupBy(*pool_cols, "page", "asked", "last_day")
        .agg(F.count("*").alias("n_units"), F.min(unit_col).alias(unit_col))
    )
    days = counts_by_mask.selectExpr(
        "*", f"explode(sequence(0, {PAGE_DAYS - 1})) AS bit"
    )
    return days.where("getbit(asked, bit) = 1").selectExpr(
        *pool_cols,
        f"page * {PAGE_DAYS} + bit AS first_day",
        "last_day",
        "n_units",
        unit_col,
    )
