"""Monthly partitioning for tables whose rows cover a date range.

Rows are partitioned by their start month and an upper bound on their end month, both as yyyymm, so
a date filter can prune partitions on both sides. The upper bound is one month after the start, one
year after it, or unbounded. This keeps the partition count low, and an open-ended rental makes a
report scan only that rental's partition instead of the full history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from motorpool.operators.calendars import date_sql

MONTH_COLUMNS = ["start_month", "end_month"]
MAX_MONTH = 999_999_999

# SQL for a row's first and last epoch day, by table. A booking's range includes its end date.
DATED_TABLES = {
    "bookings": ("unix_date(sdate)", "unix_date(sdate) + bigint(days)"),
    "hires": ("unix_date(fromdate)", "unix_date(todate)"),
    "car_calendar": ("first_day", "last_day"),
    "driver_calendar": ("first_day", "last_day"),
}


def with_months(df: DataFrame, table_name: str) -> DataFrame:
    """Add the ``start_month`` and ``end_month`` partition columns to a dated table."""
    start, end = map(_month_sql, DATED_TABLES[table_name])
    next_month = "start_month + IF(pmod(start_month, 100) = 12, 89, 1)"
    end_bound = f"""CASE
        WHEN {end} <= {next_month} THEN {next_month}
        WHEN {end} <= start_month + 100 THEN start_month + 100
        ELSE {MAX_MONTH} END"""
    return df.selectExpr("*", f"{start} AS start_month").selectExpr(
        "*", f"{end_bound} end_month"
    )


def with_unbounded_months(df: DataFrame) -> DataFrame:
    """Add month columns that match every date range, for a table not partitioned by month."""
    return df.selectExpr(
        "*", f"{-MAX_MONTH} AS start_month", f"{MAX_MONTH} AS end_month"
    )


def partition_filter_sql(first_day: str | int, last_day: str | int) -> str:
    """Return a SQL predicate selecting the partitions that may overlap a range of epoch days."""
    return f"start_month <= {_month_sql(last_day)} AND end_month >= {_month_sql(first_day)}"


def _month_sql(day: str | int) -> str:
    return f"(100 * year({date_sql(day)}) + month({date_sql(day)}))"
