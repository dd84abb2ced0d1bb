"""Location reports: summary counts, booking demand and revenue rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import REPORT_PERIOD
from motorpool.functions.dates import Period
from motorpool.operators.ranking import with_global_rank
from motorpool.plans.revenue import revenue_per_location
from motorpool.sources import Source, open_tables
from motorpool.sources.sql import run_query

_BUSY_LOCATIONS_SQL = """
    WITH demand AS (SELECT zip, count(*) AS n_bookings FROM bookings GROUP BY zip)
    SELECT zip, lname, n_bookings
    FROM (SELECT * FROM demand WHERE n_bookings > (SELECT avg(n_bookings) FROM demand)) AS busy
    JOIN locations USING (zip)
"""


def location_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of cars, employees and bookings for every location."""
    tables = open_tables(spark, source)
    metrics = {
        "n_cars": "car_details",
        "n_employees": "employees",
        "n_bookings": "bookings",
    }
    overview = tables.locations.select("zip", "lname")
    for metric, table in metrics.items():
        counts = tables[table].groupBy("zip").agg(F.count("*").alias(metric))
        overview = overview.join(counts, "zip", "left")
    return overview.fillna(0)


def location_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings by location: count, total days, and earliest and latest start date."""
    bookings = open_tables(spark, source).bookings
    return bookings.groupBy("zip").agg(
        F.count("*").alias("n_bookings"),
        F.sum("days").alias("total_days"),
        F.min("sdate").alias("first_sdate"),
        F.max("sdate").alias("last_sdate"),
    )


def busy_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return locations whose booking count exceeds the average among locations with bookings."""
    return run_query(open_tables(spark, source), _BUSY_LOCATIONS_SQL)


def _rank_locations(spark: SparkSession, source: Source, period: Period) -> DataFrame:
    revenues = revenue_per_location(spark, source, period).select("lname", "revenue")
    return with_global_rank(revenues, "revenue", ["lname"])


def location_ranking(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Rank locations by net revenue in ``period``. Ties share their last position as ``rank``."""
    return _rank_locations(spark, source, period).select("lname", "revenue", "rank")


def location_tiers(
    spark: SparkSession, source: Source, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Rank all locations without gaps.

    ``tier`` is the dense rank by revenue, and ``pos`` is the row number by revenue and name.
    """
    return _rank_locations(spark, source, period).select(
        "lname", "revenue", "tier", "pos"
    )
