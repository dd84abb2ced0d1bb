"""Revenue reports exposed as SQL functions that can be called from any query.

The functions are defined in SQL, so Spark optimizes each call together with the enclosing query.
Passing a column as the location is planned as one aggregation and a join rather than a subquery per
row. Constant periods are pushed down to the scans. Periods taken from a column are each compared
with every rental, so keep their number small.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorpool.functions.dates import days_inclusive, last_rental_day
from motorpool.functions.money import STANDARD_TARIFF, Tariff, amount, rent
from motorpool.schema import MODEL_KEY, MONEY_TOTAL_TYPE
from motorpool.sources.months import MONTH_COLUMNS, partition_filter_sql
from motorpool.sources.tables import Tables

REPORTS = ("compute_revenue", "revenue_per_location", "top_n_location")

_PERIOD_PARAMS = "period_start DATE, period_end DATE"
# Effective date bounds, consistent with ``Period``. A null bound matches no days.
_FIRST_DAY_SQL = "IF(period_start > period_end, period_end + 1, period_start)"
_LAST_DAY_SQL = "IF(period_start > period_end, greatest(period_start - 1, period_end + 1), period_end)"
_EARNINGS_IN_PERIOD_SQL = f"""motorpool_earnings
    WHERE first <= {_LAST_DAY_SQL} AND last >= {_FIRST_DAY_SQL}
        AND {partition_filter_sql(f"unix_date({_FIRST_DAY_SQL})", f"unix_date({_LAST_DAY_SQL})")}"""


def register_reports(
    tables: Tables, tariff: Tariff = STANDARD_TARIFF, names: Collection[str] = REPORTS
) -> None:
    """Register the reports as temporary functions over ``tables``, replacing earlier definitions.

    - ``compute_revenue(period_start, period_end)``: company-wide net revenue.
    - ``revenue_per_location(location_zip, period_start, period_end)``: one location's net revenue.
    - ``top_n_location(n, period_start, period_end)``: a table of ``lname, revenue, rank``.
    """
    net_sql = (
        f"coalesce(sum(amount), 0) - {tariff.car_cost}BD * count(DISTINCT used_car)"
    )
    net_sql = f"CAST({net_sql} AS {MONEY_TOTAL_TYPE})"
    net_by_zip_sql = (
        f"(SELECT zip, {net_sql} AS net FROM {_EARNINGS_IN_PERIOD_SQL} GROUP BY zip)"
    )
    definitions = {
        "compute_revenue": f"({_PERIOD_PARAMS}) RETURNS {MONEY_TOTAL_TYPE} RETURN SELECT {net_sql} FROM {_EARNINGS_IN_PERIOD_SQL}",
        "revenue_per_location": f"""(location_zip BIGINT, {_PERIOD_PARAMS}) RETURNS {MONEY_TOTAL_TYPE}
            RETURN coalesce((SELECT max(net) FROM {net_by_zip_sql} WHERE zip = location_zip), 0)""",
        # The top n + 1 locations determine the first n ranks, so each task emits at most n + 1 rows.
        "top_n_location": f"""(n INT, {_PERIOD_PARAMS})
            RETURNS TABLE (lname STRING, revenue {MONEY_TOTAL_TYPE}, rank INT)
            RETURN SELECT * FROM (
                SELECT lname, revenue, int(count(*) OVER (ORDER BY revenue DESC)) AS rank
                FROM (
                    SELECT lname, coalesce(net, 0) AS revenue,
                        row_number() OVER (ORDER BY coalesce(net, 0) DESC) AS place
                    FROM motorpool_locations LEFT JOIN {net_by_zip_sql} USING (zip))
                WHERE place <= coalesce(try_add(n, 1), n))
            WHERE rank <= n
            ORDER BY rank, lname""",
    }
    _build_earnings(tables, tariff).createOrReplaceTempView("motorpool_earnings")
    tables.locations.createOrReplaceTempView("motorpool_locations")
    for name in names:
        tables.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definitions[name]}"
        )


def _build_earnings(tables: Tables, tariff: Tariff) -> DataFrame:
    """Return one row per rental or hire with its date range, ``amount``, ``zip`` and ``used_car``."""
    null_int = F.lit(None).cast("int")
    hire_days = days_inclusive("fromdate", "todate")
    rentals = tables.by_month("bookings").select(
        "bid", *MONTH_COLUMNS, "sdate", last_rental_day(), "days", null_int
    )
    hires = tables.by_month("hires").select(
        "bid", *MONTH_COLUMNS, "fromdate", "todate", null_int, hire_days
    )
    return (
        rentals.union(hires)
        .toDF("bid", *MONTH_COLUMNS, "first", "last", "days", "hire_days")
        .join(tables.assigns, "bid", "left")
        .where("plate IS NOT NULL OR hire_days IS NOT NULL")
        .join(
            tables.car_details.join(tables.car_models, MODEL_KEY, "left"),
            "plate",
            "left",
        )
        .select(
            *MONTH_COLUMNS,
            "first",
            "last",
            "zip",
            (rent() + amount(F.col("hire_days") * tariff.driver_fee)).alias("amount"),
            F.expr("IF(zip IS NOT NULL AND days IS NOT NULL, plate, NULL) AS used_car"),
        )
    )
