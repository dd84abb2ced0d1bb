"""Customer reports: spend, distinct counts and linked accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.defaults import EXPORT_DATE
from motorpool.functions.dates import age_on, days_inclusive
from motorpool.functions.money import STANDARD_TARIFF, Tariff, amount, rent
from motorpool.operators.components import connected_components
from motorpool.operators.joins import join_summary
from motorpool.operators.ranking import top_ranked, with_global_rank
from motorpool.rentals import priced_rentals
from motorpool.schema import MODEL_KEY
from motorpool.scratch import materialize
from motorpool.sources import Source, Tables, open_tables

# 2**14 buckets keep the standard error of a distinct count under one percent.
_SKETCH_BITS = 14


def _spend_per_customer(tables: Tables) -> DataFrame:
    spend = priced_rentals(tables).groupBy("email").agg(F.sum("amount").alias("spend"))
    customers = tables.customers.join(spend, "email", "left")
    return customers.select("email", amount("spend").alias("spend"))


def customer_spend_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's all-time rental spend with its global rank, tier and position."""
    return with_global_rank(
        _spend_per_customer(open_tables(spark, source)), "spend", ["email"]
    )


def top_customers(spark: SparkSession, source: Source, n: int = 100) -> DataFrame:
    """Return the top ``n`` customers by rental spend, excluding ties that cross the cutoff."""
    return top_ranked(
        _spend_per_customer(open_tables(spark, source)), "spend", n
    ).orderBy("rank", "email")


def customer_statement(
    spark: SparkSession,
    source: Source,
    as_of: date = EXPORT_DATE,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Build one statement per customer with bookings, driver fees, final charges and refunds."""
    tables = open_tables(spark, source)
    activity = (
        tables.bookings.select("bid", "email", "sdate")
        .join(tables.hires.select("bid", "fromdate", "todate"), "bid", "left")
        .join(tables.returned.select("bid", "cost"), "bid", "left")
        .groupBy("email")
        .agg(
            F.count("*").alias("n_bookings"),
            F.max("sdate").alias("last_sdate"),
            F.sum(days_inclusive("fromdate", "todate")).alias("hire_days"),
            F.expr("sum(cost) FILTER (WHERE cost > 0) AS charged"),
            F.expr("sum(-cost) FILTER (WHERE cost < 0) AS refunded"),
        )
    )
    return tables.customers.join(activity, "email", "left").select(
        "email",
        F.concat_ws(" ", "fsname", "lsname").alias("full_name"),
        age_on("dob", F.lit(as_of)).alias("age"),
        F.expr("coalesce(n_bookings, 0) AS n_bookings"),
        "last_sdate",
        amount(F.col("hire_days") * tariff.driver_fee).alias("driver_fees"),
        amount("charged").alias("charged"),
        amount("refunded").alias("refunded"),
    )


def linked_customer_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts linked by shared payment cards, directly or transitively."""
    edges = materialize(
        open_tables(spark, source).bookings.select("email", "ccnum").distinct()
    )
    accounts = materialize(connected_components(edges, "email", "ccnum"))
    component_stats = accounts.groupBy("component").agg(
        F.min("email").alias("group_email"),
        F.count("*").alias("n_accounts"),
        F.sum("n_owned").alias("n_cards"),
    )
    return join_summary(accounts, component_stats, "component").drop(
        "component", "n_owned"
    )


def approx_distinct_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct customers at each location, per month and over all time.

    Builds one HyperLogLog sketch per month and merges the monthly sketches for the total.
    """
    bookings = open_tables(spark, source).bookings
    # Hash the email first because the sketch ignores empty strings.
    monthly = bookings.groupBy("zip", F.trunc("sdate", "month").alias("month")).agg(
        F.count("*").alias("n_bookings"),
        F.hll_sketch_agg(F.xxhash64("email"), _SKETCH_BITS).alias("sketch"),
    )
    spans = monthly.selectExpr(
        "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS span"
    )
    return spans.groupBy("zip", "span").agg(
        F.sum("n_bookings").alias("n_bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )


def booking_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of booking rent per location.

    Rent depends only on the model and the number of days. Counting by those per location gives
    exact percentiles from a histogram whose size is independent of the number of bookings.
    """
    tables = open_tables(spark, source)
    histogram = (
        tables.bookings.groupBy("zip", *MODEL_KEY, "days")
        .count()
        .join(tables.car_models, MODEL_KEY)
        .select("zip", rent().alias("value"), "count")
    )
    location_window = Window.partitionBy("zip")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(location_window.orderBy("value")),
            "n_all": F.sum("count").over(location_window),
        }
    )
    return cumulative.groupBy("zip").agg(
        F.sum("count").alias("n_bookings"),
        *(
            F.expr(
                f"min(value) FILTER (WHERE reached * 100 >= n_all * {percent}) AS p{percent}"
            )
            for percent in (50, 90, 99)
        ),
    )
