"""Diagnostic queries on the raw request feed, for debugging a desk's failed requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import RUN_DATE
from motorpool.functions.dates import parse_date
from motorpool.functions.lists import element, list_length, explode_lists
from motorpool.schema import CAR_LISTS, DATE_COLUMNS, STAFF_LISTS
from motorpool.sources import Source, open_tables
from motorpool.sources.requests import each_once, filter_by_kind, with_parsed_dates


def date_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw date string per column, with its parsed date and delivery count."""
    raw_dates = open_tables(spark, source).requests.unpivot(
        [], DATE_COLUMNS, "column_name", "text"
    )
    counts = (
        raw_dates.dropna()
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("n_deliveries"))
    )
    return counts.withColumn("read_as", parse_date("text"))


def signup_birth_dates(
    spark: SparkSession, source: Source, today: date = RUN_DATE
) -> DataFrame:
    """Each sign-up's birth date and whether that day has begun; null if it cannot be read."""
    signups = filter_by_kind(open_tables(spark, source).requests, "customers").select(
        "seq", "dob"
    )
    return with_parsed_dates(signups.distinct()).withColumn(
        "is_born", F.col("dob") <= today
    )


def staff_list_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the length of each list in ``add_employees`` requests; null if missing or empty."""
    requests = filter_by_kind(open_tables(spark, source).requests, "add_employees")
    length_cols = [
        list_length(name).alias(f"n_{name}") for name in STAFF_LISTS.values()
    ]
    return requests.select("seq", *length_cols).distinct()


def listed_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Explode ``add_employees`` requests, valid or not, into one row per employee."""
    requests = each_once(open_tables(spark, source).requests, ["add_employees"])
    return explode_lists(requests, ["seq"], STAFF_LISTS)


def last_listed_car(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last car in each ``add_car`` request, to reveal lists that are too short."""
    requests = filter_by_kind(open_tables(spark, source).requests, "add_car")
    element_cols = [
        element(name, "pos").alias(column) for column, name in CAR_LISTS.items()
    ]
    with_last_pos = requests.withColumn("pos", list_length("plates"))
    return with_last_pos.select("seq", "pos", *element_cols).distinct()
