"""Incrementally maintain a monthly booking revenue summary without repricing old bookings.

Distinct car counts are not additive, so the summary also stores the sets of cars as bitmaps.
Merging these gives exact distinct counts across incremental loads, months and locations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import BUSINESS_QUARTERS, BUSINESS_YEAR, LAST_QUARTER_START
from motorpool.functions.dates import Period
from motorpool.functions.money import STANDARD_TARIFF, Tariff, amount
from motorpool.operators.joins import union_by_name
from motorpool.operators.ranking import with_position
from motorpool.rentals import priced_rentals
from motorpool.scratch import materialize, measure, scratch_scope
from motorpool.sources import Source, Store, open_store

SUMMARY_TABLE = "monthly_rent"
# One ``cars`` bitmap per summary row and ``bucket`` of car numbers.
CAR_BITMAPS_TABLE = "monthly_rent_bitmaps"
# Maps each plate to a gapless surrogate key, ``car_no``, initially contiguous within a location.
CAR_NUMBERS_TABLE = "monthly_rent_car_numbers"
# Processed booking IDs. A date watermark would miss late-arriving bookings and car assignments.
COUNTED_BOOKINGS_TABLE = "monthly_rent_bookings"
# Legacy format that predates the bitmaps, with one row per car and month.
_LISTED_CARS_TABLE = "monthly_rent_cars"

_SUMMARY_KEY = ["zip", "month_start"]
_SUM_COLUMNS = ["n_bookings", "booking_revenue"]


def merge_bookings(store: Store, bookings: DataFrame) -> None:
    """Merge unprocessed ``bookings`` that have a priced car into the summary.

    ``merge_action`` records how the last non-empty merge affected each row. On the initial load,
    all rows are marked ``unchanged``.
    """
    is_initial_load = not store.holds(SUMMARY_TABLE)
    if not is_initial_load:
        # Avoid broadcasting key-only tables: they use far more memory than file size suggests.
        bookings = bookings.join(
            store[COUNTED_BOOKINGS_TABLE].hint("merge"), "bid", "left_anti"
        )
    with scratch_scope(store.spark):
        priced = priced_rentals(store.replacing(bookings=bookings))
        with_month = priced.withColumn("month_start", F.trunc("sdate", "month"))
        rentals, n_rentals = measure(
            with_month.select("bid", *_SUMMARY_KEY, "plate", "amount"), F.count("*")
        )
        if store.holds(CAR_BITMAPS_TABLE) and not n_rentals:
            return
        new_car_numbers, bitmaps = _update_car_bitmaps(
            store, rentals.select(*_SUMMARY_KEY, "plate").distinct()
        )
        action_sql = """CASE WHEN count(merge_action) = 0 THEN 'inserted'
            WHEN count(plate) = 0 THEN 'unchanged' ELSE 'updated' END"""
        summary_inputs = [
            rentals.selectExpr(
                *_SUMMARY_KEY, "plate", "1L AS n_bookings", "amount AS booking_revenue"
            ),
            bitmaps.selectExpr(*_SUMMARY_KEY, "bitmap_count(cars) AS n_cars"),
            *([] if is_initial_load else [store[SUMMARY_TABLE].drop("n_cars")]),
        ]
        summary = (
            union_by_name(summary_inputs)
            .groupBy(*_SUMMARY_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "n_cars")),
                F.expr("'unchanged'" if is_initial_load else action_sql).alias(
                    "merge_action"
                ),
            )
        )
        to_append = {
            CAR_NUMBERS_TABLE: new_car_numbers,
            COUNTED_BOOKINGS_TABLE: rentals.select("bid"),
        }
        store.commit(
            append=to_append,
            replace={SUMMARY_TABLE: summary, CAR_BITMAPS_TABLE: bitmaps},
        )


def _update_car_bitmaps(
    store: Store, car_usage: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return car numbers for new plates and the bitmaps updated with ``car_usage``."""
    is_initial_load = not store.holds(CAR_BITMAPS_TABLE)
    if is_initial_load and store.holds(_LISTED_CARS_TABLE):
        car_usage = union_by_name([car_usage, store[_LISTED_CARS_TABLE]])
    plates = car_usage.groupBy("plate").agg(F.min("zip").alias("zip"))
    n_existing = 0
    if not is_initial_load:
        plates = plates.join(
            store[CAR_NUMBERS_TABLE].hint("merge"), "plate", "left_anti"
        )
        n_existing = store[CAR_NUMBERS_TABLE].count()
    new_car_numbers = with_position(plates, ["zip", "plate"]).selectExpr(
        "plate", f"pos + {n_existing} AS car_no"
    )
    car_numbers = (
        new_car_numbers
        if is_initial_load
        else union_by_name([new_car_numbers, store[CAR_NUMBERS_TABLE]])
    )
    bitmaps = (
        car_usage.join(car_numbers.hint("merge"), "plate")
        .groupBy(*_SUMMARY_KEY, F.expr("bitmap_bucket_number(car_no) AS bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(car_no)) AS cars"))
    )
    if not is_initial_load:
        bitmaps = _merge_bitmaps(
            union_by_name([bitmaps, store[CAR_BITMAPS_TABLE]]), _SUMMARY_KEY
        )
    return new_car_numbers, materialize(bitmaps)


def _merge_bitmaps(bitmaps: DataFrame, key: Sequence[str]) -> DataFrame:
    return bitmaps.groupBy(*key, "bucket").agg(F.bitmap_or_agg("cars").alias("cars"))


def refresh_monthly_revenue(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    cutoff_date: date = LAST_QUARTER_START,
) -> DataFrame:
    """Merge each unprocessed booking into the stored monthly summary exactly once.

    If no summary exists, it is initialized from bookings made before ``cutoff_date``. A booking
    remains in the totals if it is later archived or deleted.
    """
    store = open_store(spark, source, store_dir)
    if not store.holds(SUMMARY_TABLE):
        merge_bookings(store, store.bookings.where(F.col("bdate") < cutoff_date))
    merge_bookings(store, store.bookings)
    return store[SUMMARY_TABLE]


def rent_over_months(
    spark: SparkSession,
    source: Source,
    store_dir: str | None = None,
    periods: Sequence[Period] = (*BUSINESS_QUARTERS, BUSINESS_YEAR),
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Roll up booking revenue, distinct cars and fleet cost over ranges of whole months.

    Returns a row per period and location with rentals starting in that period, plus a total row
    with a null ``zip``. Reads only the monthly summary, building it first if it does not exist.
    """
    store = open_store(spark, source, store_dir)
    if not store.holds(CAR_BITMAPS_TABLE):
        merge_bookings(store, store.bookings)
    date_ranges = {
        (months[0].first, months[-1].last) for months in map(Period.months, periods)
    }
    bounds = ", ".join(
        f"struct(DATE '{first}', DATE '{last}')" for first, last in sorted(date_ranges)
    )
    key = ["period_start", "period_end", "zip"]

    def explode_rollup_groups(df: DataFrame) -> DataFrame:
        return (
            df.selectExpr("*", f"inline(array({bounds})) AS (period_start, period_end)")
            .where("month_start BETWEEN period_start AND period_end")
            .withColumn("zip", F.expr("explode(array(zip, NULL))"))
        )

    car_counts = _merge_bitmaps(
        explode_rollup_groups(store[CAR_BITMAPS_TABLE]), key
    ).selectExpr(*key, "bitmap_count(cars) n_cars")
    return (
        union_by_name(
            [
                explode_rollup_groups(store[SUMMARY_TABLE]).select(*key, *_SUM_COLUMNS),
                car_counts,
            ]
        )
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "n_cars")))
        .withColumn("fleet_cost", amount(F.col("n_cars") * tariff.car_cost))
    )
