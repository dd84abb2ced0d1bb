"""Fleet planning: utilization, capacity shortfalls and car movements between locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.defaults import BUSINESS_YEAR, PLANNING_HORIZON
from motorpool.functions.dates import Period
from motorpool.operators.calendars import (
    busy_spans,
    clip_spans,
    sum_by_day,
    date_sql,
    idle_spans,
    with_booked_span,
)
from motorpool.operators.groups import with_chunk
from motorpool.operators.ranking import top_ranked
from motorpool.rentals import car_spans, count_trips_by_route
from motorpool.schema import CAR_LISTS, MODEL_KEY, POOL_KEY
from motorpool.scratch import materialize
from motorpool.sources import Source, open_tables

# Number of fleet_drift iterations per query plan before the lineage is truncated.
_STEPS_PER_PLAN = 5


def daily_fleet_occupancy(
    spark: SparkSession, source: Source, period: Period = PLANNING_HORIZON
) -> DataFrame:
    """Return the daily number and share of rented cars for each location that has cars."""
    tables = open_tables(spark, source).near(period)
    cars = tables.car_details.select("plate", "zip")
    fleet_sizes = cars.groupBy("zip").agg(F.count("*").alias("n_cars"))
    rentals = clip_spans(car_spans(tables), period)
    rented_spans = busy_spans(rentals, ["plate"], tables.assigns.count()).join(
        cars, "plate"
    )
    rented_spans = rented_spans.withColumn("cars_out", F.lit(1))
    daily_counts = sum_by_day(
        rented_spans, ["cars_out"], period, fleet_sizes.select("zip")
    )
    return daily_counts.join(fleet_sizes, "zip").selectExpr(
        "zip", "on_date", "n_cars", "cars_out", "cars_out / n_cars AS occupancy"
    )


def car_utilization(
    spark: SparkSession, source: Source, period: Period = BUSINESS_YEAR
) -> DataFrame:
    """Return each car's utilization rate and longest idle span within ``period``."""
    tables = open_tables(spark, source).near(period)
    cars = tables.car_details.select("plate")
    gaps = clip_spans(
        idle_spans(cars, clip_spans(car_spans(tables), period), "plate"), period
    )
    idle_stats = (
        gaps.withColumn("length", F.expr("last_day - first_day + 1"))
        .groupBy("plate")
        .agg(
            F.sum("length").alias("idle_days"),
            F.expr("min(struct(-length, first_day, length)) AS longest"),
        )
    )
    busy_days = f"int({period.n_days} - coalesce(idle_days, 0))"
    return cars.join(idle_stats, "plate", "left").selectExpr(
        "plate",
        f"{busy_days} AS busy_days",
        f"{busy_days} / {period.n_days} AS utilization",
        "int(coalesce(longest.length, 0)) AS longest_idle_days",
        f"{date_sql('longest.first_day')} AS idle_from",
    )


def pool_peak_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pool's peak number of concurrent bookings and the resulting car shortfall.

    Bookings are pre-aggregated to one net change per pool and day before the window sort.
    """
    tables = open_tables(spark, source)
    boundary_events = "stack(2, first_day, 1, last_day + 1, -1) AS (day, change)"
    daily_changes = (
        with_booked_span(tables.bookings)
        .selectExpr(*POOL_KEY, boundary_events)
        .groupBy(*POOL_KEY, "day")
        .agg(
            F.sum("change").alias("change"),
            F.expr("count_if(change > 0) AS n_starting"),
        )
    )
    running_total = F.sum("change").over(Window.partitionBy(*POOL_KEY).orderBy("day"))
    demand = (
        daily_changes.withColumn("running", running_total)
        .groupBy(*POOL_KEY)
        .agg(
            F.sum("n_starting").alias("n_bookings"),
            F.max("running").alias("peak"),
            F.expr(date_sql("min(struct(-running, day)).day")).alias("peak_date"),
        )
    )
    supply = tables.car_details.groupBy(*POOL_KEY).agg(F.count("*").alias("n_cars"))
    pools = supply.join(demand, POOL_KEY, "full").fillna(
        0, ["n_cars", "n_bookings", "peak"]
    )
    return pools.withColumn("shortfall", F.expr("greatest(peak - n_cars, 0)"))


def top_models_per_location(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Return the ``n`` most booked models per location, excluding ties that span the cutoff."""
    bookings = open_tables(spark, source).bookings
    counts = bookings.groupBy("zip", *MODEL_KEY).agg(F.count("*").alias("n_bookings"))
    return top_ranked(counts, "n_bookings", n, ["zip"])


def busiest_pools(
    spark: SparkSession, source: Source, min_share: float = 0.002
) -> DataFrame:
    """Return the pools with at least ``min_share`` of all bookings, which dominate allocation.

    Counts are exact. Pools have low cardinality relative to bookings and partial aggregation runs
    before the shuffle, so an approximate sketch would be no cheaper.
    """
    bookings = open_tables(spark, source).bookings
    counts = bookings.groupBy(*POOL_KEY).agg(F.count("*").alias("approx_bookings"))
    total_bookings = bookings.agg(F.count("*")).scalar()
    return counts.where(F.try_divide("approx_bookings", total_bookings) >= min_share)


def one_way_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of one-way rentals and the net flow for each route."""
    routes = count_trips_by_route(open_tables(spark, source)).where(
        "from_zip != to_zip"
    )
    window = Window.partitionBy(
        F.least("from_zip", "to_zip"), F.greatest("from_zip", "to_zip")
    )
    reverse_count = F.sum("n_rentals").over(window) - F.col("n_rentals")
    return routes.withColumn("net_rentals", F.col("n_rentals") - reverse_count)


def fleet_drift(
    spark: SparkSession, source: Source, rentals_per_car: int = 20
) -> DataFrame:
    """Forecast cars per location after ``rentals_per_car`` rentals each, without rebalancing.

    Each iteration redistributes a location's cars in proportion to where its past rentals were
    returned. A location with no rental history keeps its cars.
    """
    tables = open_tables(spark, source)
    locations = tables.locations.select("zip")
    fleet_sizes = tables.car_details.groupBy("zip").agg(F.count("*").alias("cars_now"))
    initial_counts = materialize(locations.join(fleet_sizes, "zip", "left").fillna(0))
    routes = count_trips_by_route(tables).withColumnRenamed("from_zip", "zip")
    routes = routes.join(locations.toDF("to_zip"), "to_zip")
    transition_probs = materialize(
        locations.join(routes, "zip", "left").selectExpr(
            "zip",
            "coalesce(to_zip, zip) AS to_zip",
            "coalesce(n_rentals / sum(n_rentals) OVER (PARTITION BY zip), 1) AS share",
        )
    )
    forecast = initial_counts.selectExpr("zip", "double(cars_now) AS cars_expected")
    for step in range(rentals_per_car):
        if step and step % _STEPS_PER_PLAN == 0:
            forecast = materialize(forecast)
        inflows = forecast.join(transition_probs, "zip").groupBy("to_zip")
        forecast = inflows.agg(F.expr("sum(cars_expected * share)")).toDF(
            "zip", "cars_expected"
        )
    return initial_counts.join(forecast, "zip", "left").fillna({"cars_expected": 0.0})


def pack_fleet_lists(
    spark: SparkSession, source: Source, cars_per_record: int | None = None
) -> DataFrame:
    """Collect each model's cars into parallel arrays sorted by plate, in ``add_car`` format.

    Args:
        cars_per_record: Maximum cars per row. Larger models are split into rows numbered by
            ``part``. If unset, each model is a single row that must fit in one task's memory.
    """
    tables = open_tables(spark, source)
    cars, part_columns = tables.car_details, []
    if cars_per_record is not None:
        cars = with_chunk(cars, MODEL_KEY, "plate", cars_per_record).withColumnRenamed(
            "chunk", "part"
        )
        part_columns = ["part"]
    fleets = cars.groupBy(*MODEL_KEY, *part_columns).agg(
        F.sort_array(F.collect_list(F.struct(*CAR_LISTS))).alias("cars")
    )
    return tables.car_models.join(fleets, MODEL_KEY, "left").selectExpr(
        *tables.car_models.columns,
        *(
            f"coalesce(cars.{column}, array()) AS {name}"
            for column, name in CAR_LISTS.items()
        ),
        *(f"coalesce({name}, 0) AS {name}" for name in part_columns),
    )


def pack_fleet_parts(
    spark: SparkSession, source: Source, cars_per_record: int = 50
) -> DataFrame:
    """Collect each model's cars into parallel arrays, split into numbered parts of bounded size."""
    return pack_fleet_lists(spark, source, cars_per_record)
