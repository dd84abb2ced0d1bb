"""Forecast daily rental starts for each location."""

from __future__ import annotations

from datetime import timedelta
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import FORECAST_HISTORY
from motorpool.functions.dates import Period
from motorpool.scratch import materialize
from motorpool.sources import Source, open_tables

# Exponential decay for the recent demand level: a booking's weight halves every week.
_WEEKLY_DECAY = 0.5
# Prior strength: a location's own data gets 50% weight at this many bookings.
_PRIOR_BOOKINGS = 200


def forecast_location_demand(
    spark: SparkSession,
    source: Source,
    history: Period = FORECAST_HISTORY,
    horizon_days: int = 28,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count for each location and day after ``history``.

    The forecast is the product of the location's daily mean, its weekday factor and its recent
    level relative to that mean. Most locations have too little data to estimate either factor
    reliably, so both are shrunk towards the global estimates.
    """
    horizon = Period(
        history.last + timedelta(days=1), history.last + timedelta(days=horizon_days)
    )
    bookings = open_tables(spark, source).bookings
    daily_counts = materialize(
        bookings.where(Period(history.first, horizon.last).includes("sdate"))
        .groupBy("zip", F.col("sdate").alias("on_date"))
        .agg(F.count("*").alias("actual"))
    )
    past_counts = daily_counts.where(history.includes("on_date"))
    weeks_ago = F.floor(F.datediff(F.lit(history.last), "on_date") / 7)
    weekday_totals = [
        F.expr(f"sum(IF(weekday(on_date) = {day}, actual, 0))") for day in range(7)
    ]
    agg_exprs = [
        F.sum("actual").alias("n"),
        F.array(*weekday_totals).alias("by_weekday"),
        F.sum(F.col("actual") * F.pow(_WEEKLY_DECAY, weeks_ago)).alias("recent"),
    ]
    global_stats = past_counts.agg(F.struct(*agg_exprs)).scalar().alias("business")
    dates = F.explode(F.sequence(F.lit(horizon.first), F.lit(horizon.last))).alias(
        "on_date"
    )
    grid = (
        past_counts.groupBy("zip")
        .agg(*agg_exprs)
        .select("*", global_stats)
        .select("*", dates)
    )
    forecasts = grid.select("zip", "on_date", _forecast(history).alias("forecast"))
    return forecasts.join(daily_counts, ["zip", "on_date"], "left").fillna(
        {"actual": 0}
    )


def _forecast(history: Period) -> Column:
    history_weekdays = [
        (history.first.weekday() + day) % 7 for day in range(history.n_days)
    ]
    weekday_counts = [max(history_weekdays.count(weekday), 1) for weekday in range(7)]
    mean_weight = fmean(
        _WEEKLY_DECAY ** (days_ago // 7) for days_ago in range(history.n_days)
    )

    def smooth_ratio(count: Column, total: Column, prior_ratio: Column) -> Column:
        return (count + _PRIOR_BOOKINGS * prior_ratio) / (total + _PRIOR_BOOKINGS)

    n = F.col("n")
    global_stats = F.col("business")
    weekday = F.weekday("on_date")
    share = smooth_ratio(
        F.col("by_weekday")[weekday],
        n,
        global_stats.by_weekday[weekday] / global_stats.n,
    )
    level = smooth_ratio(
        F.col("recent"),
        n * mean_weight,
        global_stats.recent / (global_stats.n * mean_weight),
    )
    return n * share / F.get(F.lit(weekday_counts), weekday) * level
