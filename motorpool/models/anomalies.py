"""Anomaly scoring to flag bookings for possible fraud or abuse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.defaults import EXPORT_DATE
from motorpool.functions.dates import end_date, lead_days
from motorpool.operators.joins import join_summary
from motorpool.rentals import open_handovers
from motorpool.scratch import materialize
from motorpool.sources import Source, Tables, open_tables

# Integer SQL expression for each anomaly signal. Higher values are more suspicious.
_ANOMALY_SIGNALS = {
    "shared_card": "accounts_on_card",
    "short_notice": "-lead_days",
    "long_rental": "days",
    "not_returned": "days_overdue",
    "other_cars_missing": "other_overdue_percent",
    "unknown_customer": "int(NOT known_customer)",
}


def score_unusual_bookings(
    spark: SparkSession, source: Source, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Return each booking with its features, anomaly ``score`` and top signal, ``main_sign``.

    There are no fraud labels, so the score measures rarity. Each signal contributes -log10 of
    the fraction of bookings with a value at least as high: 1 for one in ten, 2 for one in a
    hundred. This needs no weights or thresholds, and lets several weak signals add up.
    """
    features = materialize(_build_booking_features(open_tables(spark, source), as_of))
    stack_args = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in _ANOMALY_SIGNALS.items()
    )
    unpivoted = features.selectExpr(
        f"stack({len(_ANOMALY_SIGNALS)}, {stack_args}) AS (sign, value)"
    )
    window = Window.partitionBy("sign")
    inverse_tail_prob = F.sum("count").over(window) / F.sum("count").over(
        window.orderBy(F.desc("value"))
    )
    rarities = materialize(
        unpivoted.groupBy("sign", "value")
        .count()
        .withColumn("rarity", F.log10(inverse_tail_prob))
    )

    scored = features
    for name, expr in _ANOMALY_SIGNALS.items():
        rarity = rarities.where(f"sign = '{name}'").selectExpr(
            "value", f"rarity AS {name}"
        )
        scored = scored.withColumn("value", F.expr(expr)).join(rarity, "value")
    signal_structs = ", ".join(
        f"struct({name} AS rarity, '{name}' AS sign)" for name in _ANOMALY_SIGNALS
    )
    return scored.selectExpr(
        *features.columns,
        f"{' + '.join(_ANOMALY_SIGNALS)} AS score",
        f"IF(score > 0, greatest({signal_structs}).sign, NULL) AS main_sign",
    )


def _build_booking_features(tables: Tables, as_of: date) -> DataFrame:
    days_overdue = F.when(F.isnotnull("eid"), F.datediff(F.lit(as_of), end_date()))
    bookings = tables.bookings.join(open_handovers(tables), "bid", "left").select(
        "bid",
        "email",
        "ccnum",
        "days",
        lead_days().alias("lead_days"),
        F.greatest(days_overdue, F.lit(0)).alias("days_overdue"),
    )
    card_stats = tables.bookings.groupBy("ccnum").agg(
        F.count_distinct("email").alias("accounts_on_card")
    )
    account_stats = (
        bookings.groupBy("email")
        .agg(
            F.count("*").alias("n_bookings"),
            F.expr("count_if(days_overdue > 0) AS n_overdue"),
        )
        .join(
            tables.customers.selectExpr("email", "true AS registered"), "email", "left"
        )
    )
    return join_summary(
        join_summary(bookings, card_stats, "ccnum"), account_stats, "email"
    ).selectExpr(
        "bid",
        "email",
        "accounts_on_card",
        "lead_days",
        "days",
        "days_overdue",
        # Use a percentage so that large corporate accounts are not flagged for volume alone.
        "100 * (n_overdue - int(days_overdue > 0)) DIV n_bookings AS other_overdue_percent",
        "registered IS NOT NULL AS known_customer",
    )
