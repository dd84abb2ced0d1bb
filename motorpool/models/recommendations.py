"""Recommend the car models a customer is likely to book next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.defaults import LAST_QUARTER_START
from motorpool.operators.joins import join_summary, union_by_name
from motorpool.schema import MODEL_KEY
from motorpool.scratch import materialize
from motorpool.sources import Source, open_tables


def recommend_car_models(
    spark: SparkSession, source: Source, cutoff: date = LAST_QUARTER_START, n: int = 3
) -> DataFrame:
    """Return the top ``n`` models, ranked by ``pos``, per customer who booked before ``cutoff``.

    Customers tend to book familiar models and those offered at their usual location. Models are
    ranked by the customer's own booking count, then by the count at that location, then by the
    global count. Only models that the customer has booked or that are in the local or global top
    ``n`` can qualify, so only those candidates are scored.
    """
    tables = open_tables(spark, source)
    past_bookings = tables.bookings.where(F.col("bdate") < cutoff)
    valid_bookings = past_bookings.join(tables.car_models, MODEL_KEY, "left_semi")
    history = materialize(valid_bookings.groupBy("email", "zip", *MODEL_KEY).count())

    def count_bookings(alias: str, *keys: str) -> DataFrame:
        return history.groupBy(*keys).agg(F.sum("count").alias(alias))

    global_counts = tables.car_models.select(MODEL_KEY).join(
        count_bookings("n_overall", *MODEL_KEY), MODEL_KEY, "left"
    )
    global_counts = materialize(global_counts)
    local_counts = materialize(count_bookings("n_local", "zip", *MODEL_KEY))
    visit_counts = count_bookings("n_visits", "email", "zip")
    usual_locations = visit_counts.groupBy("email").agg(
        F.expr("min(struct(-n_visits, zip)).zip AS zip")
    )

    global_top_n = global_counts.orderBy(F.desc("n_overall"), *MODEL_KEY).limit(n)
    global_top_n = global_top_n.agg(F.collect_list(F.struct(*MODEL_KEY))).scalar()
    local_top_n = _top_n_per_group(
        local_counts.join(global_counts, MODEL_KEY), "zip", ["n_local", "n_overall"], n
    )
    candidates = union_by_name(
        [
            usual_locations.join(count_bookings("n_own", "email", *MODEL_KEY), "email"),
            join_summary(usual_locations, local_top_n.select("zip", *MODEL_KEY), "zip"),
            usual_locations.withColumn("leaders", global_top_n).selectExpr(
                "email", "zip", "inline(leaders)"
            ),
        ]
    )
    scored = (
        candidates.groupBy("email", "zip", *MODEL_KEY)
        .agg(F.max("n_own").alias("n_own"))
        .join(local_counts, ["zip", *MODEL_KEY], "left")
        .join(global_counts, MODEL_KEY)
    )
    recommendations = _top_n_per_group(
        scored, "email", ["n_own", "n_local", "n_overall"], n
    )
    return recommendations.select("email", "pos", *MODEL_KEY)


def _top_n_per_group(
    models: DataFrame, group_col: str, count_cols: list[str], n: int
) -> DataFrame:
    window = Window.partitionBy(group_col).orderBy(
        *map(F.desc_nulls_last, count_cols), *MODEL_KEY
    )
    return models.withColumn("pos", F.row_number().over(window)).where(
        F.col("pos") <= n
    )
