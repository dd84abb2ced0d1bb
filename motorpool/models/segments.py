"""Customer segmentation by booking frequency, rental duration and lead time."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.functions.dates import lead_days
from motorpool.scratch import materialize
from motorpool.session import run_concurrently
from motorpool.sources import Source, open_tables

_FEATURE_COLUMNS = ["n_bookings", "mean_days", "mean_lead"]

# Grid cell width, in standard deviations.
_GRID_CELL_SIZE = 0.1
# K-means converges to a local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def segment_customers(
    spark: SparkSession, source: Source, n_segments: int = 5
) -> DataFrame:
    """Return the features and k-means ``segment`` of each customer with a booking.

    Features are log-transformed, standardised and binned into a fine grid. K-means is fitted on
    the non-empty cells, weighted by customer count, so the cost of its iterations does not grow
    with the number of customers.
    """
    bookings = open_tables(spark, source).bookings
    features = materialize(
        bookings.groupBy("email").agg(
            F.count("*").alias("n_bookings"),
            F.avg("days").alias("mean_days"),
            F.avg(lead_days()).alias("mean_lead"),
        )
    )
    feature_stats = features.selectExpr(
        *(
            f"array(avg(ln({feature})), stddev_pop(ln({feature})))"
            for feature in _FEATURE_COLUMNS
        )
    ).first()
    z_scores = {
        f"z_{feature}": (F.ln(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    }
    scaled = features.withColumns(z_scores)
    cells = materialize(
        scaled.groupBy(*(F.floor(F.col(name) / _GRID_CELL_SIZE) for name in z_scores))
        .agg(
            F.count("*").alias("weight"), F.array(*map(F.avg, z_scores)).alias("centre")
        )
        .select("weight", "centre")
    )
    if cells.count() < 2:
        return features.withColumn("segment", F.lit(0))

    cells = cells.withColumn("features", array_to_vector("centre"))
    estimators = [
        KMeans(
            k=n_segments,
            seed=seed,
            tol=0.005,
            weightCol="weight",
            predictionCol="segment",
        )
        for seed in _SEEDS
    ]
    models = run_concurrently(
        spark, [partial(estimator.fit, cells) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    segmented = best_model.transform(
        scaled.withColumn("features", array_to_vector(F.array(*z_scores)))
    )
    return segmented.select(*features.columns, "segment")
