"""Driver-hire and no-show propensity models for assigned bookings.

Both are logistic regressions on features available when the car is assigned. They train on
bookings that start before a cutoff and score the rest, whose labels are held out.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import EXPORT_DATE, LAST_QUARTER_START
from motorpool.functions.dates import age_on, lead_days
from motorpool.operators.joins import join_summary
from motorpool.schema import MODEL_KEY
from motorpool.scratch import materialize
from motorpool.sources import Source, Tables, open_tables

# Null features are imputed with 0; the two IS NULL indicators let the model adjust for that.
_FEATURES = [
    "ln(lead)",
    "least(lead, 365)",
    "lead >= 30",
    "ln(days)",
    "age IS NULL",
    "least(greatest(age, 18), 90)",
    "age < 26",
    "phone IS NULL",
    "daily IS NULL",
    "ln(daily)",
    "ln(deposit)",
    "ln(capacity)",
    "capacity >= 7",
    *(f"weekday(sdate) = {day}" for day in range(1, 7)),
    "habit_of_email",
    "habit_of_zip",
]

# Prior strength: a customer's or location's own data gets 50% weight at this many bookings.
_PRIOR_BOOKINGS = 20


def predict_driver_hire(
    spark: SparkSession, source: Source, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict driver-hire probability for assigned bookings from ``cutoff`` on, to plan shifts."""
    tables = open_tables(spark, source)
    hired = tables.hires.selectExpr("bid", "true AS label")
    examples = (
        _load_assigned_bookings(tables)
        .join(hired, "bid", "left")
        .fillna({"label": False})
    )
    return _score(examples, cutoff).withColumnRenamed("label", "hired")


def predict_no_show(
    spark: SparkSession,
    source: Source,
    cutoff: date = LAST_QUARTER_START,
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Predict no-show probability for assigned bookings that start in ``[cutoff, as_of)``."""
    tables = open_tables(spark, source)
    picked_up = tables.handover.selectExpr("bid", "false AS label")
    started = _load_assigned_bookings(tables).where(F.col("sdate") < as_of)
    examples = started.join(picked_up, "bid", "left").fillna({"label": True})
    return _score(examples, cutoff).withColumnRenamed("label", "no_show")


def _load_assigned_bookings(tables: Tables) -> DataFrame:
    return (
        tables.bookings.join(tables.customers, "email", "left")
        .join(tables.car_models, MODEL_KEY, "left")
        .join(tables.assigns, "bid", "left_semi")
        .select(
            *(
                "bid",
                "sdate",
                "days",
                "email",
                "zip",
                "phone",
                "capacity",
                "deposit",
                "daily",
            ),
            lead_days().alias("lead"),
            age_on("dob", "sdate").alias("age"),
        )
    )


def _score(examples: DataFrame, cutoff: date) -> DataFrame:
    examples = materialize(examples.withColumn("trains", F.col("sdate") < cutoff))
    base_rate = (
        examples.where("trains").agg(F.expr("coalesce(avg(int(label)), 0)")).first()[0]
    )
    if not 0 < base_rate < 1:
        return examples.where("NOT trains").select(
            "bid", "label", F.lit(base_rate).alias("score")
        )

    encoded = examples
    for key in ("email", "zip"):
        encoded = _with_target_encoding(
            encoded, examples.where("trains"), key, base_rate
        )
    features = array_to_vector(F.array(*_feature_columns()))
    encoded = encoded.withColumns({"features": features, "y": F.expr("int(label)")})
    estimator = LogisticRegression(labelCol="y", regParam=0.001, maxIter=30, tol=1e-4)
    model = estimator.fit(encoded.where("trains"))
    return encoded.where("NOT trains").select(
        "bid", "label", _predict_probability(model).alias("score")
    )


def _with_target_encoding(
    df: DataFrame, train_df: DataFrame, key: str, base_rate: float
) -> DataFrame:
    """Add a smoothed leave-one-out target encoding of ``key``, centred on the base rate.

    Each training row's own label is excluded to prevent target leakage.
    """
    residual_sql = f"(int(label) - {base_rate}D)"
    key_stats = train_df.groupBy(key).agg(
        F.count("*").alias("n_seen"), F.expr(f"sum({residual_sql})").alias("excess")
    )
    encoding_sql = f"(excess - IF(trains, {residual_sql}, 0)) / (n_seen - int(trains) + {_PRIOR_BOOKINGS})"
    joined = join_summary(df, key_stats, key, "left")
    return joined.withColumn(f"habit_of_{key}", F.expr(encoding_sql)).drop(
        "n_seen", "excess"
    )


def _feature_columns() -> list[Column]:
    return [F.expr(f"coalesce(double({feature}), 0D)") for feature in _FEATURES]


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build the prediction as a column expression, so only the weights are sent to executors."""
    terms = (
        value * float(weight)
        for value, weight in zip(_feature_columns(), model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
