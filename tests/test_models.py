"""Model estimates are evaluated against held-out outcomes and simple baselines."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from motorpool.defaults import FORECAST_HISTORY, LAST_QUARTER_START
from motorpool.models.anomalies import score_unusual_bookings
from motorpool.models.demand import forecast_location_demand
from motorpool.models.propensity import predict_driver_hire, predict_no_show
from motorpool.models.recommendations import recommend_car_models
from motorpool.models.segments import segment_customers
from motorpool.plans.customers import approx_distinct_customers
from motorpool.plans.fleet import fleet_drift
from motorpool.plans.intake import admit_bookings
from motorpool.sources import open_tables
from tests.support import (
    assert_same_rows,
    day,
    make_tables,
    read_export,
    records,
    write_export,
)
from tests.worlds import generate_random_dataset


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return open_tables(spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def rows(data_dir):
    return read_export(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("job", "outcomes", "least_area"),
    [(predict_driver_hire, "hires", 0.65), (predict_no_show, "handover", 0.7)],
)
def test_predictions_meet_min_auc_without_label_leakage(
    spark, sample, job, outcomes, least_area
):
    scored = job(spark, sample).toDF("bid", "label", "score").toArrow().to_pandas()
    n_pos = scored.label.sum()
    n_neg = (~scored.label).sum()
    auc = (
        (scored.score.rank()[scored.label].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )
    assert len(scored) > 1000 and auc >= least_area
    assert abs(scored.score.mean() - scored.label.mean()) < 0.05

    train_df = sample.bookings.where(F.col("sdate") < LAST_QUARTER_START)
    masked_tables = sample.replacing(
        **{outcomes: sample[outcomes].join(train_df, "bid", "left_semi")}
    )
    masked_scores = {
        row["bid"]: row["score"] for row in records(job(spark, masked_tables))
    }
    assert masked_scores == pytest.approx(dict(zip(scored.bid, scored.score)), abs=1e-9)


def test_models_run_after_request_admission(spark, sample):
    assert admit_bookings(spark, sample).count()
    assert (
        predict_driver_hire(spark, sample).count()
        and predict_no_show(spark, sample).count()
    )
    train_df = spark.range(20).select(
        array_to_vector(F.array("id")).alias("features"), F.expr("int(id > 9) AS label")
    )
    assert LogisticRegression(maxIter=2).fit(train_df).transform(train_df).collect()


def test_forecast_beats_location_mean_baseline(spark, sample, rows):
    history = FORECAST_HISTORY
    history_counts = Counter(
        row["zip"] for row in rows["bookings"] if row["sdate"] <= history.last
    )
    daily_counts = Counter((row["zip"], row["sdate"]) for row in rows["bookings"])
    forecasts = records(forecast_location_demand(spark, sample))
    assert len(forecasts) == 28 * len(history_counts)
    assert all(
        row["actual"] == daily_counts[row["zip"], row["on_date"]] for row in forecasts
    )
    forecast_sse = sum((row["forecast"] - row["actual"]) ** 2 for row in forecasts)
    baseline_sse = sum(
        (history_counts[row["zip"]] / history.n_days - row["actual"]) ** 2
        for row in forecasts
    )
    assert forecast_sse < 0.9 * baseline_sse

    train_tables = sample.replacing(
        bookings=sample.bookings.where(history.includes("sdate"))
    )
    assert_same_rows(
        forecast_location_demand(spark, train_tables),
        forecasts,
        ["zip", "on_date", "forecast"],
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    customers = segment_customers(spark, sample).toArrow().to_pandas()
    features = np.log(
        customers[["n_bookings", "mean_days", "mean_lead"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances[np.arange(len(features)), segments].sum()
        <= 0.45 * (features**2).sum()
    )
    assert (sq_distances.argmin(axis=1) == segments).mean() >= 0.9


def test_recommendations_match_brute_force_ranking(spark, sample, rows):
    catalogue = {(row["brand"], row["model"]) for row in rows["car_models"]}
    counts = Counter()
    location_counts = defaultdict(Counter)
    holdout = defaultdict(set)
    for row in rows["bookings"]:
        model = row["brand"], row["model"]
        if row["bdate"] >= LAST_QUARTER_START:
            holdout[row["email"]].add(model)
        elif model in catalogue:
            counts.update([(row["email"], model), (row["zip"], model), (None, model)])
            location_counts[row["email"]][row["zip"]] += 1

    def get_top_models(*scopes):
        return sorted(
            catalogue, key=lambda model: ([-counts[s, model] for s in scopes], model)
        )[:3]

    recommended = {
        email: get_top_models(
            email, min(zips, key=lambda zip_: (-zips[zip_], zip_)), None
        )
        for email, zips in location_counts.items()
    }
    expected = [
        (email, pos, *model)
        for email, models in recommended.items()
        for pos, model in enumerate(models, 1)
    ]
    assert_same_rows(recommend_car_models(spark, sample), expected)
    repeat_customers = recommended.keys() & holdout.keys()
    popular_models = get_top_models(None)
    hits = sum(
        not holdout[email].isdisjoint(recommended[email]) for email in repeat_customers
    )
    baseline_hits = sum(
        not holdout[email].isdisjoint(popular_models) for email in repeat_customers
    )
    assert hits - baseline_hits >= 0.1 * len(repeat_customers)


def test_injected_fraud_ring_has_highest_anomaly_scores(spark, sample):
    # Synthetic accounts sharing one card: long rentals, booked at short notice and never returned.
    fraud_bookings = [
        (
            bid,
            day("2024-01-02"),
            60,
            f"{bid}@example.test",
            "0000",
            day("2024-01-01"),
            "b",
            "m",
            1,
        )
        for bid in range(8)
    ]
    fraud_tables = make_tables(
        spark, bookings=fraud_bookings, handover=[(bid, 1) for bid in range(8)]
    )
    tables = sample.replacing(
        bookings=sample.bookings.union(fraud_tables.bookings),
        handover=sample.handover.union(fraud_tables.handover),
    )
    scores = {
        row["bid"]: row["score"]
        for row in records(score_unusual_bookings(spark, tables))
    }
    assert len(scores) == tables.bookings.count() and min(scores.values()) >= 0
    assert set(sorted(scores, key=scores.get)[-8:]) == set(range(8))


def test_approx_distinct_customers_is_within_tolerance(spark, sample, rows):
    emails_by_group = defaultdict(list)
    for row in rows["bookings"]:
        for span in ("all", f"{row['sdate']:%Y-%m}"):
            emails_by_group[row["zip"], span].append(row["email"])
    estimates = records(approx_distinct_customers(spark, sample))
    assert len(estimates) == len(emails_by_group)
    for row in estimates:
        emails = emails_by_group[row["zip"], row["span"]]
        assert row["n_bookings"] == len(emails)
        assert row["approx_customers"] == pytest.approx(len(set(emails)), rel=0.03)


def test_fleet_drift_matches_markov_chain(spark, sample, rows):
    zips = [row["zip"] for row in rows["locations"]]
    booking_zips = {row["bid"]: row["zip"] for row in rows["bookings"]}
    employee_zips = {row["eid"]: row["zip"] for row in rows["employees"]}
    trips = Counter(
        (booking_zips.get(row["bid"]), employee_zips.get(row["eid"]))
        for row in rows["returned"]
    )
    transitions = np.array(
        [[trips[start, end] for end in zips] for start in zips], float
    )
    transitions += np.diag(transitions.sum(axis=1) == 0)
    cars_per_zip = Counter(row["zip"] for row in rows["car_details"])
    initial_counts = [cars_per_zip[zip_] for zip_ in zips]
    expected = initial_counts @ np.linalg.matrix_power(
        transitions / transitions.sum(axis=1, keepdims=True), 20
    )
    result = records(fleet_drift(spark, sample))
    assert_same_rows(result, list(zip(zips, initial_counts)), ["zip", "cars_now"])
    projected_counts = {row["zip"]: row["cars_expected"] for row in result}
    assert projected_counts == pytest.approx(dict(zip(zips, expected)))


@pytest.mark.parametrize(
    "job",
    [
        predict_driver_hire,
        forecast_location_demand,
        segment_customers,
        recommend_car_models,
        score_unusual_bookings,
    ],
)
@pytest.mark.parametrize("n_bookings", [0, 2])
def test_models_handle_empty_and_minimal_input(spark, tmp_path, job, n_bookings):
    dataset = generate_random_dataset(41, 0)
    dataset["bookings"] = sorted(dataset["bookings"], key=lambda row: row["sdate"])
    dataset["bookings"] = [dataset["bookings"][0], dataset["bookings"][-1]][:n_bookings]
    dataset["assigns"] = [(row["bid"], "plate") for row in dataset["bookings"]]
    result = records(job(spark, write_export(tmp_path, dataset)).drop("main_sign"))
    assert bool(result) == bool(n_bookings)
    assert all(
        value is not None and value == value for row in result for value in row.values()
    )
