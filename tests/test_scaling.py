"""Physical plans have the properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from motorpool.admission import batch
from motorpool.admission.journal import apply_requests
from motorpool.catalog import discover_jobs
from motorpool.operators.joins import in_list
from motorpool.plans import allocation, desk, exchange, fleet, intake, revenue
from motorpool.schema import POOL_KEY
from motorpool.sources import open_store, open_tables
from tests.support import (
    assert_same_rows,
    make_df,
    make_tables,
    make_requests,
    get_query_plan,
    records,
)

REPORTS = [
    "top_n_location",
    "compute_revenue",
    "monthly_location_revenue",
    "rolling_revenue",
    "rule_scorecard",
    "car_conflict_pairs",
    "check_foreign_key",
    "reconcile_unordered",
    "daily_fleet_occupancy",
    "car_utilization",
    "pool_peak_demand",
    "busiest_pools",
    "free_cars_per_booking",
    "waiting_customers",
    "customer_statement",
]


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return open_tables(spark, data_dir / "sf0.01")


@pytest.mark.parametrize("name", REPORTS)
def test_no_broadcast_cartesian_product_or_python_udf(
    spark, sample, nothing_is_small, written_plans, name
):
    final_plan = get_query_plan(discover_jobs()[name](spark, sample))
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow", final_plan + "".join(written_plans)
    )


def test_small_batches_use_broadcast_semi_joins(
    spark, sample, nothing_is_small, written_plans, monkeypatch
):
    broadcast_rows = records(intake.return_car(spark, sample))
    assert len(re.findall("BroadcastHashJoin.*LeftSemi", "".join(written_plans))) == 4

    written_plans.clear()
    monkeypatch.setattr(batch, "_MAX_BROADCAST_KEYS", 100)
    assert_same_rows(intake.return_car(spark, sample), broadcast_rows)
    assert "Broadcast" not in "".join(written_plans)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": 999})
    plan = get_query_plan(revenue.top_n_location(spark, sample))
    assert "LessThanOrEqual(sdate,2024-01-31)" in plan
    assert "GreaterThanOrEqual(todate,2024-01-15)" in plan
    assert plan.count("ReadSchema: struct<bid:bigint,sdate:date,days:int>") == 1
    assert "TakeOrderedAndProject(limit=6" in plan


@pytest.mark.parametrize(
    ("name", "bound"),
    [
        ("bookings_in_period", "LessThanOrEqual(sdate,2024-01-31)"),
        ("bookings_inside_period", "GreaterThanOrEqual(sdate,2024-01-15)"),
        ("hires_in_period", "GreaterThanOrEqual(todate,2024-01-15)"),
        ("rentals_in_the_way", "LessThanOrEqual(sdate,2024-01-31)"),
        ("cars_free_in_period", "LessThanOrEqual(sdate,2024-01-31)"),
    ],
)
def test_lookups_push_down_period_filter(spark, sample, configure, name, bound):
    configure({"spark.sql.maxMetadataStringLength": 999})
    assert bound in get_query_plan(discover_jobs()[name](spark, sample))


def test_batch_pushes_down_seq_and_key_ranges(spark, sample, configure, written_plans):
    configure({"spark.sql.maxMetadataStringLength": 999})
    store = open_store(spark, sample)
    for start_seq in (10, 20):
        written_plans.clear()
        requests = make_requests(
            "return_car", [{"bid": 7, "eid": 1}, {"bid": 9, "eid": 1}], start_seq
        )
        apply_requests(store, make_tables(spark, requests=requests).requests)
    assert "GreaterThanOrEqual(seq,20), LessThanOrEqual(seq,21)" in written_plans[0]
    scan_pattern = (
        r"(\w+)\.parquet.*GreaterThanOrEqual\(bid,7\), LessThanOrEqual\(bid,9\)"
    )
    assert set(re.findall(scan_pattern, "".join(written_plans))) == {
        "bookings",
        "handover",
    }


def test_small_batches_push_down_in_filter(
    spark, sample, configure, written_plans, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": 999})
    tables = sample.replacing(requests=sample.requests.where("seq % 5 = 0"))
    pushdown_rows = records(intake.admit_assigns(spark, tables))
    scan_pattern = r"(\w+)\.parquet.*PushedFilters: .*In\(plate, "
    assert set(re.findall(scan_pattern, "".join(written_plans))) == {
        "assigns",
        "car_details",
    }

    written_plans.clear()
    monkeypatch.setattr(batch, "_MAX_LISTED_KEYS", 10)
    assert_same_rows(intake.admit_assigns(spark, tables), pushdown_rows)
    assert not re.search(scan_pattern, "".join(written_plans))


@pytest.mark.parametrize(
    ("type_", "keys"),
    [
        ("string", ["a", "A ", "", "it's \\ ${x}", "é😀\0"]),
        ("bigint", [0, -(2**63), 2**63 - 1]),
    ],
)
def test_in_list_matches_keys_literally(spark, type_, keys):
    rows = [(key,) for key in keys]
    assert_same_rows(
        make_df(spark, f"key {type_}", rows).where(in_list("key", keys[1:])), rows[1:]
    )


def test_long_keys_are_not_broadcast(
    spark, sample, nothing_is_small, written_plans, monkeypatch
):
    monkeypatch.setattr(batch, "_MAX_BROADCAST_BYTES", 100)
    intake.admit_customers(spark, sample)
    assert "Broadcast" not in "".join(written_plans)


def test_skew_join_splits_hot_pool_across_tasks(
    spark, data_dir, configure, nothing_is_small
):
    # In a smaller sample, the fixed overhead of each shuffle block would hide the skew.
    sample = open_tables(spark, data_dir / "sf0.1")
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    car = sample.car_details.first()
    skewed_columns = {
        name: F.when(F.col("days") < 3, car[name]).otherwise(F.col(name))
        for name in POOL_KEY
    }
    tables = sample.replacing(bookings=sample.bookings.withColumns(skewed_columns))
    unassigned_df = allocation.unassigned_bookings(spark, tables)
    unassigned_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[brand", get_query_plan(unassigned_df)
    )


def test_bucketed_tables_join_without_a_shuffle(
    spark, sample, nothing_is_small, tmp_path
):
    sizes = exchange.create_database(
        spark, sample, "bucketed_rentals", str(tmp_path / "db"), 4
    )
    assert_same_rows(sizes, exchange.table_sizes(spark, sample))
    for job in (desk.booking_lifecycle, revenue.top_n_location):
        result = job(spark, "database:bucketed_rentals")
        assert "hashpartitioning(bid" not in get_query_plan(result)
        assert_same_rows(result, job(spark, sample))


def test_large_fleet_can_be_packed_into_multiple_records(spark, sample):
    plates_by_model = {}
    for row in records(
        fleet.pack_fleet_lists(spark, sample, cars_per_record=7).orderBy("part")
    ):
        assert len(row["plates"]) <= 7
        plates_by_model.setdefault((row["brand"], row["model"]), []).extend(
            row["plates"]
        )
    expected = [(*model, plates) for model, plates in plates_by_model.items()]
    assert_same_rows(
        fleet.pack_fleet_lists(spark, sample), expected, ["brand", "model", "plates"]
    )
