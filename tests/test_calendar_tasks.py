"""Test that the partition count for merging rentals into car calendars scales with input size."""

import re

import pytest

from motorpool.plans.fleet import daily_fleet_occupancy
from motorpool.plans.revenue import rolling_revenue
from tests.branch import make_booking, branch, make_car
from tests.support import assert_same_rows, get_query_plan, records


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (rolling_revenue, {"bid", "plate, first_day", "plate"}),
        (daily_fleet_occupancy, {"plate, first_day", "plate"}),
    ],
)
def test_interval_merge_limits_rows_per_task(spark, limit_task_rows, job, keys):
    n_partitions = spark.sparkContext.defaultParallelism + 11
    bids = range(3 * n_partitions)
    tables = branch(
        spark,
        car_details=[make_car("p"), make_car("q")],
        bookings=[make_booking(bid, 1 + bid % 28, 1 + bid % 5) for bid in bids],
        assigns=[(bid, "pqr"[bid % 3]) for bid in bids],
    )
    expected = records(job(spark, tables))
    limit_task_rows(3)
    result_df = job(spark, tables)
    plan = re.sub(r"#\d+L?", "", get_query_plan(result_df))
    assert (
        set(re.findall(rf"hashpartitioning\(([\w, ]+), {n_partitions}\)", plan)) >= keys
    )
    assert_same_rows(result_df, expected)
