"""Test that the nightly close steps minimize shuffling of irrelevant historical rows."""

import re

from motorpool.plans.allocation import allocate
from motorpool.plans.nightly import nightly_close
from motorpool.sources import open_store
from tests.branch import august, make_booking, branch, make_hire
from tests.support import assert_same_rows


def test_nightly_close_reports_prefilter_assignments(spark, written_plans):
    tables = branch(
        spark,
        bookings=[make_booking(1, 1, 2), make_booking(2, 4, 2), make_booking(3, 20, 2)],
        assigns=[(1, "p"), (2, "p"), (3, "p")],
        handover=[(1, 1), (2, 1)],
        returned=[{"bid": 1, "eid": 1}],
        hires=[make_hire(3, 1, 8, 8)],
    )
    store = open_store(spark, tables)
    nightly_close(spark, store, today=august(10))
    report_plans = [
        plan for plan in written_plans if re.search("days_overdue|fleet_cost", plan)
    ]
    assert len(report_plans) == 4
    assert all(re.search(r"Filter .*xxhash64\(bid#", plan) for plan in report_plans)
    assert_same_rows(
        store["overdue_returns"], [(2, "p", 4)], ["bid", "plate", "days_overdue"]
    )
    assert_same_rows(store["location_revenue"], [(1, -50), (2, 0)], ["zip", "revenue"])


def test_allocation_skips_reservation_aggregation_for_regular_pools(
    spark, written_plans
):
    bookings = [
        make_booking(1, 1, 2),
        make_booking(2, 1, 6),
        make_booking(3, 5, 1),
        make_booking(4, 9, 1),
    ]
    allocations_df = allocate(
        branch(spark, bookings=bookings, assigns=[(1, "p"), (2, "p")])
    )
    assert_same_rows(allocations_df, [(3, None), (4, "p")], ["bid", "plate"])
    assert "Aggregate" not in "".join(written_plans)
