"""Test that archiving joins each table to the closed rentals only once and preserves all rows."""

import pytest

from motorpool.plans.housekeeping import RENTAL_TABLES, archive_closed_rentals
from motorpool.sources import open_store
from tests.branch import august, make_booking, branch, make_hire
from tests.support import assert_same_rows


@pytest.mark.parametrize("task_rows", [1, 100])
def test_writes_active_and_archived_rows_in_one_pass(
    spark, written_plans, limit_task_rows, task_rows
):
    limit_task_rows(task_rows)
    tables = branch(
        spark,
        bookings=[make_booking(1, 1, 2), make_booking(2, 4, 2), make_booking(3, 20, 2)],
        assigns=[(1, "p"), (2, "p"), (3, "p"), (9, "p"), (None, "p")],
        handover=[(1, 1), (2, 1), (3, 1)],
        returned=[{"bid": 1, "eid": 1}, {"bid": 2, "eid": 1}],
        hires=[make_hire(3, 1, 20, 21)],
    )
    store = open_store(spark, tables)
    archive_closed_rentals(spark, store, cutoff=august(10))
    assert sum("Join" in plan for plan in written_plans) == 1 + len(RENTAL_TABLES)
    for name in RENTAL_TABLES:
        assert_same_rows(store[name], tables[name].where("bid > 2 OR bid IS NULL"))
        closed_df = tables[name].where("bid <= 2").selectExpr("*", "'2024-08' AS place")
        assert_same_rows(store[f"archived_{name}"], closed_df)
