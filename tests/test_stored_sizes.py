"""Tests that stored key tables, which grow with the data, are not broadcast as small tables."""

import re

from motorpool.plans.summaries import merge_bookings
from motorpool.sources import Store, open_store
from tests.branch import make_booking, branch
from tests.support import get_query_plan


def test_narrow_table_above_threshold_is_not_broadcast(spark, tmp_path, configure):
    store = Store(spark, str(tmp_path))
    store.commit(replace={"keys": spark.range(100_000)})
    size_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    configure({"spark.sql.autoBroadcastJoinThreshold": size_bytes // 2})
    assert "Broadcast" not in get_query_plan(
        spark.range(10**7).join(store["keys"], "id", "left_anti")
    )


def test_merge_bookings_does_not_broadcast_booking_or_car_keys(spark, written_plans):
    bookings = [make_booking(1, 1, 1), make_booking(2, 5, 1)]
    assigns = [(1, "p"), (2, "p")]
    store = open_store(spark, branch(spark, bookings=bookings, assigns=assigns))
    merge_bookings(store, store.bookings.where("bid = 1"))
    merge_bookings(store, store.bookings)
    assert set(re.findall(r"(\w+Join).*LeftAnti", "".join(written_plans))) == {
        "SortMergeJoin"
    }
