"""Test incremental job runs against a single store as new rows arrive."""

from datetime import date
from decimal import Decimal

from motorpool.admission.journal import verdicts
from motorpool.plans.nightly import nightly_close
from motorpool.plans.summaries import refresh_monthly_revenue
from motorpool.sources import Store
from tests.branch import august, make_booking, branch, make_car, feed
from tests.support import assert_same_rows


def test_incremental_refresh_matches_full_recompute(spark, tmp_path):
    bookings = [
        make_booking(1, 1, 1),
        make_booking(2, 5, 2, bdate=date(2024, 5, 1)),
        make_booking(3, 9, 4),
    ]
    assigns = [(1, "p"), (2, "p")]

    def assert_summary(cutoff_month, n_bookings, rent, n_cars):
        tables = branch(
            spark,
            car_details=[make_car("p"), make_car("q")],
            bookings=bookings,
            assigns=assigns,
        )
        summary_df = refresh_monthly_revenue(
            spark, tables, str(tmp_path), date(2024, cutoff_month, 1)
        )
        assert_same_rows(
            summary_df, [(1, august(1), n_bookings, rent, n_cars, "updated")]
        )

    assert_summary(4, 2, 30, 1)
    assert_summary(6, 2, 30, 1)
    bookings.append(make_booking(0, 20, 8, bdate=date(2024, 1, 1)))
    assigns.append((0, "p"))
    assert_summary(6, 3, 110, 1)
    assigns.append((3, "q"))
    assert_summary(4, 4, 150, 2)


def test_nightly_close_preserves_arrival_order_and_processes_new_requests(
    spark, tmp_path
):
    requests = [
        ("return_car", {"bid": 1, "eid": 2}),
        ("delete_employee", {"eid": 2}),
        ("returned", {"bid": 1, "eid": 1, "cost": Decimal(0)}),
        ("return_car", {"bid": 2, "eid": 1}),
        ("return_car", {"bid": 2, "eid": 2}),
        ("handover", {"bid": 2, "eid": 1}),
        ("return_car", {"bid": 3, "eid": 1}),
    ]

    def run_nightly_close():
        tables = branch(
            spark,
            bookings=[
                make_booking(1, 1, 2),
                make_booking(2, 5, 6),
                make_booking(3, 15, 1),
            ],
            assigns=[(1, "p"), (2, "p"), (3, "p")],
            handover=[(1, 1)],
            requests=feed(*requests),
        )
        nightly_close(spark, tables, str(tmp_path), date(2024, 9, 1))
        return Store(spark, str(tmp_path), tables)

    store = run_nightly_close()
    expected_accepted = [True, False, False, True, False, True, False]
    assert_same_rows(
        verdicts(store), list(enumerate(expected_accepted, 1)), ["seq", "accepted"]
    )
    assert_same_rows(store.returned, [(1, 2, "01", -30), (2, 1, "01", 10)])
    assert store.employees.count() == 2 and store["overdue_returns"].isEmpty()
    assert_same_rows(store["revenue_month_to_date"], [(90 - 100,)], ["revenue"])

    requests.append(("bookings", make_booking(4, 20, 7)))
    store = run_nightly_close()
    assert_same_rows(store["last_allocation"], [(4, "p")])
    assert_same_rows(store["revenue_month_to_date"], [(160 - 100,)], ["revenue"])
