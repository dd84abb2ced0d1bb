"""Audits, checks and lookups match hand-computed results on small datasets."""

from decimal import Decimal

import pytest

from motorpool.catalog import discover_jobs
from motorpool.functions.dates import Period
from tests.branch import august, make_booking, branch, make_car, feed, make_hire
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def faulty(spark):
    """Car p has back-to-back rentals 1 and 2, and 3 falls within 2. Booking 9 does not exist."""
    return branch(
        spark,
        car_details=[make_car("p"), make_car("q", model="M"), make_car("r", zip=2)],
        bookings=[
            make_booking(1, 1, 4),
            make_booking(2, 5, 10),
            *(make_booking(n, 7, 2) for n in (3, 4, 5, 6)),
        ],
        assigns=[(1, "p"), (2, "p"), (3, "p"), (4, "q"), (5, "r"), (9, "p")],
        handover=[(1, 1), (2, 2), (3, 7)],
        returned=[(1, 1, None, Decimal(-10)), (2, 1, "02", Decimal("50.01"))],
        hires=[make_hire(1, 1, 1, 5), make_hire(2, 1, 5, 5), make_hire(3, 1, 6, 11)],
        requests=feed(
            ("locations", {"zip": 1, "lname": "here"}),
            ("hires", make_hire(6, 2, 9, 8)),
            ("hires", make_hire(6, 1, 9, 12) | {"fromdate": "2024-8-9", "ccnum": None}),
            ("hires", make_hire(3, 1, 7, 9)),
            ("hires", make_hire(4, 1, 9, 10)),
            ("assigns", {"bid": 6, "plate": "r"}),
            ("handover", {"bid": 4, "eid": 1}),
            ("handover", {"eid": 1}),
        ),
    )


EXPECTED_FINDINGS = {
    "rule_car_double_booking": [
        (2, "p", august(5), august(15), 1, 3),
        (3, "p", august(7), august(9), 1, 2),
    ],
    "rule_car_double_booking_closed": [
        (1, "p", august(1), august(5), 1, 2),
        (2, "p", august(5), august(15), 2, 1),
        (3, "p", august(7), august(9), 1, 2),
    ],
    "rule_driver_double_booking": [
        (1, 1, august(1), august(5), 1, 2),
        (2, 1, august(5), august(5), 1, 1),
    ],
    "rule_car_model": [(4, "q", "b", "m", "b", "M"), (9, "p", None, None, "b", "m")],
    "rule_car_location": [(5, "r", 1, 2), (9, "p", None, 1)],
    "rule_handover_location": [(2, 2, 1, 2), (3, 7, 1, None)],
    "rule_hire_within_booking": [
        (3, 1, august(6), august(11), august(7), august(9), 1, 2)
    ],
    "rule_return_cost": [(2, 1, Decimal("50.01"), 50, Decimal("0.01"))],
    "rule_scorecard": [(1, 6, 2, 1, 1, 2, 2, 1, 5)],
    "check_not_null": [
        (1, "locations", "laddr", "null"),
        (3, "hires", "fromdate", "bad_date"),
        (3, "hires", "ccnum", "null"),
        (8, "handover", "bid", "null"),
    ],
    "check_row_predicate": [(2, "hires", "todate")],
    "check_primary_key": [
        (1, "locations", False, 1, 0),
        (2, "hires", False, 0, 1),
        (3, "hires", False, 0, 1),
        (4, "hires", False, 1, 0),
        (8, "handover", True, 0, 0),
    ],
    "check_unique": [("locations", "lname", "here", 1, 1, 1)],
    "check_foreign_key": [
        ("car_details", "car_models", "b", "M", 1, 0),
        ("assigns", "bookings", "9", "", 1, 0),
        ("handover", "employees", "7", "", 1, 0),
        ("hires", "drivers", "2", "", 0, 1),
    ],
    "dry_run_requests": [
        (2, "hires", 6, ["bad_dates", "unassigned", "unknown_driver"]),
        (3, "hires", 6, ["bad_dates", "no_card", "unassigned"]),
        (4, "hires", 3, ["duplicate"]),
        (5, "hires", 4, ["driver_clash", "outside_booking"]),
        (6, "assigns", 6, ["car_clash", "car_location"]),
        (7, "handover", 4, []),
        (8, "handover", None, ["employee_location", "unassigned"]),
    ],
    "card_ledger": [
        *(
            (n, "deposit", "01", make_booking(n, 1, 1)["bdate"], 50, 50 * n)
            for n in range(1, 7)
        ),
        (1, "driver_fee", "01", august(1), 50, 350),
        (1, "settlement", "01", august(5), -10, 340),
        (2, "driver_fee", "01", august(5), 10, 350),
        (3, "driver_fee", "01", august(6), 60, 410),
        (2, "settlement", "02", august(15), Decimal("50.01"), Decimal("50.01")),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_FINDINGS)
def test_job_reports_expected_findings(spark, faulty, side_by_side, request, name):
    def check(name):
        assert_same_rows(discover_jobs()[name](spark, faulty), EXPECTED_FINDINGS[name])

    side_by_side(request, check)


@pytest.mark.parametrize(
    ("name", "first", "last"),
    [
        ("bookings_in_period", 9, 20),
        ("bookings_inside_period", 10, 18),
        ("hires_in_period", 8, 20),
        ("rentals_in_the_way", 8, 20),
    ],
)
def test_lookups_handle_period_boundaries(spark, name, first, last):
    """Booking n and its hire start on day n and end two days later."""
    start_days = range(5, 25)
    tables = branch(
        spark,
        bookings=[make_booking(n, n, 2) for n in start_days],
        assigns=[(n, "p") for n in start_days],
        hires=[make_hire(n, 1, n, n + 2) for n in start_days],
    )
    result = discover_jobs()[name](spark, tables, Period(august(10), august(20)))
    assert_same_rows(result.select("bid"), [(bid,) for bid in range(first, last + 1)])
