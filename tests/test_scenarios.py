"""Small scenario tests for each business rule, with hand-computed expected results.

The base dataset has three locations with one or two employees each, all of them licensed
drivers, and two car models.
"""

from datetime import date

import pytest

from motorpool.functions.dates import Period
from motorpool.functions.money import Tariff
from motorpool.plans import allocation, intake, revenue
from motorpool.schema import BOOKINGS
from motorpool.sources import Store
from motorpool.sources.sql import run_query
from tests.support import assert_same_rows, day, make_tables, make_requests, records

A, B, C = 123456, 118203, 119200
X, Y = ("brand", "model"), ("brand2", "model2")


def when(text):
    """Parse a date string, defaulting to 2023 if the year is omitted."""
    return day(text if len(text) == 10 else f"2023-{text}")


def make_car(plate, model=X, zip_=A):
    return plate, "color", 2000, *model, zip_


def make_booking(bid, sdate="01-01", days=6, model=X, zip_=A, card="ccnum"):
    return bid, when(sdate), days, "email", card, date(2022, 12, 1), *model, zip_


def make_hire(bid, eid, from_date, to_date):
    return bid, eid, when(from_date), when(to_date), "ccnum"


@pytest.fixture
def business(spark):
    defaults = {
        "locations": [
            (A, "lname", "laddr"),
            (B, "lname2", "laddr2"),
            (C, "lname3", "laddr3"),
        ],
        "employees": [
            (100 + n, "name", None, zip_) for n, zip_ in enumerate([A, B, C, C])
        ],
        "drivers": [(100 + n, f"pdvl{n}") for n in range(4)],
        "car_models": [(*X, 4, 1000, 200), (*Y, 4, 1000, 200)],
    }
    return lambda **overrides: make_tables(spark, **defaults | overrides)


def assert_verdicts(result, steps):
    """Assert that the `accepted` flags, ordered by `seq`, match the last element of each step."""
    accepted = [row["accepted"] for row in records(result.orderBy("seq"))]
    assert accepted == [step[-1] for step in steps]


def make_assign_requests(steps):
    return make_requests(
        "assigns", [{"bid": bid, "plate": plate} for bid, plate, _ in steps]
    )


def make_hire_requests(steps):
    payloads = [
        {
            "bid": bid,
            "eid": eid,
            "fromdate": str(when(from_date)),
            "todate": str(when(to_date)),
        }
        for bid, eid, from_date, to_date, _ in steps
    ]
    return make_requests(
        "hires", [payload | {"ccnum": "ccnum"} for payload in payloads]
    )


def test_rejects_overlapping_hires_for_same_driver(spark, business):
    steps = [
        (1000, 100, "01-02", "01-05", True),
        (1001, 100, "01-01", "01-02", False),
        (1001, 100, "01-05", "01-06", False),
        (1001, 100, "01-01", "01-06", False),
        (1001, 100, "01-03", "01-04", False),
        (1001, 100, "01-02", "01-03", False),
        (1001, 100, "01-01", "01-01", True),
        (1002, 100, "2022-01-06", "2022-01-06", False),
        (1002, 100, "2024-01-06", "2024-01-06", False),
        (1002, 100, "01-06", "2024-01-06", False),
        (1002, 100, "01-06", "01-04", False),
        (1002, 100, "2022-01-06", "01-06", False),
    ]
    tables = business(
        bookings=[make_booking(bid) for bid in (1000, 1001, 1002)],
        assigns=[(1000, "plate1"), (1001, "plate2")],
        requests=make_hire_requests(steps),
    )
    assert_verdicts(intake.admit_hires(spark, tables), steps)


def test_hire_must_be_within_booking_period(spark, business):
    steps = [
        (1000, 100, "01-01", "01-06", True),
        (1001, 101, "01-02", "01-02", True),
        (1003, 103, "01-06", "01-06", True),
        (1002, 102, "2022-01-01", "01-02", False),
        (1002, 102, "01-01", "01-10", False),
        (1002, 102, "2022-12-31", "01-10", False),
        (1002, 102, "01-02", "01-05", True),
        # A hire may end on the booking's end date, and a booking may retry with another driver.
        (1004, 101, "01-06", "01-08", False),
        (1004, 103, "01-06", "01-07", False),
        (1004, 101, "01-06", "01-07", True),
        (1004, 102, "01-06", "01-07", False),
    ]
    tables = business(
        bookings=[make_booking(bid) for bid in range(1000, 1005)],
        assigns=[(bid, f"plate{bid}") for bid in range(1000, 1005)],
        requests=make_hire_requests(steps),
    )
    assert_verdicts(intake.admit_hires(spark, tables), steps)


THREE_BOOKINGS = [
    make_booking(1000),
    make_booking(1001, model=Y, zip_=B),
    make_booking(1002, model=Y, zip_=C),
]
ASSIGNMENT_SCENARIOS = {
    "no double booking, but back-to-back": (
        [make_car("plate1"), make_car("plate2")],
        [
            make_booking(1000),
            make_booking(1001),
            make_booking(1002, "01-07"),
            make_booking(1003),
        ],
        [
            (1000, "plate1", True),
            (1001, "plate1", False),
            (1000, "plate1", False),
            (1001, "plate2", True),
            (1002, "plate1", True),
            (1003, "plate2", False),
        ],
    ),
    "the booked model": (
        [
            make_car("plate1"),
            make_car("plate2", Y, B),
            make_car("plate3a", X, C),
            make_car("plate3b", ("brand2", "model"), C),
            make_car("plate3c", ("brand", "model2"), C),
            make_car("plate3d", Y, C),
        ],
        THREE_BOOKINGS,
        [
            (1000, "plate1", True),
            (1001, "plate2", True),
            (1002, "plate3a", False),
            (1002, "plate3b", False),
            (1002, "plate3c", False),
            (1002, "plate3d", True),
        ],
    ),
    "the booked location": (
        [make_car("plate1"), make_car("plate2", Y, B), make_car("plate3", X, C)],
        THREE_BOOKINGS,
        [(1000, "plate1", True), (1002, "plate2", False), (1001, "plate2", True)],
    ),
    "a rejected request blocks nothing": (
        [make_car("p")],
        [
            make_booking(1, "01-01", 4),
            make_booking(2, "01-04", 4),
            make_booking(3, "01-07", 4),
        ],
        [(1, "p", True), (2, "p", False), (3, "p", True)],
    ),
}


@pytest.mark.parametrize("rule", ASSIGNMENT_SCENARIOS)
def test_assignments(spark, business, rule):
    cars, bookings, steps = ASSIGNMENT_SCENARIOS[rule]
    tables = business(
        car_details=cars, bookings=bookings, requests=make_assign_requests(steps)
    )
    assert_verdicts(intake.admit_assigns(spark, tables), steps)


def test_orphaned_assignment_reserves_car_once_booking_arrives(spark, business):
    late_booking = dict(
        zip(BOOKINGS.columns, (9, "2023-01-01", 20, "e", "c", "2022-01-01", *X, A))
    )
    requests = [
        {"seq": 1, "kind": "assigns", "bid": 1, "plate": "p"},
        {"seq": 2, "kind": "bookings", **late_booking},
        {"seq": 3, "kind": "assigns", "bid": 2, "plate": "p"},
    ]
    tables = business(
        customers=[("e", date(1990, 1, 1), "", None, "", "")],
        car_details=[make_car("p")],
        bookings=[make_booking(1), make_booking(2, "01-10")],
        assigns=[(9, "p")],
        requests=requests,
    )
    assert_verdicts(
        intake.replay_rental_lifecycle(spark, tables), [[True], [True], [False]]
    )


def test_handover_requires_employee_at_booking_location(spark, business):
    steps = [
        (1000, 100, True),
        (1002, 101, False),
        (1002, 100, False),
        (1001, 101, True),
        (1002, 102, True),
    ]
    tables = business(
        bookings=[
            make_booking(1000),
            make_booking(1001, zip_=B),
            make_booking(1002, zip_=C),
        ],
        assigns=[(1000, "plate1"), (1001, "plate2"), (1002, "plate3")],
        requests=make_requests(
            "handover", [{"bid": bid, "eid": eid} for bid, eid, _ in steps]
        ),
    )
    assert_verdicts(intake.admit_handovers(spark, tables), steps)


def test_invalid_employee_rejects_entire_batch(spark, business, tmp_path):
    valid = {
        "eids": [100, 101, 102, 103],
        "enames": ["name0", "name1", "name2", "name3"],
        "ephones": [82932929, 82932329, None, 84932929],
        "zips": [A, B, C, B],
        "pdvls": [None, "driver1", "driver2", None],
    }
    invalid_fields = [
        ("eids", [100, None, 102, 103]),
        ("enames", ["name0", "name1", None, "name3"]),
        ("ephones", [82932929, 999999999, 82936929, 84932929]),
        ("zips", [A, 123459, None]),
        ("zips", [A, 123459, C]),
        ("pdvls", [None, "driver1", "driver1", None]),
    ]
    calls = [valid | dict([field]) for field in invalid_fields]
    calls += [dict(invalid_fields), valid | {"eids": []}, valid]
    tables = business(
        employees=[], drivers=[], requests=make_requests("add_employees", calls)
    )
    result = intake.add_employees(spark, tables, str(tmp_path))
    expected = [(seq, 0) for seq in range(1, 9)] + [(9, pos) for pos in range(1, 5)]
    assert_same_rows(result, expected, ["seq", "pos"])
    store = Store(spark, str(tmp_path))
    assert_same_rows(store.employees, list(zip(*list(valid.values())[:4])))
    assert_same_rows(store.drivers, [(101, "driver1"), (102, "driver2")])


def test_add_car_inserts_model_and_cars_atomically(spark, business, tmp_path):
    model = {
        "brand": "brand1",
        "model": "model1",
        "capacity": 5,
        "deposit": 100,
        "daily": 50,
    }
    cars = {
        "plates": ["plate1", "plate2"],
        "colors": ["red", "blue"],
        "pyears": [1920, 2000],
        "zips": [A, B],
    }
    invalid_fields = [
        {"brand": None},
        {"model": None},
        {"capacity": -1},
        {"deposit": -1},
        {"daily": -1},
        {"plates": ["plate1", "plate1"]},
        {"plates": ["plate1", None]},
        {"colors": ["red", None]},
        {"pyears": [1920, 1900]},
        {"zips": [123490, B]},
    ]
    no_cars = model | {"brand": "brand2", "model": "model2"} | dict.fromkeys(cars, [])
    calls = [model | cars | field for field in invalid_fields] + [model | cars, no_cars]
    tables = business(car_models=[], requests=make_requests("add_car", calls))
    result = intake.add_car(spark, tables, str(tmp_path))
    assert_verdicts(result.where("pos = 0"), [[False]] * 10 + [[True]] * 2)
    store = Store(spark, str(tmp_path))
    assert_same_rows(store.car_models, [("brand1",), ("brand2",)], ["brand"])
    assert_same_rows(
        store.car_details.drop("brand", "model"), list(zip(*cars.values()))
    )


def test_returns_are_charged_or_refunded_once(spark, business, tmp_path):
    steps = [
        (None, None, False),
        (None, 100, False),
        (1005, 100, False),
        (1001, None, False),
        (1001, 200, False),
        (1001, 100, True),
        (1002, 101, True),
        (1002, 101, False),
        (1003, 100, False),
    ]
    tables = business(
        bookings=[
            make_booking(1001, model=Y),
            make_booking(1002, days=2, card="ccnum2"),
            make_booking(1003),
        ],
        handover=[(1001, 101), (1002, 102)],
        requests=make_requests(
            "return_car", [{"bid": bid, "eid": eid} for bid, eid, _ in steps]
        ),
    )
    assert_verdicts(intake.return_car(spark, tables, str(tmp_path)), steps)
    returned = Store(spark, str(tmp_path)).returned
    assert_same_rows(returned, [(1001, 100, "ccnum", 200), (1002, 101, "ccnum2", -600)])


def test_delete_is_restricted_for_employee_with_hire(spark, business):
    tables = business(
        hires=[make_hire(1, 100, "01-01", "01-01")],
        requests=make_requests(
            "delete_employee", [{"eid": eid} for eid in (100, 101, 101, None)]
        ),
    )
    expected = [(1, "restricted", False), (2, "deleted", True)]
    expected += [(3, "not_found", False), (4, "not_found", False)]
    assert_same_rows(intake.cascade_delete(spark, tables).drop("eid"), expected)


def test_key_update_cascades_and_allows_reuse_of_old_key(spark, business, tmp_path):
    steps = [
        (100, 200, "updated"),
        (101, 100, "updated"),
        (200, 100, "refused"),
        (101, 300, "not_found"),
        (200, 200, "unchanged"),
        (200, None, "refused"),
        (102, 300, "refused"),
        (103, 999, "refused"),
    ]
    tables = business(
        drivers=[
            (100, "first"),
            (101, "second"),
            (103, "fourth"),
            (999, "without employee"),
        ],
        handover=[(1, 102)],
        requests=make_requests(
            "rekey_employee", [{"eid": old, "new_eid": new} for old, new, _ in steps]
        ),
    )
    result = intake.cascade_update(spark, tables, str(tmp_path))
    assert_same_rows(result, steps, ["eid", "new_eid", "outcome"])
    expected = [
        (200, "first"),
        (100, "second"),
        (103, "fourth"),
        (999, "without employee"),
    ]
    assert_same_rows(Store(spark, str(tmp_path)).drivers, expected)


FIVE_CARS = [
    make_car("plate1"),
    make_car("plate2", Y, B),
    make_car("plate3", Y, C),
    make_car("plate4", Y, B),
    make_car("plate5", X, C),
]


def test_allocation_assigns_available_cars_from_each_pool(spark, business):
    tables = business(
        car_details=FIVE_CARS,
        bookings=[
            *THREE_BOOKINGS,
            make_booking(1003, model=Y, zip_=B),
            make_booking(1004, zip_=C),
        ],
        assigns=[(1000, "plate1"), (1003, "plate2")],
    )
    expected = [(1001, "plate4"), (1002, "plate3"), (1004, "plate5")]
    assert_same_rows(allocation.auto_assign(spark, tables), expected)


@pytest.mark.parametrize("closed", [False, True])
def test_allocation_under_contention(spark, business, closed):
    tables = business(
        car_details=[
            make_car("p2", zip_=1),
            make_car("p1", zip_=1),
            make_car("q", zip_=2),
            make_car("r", zip_=3),
        ],
        bookings=[
            *(make_booking(bid, zip_=1) for bid in (1, 2, 3)),
            # Priority goes to the lower booking ID, not the earlier start date.
            *(make_booking(4, "01-05", 3, zip_=2), make_booking(5, zip_=2)),
            # Booking 6 is already assigned; 7 starts on its end date and 8 ends on its start date.
            *(
                make_booking(6, "01-07", 2, zip_=3),
                make_booking(7, "01-09", zip_=3),
                make_booking(8, zip_=3),
            ),
        ],
        assigns=[(6, "r")],
    )
    expected = {
        1: "p1",
        2: "p2",
        3: None,
        4: "q",
        5: None,
        7: None,
        8: None if closed else "r",
    }
    assert_same_rows(
        allocation.auto_assign(spark, tables, closed=closed), list(expected.items())
    )


REVENUE_DATASET = {
    "car_models": [(*X, 4, 1000, 300), (*Y, 4, 1000, 200)],
    "car_details": [*FIVE_CARS, make_car("plate6", Y, A)],
    "assigns": [(1000, "plate1"), (1003, "plate2"), (1004, "plate5")],
    "hires": [
        make_hire(1000, 100, "01-02", "01-11"),
        make_hire(1003, 101, "01-03", "01-04"),
        make_hire(1004, 103, "12-12", "12-12"),
    ],
}


def test_net_revenue_per_period(spark, business):
    tables = business(
        **REVENUE_DATASET,
        bookings=[
            make_booking(1000, "01-01", 10),
            make_booking(1001, "12-01", 6, Y, B),
            make_booking(1002, "01-06", 2, Y, C),
            make_booking(1003, "01-03", 1, Y, B),
            make_booking(1004, "12-12", 6, X, C),
        ],
    )
    expected = [
        (when(start), when(end), net)
        for start, end, net in [
            ("01-04", "01-08", 3020),
            ("01-04", "01-06", 3020),
            ("01-07", "01-10", 3000),
            ("01-03", "01-03", 3120),
            ("01-04", "01-04", 3020),
            ("02-04", "02-04", 0),
            ("2022-12-01", "2022-12-12", 0),
            ("01-01", "01-01", 2900),
            ("01-01", "01-02", 3000),
        ]
    ]
    periods = [Period(start, end) for start, end, _ in expected]
    result = revenue.compute_revenue(spark, tables, periods)
    assert_same_rows(result, expected, ["period_start", "period_end", "revenue"])
    for start, end, net in expected:
        assert_same_rows(
            run_query(tables, "SELECT compute_revenue(?, ?)", [start, end]), [(net,)]
        )
    end_exclusive_df = revenue.revenue_end_exclusive(spark, tables, periods[-1:])
    assert_same_rows(end_exclusive_df, [(2900,)], ["revenue"])
    custom_tariff_df = revenue.compute_revenue(
        spark, tables, periods[-1:], Tariff.parse("12.5,0.01")
    )
    assert_same_rows(custom_tariff_df.selectExpr("string(revenue)"), [("3124.99",)])


@pytest.mark.parametrize(
    ("period", "ranking"),
    [
        (
            "2023-01-04..2023-01-08",
            [("lname", 3000, 1), ("lname3", 1700, 2), ("lname2", 20, 3)],
        ),
        (
            "2024-01-05..2024-01-15",
            [("lname2", 2900, 2), ("lname3", 2900, 2), ("lname", 1900, 3)],
        ),
    ],
)
def test_top_locations(spark, business, period, ranking):
    assigns_2024 = dict(
        enumerate(["plate6", "plate2", "plate3", "plate2", "plate3"], 2000)
    )
    tables = business(
        **REVENUE_DATASET
        | {"assigns": [*REVENUE_DATASET["assigns"], *assigns_2024.items()]},
        bookings=[
            make_booking(1000, "01-01", 10),
            make_booking(1001, "01-01", 6, Y, B),
            make_booking(1002, "01-01", 2, Y, C),
            make_booking(1003, "01-01", 1, Y, B),
            make_booking(1004, "01-01", 6, X, C),
            *(
                make_booking(bid, "2024-01-01", 10, Y, zip_)
                for bid, zip_ in enumerate([A, B, C], 2000)
            ),
            *(
                make_booking(bid, "2024-01-12", 5, Y, zip_)
                for bid, zip_ in enumerate([B, C], 2003)
            ),
        ],
    )
    for n in (1, 2, 3, 4):
        job_df = revenue.top_n_location(spark, tables, n, Period.parse(period))
        params = [n, *period.split("..")]
        sql_df = run_query(tables, "SELECT * FROM top_n_location(?, ?, ?)", params)
        for rows in map(records, (job_df, sql_df)):
            assert [tuple(row.values()) for row in rows] == [
                row for row in ranking if row[2] <= n
            ]


def test_idle_location_ranks_above_location_with_negative_revenue(spark, business):
    tables = business(
        locations=[(A, "losing", ""), (B, "idle", "")],
        car_models=[(*X, 4, 1000, 10)],
        car_details=[make_car("p")],
        bookings=[make_booking(1, days=1)],
        assigns=[(1, "p")],
    )
    result = revenue.top_n_location(spark, tables, 2, Period.parse("2023-01-01"))
    assert_same_rows(result, [("idle", 0, 1), ("losing", -90, 2)])
