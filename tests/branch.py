"""Synthetic data for a small rental branch, used by tests with hand-computed expected results."""

from datetime import date
from decimal import Decimal

from tests.support import make_tables


def august(day):
    return date(2024, 8, day)


def make_booking(bid, start_day, days, **overrides):
    """Build a booking that starts on the given day of August 2024."""
    defaults = {"email": "a", "ccnum": "01", "brand": "b", "model": "m", "zip": 1}
    dates = {"sdate": august(start_day), "days": days, "bdate": date(2024, 3, 1)}
    return {"bid": bid, **defaults, **dates, **overrides}


def make_car(plate, **overrides):
    return {
        "plate": plate,
        "color": "red",
        "brand": "b",
        "model": "m",
        "zip": 1,
        **overrides,
    }


def make_hire(bid, eid, start_day, end_day):
    dates = {"fromdate": august(start_day), "todate": august(end_day)}
    return {"bid": bid, "eid": eid, **dates, "ccnum": "01"}


def feed(*requests):
    """Build request rows from ``(kind, values)`` pairs, with ``seq`` starting at 1."""
    return [
        {"seq": seq, "kind": kind}
        | {
            name: str(value) if isinstance(value, date) else value
            for name, value in values.items()
        }
        for seq, (kind, values) in enumerate(requests, 1)
    ]


def branch(spark, **rows):
    """Build the test tables, with ``rows`` overriding the defaults per table.

    Location 1 has car p and licensed employee 1; location 2 has employee 2. The daily rate is 10.
    """
    defaults = {
        "customers": [("a", date(1980, 1, 1), "street", None, "first", "last")],
        "locations": [(1, "here", "street"), (2, "there", "street")],
        "employees": [(1, "one", None, 1), (2, "two", None, 2)],
        "drivers": [(1, "licence")],
        "car_models": [("b", "m", 5, Decimal(50), Decimal(10))],
        "car_details": [make_car("p")],
    }
    return make_tables(spark, **(defaults | rows))
