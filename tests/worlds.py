"""Generate small random test datasets with frequent key collisions.

All names, addresses and card numbers are synthetic, and many values are intentionally invalid.
Key ranges are only slightly larger than the tables, so that requests conflict with and depend on
each other, and stored rows include orphaned foreign keys.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from motorpool.schema import CAR_LISTS, DATE_COLUMNS, STAFF_LISTS, TABLES

_MODELS = [
    ("b", "m"),
    ("b", "M"),
    ("B", "m"),
    ("é", ""),
    ("é", ""),
    ("b m", "x"),
    ("b", "m x"),
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "#1\ttab",
    "🚗",
    "\r\n",
]
_PLATES = ["a", "A", "a ", "Z", "é", "￮", "🚗", "", *(f"p{i}" for i in range(40))]
_TABLE_ROW_COUNTS = {
    "customers": 12,
    "locations": 12,
    "employees": 22,
    "drivers": 12,
    "car_models": 12,
    "car_details": 22,
    "bookings": 130,
    "assigns": 45,
    "handover": 18,
    "returned": 6,
    "hires": 14,
}
_KIND_WEIGHTS = {
    **dict.fromkeys(TABLES, 2),
    **dict.fromkeys(["add_car", "add_employees", "delete_employee", "return_car"], 3),
    **dict.fromkeys(["bookings", "rekey_employee", "handover", "hires"], 6),
    "assigns": 12,
}


class _RandomDataGenerator(random.Random):
    def mostly_early(self, options, skew=3):
        """Sample one of ``options``, skewed toward the first entries to produce hot keys."""
        return options[int(len(options) * self.random() ** skew)]

    def row(self):
        """Generate a value for every column of every table."""
        bid = 2**33 + self.mostly_early(range(160), 2)
        sdate = date(2024, 1, 5) + timedelta(bid % 40 * 3 + self.randrange(2))
        fromdate = sdate + timedelta(self.choice([-1, 0, 1, 1, 1, 2]))
        brand, model = self.mostly_early(_MODELS, 8)
        return {
            "email": self.mostly_early(
                [f"{name}@example.test" for name in "aAbcdefghijk"]
            ),
            "dob": self.choice([date(1980, 7, 1), date(2000, 2, 29), date(1999, 7, 2)]),
            "phone": self.choice([None, 80000000, 99999999]),
            "zip": self.mostly_early(range(7), 8),
            "lname": f"branch {self.randrange(20)}",
            "eid": 2**32 + self.randrange(30),
            "new_eid": 2**32 + self.randrange(30),
            "ephone": self.choice([None, 81234567]),
            "pdvl": f"L{self.randrange(30)}",
            "brand": brand,
            "model": model,
            "capacity": self.choice([2, 5, 7]),
            "deposit": self.choice([Decimal("50.00"), Decimal("120.25")]),
            "daily": self.choice(
                [Decimal("10.00"), Decimal("25.00"), Decimal("99.99")]
            ),
            "plate": self.choice(_PLATES[: self.choice([12, 48])]),
            "pyear": self.choice([None, 1901, 2020]),
            "bid": bid,
            "sdate": sdate,
            "days": self.choice([1, 2, 3, 3, 6, 6, 9, 70]),
            "bdate": sdate - timedelta(self.choice([1, 9, 100])),
            "ccnum": f"{self.randrange(400):04d}",
            "cost": self.choice([Decimal("-20.00"), Decimal("0.00"), Decimal("10.00")]),
            "fromdate": fromdate,
            "todate": fromdate + timedelta(self.choice([0, 0, 1, 2, 5, 40])),
            **{
                name: self.choice(_EDGE_CASE_STRINGS)
                for name in ("address", "fsname", "lsname", "laddr", "ename", "color")
            },
        }

    def request(self, seq, kinds):
        values = self.row()
        values |= {name: values[name].isoformat() for name in DATE_COLUMNS}
        array_rows = [self.row() for _ in range(self.choice([0, 1, 1, 2, 3]))]
        for column, name in (CAR_LISTS | STAFF_LISTS).items():
            values[name] = [row[column] for row in array_rows]
        values["pdvls"] = [self.choice([None, pdvl]) for pdvl in values["pdvls"]]
        for name in self.sample(sorted(values), 2):
            values[name] = self.spoiled(name, values[name])
        minutes = self.choice(
            [self.randrange(8) * 15, 720 * 60 + self.randrange(3) * 15]
        )
        sent_at = datetime(2024, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes)
        sent_at = self.choice(
            [None, sent_at - timedelta(microseconds=1), *[sent_at] * 8]
        )
        [kind] = self.choices(kinds, [_KIND_WEIGHTS.get(kind, 1) for kind in kinds])
        if kind in ("add_car", "car_models", "car_details") and self.random() < 0.7:
            values["model"] = f"new {self.randrange(12)}"
        return {"seq": seq, "sent_at": sent_at, "kind": kind, **values}

    def spoiled(self, column, value):
        if column in DATE_COLUMNS:
            bad_values = [
                "",
                "2024-02-30",
                "2024-1-05",
                value + "\n",
                " " + value,
                "2024-10-02",
            ]
        elif isinstance(value, list):
            bad_values = [value[:-1], value[:1] + value, [None, *value[1:]]]
        elif isinstance(value, str):
            bad_values = [""]
        else:
            bad_values = [0, -3]
        return self.choice([None, *bad_values])


def generate_random_dataset(seed, n_requests=600, kinds=(*_KIND_WEIGHTS, "Handover")):
    """Generate tables that satisfy only single-table constraints, plus a dirty request feed."""
    rng = _RandomDataGenerator(seed)
    dataset = {}
    for name, table in TABLES.items():
        rows = [rng.row() for _ in range(_TABLE_ROW_COUNTS[name])]
        for key in table.candidate_keys:
            rows = list(
                {tuple(row[column] for column in key): row for row in rows}.values()
            )
        dataset[name] = [
            {column: row[column] for column in table.columns} for row in rows
        ]
    requests = [rng.request(7 * i - 20, list(kinds)) for i in range(n_requests)]
    dataset["requests"] = requests + rng.sample(requests, n_requests // 10)
    rng.shuffle(dataset["requests"])
    return dataset
