"""Simple sequential reference implementations used to verify the order-dependent Spark jobs."""

from datetime import date, timedelta

from motorpool.schema import TABLES

TODAY = date(2024, 10, 1)


class RequestRejected(Exception):
    pass


def require(condition, outcome=None):
    if not condition:
        raise RequestRejected(outcome)


def parse_date(text):
    try:
        parsed = date.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.isoformat() == text else None


def get_end_date(booking):
    return booking["sdate"] + timedelta(booking["days"])


def get_pool_key(row):
    return row["brand"], row["model"], row["zip"]


def rentals_overlap(left, right):
    return left["sdate"] < get_end_date(right) and right["sdate"] < get_end_date(left)


def _get_or_none(values, index):
    return values[index] if values and index < len(values) else None


def _is_valid_phone(phone):
    return phone is None or 80000000 <= phone <= 99999999


_ROW_VALIDATORS = {
    "customers": lambda row: row["dob"] <= TODAY and _is_valid_phone(row["phone"]),
    "employees": lambda row: _is_valid_phone(row["ephone"]),
    "car_models": lambda row: min(row["capacity"], row["deposit"], row["daily"]) > 0,
    "car_details": lambda row: row["pyear"] is None or row["pyear"] > 1900,
    "bookings": lambda row: row["days"] > 0 and row["bdate"] < row["sdate"],
    "returned": lambda row: row["cost"] <= 0 or row["ccnum"] is not None,
    "hires": lambda row: row["fromdate"] <= row["todate"],
}


class ReferenceModel:
    """In-memory model that stores tables as lists of dicts and applies requests sequentially."""

    def __init__(self, dataset, card_override=False):
        self.tables = {name: list(dataset.get(name, [])) for name in TABLES}
        self.requests = dataset.get("requests", [])
        self.card_override = card_override
        self._indexes = {}

    def replay(self, kinds=None):
        """Apply requests of ``kinds`` in order, returning each with ``accepted`` and other results."""
        requests_by_seq = {request["seq"]: request for request in self.requests}
        selected = [
            requests_by_seq[seq]
            for seq in sorted(requests_by_seq)
            if kinds is None or requests_by_seq[seq]["kind"] in kinds
        ]
        return [request | self._attempt(request) for request in selected]

    def retry_early_returns(self, results):
        """Retry each car return that preceded its handover, updating ``results`` in place."""
        handover_seqs = {
            r["bid"]: r["seq"]
            for r in results
            if r["kind"] == "handover" and r["accepted"]
        }
        for request in results:
            precedes_handover = request["seq"] < handover_seqs.get(
                request["bid"], request["seq"]
            )
            if request["kind"] == "return_car" and precedes_handover:
                request |= self._attempt(request)
        return results

    def all(self, table, **filters):
        index = self._indexes.get((table, *filters))
        if index is None or index["of"] is not self.tables[table]:
            index = self._indexes[table, *filters] = {
                "of": self.tables[table],
                "n": 0,
                "rows": {},
            }
        for row in self.tables[table][index["n"] :]:
            index["rows"].setdefault(
                tuple(row[column] for column in filters), []
            ).append(row)
        index["n"] = len(self.tables[table])
        return index["rows"].get(tuple(filters.values()), [])

    def one(self, table, **filters):
        rows = self.all(table, **filters)
        require(rows)
        return rows[0]

    def rentals_of(self, plate):
        assignments = self.all("assigns", plate=plate)
        return [
            booking
            for row in assignments
            for booking in self.all("bookings", bid=row["bid"])
        ]

    def _attempt(self, request):
        initial_counts = {name: len(rows) for name, rows in self.tables.items()}
        date_columns = ("dob", "sdate", "bdate", "fromdate", "todate")
        parsed_dates = {
            column: parse_date(request.get(column)) for column in date_columns
        }
        try:
            kind = request["kind"]
            if kind in TABLES:
                details = self.insert(kind, request | parsed_dates)
            else:
                require(hasattr(self, f"_do_{kind}"))
                details = getattr(self, f"_do_{kind}")(request)
        except RequestRejected as rejection:
            for name, count in initial_counts.items():
                if len(self.tables[name]) > count:
                    self.tables[name] = self.tables[name][:count]
            return parsed_dates | {
                "accepted": False,
                "outcome": rejection.args[0],
                "driver_changed": False,
            }
        return parsed_dates | {"accepted": True, **(details or {})}

    def insert(self, name, values):
        table = TABLES[name]
        row = {column: values.get(column) for column in table.columns}
        require(all(row[column] is not None for column in table.required))
        require(name not in _ROW_VALIDATORS or _ROW_VALIDATORS[name](row))
        for key in table.candidate_keys:
            require(not self.all(name, **{column: row[column] for column in key}))
        for parent in table.parents:
            self.one(parent.name, **{column: row[column] for column in parent.key})
        if name in ("assigns", "handover", "hires"):
            getattr(self, f"_rules_of_{name}")(
                row, self.one("bookings", bid=row["bid"])
            )
        self.tables[name].append(row)

    def _rules_of_assigns(self, row, booking):
        require(
            get_pool_key(self.one("car_details", plate=row["plate"]))
            == get_pool_key(booking)
        )
        require(
            not any(
                rentals_overlap(booking, rental)
                for rental in self.rentals_of(row["plate"])
            )
        )

    def _rules_of_handover(self, row, booking):
        require(self.one("employees", eid=row["eid"])["zip"] == booking["zip"])

    def _rules_of_hires(self, row, booking):
        require(
            booking["sdate"] <= row["fromdate"]
            and row["todate"] <= get_end_date(booking)
        )
        for hire in self.all("hires", eid=row["eid"]):
            require(
                hire["todate"] < row["fromdate"] or row["todate"] < hire["fromdate"]
            )

    def _do_add_employees(self, request):
        require(request["eids"])
        for index in range(len(request["eids"])):
            columns = ("eid", "ename", "ephone", "zip", "pdvl")
            row = {
                column: _get_or_none(request[f"{column}s"], index) for column in columns
            }
            self.insert("employees", row)
            if row["pdvl"] is not None:
                self.insert("drivers", row)

    def _do_add_car(self, request):
        self.insert("car_models", request)
        for index in range(len(request["plates"] or [])):
            columns = ("plate", "color", "pyear", "zip")
            row = {
                column: _get_or_none(request[f"{column}s"], index) for column in columns
            }
            self.insert("car_details", request | row)

    def _do_return_car(self, request):
        booking = self.one("bookings", bid=request["bid"])
        rates = self.one("car_models", brand=booking["brand"], model=booking["model"])
        use_request_card = self.card_override and request["ccnum"] is not None
        ccnum = request["ccnum"] if use_request_card else booking["ccnum"]
        cost = rates["daily"] * booking["days"] - rates["deposit"]
        self.insert("returned", request | {"ccnum": ccnum, "cost": cost})
        return {"settled_ccnum": ccnum, "settled_cost": cost}

    def _is_needed(self, eid):
        driver_hires = self.all("drivers", eid=eid) and self.all("hires", eid=eid)
        return (
            driver_hires
            or self.all("handover", eid=eid)
            or self.all("returned", eid=eid)
        )

    def _do_delete_employee(self, request):
        eid = request["eid"]
        require(self.all("employees", eid=eid), "not_found")
        require(not self._is_needed(eid), "restricted")
        was_driver = bool(self.all("drivers", eid=eid))
        for name in ("employees", "drivers"):
            self.tables[name] = [row for row in self.tables[name] if row["eid"] != eid]
        return {"outcome": "deleted", "driver_changed": was_driver}

    def _do_rekey_employee(self, request):
        eid, new_eid = request["eid"], request["new_eid"]
        require(self.all("employees", eid=eid), "not_found")
        if new_eid == eid:
            return {"outcome": "unchanged", "driver_changed": False}
        require(
            new_eid is not None and not self.all("employees", eid=new_eid), "refused"
        )
        require(not self._is_needed(eid), "refused")
        was_driver = bool(self.all("drivers", eid=eid))
        require(not (was_driver and self.all("drivers", eid=new_eid)), "refused")
        for name in ("employees", "drivers"):
            self.tables[name] = [
                row | {"eid": new_eid} if row["eid"] == eid else row
                for row in self.tables[name]
            ]
        return {"outcome": "updated", "driver_changed": was_driver}

    def allocate(self, closed=False):
        """Assign cars to pending bookings and return each with its plate (None if no car is free)."""
        assigned_bids = {row["bid"] for row in self.tables["assigns"]}
        pending_bookings = [
            row for row in self.tables["bookings"] if row["bid"] not in assigned_bids
        ]
        allocations = []
        for booking in sorted(pending_bookings, key=lambda row: row["bid"]):
            last_rental_date = get_end_date(booking) - timedelta(0 if closed else 1)
            cars = self.all(
                "car_details",
                **dict(zip(("brand", "model", "zip"), get_pool_key(booking))),
            )
            available_plates = [
                car["plate"]
                for car in cars
                if not any(
                    rental["sdate"] <= last_rental_date
                    and booking["sdate"] <= get_end_date(rental)
                    for rental in self.rentals_of(car["plate"])
                )
            ]
            plate = min(available_plates, key=str.encode, default=None)
            if plate is not None:
                self.tables["assigns"].append({"bid": booking["bid"], "plate": plate})
            allocations.append(booking | {"plate": plate})
        return allocations

    def repair(self):
        """Return (bid, plate, kept, blocked_by) for each assignment that has a booking."""
        retained_by_plate, results = {}, []
        for row in sorted(self.tables["assigns"], key=lambda row: row["bid"]):
            for booking in self.all("bookings", bid=row["bid"]):
                retained = retained_by_plate.setdefault(row["plate"], [])
                conflicting_bids = [
                    other["bid"]
                    for other in retained
                    if rentals_overlap(booking, other)
                ]
                if not conflicting_bids:
                    retained.append(booking)
                blocked_by = min(conflicting_bids, default=None)
                results.append(
                    (row["bid"], row["plate"], not conflicting_bids, blocked_by)
                )
        return results


def apply_key_corrections_sequentially(dataset, corrections):
    """Update the keys in ``dataset`` in place and yield each correction with its outcome."""
    parents = {"returned": "handover", "handover": "assigns", "hires": "assigns"}
    children = {"handover": "returned", "drivers": "hires"}
    for name in ("returned", "handover", "hires", "drivers"):
        [key_column] = TABLES[name].key
        rows_by_key = {row[key_column]: row for row in dataset[name]}
        referenced_keys = {
            row[key_column] for row in dataset.get(children.get(name), [])
        }
        parent_keys = {
            row[key_column] for row in dataset[parents.get(name, "employees")]
        }
        for _, old_key, new_key in sorted(
            correction for correction in corrections if correction[0] == name
        ):
            conditions = [
                old_key in referenced_keys,
                new_key in rows_by_key,
                new_key not in parent_keys,
                True,
            ]
            outcome = ["restricted", "taken", "no_parent", "updated"][
                conditions.index(True)
            ]
            if outcome == "updated":
                rows_by_key[new_key] = rows_by_key.pop(old_key)
                rows_by_key[new_key][key_column] = new_key
            yield name, old_key, new_key, outcome
