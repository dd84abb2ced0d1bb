"""The ordered pass over one small group of staff requests. This runs inside a task."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pyarrow as pa

# `record` says what a row is. Going in, it is a present row of `employees` or `drivers`, or a
# step of a request: `employ`, `license`, `delete`, `rekey` or `work`. Coming out, it is a
# `verdict`, a row of either table that began or ended, or that work as it came.
COLUMNS = [
    *("lane", "chunk", "record", "seq"),
    *("eid", "new_eid", "ename", "ephone", "zip", "pdvl", "since", "until"),
    *("served", "hired", "reason", "outcome", "driver_changed", "work"),
]
# Work adds a row to `table`. A return knows if its car was `handed_over` before the batch.
WORK_SCHEMA = "struct<table: string, bid: bigint, first_day: long, last_day: long, handed_over: boolean>"

NO_SUCH_EMPLOYEE = "eid is not in employees"
EMPLOYEE_STILL_REFERENCED = "a handover, return or hire refers to the employee"


def replay(records: pa.Table) -> pa.Table:
    """Apply the requests among ``records`` to the rows among them, in ``seq`` order."""
    rows = records.sort_by("seq", null_placement="at_start").to_pylist()
    roster = _Roster()
    results = []
    for seq, group in groupby(rows, key=itemgetter("seq")):
        steps = list(group)
        if seq is None:
            roster.load(steps)
        elif steps[0]["record"] == "work":
            roster.foresee(steps[0]["eid"], steps[0]["zip"], **steps[0]["work"])
            results += steps
        else:
            results.append({**steps[0], "record": "verdict", **roster.apply(steps)})
    return pa.Table.from_pylist(
        [*results, *roster.changed.values()], schema=records.schema
    )


class _Roster:
    """The present rows by ``eid``, and all rows that began or ended during the pass."""

    def __init__(self) -> None:
        self.employees: dict[int, dict] = {}
        self.drivers: dict[int, dict] = {}
        self.licences: set[str] = set()
        self.changed: dict[int, dict] = {}
        self.work_done: set[tuple[str, int]] = set()
        self.served: set[int] = set()
        self.hires: dict[int, list[tuple[int, int]]] = {}

    def load(self, rows: list[dict]) -> None:
        for row in rows:
            if row["record"] == "employees":
                self.employees[row["eid"]] = row
            else:
                self.drivers[row["eid"]] = row
                self.licences.add(row["pdvl"])

    def apply(self, steps: list[dict]) -> dict:
        if steps[0]["record"] in ("employ", "license"):
            return {"reason": self._add(steps)}
        step = steps[0]
        was_driver = step["eid"] in self.drivers
        outcome, reason = (
            self._delete(step) if step["record"] == "delete" else self._rekey(step)
        )
        acted = outcome in ("deleted", "updated")
        return {
            "outcome": outcome,
            "reason": reason,
            "driver_changed": acted and was_driver,
        }

    def foresee(
        self,
        eid: int,
        booked_zip: int | None,
        table: str,
        bid: int,
        first_day: int | None,
        last_day: int | None,
        handed_over: bool | None,
    ) -> None:
        """Note a handover, return or hire if it goes through, because it then ties its employee."""
        if table == "hires":
            clashes = (
                a <= last_day and first_day <= b for a, b in self.hires.get(eid, ())
            )
            able = eid in self.drivers and not any(clashes)
        elif table == "handover":
            able = eid in self.employees and self.employees[eid]["zip"] == booked_zip
        else:
            able = eid in self.employees and (
                handed_over or ("handover", bid) in self.work_done
            )
        if able and (table, bid) not in self.work_done:
            self.work_done.add((table, bid))
            if table == "hires":
                self.hires.setdefault(eid, []).append((first_day, last_day))
            else:
                self.served.add(eid)

    def _add(self, steps: list[dict]) -> str | None:
        employed = [
            {**step, "record": "employees"}
            for step in steps
            if step["record"] == "employ"
        ]
        licensed = [
            {**step, "record": "drivers"}
            for step in steps
            if step["record"] == "license"
        ]
        eids = {row["eid"] for row in employed}
        pdvls = {row["pdvl"] for row in licensed}
        if len(eids) < len(employed) or len(pdvls) < len(licensed):
            return "the request repeats a key"
        if any(eid in self.employees for eid in eids):
            return "eid is already in employees"
        if any(
            row["eid"] not in eids and row["eid"] not in self.employees
            for row in licensed
        ):
            return NO_SUCH_EMPLOYEE
        if any(row["eid"] in self.drivers for row in licensed):
            return "eid is already in drivers"
        if not self.licences.isdisjoint(pdvls):
            return "pdvl is already in drivers"
        self._begin([{**row, "since": row["seq"]} for row in employed + licensed])
        return None

    def _delete(self, step: dict) -> tuple[str, str | None]:
        if step["eid"] not in self.employees:
            return "not_found", NO_SUCH_EMPLOYEE
        if self._is_needed(step):
            return "restricted", EMPLOYEE_STILL_REFERENCED
        self._end(step)
        return "deleted", None

    def _rekey(self, step: dict) -> tuple[str, str | None]:
        new_eid = step["new_eid"]
        if step["eid"] not in self.employees:
            return "not_found", NO_SUCH_EMPLOYEE
        if new_eid == step["eid"]:
            return "unchanged", None
        if new_eid is None or new_eid in self.employees:
            return "refused", "new_eid is missing or already in employees"
        if step["eid"] in self.drivers and new_eid in self.drivers:
            return "refused", "new_eid is already in drivers"
        if self._is_needed(step):
            return "refused", EMPLOYEE_STILL_REFERENCED
        renewed = {"eid": new_eid, "since": step["seq"], "until": None}
        self._begin([{**row, **renewed} for row in self._end(step)])
        return "updated", None

    def _is_needed(self, step: dict) -> bool:
        eid = step["eid"]
        hired = step["hired"] or eid in self.hires
        return bool(
            step["served"] or eid in self.served or (hired and eid in self.drivers)
        )

    def _begin(self, rows: list[dict]) -> None:
        self.load(rows)
        self.changed.update((id(row), row) for row in rows)

    def _end(self, step: dict) -> list[dict]:
        eid = step["eid"]
        rows = [
            table.pop(eid) for table in (self.employees, self.drivers) if eid in table
        ]
        for row in rows:
            row["until"] = step["seq"]
            self.licences.discard(row["pdvl"])
            self.changed[id(row)] = row
        return rows
