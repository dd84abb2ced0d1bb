"""The rental data model: eleven tables, their constraints, and the request feed.

Parquet enforces no constraints, so they are declared here as metadata. The data quality checks
and request validation both derive their Spark expressions from these declarations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    Attributes:
        columns: Spark type of each column, in table order.
        key: Primary key columns.
        optional: Nullable columns.
        unique: Additional columns with a UNIQUE constraint.
        parents: Tables referenced by foreign keys, whose column names match the parent's key.
        checks: CHECK constraints as SQL predicates, keyed by column. A null result passes, and
            ``{today}`` is a placeholder for the run date.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def depth(self) -> int:
        """The length of the longest foreign key path from this table to a root table."""
        return max((parent.depth + 1 for parent in self.parents), default=0)

    @property
    def candidate_keys(self) -> list[tuple[str, ...]]:
        """The primary key, followed by each unique column."""
        return [self.key, *((column,) for column in self.unique)]

    def failed_checks(self, today: date) -> dict[str, str]:
        """Map each checked column to a SQL predicate that is true when a row fails the check."""
        return {
            column: f"({check.format(today=today)}) IS FALSE"
            for column, check in self.checks.items()
        }


CUSTOMERS = Table(
    "customers",
    {
        "email": "string",
        "dob": "date",
        "address": "string",
        "phone": "int",
        "fsname": "string",
        "lsname": "string",
    },
    key=("email",),
    optional=("phone",),
    checks={
        "dob": "dob <= DATE '{today}'",
        "phone": "phone BETWEEN 80000000 AND 99999999",
    },
)
LOCATIONS = Table(
    "locations",
    {"zip": "bigint", "lname": "string", "laddr": "string"},
    key=("zip",),
    unique=("lname",),
)
EMPLOYEES = Table(
    "employees",
    {"eid": "bigint", "ename": "string", "ephone": "int", "zip": "bigint"},
    key=("eid",),
    optional=("ephone",),
    parents=(LOCATIONS,),
    checks={"ephone": "ephone BETWEEN 80000000 AND 99999999"},
)
DRIVERS = Table(
    "drivers",
    {"eid": "bigint", "pdvl": "string"},
    key=("eid",),
    unique=("pdvl",),
    parents=(EMPLOYEES,),
)
CAR_MODELS = Table(
    "car_models",
    {
        "brand": "string",
        "model": "string",
        "capacity": "int",
        "deposit": MONEY_TYPE,
        "daily": MONEY_TYPE,
    },
    key=("brand", "model"),
    checks={"capacity": "capacity > 0", "deposit": "deposit > 0", "daily": "daily > 0"},
)
CAR_DETAILS = Table(
    "car_details",
    {
        "plate": "string",
        "color": "string",
        "pyear": "int",
        "brand": "string",
        "model": "string",
        "zip": "bigint",
    },
    key=("plate",),
    optional=("pyear",),
    parents=(LOCATIONS, CAR_MODELS),
    checks={"pyear": "pyear > 1900"},
)
BOOKINGS = Table(
    "bookings",
    {
        "bid": "bigint",
        "sdate": "date",
        "days": "int",
        "email": "string",
        "ccnum": "string",
        "bdate": "date",
        "brand": "string",
        "model": "string",
        "zip": "bigint",
    },
    key=("bid",),
    parents=(CUSTOMERS, LOCATIONS, CAR_MODELS),
    checks={"days": "days > 0", "bdate": "bdate < sdate"},
)
ASSIGNS = Table(
    "assigns",
    {"bid": "bigint", "plate": "string"},
    key=("bid",),
    parents=(CAR_DETAILS, BOOKINGS),
)
HANDOVER = Table(
    "handover",
    {"bid": "bigint", "eid": "bigint"},
    key=("bid",),
    parents=(EMPLOYEES, ASSIGNS),
)
RETURNED = Table(
    "returned",
    {"bid": "bigint", "eid": "bigint", "ccnum": "string", "cost": MONEY_TYPE},
    key=("bid",),
    optional=("ccnum",),
    parents=(EMPLOYEES, HANDOVER),
    checks={"ccnum": "cost <= 0 OR ccnum IS NOT NULL"},
)
HIRES = Table(
    "hires",
    {
        "bid": "bigint",
        "eid": "bigint",
        "fromdate": "date",
        "todate": "date",
        "ccnum": "string",
    },
    key=("bid",),
    parents=(DRIVERS, ASSIGNS),
    checks={"todate": "todate >= fromdate"},
)

# Topological order: parent tables come before their children.
TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        LOCATIONS,
        EMPLOYEES,
        DRIVERS,
        CAR_MODELS,
        CAR_DETAILS,
        BOOKINGS,
        ASSIGNS,
        HANDOVER,
        RETURNED,
        HIRES,
    )
}

MODEL_KEY = list(CAR_MODELS.key)
# A pool groups the cars and bookings for one model at one location.
POOL_KEY = [*MODEL_KEY, "zip"]

_COLUMN_TYPES = {
    name: type_ for table in TABLES.values() for name, type_ in table.columns.items()
}
DATE_COLUMNS = [name for name, type_ in _COLUMN_TYPES.items() if type_ == "date"]

# A request can contain any table's columns. Dates are entered manually, so they arrive as strings.
REQUEST_COLUMNS = {
    "seq": "bigint",
    "sent_at": "timestamp",
    "kind": "string",
    **_COLUMN_TYPES,
    **dict.fromkeys(DATE_COLUMNS, "string"),
    "new_eid": "bigint",
    "eids": "array<bigint>",
    "enames": "array<string>",
    "ephones": "array<int>",
    "zips": "array<bigint>",
    "pdvls": "array<string>",
    "plates": "array<string>",
    "colors": "array<string>",
    "pyears": "array<int>",
}

# Maps each target column to its array column in bulk requests. The first array sets the row count.
CAR_LISTS = {"plate": "plates", "color": "colors", "pyear": "pyears", "zip": "zips"}
STAFF_LISTS = {
    "eid": "eids",
    "ename": "enames",
    "ephone": "ephones",
    "zip": "zips",
    "pdvl": "pdvls",
}

# Payload columns for each request kind. A kind that is a table name denotes a single-row insert.
REQUEST_KINDS = {
    **{name: tuple(table.columns) for name, table in TABLES.items()},
    "add_employees": tuple(STAFF_LISTS.values()),
    "add_car": (*CAR_MODELS.columns, *CAR_LISTS.values()),
    "return_car": ("bid", "eid", "ccnum"),
    "delete_employee": ("eid",),
    "rekey_employee": ("eid", "new_eid"),
}

# The quarantine table stores rejected requests unmodified. The journal records every request
# a store has processed and its outcome; `reason` is null for accepted requests.
QUARANTINE_COLUMNS = {**REQUEST_COLUMNS, "reason": "string"}
JOURNAL_COLUMNS = {
    **QUARANTINE_COLUMNS,
    "outcome": "string",
    "driver_changed": "boolean",
    "settled_ccnum": "string",
    "settled_cost": MONEY_TYPE,
}

DECLARED_COLUMNS = {
    **{name: table.columns for name, table in TABLES.items()},
    "requests": REQUEST_COLUMNS,
    "quarantine": QUARANTINE_COLUMNS,
    "journal": JOURNAL_COLUMNS,
}


def ddl(name: str) -> str:
    """Return a table's declared schema as a Spark DDL string."""
    return ", ".join(
        f"{column} {type_}" for column, type_ in DECLARED_COLUMNS[name].items()
    )


def request_columns(kinds: Iterable[str]) -> list[str]:
    """Return the distinct payload columns of the given request ``kinds``."""
    return list(
        dict.fromkeys(column for kind in kinds for column in REQUEST_KINDS[kind])
    )


def key_as_text(key: Sequence[str], prefix: str = "key") -> list[str]:
    """Build SQL casting a key to strings ``key1`` and ``key2``, so all tables share one schema."""
    first, second = (*key, "''")[:2]
    return [f"string({first}) AS {prefix}1", f"string({second}) AS {prefix}2"]
