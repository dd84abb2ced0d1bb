"""Named tables, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from motorpool.filesystem import to_absolute_path, escape_glob
from motorpool.functions.dates import Period, to_epoch_day
from motorpool.functions.ranges import Range
from motorpool.schema import DECLARED_COLUMNS, TABLES, ddl
from motorpool.sources.months import (
    DATED_TABLES,
    MONTH_COLUMNS,
    with_unbounded_months,
    partition_filter_sql,
)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer prunes from plans."""
    columns = DECLARED_COLUMNS[name].items()
    null_exprs = [f"CAST(NULL AS {type_}) AS {column}" for column, type_ in columns]
    return spark.range(1).selectExpr(*null_exprs).where("false")


class Tables:
    """A catalog of DataFrames, accessed as ``tables.bookings`` or ``tables["bookings"]``.

    A table missing from ``frames`` falls back to ``base``, or is empty if there is no base.

    Attributes:
        address: Location from which another run can reopen the tables, if they are persisted.
    """

    address: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        frames: Mapping[str, DataFrame] | None = None,
        base: Tables | None = None,
    ) -> None:
        self.spark = spark
        self._frames = dict(frames or {})
        self._given = frozenset(self._frames)
        self._base = base

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DECLARED_COLUMNS:
            raise AttributeError(name)
        return self[name]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a view of these tables with some overridden by the given DataFrames."""
        return Tables(self.spark, overrides, base=self)

    def near(self, *periods: Period) -> Tables:
        """Return a view with bookings and hires pruned to the months overlapping ``periods``."""
        return self.near_days(
            [
                (to_epoch_day(period.first), to_epoch_day(period.last))
                for period in periods
            ]
        )

    def near_days(self, days: Sequence[Range]) -> Tables:
        """Prune partitions as :meth:`near` does, given ranges of epoch days."""
        return _DatePrunedTables(self, days)

    def by_month(self, name: str) -> DataFrame:
        """Return a dated table with the partition columns from ``motorpool.sources.months``."""
        if self._base is None or name in self._given:
            return with_unbounded_months(self[name])
        return self._base.by_month(name)

    def is_current(self, name: str) -> bool:
        """Return whether a derived table exists and is up to date with its source tables."""
        return False

    def revision(self, name: str) -> str | None:
        """Return a revision ID that changes whenever a job modifies the table."""
        if self._base is None or name in self._given:
            return self.address
        return self._base.revision(name)

    def _read(self, name: str) -> DataFrame:
        if self._base is not None:
            return self._base[name]
        if name not in DECLARED_COLUMNS:
            raise KeyError(f"there is no table named {name}")
        return empty_table(self.spark, name)


class _DatePrunedTables(Tables):
    def __init__(self, tables: Tables, days: Sequence[Range]) -> None:
        super().__init__(tables.spark, base=tables)
        self._wanted = (
            " OR ".join(partition_filter_sql(first, last) for first, last in days)
            or "false"
        )

    def _read(self, name: str) -> DataFrame:
        if name not in DATED_TABLES:
            return super()._read(name)
        return self.by_month(name).where(self._wanted).drop(*MONTH_COLUMNS)


class Export(Tables):
    """A read-only directory containing the rental tables and requests as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.address = to_absolute_path(spark, folder)

    def _read(self, name: str) -> DataFrame:
        if name not in TABLES and name != "requests":
            return super()._read(name)
        path = f"{escape_glob(self.address)}/{name}.parquet"
        return self.spark.read.schema(ddl(name)).parquet(path)
