"""Pricing expressions. All amounts are decimals, so every sum is exact to the cent."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorpool.functions import ColumnOrName, as_column
from motorpool.schema import MONEY_TYPE, MONEY_TOTAL_TYPE


@dataclass(frozen=True)
class Tariff:
    """The daily fee charged for a hired driver, and the cost of using a car per period."""

    driver_fee: Decimal = Decimal(10)
    car_cost: Decimal = Decimal(100)

    @classmethod
    def parse(cls, text: str) -> Tariff:
        """Parse ``DRIVER_FEE,CAR_COST``, for example ``10,100``."""
        driver_fee, car_cost = text.split(",")
        return cls(Decimal(driver_fee), Decimal(car_cost))


STANDARD_TARIFF = Tariff()


def amount(value: ColumnOrName) -> Column:
    """Cast a report amount to a decimal wide enough for any total, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def total(value: ColumnOrName) -> Column:
    """Sum a money column, returning 0 for empty input."""
    return amount(F.sum(value))


def rent(daily_rate: ColumnOrName = "daily", days: ColumnOrName = "days") -> Column:
    """Return the rent for a number of days, or 0 if the rate is null."""
    return amount(as_column(daily_rate) * as_column(days))


def balance(
    daily_rate: ColumnOrName = "daily",
    days: ColumnOrName = "days",
    deposit: ColumnOrName = "deposit",
) -> Column:
    """Compute rent minus deposit: the amount due on return, or the refund if negative.

    The result is exact, so it may overflow a money column. It is null if a rate is null.
    """
    return (as_column(daily_rate) * as_column(days) - as_column(deposit)).cast(
        MONEY_TOTAL_TYPE
    )


def too_large(value: ColumnOrName) -> Column:
    """Test whether an amount is non-null and overflows ``MONEY_TYPE``."""
    return F.isnotnull(value) & as_column(value).try_cast(MONEY_TYPE).isNull()


def as_money(value: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TYPE``. Overflow fails the job instead of producing null."""
    overflow_error = F.raise_error(
        F.concat(F.lit(f"too large for {MONEY_TYPE}: "), as_column(value))
    )
    return F.when(too_large(value), overflow_error).otherwise(
        as_column(value).try_cast(MONEY_TYPE)
    )
