"""Helpers for parallel arrays, which together describe one record per position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorpool.functions import ColumnOrName, as_column


def list_length(values: ColumnOrName) -> Column:
    """Return the array size, or null if the array is null or empty."""
    return F.nullif(F.array_size(values), F.lit(0))


def element(values: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the element at the 1-based ``position``, or null if it is out of bounds."""
    return F.get(values, as_column(position) - 1)


def explode_lists(
    df: DataFrame, keep_columns: Sequence[str], arrays: Mapping[str, str]
) -> DataFrame:
    """Explode parallel arrays into one row per element of the first, with a 1-based ``pos``.

    Shorter arrays are padded with nulls, and longer ones are truncated.

    Args:
        keep_columns: Columns to repeat on every exploded row.
        arrays: Mapping of each output column to its source array column.
    """
    (first_alias, first_array), *other_arrays = arrays.items()
    exploded = df.select("*", F.posexplode(first_array).alias("_index", "_lead"))
    return exploded.withColumn("pos", F.col("_index") + 1).select(
        *keep_columns,
        "pos",
        F.col("_lead").alias(first_alias),
        *(element(source, "pos").alias(name) for name, source in other_arrays),
    )
