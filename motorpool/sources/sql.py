"""Run ad hoc Spark SQL queries against the rental tables."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.functions.money import STANDARD_TARIFF, Tariff
from motorpool.schema import DECLARED_COLUMNS
from motorpool.sources.sql_reports import REPORTS, register_reports
from motorpool.sources.tables import Tables

# Views, functions and variables are session-scoped and must not change during query analysis.
_NAMING_LOCK = threading.Lock()


def run_query(
    tables: Tables,
    query: str,
    params: Mapping[str, Any] | Sequence[Any] = (),
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Run ``query`` with ``params`` bound to its ``:name`` or ``?`` placeholders.

    Parameters are never interpolated into the query, which prevents SQL injection. Lists are
    bound as arrays and may contain ``None``. Each table named in the query is first registered as
    a temporary view; the others need not exist. The query may also call the revenue reports from
    :func:`~motorpool.sources.sql_reports.register_reports`.
    """
    spark = tables.spark
    tokens = set(re.findall(r"\w+", query.lower()))
    is_named = isinstance(params, Mapping)
    values = params.values() if is_named else params
    with _NAMING_LOCK:
        for name in tokens.intersection(DECLARED_COLUMNS):
            tables[name].createOrReplaceTempView(name)
        if reports := tokens.intersection(REPORTS):
            register_reports(tables, tariff, reports)
        bind_params = [
            _to_bind_parameter(spark, i, value) for i, value in enumerate(values)
        ]
        return spark.sql(
            query, dict(zip(params, bind_params)) if is_named else bind_params
        )


def _to_bind_parameter(spark: SparkSession, value: Any, index: int) -> Column:
    if not isinstance(value, list | tuple | set):
        return F.lit(value)
    # Spark rejects array parameters that contain nulls, so bind a session variable instead.
    variable = f"motorpool_list_{index}"
    placeholders = ", ".join("?" * len(value))
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {variable} = array({placeholders})", list(value)
    )
    return F.col(variable)
