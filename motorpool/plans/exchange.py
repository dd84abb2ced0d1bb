"""Table import, export and ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorpool.defaults import REPORT_PERIOD, STATEMENT_PERIODS
from motorpool.functions.dates import Period
from motorpool.operators.joins import union_by_name
from motorpool.schema import TABLES
from motorpool.scratch import new_folder
from motorpool.sources import Source, open_store, open_tables
from motorpool.sources.csv_files import read_csv, write_csv
from motorpool.sources.database import write_database
from motorpool.sources.months import MONTH_COLUMNS
from motorpool.sources.sql import run_query

_MODEL_DEMAND_SQL = """
    SELECT brand, model, capacity, count(*) AS n_bookings, sum(days) AS total_days
    FROM bookings JOIN car_models USING (brand, model)
    WHERE sdate BETWEEN :first_day AND :last_day
      AND array_contains(:capacities, capacity)
      AND brand != :excluded_brand
    GROUP BY brand, model, capacity
"""

_LOCATION_RANKING_SQL = """
    SELECT :period_start AS period_start, :period_end AS period_end, zip, lname, revenue,
        total_revenue, rank AS top_rank
    FROM (
        SELECT zip, lname,
            revenue_per_location(zip, :period_start, :period_end) AS revenue,
            compute_revenue(:period_start, :period_end) AS total_revenue
        FROM locations)
    LEFT JOIN (SELECT DISTINCT * FROM top_n_location(:n, :period_start, :period_end))
        USING (lname, revenue)
"""


def read_table(
    spark: SparkSession, source: Source, table: str = "bookings"
) -> DataFrame:
    """Read a full table from an export or a store."""
    return open_tables(spark, source)[table]


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each rental table."""
    tables = open_tables(spark, source)
    return union_by_name(
        tables[name].selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in TABLES
    )


def profile_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Compute row, null and exact distinct counts for each column of the rental tables."""
    tables = open_tables(spark, source)
    profiles = []
    for name, table in TABLES.items():
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, {pos} AS pos, count(*) AS n_rows, "
            f"count(*) - count({column}) AS n_null, count(DISTINCT {column}) AS n_distinct)"
            for pos, column in enumerate(table.columns, start=1)
        )
        stats = tables[name].selectExpr(f"array({stats_sql}) AS columns")
        profiles.append(stats.selectExpr(f"'{name}' AS table_name", "inline(columns)"))
    return union_by_name(profiles)


def create_tables(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the entire store with the eleven source tables as is, and profile the result."""
    tables = open_tables(spark, source)
    store = open_store(spark, tables, store_dir)
    store.reset({name: tables[name] for name in TABLES})
    return profile_tables(spark, store)


def file_by_month(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Partition a store's bookings and hires by month to enable partition pruning in reports.

    Subsequent jobs preserve this partitioning. Returns the row count of each partition.
    """
    store = open_store(spark, source, store_dir)
    names = ("bookings", "hires")
    store.commit(replace={name: store[name] for name in names}, by_month=names)
    df = union_by_name(
        store.by_month(name).withColumn("table_name", F.lit(name)) for name in names
    )
    return df.groupBy("table_name", *MONTH_COLUMNS).agg(F.count("*").alias("n_rows"))


def create_database(
    spark: SparkSession, source: Source, name: str, folder: str, n_buckets: int
) -> DataFrame:
    """Copy the tables into a new database, bucketed so that joins on ``bid`` need no shuffle.

    Jobs can then use ``database:<name>`` as their source. Returns each copied table's row count.
    """
    return table_sizes(
        spark, write_database(open_tables(spark, source), name, folder, n_buckets)
    )


def export_csv(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    table: str = "customers",
    header: bool = True,
) -> DataFrame:
    """Export a table as minimally quoted CSV, overwriting any previous export, and read it back."""
    df = open_tables(spark, source)[table]
    folder = folder or new_folder(spark, "csv")
    write_csv(df, folder, header)
    return read_csv(spark, folder, df.columns, header, line_ending="\n")


def sql(
    spark: SparkSession, source: Source, text: str, values: Sequence[str] = ()
) -> DataFrame:
    """Run arbitrary Spark SQL over the tables, binding ``values`` to its ``?`` placeholders.

    The query can use the scalar functions ``compute_revenue(start, end)`` and
    ``revenue_per_location(zip, start, end)``, and the table-valued function
    ``top_n_location(n, start, end)``.
    """
    return run_query(open_tables(spark, source), text, values)


def sql_reports(
    spark: SparkSession,
    source: Source,
    periods: Sequence[Period] = STATEMENT_PERIODS[:3],
    tops: Sequence[int] = (5, 400, 500),
) -> DataFrame:
    """Return each location's revenue and rank with the total, using the SQL report functions.

    Args:
        tops: The maximum rank to show for each period.
    """
    tables = open_tables(spark, source)
    bindings = (
        {"n": n, "period_start": period.start, "period_end": period.end}
        for period, n in zip(periods, tops, strict=True)
    )
    return union_by_name(
        run_query(tables, _LOCATION_RANKING_SQL, params) for params in bindings
    )


def model_demand(
    spark: SparkSession,
    source: Source,
    period: Period = REPORT_PERIOD,
    capacities: Sequence[int | None] = (5, 7, None),
    excluded_brand: str = "x' OR '1'='1",
) -> DataFrame:
    """Count bookings starting in the period and sum their days per model, via parameterized SQL.

    The default ``excluded_brand`` demonstrates that bound parameters are safe from SQL injection.
    """
    params = {
        "first_day": period.first,
        "last_day": period.last,
        "capacities": list(capacities),
        "excluded_brand": excluded_brand,
    }
    return run_query(open_tables(spark, source), _MODEL_DEMAND_SQL, params)
