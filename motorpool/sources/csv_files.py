"""Read and write CSV files exchanged with external systems, and ingest them from drop folders."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from motorpool.filesystem import escape_glob, file_names, replacing
from motorpool.operators.joins import union_by_name
from motorpool.sources.records import QuoteStateMachine, decode_uri, read_records

# Office applications create a lock file with this prefix next to each open document.
LOCK_FILE_PREFIX = "~$"

# Quotes are doubled instead of escaped with a backslash, and whitespace is preserved.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_CELL_PATTERN = f'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_COMPLETE_CELLS_RE = re.compile(f"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+")


def write_csv(
    df: DataFrame,
    output_dir: str,
    header: bool | Sequence[str] = False,
    line_ending: str = "\n",
) -> None:
    """Overwrite ``output_dir`` with ``df`` as UTF-8 CSV, one file per partition.

    A cell is quoted only if it contains a comma, a quote or a line break. Nulls and empty strings
    are both written as empty cells. A failed export leaves the directory unchanged. On success,
    the previous contents are kept in a dated backup next to it, so a mistyped path loses no data.

    Args:
        header: Whether to write a header row in each file, or the column names to use for it.
    """
    if not isinstance(header, bool):
        df = df.toDF(*header)
    # The writer also quotes a first cell that starts with the comment character, "#" by default.
    # Newlines are quoted anyway, so using one as the comment character avoids extra quoting.
    writer = df.write.options(**_DIALECT, comment="\n", emptyValue="", nullValue="")
    with replacing(df.sparkSession, output_dir) as staging_dir:
        writer.csv(staging_dir, header=bool(header), lineSep=line_ending)


def _build_reader(
    spark: SparkSession,
    schema: str,
    header: bool,
    line_ending: str | None,
    multiline: bool,
) -> DataFrameReader:
    reader = spark.read.schema(schema).options(
        **_DIALECT, header=header, multiLine=multiline
    )
    reader = reader.option("mode", "FAILFAST")
    return reader.option("lineSep", line_ending) if line_ending else reader


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    header: bool = False,
    line_ending: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV as non-null string columns, without trimming or schema inference.

    A record with more or fewer cells than ``columns`` fails the job.

    Args:
        header: Skip the first record of each file.
        line_ending: The record separator. By default it is detected from each file's first line
            break and normalized to ``\\n`` inside quotes. Set it to preserve quoted line breaks.
        multiline: Allow line breaks in quoted cells, delegating to :func:`read_large_csv` if any
            file is too large for one task. Disabling this is faster than either approach.
    """
    if multiline and not _find_large_files(spark, [path]).isEmpty():
        return read_large_csv(spark, path, columns, header, line_ending)
    schema = ", ".join(f"`{column}` string" for column in columns)
    reader = _build_reader(spark, schema, header, line_ending, multiline)
    return reader.csv(escape_glob(path)).fillna("")


def read_large_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    header: bool = False,
    line_ending: str | None = None,
) -> DataFrame:
    """Read CSV like :func:`read_csv`, splitting each file across multiple tasks.

    Spark's built-in reader cannot split multiline CSV files. If ``line_ending`` is not set,
    records end in ``\\n`` or ``\\r\\n``.
    """
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), "text"), F.lit(f",({_CELL_PATTERN})"), 1
    )
    records_df = _read_csv_records(spark, [path], header, line_ending).withColumn(
        "cells", cells
    )
    validated_cells = _fail_if_malformed(
        F.col("cells"), F.size("cells") == len(columns)
    )
    df = records_df.select(validated_cells.alias("cells"))
    return df.select(
        [_unquote(df["cells"][i]).alias(name) for i, name in enumerate(columns)]
    )


def _read_csv_records(
    spark: SparkSession, paths: Sequence[str], header: bool, line_ending: str | None
) -> DataFrame:
    """Read raw CSV records, stripping line endings and skipping headers and empty lines."""
    separator = (line_ending or "\n")[-1]
    records_df = read_records(
        spark, paths, QuoteStateMachine(separator, 2, _quote_parity, frozenset([1]))
    )
    text = F.col("text")
    if line_ending != separator:
        stripped = F.left(text, F.length(text) - 1)
        normalized = (
            stripped if line_ending else F.replace(stripped, F.lit("\r\n"), F.lit("\n"))
        )
        text = F.when(text.endswith("\r"), normalized).otherwise(text)
    return records_df.withColumn("text", text).where(
        f"text != '' AND line > {int(header)}"
    )


def _fail_if_malformed(value: Column, is_valid: Column) -> Column:
    """Return ``value``, or fail with the file and line if the record is unterminated or invalid."""
    error_message = F.format_string("MALFORMED record in line %d of %s", "line", "file")
    return F.when(~F.col("unclosed") & is_valid, value).otherwise(
        F.raise_error(error_message)
    )


def _quote_parity(inside: int, line: str) -> int:
    """Return 1 if ``line`` ends in an open quote, else 0. Quotes in unquoted cells are literal."""
    if '"' not in line:
        return inside
    return int(_COMPLETE_CELLS_RE.fullmatch('"' * inside + line) is None)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(cell)


def _find_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the names of files larger than the maximum split size, without opening them."""
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(path) for path in paths]
    )
    return files_df.where(f"length > {split_bytes}").select(_file_name())


def _file_name() -> Column:
    return decode_uri(F.col("_metadata.file_name"))


def choose_files(
    spark: SparkSession, input_dir: str, extension: str = "", substring: str = ""
) -> list[str]:
    """List file names directly in ``input_dir`` that have ``extension`` and contain ``substring``.

    Matching is case-sensitive, the extension's dot is optional, and lock files are excluded.
    """
    suffix = "." + extension.removeprefix(".") if extension else ""
    return [
        name
        for name in file_names(spark, input_dir)
        if name.endswith(suffix)
        and substring in name
        and not name.startswith(LOCK_FILE_PREFIX)
    ]


def scan_drop_folder(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    extension: str = "csv",
    substring: str = "",
    header: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Load the files matched by :func:`choose_files`, adding a ``file_name`` column.

    A record that does not match ``schema`` fails the job. So does a matched file whose name starts
    with ``_`` or ``.``, because Spark would silently skip it.

    Args:
        multiline: Allow line breaks in quoted cells. Files that are too large for one task are
            then split across multiple tasks, and the others are read directly.
    """
    names = choose_files(spark, input_dir, extension, substring)
    hidden_files = [name for name in names if name.startswith(("_", "."))]
    if hidden_files:
        raise ValueError(
            f"Spark cannot read these files until they are renamed: {hidden_files}"
        )
    paths = {name: f"{input_dir}/{name}" for name in names}
    large_paths = []
    if multiline and paths:
        large_paths = [
            paths.pop(name)
            for [name] in _find_large_files(spark, list(paths.values())).collect()
        ]
    reader = _build_reader(spark, schema, header, None, multiline)
    df = reader.csv([escape_glob(path) for path in paths.values()])
    df = df.withColumn("file_name", _file_name())
    return (
        union_by_name([df, _scan_in_splits(spark, large_paths, schema, header)])
        if large_paths
        else df
    )


def _scan_in_splits(
    spark: SparkSession, paths: Sequence[str], schema: str, header: bool
) -> DataFrame:
    """Read files in splits, using Spark's CSV parser so that values do not depend on file size."""
    options = {name: str(value) for name, value in _DIALECT.items()} | {
        "mode": "FAILFAST"
    }
    row = _fail_if_malformed(F.from_csv("text", schema, options), F.lit(True))
    parsed_df = _read_csv_records(spark, paths, header, None).select(
        row.alias("row"), "file"
    )
    return parsed_df.select(
        "row.*", F.substring_index("file", "/", -1).alias("file_name")
    )
