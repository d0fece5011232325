"""Landed CSV files kept as lines: (file_name, line_no, text), plus a landing manifest.

Each file is read by its own header: line 1 without a leading byte-order mark
and a trailing CR, split on commas, one trailing empty name dropped.  Data
lines lose a trailing CR, empty ones are skipped, and the rest are split as
CSV, or on every comma in the raw dialect.  A line whose field count differs from its header's is quarantined.  A
file that landed twice holds identical lines twice, so lines are first made
distinct.  All of it is column expressions and joins on the file name, so a
file of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkit.functions.csvline import comma_fields, csv_fields, header_names, strip_cr
from joinkit.sources.tables import store_parquet

R_COLUMNS = ["id", "rank", "salary", "fname", "sname", "married", "foobar"]
S_COLUMNS = ["married", "sname", "rank", "fname", "salary", "id", "foobar"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (file_name, line_no, text) once; a text repeated at another line number is kept."""
    return lines.select("file_name", "line_no", "text").distinct()


def file_headers(lines: DataFrame, by: str = "file_name") -> DataFrame:
    """(file_name, names): header names by position for every file that has a line 1."""
    return (
        lines.filter(F.col("line_no") == 1)
        .groupBy(by)
        .agg(F.min("text").alias("text"))
        .select(by, header_names("text").alias("names"))
    )


def data_lines(lines: DataFrame, by: str = "file_name") -> DataFrame:
    """Data lines (line_no above 1) without a trailing CR; empty ones skipped."""
    return (
        lines.filter(F.col("line_no") > 1)
        .select(by, "line_no", strip_cr("text").alias("text"))
        .filter(F.col("text") != "")
    )


def file_sides(files: DataFrame) -> DataFrame:
    """(file_name, side, first_landed_at) for files whose side is known at some landing."""
    return files.groupBy("file_name").agg(
        F.min_by("side", F.when(F.col("side").isNotNull(), F.col("landed_at"))).alias("side"),
        F.min("landed_at").alias("first_landed_at"),
    ).filter(F.col("side").isNotNull())


def parse_lines(lines: DataFrame, by: str = "file_name", raw: bool = False) -> DataFrame:
    """Data lines of every file split by its header.

    Columns: file_name, line_no, text, names, fields, n_fields, n_names, fits
    (field count equals the header's).  ``lines`` should already be distinct.
    ``by`` names the column that tells files apart, for lines kept by landing.
    With ``raw`` every comma splits a line and quotes stay in the values.
    """
    heads = file_headers(lines, by)
    data = data_lines(lines, by)
    return data.join(heads, by).select(
        by,
        "line_no",
        "text",
        "names",
        (comma_fields if raw else csv_fields)("text").alias("fields"),
    ).select(
        "*",
        F.size("fields").cast("int").alias("n_fields"),
        F.size("names").cast("int").alias("n_names"),
    ).withColumn("fits", F.col("n_fields") == F.col("n_names"))


def field_by_name(name: str):
    """The field under header name ``name`` (first occurrence), or NULL when the header lacks it."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def place_columns(parsed: DataFrame, columns: list[str]) -> list:
    """Column expressions placing each named field, for a parsed frame with ``names`` and ``fields``."""
    return [field_by_name(c).alias(c) for c in columns]


def ingest(lines: DataFrame, files: DataFrame, path: str, columns: list[str] = R_COLUMNS, raw: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read landed files into rows by header name and store them, misfit lines apart, at ``path``.

    Every line is parsed once; ``path`` gets one folder for accepted and one
    for quarantined lines, each with a folder per side.  Returns both as stored.
    accepted: side, file_name, line_no and ``columns`` placed by header name;
    other columns are dropped.  quarantined: side, file_name, line_no,
    n_fields, n_names, text.  Files without a known side are not read.
    ``raw`` chooses the dialect, as in :func:`parse_lines`.
    """
    parsed = parse_lines(distinct_lines(lines), raw=raw).join(file_sides(files).select("file_name", "side"), "file_name")
    fits = F.col("fits")
    rows = parsed.select(
        F.when(fits, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("state"),
        "side",
        "file_name",
        "line_no",
        *[F.when(fits, field_by_name(c)).alias(c) for c in columns],
        "n_fields",
        "n_names",
        F.when(~fits, F.col("text")).alias("text"),
    )
    stored = store_parquet(rows, path, partition_by=["state", "side"])
    accepted = stored.filter(F.col("state") == "accepted").select("side", "file_name", "line_no", *columns)
    quarantined = stored.filter(F.col("state") == "quarantined")
    return accepted, quarantined.select("side", "file_name", "line_no", "n_fields", "n_names", "text")
