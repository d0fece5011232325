"""Splitting comma-separated lines with Spark's built-in expressions.

A line is split on commas outside double-quoted fields.  A field is quoted when
it starts with a double quote; inside it a doubled quote stands for one quote,
and a quote left open runs to the end of the line.  Everything here is a plain
Column expression, so parsing stays inside the JVM and scales with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# One field, preceded by the comma that opens it (a comma is prepended to the
# line so that every field, the first included, starts with one).  A quoted
# field runs to its closing quote, or to the end of the line if it is left
# open; any text after the closing quote stays with the field.
_FIELD = r',("(?:[^"]|"")*+"?[^,]*+|[^,]*+)'


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def header_names(line: str | Column) -> Column:
    """Column names of a header line, by position.

    A leading byte-order mark and a trailing CR are dropped, the line is split
    on every comma, and one trailing empty name (from a header ending in a
    comma) adds no column.  Other empty names are kept.
    """
    c = F.col(line) if isinstance(line, str) else line
    text = F.regexp_replace(strip_cr(F.regexp_replace(c, "^" + BOM, "")), r",\z", "")
    # A header that is only "," or empty gives one empty name, as splitting does.
    return F.split(text, ",", -1)


def csv_raw_fields(line: str | Column) -> Column:
    """The fields of a data line as written, quotes kept: array<string>."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """The value of one field: outer quotes removed and doubled quotes undone."""
    quoted = field.startswith('"')
    body = F.regexp_extract(field, r'(?s)^"((?:[^"]|"")*+)"?(.*)\z', 1)
    rest = F.regexp_extract(field, r'(?s)^"((?:[^"]|"")*+)"?(.*)\z', 2)
    return F.when(quoted, F.concat(F.regexp_replace(body, '""', '"'), rest)).otherwise(field)


def csv_fields(line: str | Column) -> Column:
    """The values of a data line split as CSV: array<string>, empty fields as ``""``."""
    return F.transform(csv_raw_fields(line), unquote)


def csv_field_count(line: str | Column) -> Column:
    """How many fields the line holds when commas inside quoted fields do not split."""
    return F.size(csv_raw_fields(line)).cast("int")


def comma_fields(line: str | Column) -> Column:
    """The fields of a data line split on every comma, quotes being ordinary characters: array<string>."""
    return F.split(line, ",", -1)


def raw_field_count(line: str | Column) -> Column:
    """How many fields the line holds when split on every comma, quotes ignored."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.length(c) - F.length(F.regexp_replace(c, ",", "")) + 1).cast("int")


def csv_line(fields: str | Column) -> Column:
    """An array of values as one CSV line: quoted where a value is empty or holds a comma, quote or line break."""
    def written(value: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.rlike(r'\A\z|[,"\r\n]'), quoted).otherwise(value)

    return F.array_join(F.transform(fields, lambda f: written(F.coalesce(f, F.lit("")))), ",")
