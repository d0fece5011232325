"""The column-expression CSV splitter agrees with Python's csv module, line by line."""

from __future__ import annotations

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from joinkit.functions.csvline import csv_field_count, csv_fields, header_names, raw_field_count

field = st.text(alphabet=st.sampled_from(list('ab ,"éあx1')), max_size=8)


def encode(values):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(values)
    return buf.getvalue()


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=20))
def test_split_matches_csv_module(spark, rows):
    lines = [encode(r) for r in rows]
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    got = df.select(csv_fields("t").alias("f"), csv_field_count("t").alias("n"), raw_field_count("t").alias("raw")).collect()
    for line, r in zip(lines, got):
        want = next(csv.reader([line]))
        assert list(r.f) == want
        assert r.n == len(want)
        assert r.raw == line.count(",") + 1


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a,"b,c', ["a", "b,c"]),
        ('"x""y",z', ['x"y', "z"]),
        ('"",', ["", ""]),
        ("", [""]),
        ('ab"c,d', ['ab"c', "d"]),
    ],
)
def test_open_quotes_and_odd_lines(spark, line, fields):
    # Lines cut inside a quote and with stray quotes, made up for the test.
    row = spark.createDataFrame([(line,)], "t string").select(csv_fields("t").alias("f")).first()
    assert list(row.f) == fields


@pytest.mark.parametrize(
    "header, names",
    [
        ("﻿id,rank,\r", ["id", "rank"]),
        ("a,,b", ["a", "", "b"]),
        ("a,b,,", ["a", "b", ""]),
        ("k", ["k"]),
    ],
)
def test_header_names(spark, header, names):
    row = spark.createDataFrame([(header,)], "t string").select(header_names("t").alias("n")).first()
    assert list(row.n) == names
