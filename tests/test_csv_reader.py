"""The CSV reader on awkward headers and lines, all made up here."""

from __future__ import annotations

import os

import pytest

from joinkit.__main__ import main
from joinkit.session import run_dir


def folder(spark, **files: str) -> str:
    base = run_dir(spark, "csv_reader").replace("file:", "", 1)
    os.makedirs(base)
    for name, text in files.items():
        with open(f"{base}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    return base


def test_command_line_sets_lines_aside_and_splits_raw(spark):
    base = folder(spark, r='k,v\n1,"a\n2\n', s="k,w\n1,x\n")
    assert main([f"{base}/r.csv", f"{base}/s.csv", "k", "4", "--out", f"{base}/out", "--raw", "--set-aside", "--no-resume"]) == 0
    assert [r.value for r in spark.read.text(f"{base}/out/counts").collect()] == ['1,"a,x\t1']
    assert [r.value for r in spark.read.text(f"{base}/out/rejected/R").collect()] == ["2"]
