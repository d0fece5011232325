"""The command line runs the whole program on two CSV files."""

from __future__ import annotations

import os

import pytest

from joinkit.__main__ import main, parse_args
from joinkit.session import run_dir


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines))
    return path


def test_cli_runs_the_program(spark):
    base = run_dir(spark, "cli").replace("file:", "", 1)
    left = write(f"{base}/r.csv", ["\ufeffid,name,key,", "1,a,k1", "2,\"b, jr\",k1", "3,c,k2"])
    right = write(f"{base}/s.csv", ["key,val", "k1,x", "k1,x", "k3,y"])
    assert main([left, right, "key", "4", "--out", f"{base}/out"]) == 0
    lines = sorted(r.value for r in spark.read.text(f"{base}/out/counts").collect())
    assert lines == ["1,a,k1,x\t2", "2,b, jr,k1,x\t2"]
    joined = spark.read.option("header", "true").csv(f"{base}/out/joined")
    assert joined.columns == ["id", "name", "key", "val"] and joined.count() == 4
    assert main([left, right, "Key", "4", "--out", f"{base}/out2"]) == 2


@pytest.mark.parametrize("machines", ["0", "-2", "eight", " 8", "4.0", "2147483648", ""])
def test_cli_rejects_bad_machines(machines):
    with pytest.raises(SystemExit):
        parse_args(["l.csv", "r.csv", "k", machines, "--out", "o"])
