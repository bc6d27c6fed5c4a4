"""Folders of JSON documents and arrays, and CSV files whose columns are in different orders."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pricelens.sources.files import array_elements, read_csv


def _write(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return str(folder)


@pytest.mark.parametrize("value", [[], [1], [[1, [2]], {"a": [{}]}, "],[", None, "\\\"", {"b": "}"}]])
def test_elements_of_valid_arrays(value):
    assert [json.loads(e) for e in array_elements(json.dumps(value)) if e.strip()] == value


def test_csv_files_with_other_column_orders(spark, tmp_path):
    files = {"one.csv": "a,b\n1,x\n2,\"y\nz\"\n", "two two.csv": "b,a\nv,3\n", "three.csv": "﻿a,b\n4,w\n", "four.csv": "c,a\nnew,5\n"}
    found = read_csv(spark, _write(tmp_path / "in", files)).select("a", "b", "c").collect()
    assert {tuple(r) for r in found} == {("1", "x", None), ("2", "y\nz", None), ("3", "v", None), ("4", "w", None), ("5", None, "new")}
    assert read_csv(spark, str(tmp_path / "in" / "one.csv")).where(F.col("b") == "x").count() == 1
