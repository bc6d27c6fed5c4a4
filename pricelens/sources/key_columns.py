"""A lasting list of the columns that JSON keys have in a table.

Tables filled from JSON gain a column for each new key. Column names ignore case and some are
taken, so a key can't always have its own name. The list remembers the column each key got
when it first came, so that a key lands in the same column in every later load.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def known_columns(spark: SparkSession, path: str) -> dict[str, str]:
    """Column by key, as listed under ``path``."""
    try:
        return {r["key"]: r["column"] for r in spark.read.parquet(path).collect()}
    except AnalysisException:
        return {}


def columns_of_keys(keys: DataFrame, path: str, reserved: Iterable[str]) -> dict[str, str]:
    """Column by key for all listed keys and those in the column ``key`` of ``keys``; new ones join the list.

    A key gets its own name if no column has it yet, else that name and a number. ``reserved``
    names columns of the table that belong to no key.
    """
    listed = known_columns(keys.sparkSession, path)
    found = {r["key"] for r in keys.select("key").distinct().collect()}
    taken = {c.lower() for c in [*reserved, *listed.values()]}
    new = {}
    for key in sorted(found - listed.keys()):
        column, number = key or "_", 2
        while column.lower() in taken:
            column, number = f"{key}_{number}", number + 1
        taken.add(column.lower())
        new[key] = column
    if new:
        rows = keys.sparkSession.createDataFrame(list(new.items()), "key string, column string")
        rows.coalesce(1).write.mode("append").parquet(path)
    return listed | new
