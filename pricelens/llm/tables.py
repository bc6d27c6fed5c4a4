"""Intermediate tables in the cluster's shared folder, and the numbering of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import stored

__all__ = ["running_bases", "stored"]


def running_bases(totals: DataFrame, order: str, total: str, base: str) -> DataFrame:
    """Add ``base``: the sum of ``total`` over all rows before this one in ``order``.

    ``totals`` has one row for each task or file that wrote a part of a table, never one for
    each record, so a single task can sum them whatever the size of the table.
    """
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(order, F.coalesce(F.sum(total).over(before), F.lit(0)).cast("long").alias(base))
