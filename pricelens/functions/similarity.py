"""Set similarity of token arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import as_column


def jaccard(a: Column | str, b: Column | str) -> Column:
    """|A and B| / |A or B| of two token arrays; 0.0 when either is empty or null."""
    left, right = as_column(a), as_column(b)
    inter = F.size(F.array_intersect(left, right))
    union = F.size(F.array_union(left, right))
    empty = left.isNull() | right.isNull() | (F.size(left) == 0) | (F.size(right) == 0)
    return F.when(empty, F.lit(0.0)).otherwise(inter.cast("double") / union.cast("double"))


def jaccard_from_overlap(overlap: Column | str, size_a: Column | str, size_b: Column | str) -> Column:
    """Jaccard score from the overlap count and the two set sizes."""
    k = as_column(overlap).cast("double")
    return k / (as_column(size_a) + as_column(size_b) - k)
