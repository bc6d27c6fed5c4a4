"""Near-duplicate documents by 64-bit fingerprints that differ in a few bits.

The bit counts of a fingerprint's sixteen 4-bit segments are its place on a grid. Flipping
one bit moves it by one step on one axis, so fingerprints that differ in d bits lie at most d
steps apart (Manhattan distance). Each distinct fingerprint is filed under its own cell and the
cells one step away; two fingerprints up to two steps apart then share a cell, and only
those that do are compared bit by bit. Exact copies share a fingerprint and are never paired.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.tables import stored
from pricelens.llm.texts import append_results
from pricelens.operators.graph import star_components

SEED = 42
#: Two filings one step away each reach this far.
MAX_DISTANCE = 2


def fingerprint(text: str, shingle: int) -> int:
    """Each bit is the majority of that bit over the hashes of all runs of ``shingle`` words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(run, SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 8192):
        part = hashes[begin:begin + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text_col: str = "text", into: str = "simhash",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``into.bits``, the fingerprint as a signed long; null and wordless texts have 0."""
    result = T.StructType([T.StructField("bits", T.LongType())])
    return append_results(docs, text_col, into, result,
                          lambda: lambda texts: [{"bits": fingerprint(t, shingle)} for t in texts], keep)


def grid_cell(bits: Column) -> Column:
    """The bit counts (0 to 4) of the sixteen 4-bit segments, packed into a long."""
    lowest = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(bits, k).bitwiseAND(lowest) for k in range(1, 4)), bits.bitwiseAND(lowest))


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b), a < b, of distinct ``bits`` that differ in 1 to ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")
    cell = F.col("cell")
    steps = [F.lit(0).cast("long")]
    for axis in range(16):
        count = F.shiftrightunsigned(cell, 4 * axis).bitwiseAND(F.lit(15).cast("long"))
        one = F.shiftleft(F.lit(1).cast("long"), 4 * axis)
        steps += [F.when(count < 4, one), F.when(count > 0, -one)]
    filed = (prints.select("bits").distinct().withColumn("cell", grid_cell(F.col("bits")))
             .select("bits", "cell", F.explode(F.array(*steps)).alias("step")).where("step is not null")
             .select("bits", (cell + F.col("step")).alias("cell")))
    a, b = filed.withColumnRenamed("bits", "a"), filed.withColumnRenamed("bits", "b")
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Filing makes up to 33 rows of one fingerprint, which Spark's size estimate leaves out: unhinted, it would broadcast them.
    return a.join(b.hint("merge"), "cell").where((F.col("a") < F.col("b")) & (differ <= max_distance)).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int, max_distance: int, text_col: str = "text",
                          id_col: str = "doc_id") -> DataFrame:
    """Per row: ``id``, fingerprint ``bits``, and ``component``, the smallest id it is linked to.

    Links chain: documents belong together if a row of links joins them, each between
    fingerprints at most ``max_distance`` bits apart. Rows without an id form a group only
    through others' ids; texts without words share the fingerprint 0.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(fingerprints(rows, shingle, keep=["id"]).select("id", "simhash.bits"), "fingerprints")
    smallest = found.groupBy("bits").agg(F.min("id").alias("node")).where("node is not null")
    smallest = stored(smallest, "fingerprint-groups")
    pairs = close_pairs(smallest, max_distance)
    edges = (pairs.join(smallest.select(F.col("bits").alias("a"), F.col("node").alias("u")), "a")
             .join(smallest.select(F.col("bits").alias("b"), F.col("node").alias("v")), "b").select("u", "v"))
    edges = stored(edges, "fingerprint-links")
    linked = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    joined = star_components(linked, edges)
    groups = smallest.join(joined, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    return found.join(groups, "bits", "left").select("id", "bits", "component")
