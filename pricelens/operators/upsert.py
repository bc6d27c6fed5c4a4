"""Keyed upserts, of whole tables and of tables stored in parts.

A table in parts deals its rows by a hash of their key. An upsert reads and rewrites only the
parts that the batch has keys for; the new version shares the files of all others with the one
before. Each version is a short list of parts and their folders, so readers see either the
whole upsert or nothing of it, and keep what they read while the next version is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.cleaning import first_per_key
from pricelens.session import materialize

#: Rows of a part when a table is first written, and the least number of parts.
PART_ROWS, LEAST_PARTS = 100_000, 16


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in the ``newest_first`` order (ties: any)."""
    return first_per_key(df, keys, newest_first)


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
           newest_first: Sequence[Column] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``.

    Without ``newest_first`` a source row replaces the whole target row of its key and
    new keys are inserted (source deduplicated arbitrarily per key). With it, the row
    that sorts first wins whichever side it came from, so an older batch arriving late
    never overwrites a newer row, and re-applying a batch changes nothing.
    """
    if newest_first is None:
        batch = source.dropDuplicates(list(keys))
        if target is None:
            return batch
        kept = target.join(batch.select(*keys), list(keys), "left_anti")
        return kept.unionByName(batch, allowMissingColumns=True)
    tagged = source.withColumn("_from_batch", F.lit(1))
    if target is not None:
        tagged = target.withColumn("_from_batch", F.lit(0)).unionByName(tagged, allowMissingColumns=True)
    order = [*newest_first, F.col("_from_batch").desc()]
    return latest_per_key(tagged, keys, order).drop("_from_batch")


def _parts(spark: SparkSession, root: str) -> list[Row]:
    """The newest version's list: its number, the number of parts, and each part with its folder (null if empty)."""
    try:
        log = spark.read.parquet(f"{root.rstrip('/')}/_parts")
    except AnalysisException:
        return []
    return log.join(log.agg(F.max("version").alias("version")), "version").collect()


def read_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of the table in parts under ``root``, or None if there is none."""
    found = _parts(spark, root)
    return spark.read.parquet(*[r["path"] for r in found if r["path"]]) if found else None


def upsert_parts(source: DataFrame, root: str, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Merge ``source`` by ``keys`` into the table in parts under ``root`` and return its new version.

    The row that sorts first wins, as in :func:`upsert`, so a repeated upsert changes nothing. The
    number of parts is set by the first upsert: one for every 100,000 rows, 16 at least.
    """
    spark = source.sparkSession
    current = _parts(spark, root)
    batch = materialize(upsert(None, source, keys, newest_first))
    count = current[0]["parts"] if current else max(LEAST_PARTS, -(-batch.count() // PART_ROWS))
    part = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    touched = {r["part"] for r in batch.select(part.alias("part")).distinct().collect()}
    if current and not touched:
        return read_parts(spark, root)
    version = 1 + (current[0]["version"] if current else 0)
    folder = f"{root.rstrip('/')}/v{version:06d}-{uuid.uuid4().hex[:8]}"
    paths = {r["part"]: r["path"] for r in current}
    old = [paths[p] for p in sorted(touched) if paths.get(p)]
    # Dealt by part first, the rows of a key already lie together, so merging them needs no second shuffle.
    dealt = (spark.read.parquet(*old).unionByName(batch, allowMissingColumns=True) if old else batch).withColumn("part", part).repartition("part")
    merged = latest_per_key(dealt, ["part", *keys], newest_first)
    merged.write.partitionBy("part").parquet(folder)
    paths |= {p: f"{folder}/part={p}" for p in touched}
    rows = [(version, count, p, paths.get(p)) for p in range(count)]
    spark.createDataFrame(rows, "version int, parts int, part int, path string").coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/_parts")
    return read_parts(spark, root)
