"""Streaming versions of bronze ingest, reply health windows and the silver upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.cleaning import first_per_key
from pricelens.plans.common import rule_book
from pricelens.plans.lakehouse import BRONZE_COLUMNS, newest_first, SILVER_V1_COLUMNS, clean_bronze_v1, unpack_replies
from pricelens.operators.upsert import read_parts, upsert_parts
from pricelens.session import fresh_folder
from pricelens.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int = 1) -> DataFrame:
    """Stream the files of table ``name`` stored under ``base_dir``.

    The table ``<name>.parquet`` can be one file or a folder of part files; a stream reads
    folders only, so a single file is picked out of the folder that holds it.
    """
    table = read_table(spark, base_dir, name)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max_files)
    if any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return stream.parquet(table_path(base_dir, name))


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_bronze_stream(replies: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Deduplicate replies by response_id over the whole stream and append their items to bronze.

    Deduplication state has no watermark, because a reply may be delivered again at any
    time. Each micro-batch is written to its own folder, so a replayed batch replaces
    its earlier output instead of adding to it.
    """
    unique = replies.dropDuplicates(["response_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = unpack_replies(batch).drop("item").withColumn("ingestion_timestamp", F.current_timestamp())
        rows.write.mode("overwrite").parquet(_batch_folder(bronze_path, batch_id))

    run_to_end(unique.writeStream.foreachBatch(write_batch), checkpoint)


def stream_bronze_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int = 1000) -> DataFrame:
    """Ingest collector replies into bronze as a stream, ``max_files`` at a time; returns the bronze rows."""
    root = out_dir or fresh_folder(spark, "stream-bronze")
    ingest_bronze_stream(table_stream(spark, base_dir, "api_responses", max_files), f"{root}/bronze", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/bronze").select(*BRONZE_COLUMNS)


def window_counts_stream(replies: DataFrame, table_path: str, checkpoint: str) -> None:
    """Hourly request and failure counts per platform, updated as deliveries arrive.

    Replies are deduplicated by response_id; every micro-batch writes the new values of
    the windows it changed, and readers keep the newest value per window.
    """
    unique = replies.dropDuplicates(["response_id"])
    counts = (unique.groupBy("platform", F.window("fetched_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") != 200).alias("failed"))
              .select("platform", F.col("w.start").alias("window_start"), "requests", "failed"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_folder(table_path, batch_id))

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)


def current_window_counts(spark: SparkSession, table_path: str) -> DataFrame:
    changes = spark.read.parquet(table_path)
    latest = first_per_key(changes, ["platform", "window_start"], [F.col("batch_id").desc()])
    return latest.select("platform", "window_start", "requests", "failed")


def stream_response_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int = 1000) -> DataFrame:
    """Hourly request and failure counts per platform, maintained by a streaming query that reads ``max_files`` at a time."""
    root = out_dir or fresh_folder(spark, "stream-windows")
    window_counts_stream(table_stream(spark, base_dir, "api_responses", max_files), f"{root}/windows", f"{root}/_checkpoint")
    return current_window_counts(spark, f"{root}/windows")


def silver_upsert_stream(spark: SparkSession, bronze: DataFrame, silver_root: str, checkpoint: str, rules) -> None:
    """Upsert each micro-batch of bronze rows into silver by title, newest load winning.

    The newest-first rule (load_id, then fetched_at) makes every upsert idempotent and
    order-independent, so late batches of older loads never overwrite newer rows.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_parts(clean_bronze_v1(batch, rules), silver_root, ["title"], newest_first())

    run_to_end(bronze.writeStream.foreachBatch(write_batch), checkpoint)


def stream_silver_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None, max_files: int = 1000) -> DataFrame:
    """Silver kept current from bronze read as a stream, ``max_files`` at a time; returns the final silver rows."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "stream-silver")
    silver_upsert_stream(spark, table_stream(spark, base_dir, "bronze_listings", max_files), f"{root}/silver",
                         f"{root}/_checkpoint", rules)
    return read_parts(spark, f"{root}/silver").select(*SILVER_V1_COLUMNS)
