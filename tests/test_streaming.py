"""Streaming jobs equal their batch counterparts and survive restarts."""

from __future__ import annotations

from pricelens.operators.upsert import read_parts
from pricelens.plans import lakehouse as L
from pricelens.plans.common import api_responses, rule_book
from pricelens.sources.tables import read_table
from pricelens.streaming import jobs as S


def test_stream_bronze_equals_batch_and_restart_adds_nothing(spark, tiny, out_dir):
    stream = S.table_stream(spark, tiny, "api_responses")
    S.ingest_bronze_stream(stream, f"{out_dir}/bronze", f"{out_dir}/ck")
    S.ingest_bronze_stream(S.table_stream(spark, tiny, "api_responses"), f"{out_dir}/bronze", f"{out_dir}/ck")
    streamed = spark.read.parquet(f"{out_dir}/bronze")
    batch = L.unpack_replies(api_responses(spark, tiny))
    key = ["response_id", "item_pos", "title", "price"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))


def test_stream_windows_count_each_reply_once(spark, tiny, out_dir):
    S.window_counts_stream(S.table_stream(spark, tiny, "api_responses"), f"{out_dir}/w", f"{out_dir}/ck")
    counts = S.current_window_counts(spark, f"{out_dir}/w")
    total = sum(r.requests for r in counts.collect())
    assert total == api_responses(spark, tiny).select("response_id").distinct().count()


def test_stream_silver_equals_batch_silver(spark, tiny, out_dir):
    rules = rule_book(spark, tiny)
    S.silver_upsert_stream(spark, S.table_stream(spark, tiny, "bronze_listings"), f"{out_dir}/silver",
                           f"{out_dir}/ck", rules)
    streamed = read_parts(spark, f"{out_dir}/silver")
    from pricelens.plans.common import bronze_listings

    batch = L.silver_v1(bronze_listings(spark, tiny), rules)
    key = ["title", "load_id", "price", "brand"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == sorted(map(tuple, batch.select(*key).collect()))


def micro_batches(spark, tiny, out_dir, job, layer):
    """How many micro-batches ``job`` takes for replies in three files."""
    read_table(spark, tiny, "api_responses").repartition(3).write.parquet(f"{out_dir}/in/api_responses.parquet")
    assert job(spark, f"{out_dir}/in", f"{out_dir}/out").count() > 0
    return spark.read.parquet(f"{out_dir}/out/{layer}").select("batch_id").distinct().count()


def test_bronze_stream_reads_many_files_at_once(spark, tiny, out_dir):
    assert micro_batches(spark, tiny, out_dir, S.stream_bronze_ingest, "bronze") == 1


def test_window_stream_reads_many_files_at_once(spark, tiny, out_dir):
    assert micro_batches(spark, tiny, out_dir, S.stream_response_windows, "windows") == 1
