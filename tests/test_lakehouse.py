"""Landing, bronze, silver and gold: idempotent re-runs and restart behaviour."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from pricelens.operators.upsert import read_parts, upsert_parts
from pricelens.plans import lakehouse as L
from pricelens.plans.common import api_responses, bronze_listings, rule_book
from pricelens.sources import files as IO


def test_landing_twice_lands_each_reply_once(spark, tiny, out_dir):
    replies = api_responses(spark, tiny)
    first = L.land_responses(replies, f"{out_dir}/landing").count()
    second = L.land_responses(replies, f"{out_dir}/landing")
    assert second.count() == first == second.select("response_id").distinct().count()
    assert second.where(F.col("category") != F.lower("category")).count() == 0


def test_landing_again_reads_no_landed_body(spark, tiny, out_dir):
    """Ids come from the index alone, and a run that stopped before indexing its files is made up for."""
    replies, landing = api_responses(spark, tiny).where("platform = 'search_sa'"), f"{out_dir}/landing"
    first = L.land_responses(replies.where("page = 1"), landing).count()
    shutil.rmtree(f"{landing}_ids")  # as if the run had stopped before
    both = L.land_responses(replies.where("page < 3"), landing).count()
    assert both == replies.where("page < 3 and status = 200 and body is not null").select("response_id").distinct().count() > first
    assert IO.files_not_in(spark, landing, IO.read_layer(spark, f"{landing}_ids")) == []
    assert IO.read_layer(spark, f"{landing}_ids").count() == both


def test_upsert_rewrites_only_the_parts_it_touches(spark, out_dir):
    def rows(ids, load):
        return spark.createDataFrame([(f"t{i}" if i else None, load, f"v{load}") for i in ids], "title string, load_id int, value string")

    newest = [F.col("load_id").desc()]
    first = upsert_parts(rows(range(200), 2), out_dir, ["title"], newest)
    before = set(first.inputFiles())
    table = upsert_parts(rows([0, 7, 500], 3), out_dir, ["title"], newest)
    changed = before - set(table.inputFiles())
    assert 0 < len(changed) <= 3 < len(before)
    table = upsert_parts(rows([0, 7, 8], 1), out_dir, ["title"], newest)  # an older load changes nothing
    found = {r.title: r.value for r in table.collect()}
    assert len(found) == table.count() == 201
    assert {t for t, v in found.items() if v == "v3"} == {None, "t7", "t500"} and found["t8"] == "v2"
    assert first.count() == 200  # the first version is still whole
    assert upsert_parts(rows([], 9), out_dir, ["title"], newest).count() == 201


def test_bronze_rerun_appends_nothing_twice(spark, tiny, out_dir):
    replies = api_responses(spark, tiny)
    once = L.load_bronze_batch(replies, f"{out_dir}/bronze", f"{out_dir}/q").count()
    twice = L.load_bronze_batch(replies, f"{out_dir}/bronze", f"{out_dir}/q")
    assert twice.count() == once
    assert twice.select("response_id", "item_pos").distinct().count() == once


def test_silver_incremental_equals_latest_per_title(spark, tiny, out_dir):
    rules = rule_book(spark, tiny)
    silver = L.upsert_silver_v1(spark, bronze_listings(spark, tiny), f"{out_dir}/silver", rules)
    again = L.upsert_silver_v1(spark, bronze_listings(spark, tiny), f"{out_dir}/silver", rules)
    assert silver.count() == again.count() == silver.select("title").distinct().count()
    # loads applied one at a time give the same titles, loads and prices
    stepwise = f"{out_dir}/silver-steps"
    bronze = bronze_listings(spark, tiny)
    for load in [r[0] for r in bronze.select("load_id").distinct().orderBy("load_id").collect()][:6]:
        L.upsert_silver_v1(spark, bronze.where(F.col("load_id") == load), stepwise, rules)
    partial = L.silver_v1(bronze.where(F.col("load_id") <= 6), rules)
    stepped = read_parts(spark, stepwise)
    key = ["title", "load_id", "price"]
    assert sorted(map(tuple, partial.select(*key).collect())) == sorted(map(tuple, stepped.select(*key).collect()))


def test_refresh_lakehouse_restart_appends_one_load(spark, tiny, out_dir):
    rules = rule_book(spark, tiny)
    at = dt.datetime(2026, 7, 1)
    first = L.refresh_lakehouse_run(spark, api_responses(spark, tiny), bronze_listings(spark, tiny), out_dir, rules, at)
    n = first.count()
    again = L.refresh_lakehouse_run(spark, api_responses(spark, tiny), bronze_listings(spark, tiny), out_dir, rules, at)
    assert again.count() == n
    loads = IO.read_layer(spark, f"{out_dir}/bronze").select("load_id").distinct().collect()
    assert [r[0] for r in loads] == [25]


def test_gold_summary_rounds_exact_means(spark):
    silver = spark.createDataFrame([("a", "X", 1.005, 4.0), ("b", "X", 1.0, None), ("c", "Y", 2.0, 3.0)],
                                   "title string, brand string, price double, rating double")
    got = {r.brand: r for r in L.brand_summary(silver).collect()}
    assert got["X"].total_products == 2 and got["X"].avg_rating == 4.0
    assert got["Y"].avg_price == 2.0
