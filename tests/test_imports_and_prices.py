"""CSV round trips, price history and dispersion, streams of folder tables, and bronze item keys."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pricelens.plans.common import rule_book
from pricelens.plans.feeds import cleaned_search
from pricelens.plans.lakehouse import brand_summary, load_bronze_batch
from pricelens.plans.prices import price_history_by_product, store_price_dispersion
from pricelens.sources.tables import read_table
from pricelens.streaming.jobs import stream_silver_upsert


def listings(spark, path, rows):
    spark.createDataFrame(rows, "listing_id long, country string, productId string, source string, price string, "
                                "fetched_at timestamp").write.parquet(f"{path}/search_listings.parquet")
    spark.createDataFrame([], "country string, asin string, product_price string, fetched_at timestamp").write.parquet(
        f"{path}/market_listings.parquet")


def test_price_history_and_dispersion(spark, out_dir):
    day = [dt.datetime(2026, 3, d, 12) for d in (1, 2, 3)]
    listings(spark, out_dir, [
        (1, "SA", "p", "Shop ", "SAR 100", day[0]), (2, "SA", "p", "shop", "200", day[0]), (3, "SA", "p", "B", "$40", day[2]),
        (4, "SA", "p", "B", "1.2.3", day[1]), (5, "SA", None, "B", "5", day[1]), (6, "US", "q", "C", "10", day[1])])
    history = {(r.market, r.product_id, r.day.day): r for r in price_history_by_product(spark, out_dir).collect()}
    assert history.keys() == {("SA", "p", 1), ("SA", "p", 3), ("US", "q", 2)}
    assert (history["SA", "p", 1].price_sar, history["SA", "p", 1].observations) == (100.0, 2)
    assert (history["SA", "p", 3].prev_price_sar, history["SA", "p", 3].change_pct) == (100.0, 50.0)
    spread = {r.productId: r for r in store_price_dispersion(spark, out_dir).collect()}
    assert (spread["p"].stores, spread["p"].min_price_sar, spread["p"].max_price_sar) == (2, 150.0, 200.0)
    assert abs(spread["p"].cv - 25 / 175) < 1e-12 and spread["q"].cv == 0.0


def test_stream_reads_folder_tables(spark, tiny, out_dir):
    for name in ("bronze_listings", "title_rules"):
        read_table(spark, tiny, name).repartition(3).write.parquet(f"{out_dir}/in/{name}.parquet")
    one = stream_silver_upsert(spark, tiny, f"{out_dir}/one").select("title", "price")
    many = stream_silver_upsert(spark, f"{out_dir}/in", f"{out_dir}/many", max_files=1).select("title", "price")
    assert one.count() == many.count() > 0


def test_unlabelled_rename_rule_keeps_titles(spark, odd):
    found = cleaned_search(spark, odd, rule_book(spark, odd))
    assert found.where("product_title is not null").count() > 0


def test_item_keys_never_change_other_columns(spark, out_dir):
    item = {"title": "t", "price": "5", "category": "wrong", "Title": "wrong", "a.b": "dot", "x[y": "bracket"}  # made up
    body = json.dumps({"shopping": [item]})
    row = (1, "search_sa", "SA", "phones", 200, dt.datetime(2026, 3, 1), body)
    replies = spark.createDataFrame([row], "response_id long, platform string, market string, category string, "
                                           "status int, fetched_at timestamp, body string")
    found = load_bronze_batch(replies, f"{out_dir}/bronze").first().asDict()
    assert (found["category"], found["title"], found["a.b"], found["x[y"]) == ("phones", "t", "dot", "bracket")
    assert (found["category_2"], found["Title_2"]) == ("wrong", "wrong")


def test_an_item_key_keeps_its_column_in_later_loads(spark, out_dir):
    """Made up: 300 new keys at once, and then a key that differs from a known one only in case."""
    def load(response_id: int, item: dict):
        row = (response_id, "search_sa", "SA", "phones", 200, dt.datetime(2026, 3, 1), json.dumps({"shopping": [item]}))
        replies = spark.createDataFrame([row], "response_id long, platform string, market string, category string, "
                                               "status int, fetched_at timestamp, body string")
        return {r.response_id: r.asDict() for r in load_bronze_batch(replies, f"{out_dir}/bronze").collect()}

    load(1, {"title": "a", "colour": "red"} | {f"key{i}": i for i in range(300)})
    found = load(2, {"title": "b", "Colour": "blue", "colour": "green", "key299": "last"})
    assert (found[1]["colour"], found[1]["Colour_2"], found[1]["key7"], found[1]["key299"]) == ("red", None, "7", "299")
    assert (found[2]["colour"], found[2]["Colour_2"], found[2]["key7"], found[2]["key299"]) == ("green", "blue", None, "last")


def test_brand_summary_survives_huge_prices(spark):
    silver = spark.createDataFrame([("a", "t", 1.5e25, 4.0), ("b", "t", 1.5e17, 4.0), ("c", "t", 1.005, 4.0), ("c", "u", 1.005, 4.0)],
                                   "brand string, title string, price double, rating double")
    found = {r.brand: r.avg_price for r in brand_summary(silver).select("brand", F.col("avg_price")).collect()}
    assert found == {"a": 1.5e25, "b": 1.5e17, "c": 1.01}
