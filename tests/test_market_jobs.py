"""The listing, bronze and collector jobs over a few made-up rows whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from pathlib import Path

import pytest
from pricelens.plans import feeds, lakehouse, reports
from pricelens.sources.tables import read_table

DAY = dt.datetime(2026, 3, 1, 12)
MARKET = """listing_id long, country string, search_keyword string, asin string, product_title string, product_price string,
    product_original_price string, product_minimum_offer_price string, product_star_rating double, product_num_ratings long,
    product_num_offers long, product_url string, product_photo string, is_prime boolean, sales_volume string, delivery string,
    product_badges array<string>, book_format string, book_formats string, unit_price string, unit_count double,
    product_byline string, fetched_at timestamp"""
SEARCH = """listing_id long, country string, device_category string, page int, position int, productId string, title string,
    price string, rating double, ratingCount long, link string, imageUrl string, source string, delivery string, offers string,
    extensions array<string>, merchant struct<name: string, rating: double, reviews: long>, fetched_at timestamp"""
BRONZE = """load_id int, ingestion_timestamp timestamp, platform string, category string, asin string, productId string,
    title string, price string, rating double, ratingCount long, source string, delivery string, fetched_at timestamp"""
REPLIES = """response_id long, run_id long, platform string, market string, category string, keyword string, page int,
    status int, fetched_at timestamp, body string"""
PHONE, IPHONE = "Samsung Galaxy S24 256GB phone", "Apple iPhone 15 128GB black"


def _table(spark, folder, name, schema, rows):
    names = [c.split()[0] for c in schema.replace("\n", " ").replace("struct<name: string, rating: double, reviews: long>", "x").split(",")]
    assert all(set(r) <= set(names) for r in rows)
    spark.createDataFrame([tuple((r | {"fetched_at": r.get("fetched_at", DAY)}).get(n) for n in names) for r in rows], schema).coalesce(1).write.parquet(
        f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def tables(spark, tiny, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    read_table(spark, tiny, "title_rules").write.parquet(f"{folder}/title_rules.parquet")
    phone = {"asin": "A1", "product_title": PHONE}
    _table(spark, folder, "market_listings", MARKET, [
        phone | {"listing_id": 1, "country": "SA", "product_price": "3000", "product_original_price": "4000"},
        phone | {"listing_id": 2, "country": "SA", "product_price": "2900"},
        {"listing_id": 3, "country": "SA", "asin": "A2", "product_title": "Phone book", "product_price": "50", "book_format": "Paperback"},
        phone | {"listing_id": 4, "country": "US", "product_price": "$700.00"},
        {"listing_id": 5, "country": "US", "asin": "A3"},
        phone | {"listing_id": 6, "country": "US", "product_price": "$700.00"}])
    phone = {"title": IPHONE, "merchant": ("Shop", 4.5, 10)}
    _table(spark, folder, "search_listings", SEARCH, [
        phone | {"listing_id": 11, "country": "SA", "device_category": "iphones", "productId": "P1", "price": "2500"},
        {"listing_id": 12, "country": "SA", "device_category": "iphones", "title": "no id", "price": "unknown", "merchant": None},
        phone | {"listing_id": 13, "country": "US", "device_category": "phones", "productId": "P2", "price": "$600"}])
    row = {"load_id": 1, "ingestion_timestamp": DAY, "platform": "marketplace_us", "category": "TV"}
    _table(spark, folder, "bronze_listings", BRONZE, [
        row | {"title": "Samsung TV", "price": "$100", "asin": "B1", "rating": 4.0},
        row | {"title": "Samsung TV", "price": "USD 120", "load_id": 2, "source": "Shop"},
        row | {"title": "Apple iPad", "price": "SAR 1,500.10", "asin": "B2", "rating": 4.5, "ratingCount": 7},
        row | {"title": None, "price": "5", "load_id": 2}, row | {"title": "no price", "price": "..", "load_id": 2},
        row | {"title": "no price", "price": "10"}])
    return folder


def _rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def test_reports_of_the_raw_feeds(spark, tables):
    assert _rows(reports.discount_depth_by_brand(spark, tables)) == [
        ("SA", "Other", 1, 0, 0, None), ("SA", "Samsung", 2, 1, 1, 25.0), ("US", "Other", 1, 0, 0, None), ("US", "Samsung", 2, 0, 0, None)]
    assert _rows(reports.count_duplicate_rows(spark, tables)) == [
        ("marketplace", "SA", 3, 0), ("marketplace", "US", 3, 1), ("search", "SA", 2, 0), ("search", "US", 1, 0)]
    assert _rows(reports.approx_distinct_products(spark, tables)) == [
        ("marketplace", "SA", 2), ("marketplace", "US", 2), ("search", "SA", 1), ("search", "US", 1)]
    assert _rows(reports.approx_price_quantiles(spark, tables)) == [("SA", "iphones", 1, 2500.0, 2500.0), ("US", "phones", 1, 600.0, 600.0)]
    names = {(r.table_name, r.column_name): r.new_name for r in feeds.normalize_column_names(spark, tables).collect()}
    assert len(names) == 41 and names["search_listings", "productId"] == "productid" and names["market_listings", "asin"] == "asin"


def test_profile(spark, tables, out_dir):
    found = {tuple(r[:3]): tuple(r[3:]) for r in reports.discover_feeds(spark, tables, out_dir).collect()}
    assert found["marketplace", "US", "product_price"] == ("string", 1, 33.33, 2, "$700.00")
    assert found["search", "SA", "merchant.name"] == ("string", 1, 50.0, 2, "Shop")
    assert found["marketplace", "SA", "book_format"] == ("string", 2, 66.67, 2, "Paperback")
    assert not {c for _, _, c in found} & {"listing_id", "country", "merchant"}
    flat = list(Path(out_dir, "interim/search/country=SA").glob("part-*"))
    assert flat and all(gzip.open(f, "rt").readline().startswith("listing_id,device_category,") for f in flat)


def test_silver_and_gold_of_bronze(spark, tables, out_dir):
    price = 1500.0999755859375  # 1500.10 as a 32-bit number
    silver = {r.product_title: r.asDict() for r in lakehouse.silver_rebuild(spark, tables, f"{out_dir}/silver").collect()}
    same = {"product_availability": "In Stock", "delivery": "Free Shipping", "product_photo": "No Image"}
    assert silver["Samsung TV"] == same | {
        "asin": None, "product_title": "Samsung TV", "product_price": 450.0, "product_star_rating": None, "source": "Shop",
        "ratingCount": None, "market": "US", "category": "TV", "brand": "Samsung"}
    assert silver["Apple iPad"] == same | {
        "asin": "B2", "product_title": "Apple iPad", "product_price": price, "product_star_rating": 4.5, "source": None,
        "ratingCount": 7, "market": "SA", "category": "Ipad", "brand": "Apple"}
    assert silver.keys() == {"Samsung TV", "Apple iPad", "no price"} and silver["no price"]["product_price"] == 10.0
    assert _rows(lakehouse.build_gold(spark, tables, f"{out_dir}/gold")) == [
        ("Apple", 1, 1500.1, 4.5), ("Other", 0, 10.0, None), ("Samsung", 0, 450.0, None)]
    assert _rows(spark.table("gold_dim_product")) == _rows(lakehouse.dim_product(spark, tables, f"{out_dir}/dim")) == [
        ("Apple iPad", "B2", "Apple", None), ("Samsung TV", None, "Samsung", "Shop"), ("no price", None, "Other", None)]
    facts = _rows(lakehouse.fact_products(spark, tables, f"{out_dir}/fact"))
    assert facts[0] == ("Apple iPad", price, 4.5, 7, *same.values(), "SA", "Ipad") and len(facts) == 3
    assert _rows(spark.table("gold_fact_products")) == facts
    assert _rows(lakehouse.dedupe_titles_any(spark, tables)) == [("Apple iPad",), ("Samsung TV",), ("no price",), (None,)]
    changes = lakehouse.price_change_log(spark, tables)
    assert _rows(changes) == [("marketplace_us", "Samsung TV", 2, 1, 100.0, 120.0, pytest.approx(20.0))]
