"""Cleaning steps, unions, upserts, page validity and profiles on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricelens.operators import cleaning as C
from pricelens.operators.upsert import upsert
from pricelens.plans.feeds import clean_products
from pricelens.rules import RuleBook
from pricelens.sources.tables import read_table


def test_marketplace_cleaning_example(spark, tiny):
    rules = RuleBook.from_frame(read_table(spark, tiny, "title_rules"))
    rows = [(1, "SA", "A", "$10", "$12", None), (2, "SA", "A", "$9", None, None),
            (3, "SA", "B", "$5", None, "Paperback"), (4, "SA", "B", "$20", None, None),
            (5, "SA", "C", "$1,299.00", None, None), (6, "SA", None, "$7", None, None)]
    df = spark.createDataFrame(rows, "listing_id long, country string, asin string, product_price string, "
                                     "product_original_price string, book_format string")
    got = {r.listing_id: r for r in clean_products(df, "marketplace", rules).collect()}
    assert sorted(got) == [1, 4, 5]
    assert got[1].has_discount and got[1].product_original_price == 12.0
    assert not got[4].has_discount and got[4].product_original_price == 20.0
    assert got[5].price_missing and got[5].product_price is None


def test_standardize_ignores_absent_and_never_duplicates(spark):
    df = spark.createDataFrame([(1, "t", "old")], "listing_id long, title string, product_title string")
    out = C.standardize_columns(df, [("title", "product_title"), ("missing", "x")])
    assert out.columns == ["listing_id", "product_title"]
    assert out.collect()[0].product_title == "t"


def test_union_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id long, a string")
    b = spark.createDataFrame([(2, 5)], "id long, b int")
    rows = sorted(C.union_feeds([a, b]).collect())
    assert rows[0].b is None and rows[1].a is None


def test_merge_feeds_prefers_first_feed(spark):
    a = spark.createDataFrame([(5, "SA", "X")], "listing_id long, country string, asin string")
    b = spark.createDataFrame([(1, "SA", "X"), (2, "SA", "Y")], "listing_id long, country string, asin string")
    got = sorted(C.merge_feeds([a, b], "asin", partition_keys=["country"]).collect())
    assert [(r.listing_id, r.asin) for r in got] == [(2, "Y"), (5, "X")]


def test_upsert_replaces_whole_row(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", None), ("c", 4)], "k string, v int")
    got = sorted(upsert(target, source, ["k"]).collect())
    assert [tuple(r) for r in got] == [("a", 1), ("b", None), ("c", 4)]


def test_newest_upsert_ignores_older_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("t", 5, 1.0)], "title string, load_id int, price double")
    older = spark.createDataFrame([("t", 3, 9.0), ("u", 1, 2.0)], "title string, load_id int, price double")
    order = [F.col("load_id").desc()]
    once = upsert(target, older, ["title"], order)
    twice = upsert(once, older, ["title"], order)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("t", 5, 1.0), ("u", 1, 2.0)]


def test_exclude_non_devices_keeps_rows_without_markers(spark):
    df = spark.createDataFrame([(1, None, None), (2, "", None), (3, None, 2.0)],
                               "id long, book_format string, unit_count double")
    assert [r.id for r in C.exclude_non_devices(df, ["book_format", "unit_count", "absent"]).collect()] == [1]
