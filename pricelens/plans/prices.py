"""Prices over time and between stores, in riyals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.prices import USD_TO_SAR, trim_edges
from pricelens.operators.cleaning import first_per_key
from pricelens.plans.common import market_listings, search_listings


def price_in_riyal(price: str, country: str) -> Column:
    """The digits of a price text as a number in riyals; null if they form none.

    Prices of the US feed, and those that name the dollar, are converted.
    """
    digits = F.regexp_replace(price, "[^0-9.]", "")
    number = F.when(digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), digits.try_cast("double"))
    text = F.col(price)
    dollars = (F.col(country) == "US") | text.contains("$") | text.contains("USD")
    return F.when(dollars, number * USD_TO_SAR).otherwise(number)


def price_history_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median price of every product per market and collection day, and its change since the day before."""
    feeds = market_listings(spark, base_dir).select(
        "country", F.col("asin").alias("product_id"), "fetched_at", F.col("product_price").alias("price")).unionByName(
        search_listings(spark, base_dir).select("country", F.col("productId").alias("product_id"), "fetched_at", "price"))
    rows = feeds.where("product_id is not null").select(
        F.col("country").alias("market"), "product_id", F.to_date("fetched_at").alias("day"),
        price_in_riyal("price", "country").alias("sar")).where("sar is not null")
    days = rows.groupBy("market", "product_id", "day").agg(
        F.count("*").alias("observations"), F.expr("percentile_disc(0.5) within group (order by sar)").alias("price_sar"))
    before = F.lag("price_sar").over(Window.partitionBy("market", "product_id").orderBy("day"))
    change = (F.col("price_sar") - F.col("prev_price_sar")) / F.col("prev_price_sar") * 100
    return days.withColumn("prev_price_sar", before).withColumn(
        "change_pct", F.when(F.col("prev_price_sar") != 0, change))


def store_price_dispersion(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stores of the search feed sell each product, and how far their latest prices lie apart."""
    rows = search_listings(spark, base_dir).where("productId is not null").select(
        "country", "productId", F.lower(trim_edges("source")).alias("store"), "fetched_at", "listing_id",
        price_in_riyal("price", "country").alias("sar")).where("sar is not null")
    latest = first_per_key(rows, ["country", "productId", "store"], [F.desc("fetched_at"), F.desc("listing_id")])
    spread = F.when(F.min("sar") == F.max("sar"), 0.0).otherwise(F.stddev_pop("sar") / F.avg("sar"))
    return latest.groupBy("country", "productId").agg(
        F.count("*").alias("stores"), F.min("sar").alias("min_price_sar"), F.max("sar").alias("max_price_sar"),
        F.when(F.avg("sar") != 0, spread).alias("cv"))
