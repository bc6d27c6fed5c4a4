"""Shared inputs of the jobs: listing tables, rule book, and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.rules import RuleBook
from pricelens.sources.tables import read_table

FEEDS = ("marketplace", "search")


def market_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "market_listings")


def search_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_listings")


def bronze_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bronze_listings")


def api_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_responses")


def rule_book(spark: SparkSession, base_dir: str) -> RuleBook:
    return RuleBook.load(spark, base_dir)


def listing_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """(feed, listing_id, country, title, raw_price) over both feeds."""
    market = market_listings(spark, base_dir).select(
        F.lit("marketplace").alias("feed"), "listing_id", "country",
        F.col("product_title").alias("title"), F.col("product_price").alias("raw_price"))
    search = search_listings(spark, base_dir).select(
        F.lit("search").alias("feed"), "listing_id", "country", "title",
        F.col("price").alias("raw_price"))
    return market.unionByName(search)


def distinct_titles(spark: SparkSession, base_dir: str, with_bronze: bool) -> DataFrame:
    """Distinct title texts over the listing feeds (and bronze), null kept as one row."""
    titles = (market_listings(spark, base_dir).select(F.col("product_title").alias("title"))
              .unionByName(search_listings(spark, base_dir).select("title")))
    if with_bronze:
        titles = titles.unionByName(bronze_listings(spark, base_dir).select("title"))
    return titles.distinct()
