"""Reporting jobs over the listing feeds: stores, brands, categories, prices and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions import prices as P
from pricelens.functions import text as TX
from pricelens.operators import profiling as PR
from pricelens.operators.cleaning import first_per_key
from pricelens.plans.common import listing_titles, market_listings, rule_book, search_listings
from pricelens.session import fresh_folder
from pricelens.sources.files import write_csv, write_table


def store_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and store (trimmed, lower-cased source): listings, products, prices, ratings."""
    df = search_listings(spark, base_dir)
    price = P.digits_price("price")
    return (df.groupBy("country", F.lower(P.trim_edges("source")).alias("store"))
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("productId").alias("products"),
                 F.count(price).alias("priced"), F.avg(price).alias("avg_price"),
                 F.avg("rating").alias("avg_rating")))


def category_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average riyal price per rule-based category in each market, and the SA/US ratio."""
    rules = rule_book(spark, base_dir)
    rows = listing_titles(spark, base_dir)
    value = P.digits_price("raw_price")
    rows = rows.select("country", TX.classify_category("title", rules.pairs("category")).alias("category"),
                       P.to_riyal(value, P.infer_market("raw_price")).alias("price_sar")).where(
        F.col("price_sar").isNotNull())
    sa, us = F.col("country") == "SA", F.col("country") == "US"
    out = rows.groupBy("category").agg(
        F.count_if(sa).alias("sa_listings"), F.avg(F.when(sa, F.col("price_sar"))).alias("sa_avg_sar"),
        F.count_if(us).alias("us_listings"), F.avg(F.when(us, F.col("price_sar"))).alias("us_avg_sar"))
    return out.withColumn("ratio", F.try_divide("sa_avg_sar", "us_avg_sar"))


def brand_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of listings per brand within each country, over both feeds."""
    rules = rule_book(spark, base_dir)
    rows = listing_titles(spark, base_dir).select(
        "country", TX.classify_brand("title", rules.pairs("brand")).alias("brand"))
    counts = rows.groupBy("country", "brand").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("listings") / total)


def top_rated_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-rated search listings with at least 50 ratings per country and category."""
    df = search_listings(spark, base_dir).where(F.col("rating").isNotNull() & (F.col("ratingCount") >= 50))
    w = Window.partitionBy("country", "device_category").orderBy(
        F.col("rating").desc(), F.col("ratingCount").desc(), F.col("listing_id").asc())
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
            .select("country", "device_category", "rank", "listing_id", "title", "source", "rating",
                    "ratingCount"))


def cheapest_store_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and product: the lowest-priced offer, the number of offers and of stores."""
    df = (search_listings(spark, base_dir).where(F.col("productId").isNotNull())
          .withColumn("price", P.digits_price("price")).where(F.col("price") > 0))
    stats = df.groupBy("country", "productId").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct(F.lower(P.trim_edges("source"))).alias("distinct_stores"),
        F.min(F.struct("price", "listing_id", "source")).alias("best"))
    return stats.select("country", "productId", F.col("best.listing_id").alias("listing_id"),
                        F.col("best.source").alias("store"), F.col("best.price").alias("price"),
                        "offers", "distinct_stores")


def discount_depth_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and brand: listings, stated original prices, real discounts and their depth."""
    rules = rule_book(spark, base_dir)
    tokens = rules.patterns("price_token")
    df = market_listings(spark, base_dir).select(
        "country", TX.classify_brand("product_title", rules.pairs("brand")).alias("brand"),
        P.symbols_price("product_price", tokens).alias("price"),
        P.symbols_price("product_original_price", tokens).alias("original"))
    discounted = (F.col("price").isNotNull() & F.col("original").isNotNull()
                  & (F.col("original") > F.col("price")) & (F.col("price") > 0))
    depth = (F.col("original") - F.col("price")) / F.col("original") * 100.0
    return df.groupBy("country", "brand").agg(
        F.count(F.lit(1)).alias("listings"), F.count(F.col("original")).alias("with_original"),
        F.count_if(discounted).alias("discounted"), F.avg(F.when(discounted, depth)).alias("avg_discount_pct"))


def category_rule_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested category against the rule-based category of the returned titles."""
    rules = rule_book(spark, base_dir)
    rows = search_listings(spark, base_dir).select(
        "country", "device_category", TX.classify_category("title", rules.pairs("category")).alias("rule_category"))
    counts = rows.groupBy("country", "device_category", "rule_category").agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("country", "device_category"))
    return counts.withColumn("share", F.col("listings") / total)


def arabic_title_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and country: titles, null titles, titles with Arabic script and their share."""
    rows = listing_titles(spark, base_dir)
    out = rows.groupBy("feed", "country").agg(
        F.count("title").alias("titles"), F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(TX.contains_arabic("title")).alias("arabic"))
    return out.withColumn("share", F.when(F.col("titles") > 0, F.col("arabic") / F.col("titles")))


def duplicate_listing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace products collected more than once per country, with distinct raw prices."""
    df = market_listings(spark, base_dir).where(F.col("asin").isNotNull())
    out = df.groupBy("country", "asin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("product_price").alias("distinct_prices"),
        F.min("listing_id").alias("first_listing_id"), F.max("listing_id").alias("last_listing_id"))
    return out.where(F.col("rows") >= 2)


def approx_distinct_products(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per feed and country (HyperLogLog++, ~1% relative error)."""
    market = market_listings(spark, base_dir).select(F.lit("marketplace").alias("feed"), "country",
                                                     F.col("asin").alias("id"))
    search = search_listings(spark, base_dir).select(F.lit("search").alias("feed"), "country",
                                                     F.col("productId").alias("id"))
    return (market.unionByName(search).groupBy("feed", "country")
            .agg(F.approx_count_distinct("id", rsd).alias("products")))


def approx_price_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile search prices per country and requested category.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error near 1/10,000 of the
    group size, well inside a 1% bound.
    """
    df = search_listings(spark, base_dir).withColumn("value", P.digits_price("price")).where(
        F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (df.groupBy("country", "device_category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("country", "device_category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def parse_price_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing price parsed by stripping currency tokens; anything else unparseable is null."""
    rules = rule_book(spark, base_dir)
    rows = listing_titles(spark, base_dir)
    return rows.select("listing_id", "raw_price",
                       P.symbols_price("raw_price", rules.patterns("price_token")).alias("value"))


def parse_price_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every listing price parsed by keeping only ASCII digits and dots."""
    rows = listing_titles(spark, base_dir)
    return rows.select("listing_id", "raw_price", P.digits_price("raw_price").alias("value"))


def _feed_files(spark: SparkSession, base_dir: str) -> list[tuple[str, DataFrame]]:
    return [("marketplace", market_listings(spark, base_dir)), ("search", search_listings(spark, base_dir))]


def count_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed file (feed, country): rows and rows repeating an earlier row in every field."""
    parts = []
    for feed, df in _feed_files(spark, base_dir):
        flat = PR.flatten_structs(df)
        compare = [c for c in flat.columns if c != "listing_id"]
        counted = PR.count_duplicate_rows(flat.withColumn("_country", F.col("country")), ["_country"], compare)
        parts.append(counted.select(F.lit(feed).alias("feed"), F.col("_country").alias("country"), "rows",
                                    "duplicate_rows"))
    return parts[0].unionByName(parts[1])


def discover_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile each feed and country; write flattened CSVs (gzip), duplicate counts and null columns."""
    root = out_dir or fresh_folder(spark, "discovery")
    parts = []
    for feed, df in _feed_files(spark, base_dir):
        flat = PR.flatten_structs(df)
        write_csv(flat, f"{root}/interim/{feed}", partition_by=["country"], compression="gzip")
        profile = PR.profile_columns(flat, ["country"], "listing_id")
        parts.append(profile.withColumn("feed", F.lit(feed)))
    profile = parts[0].unionByName(parts[1]).select(
        "feed", "country", "column_name", "dtype", "null_count", "percent_null", "unique_count", "sample_value")
    write_table(profile, f"{root}/profile")
    profile = spark.read.parquet(f"{root}/profile")
    write_table(count_duplicate_rows(spark, base_dir), f"{root}/duplicates")
    write_table(PR.columns_with_nulls(profile), f"{root}/null_columns")
    return profile
