"""File-track jobs: standardize, clean, de-duplicate and merge the two listing feeds.

The marketplace feed names its columns ``product_*`` and keys products by ``asin``;
the search feed uses short names and ``productId``. Cleaning parses the price texts,
drops books and consumables, flags missing prices and stated discounts, and keeps the
first row per product in file order (``listing_id``). The per-market catalog then
merges both cleaned feeds, the marketplace row winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import cleaning as C
from pricelens.plans.common import market_listings, rule_book, search_listings
from pricelens.rules import RuleBook
from pricelens.session import fresh_folder
from pricelens.sources.files import write_table

MARKETPLACE_CLEAN_COLUMNS = [
    "listing_id", "country", "asin", "product_title", "product_price", "product_original_price",
    "product_minimum_offer_price", "product_star_rating", "product_num_ratings", "product_url",
    "product_photo", "price_missing", "has_discount"]
SEARCH_CLEAN_COLUMNS = [
    "listing_id", "country", "asin", "product_title", "product_price", "product_star_rating",
    "product_num_ratings", "product_url", "product_photo", "source", "device_category",
    "price_missing", "has_discount"]
CATALOG_COLUMNS = [
    "listing_id", "country", "feed", "asin", "product_title", "product_price", "product_original_price",
    "product_minimum_offer_price", "product_star_rating", "product_num_ratings", "product_url",
    "product_photo", "source", "device_category", "price_missing", "has_discount"]
UNION_COLUMNS = [
    "listing_id", "feed", "country", "asin", "product_title", "product_price", "product_star_rating",
    "product_num_ratings", "product_url", "product_photo", "source"]


#: Marketplace names of the search feed's columns.
MARKETPLACE_NAMES = {
    "title": "product_title", "price": "product_price", "productId": "asin", "rating": "product_star_rating",
    "ratingCount": "product_num_ratings", "link": "product_url", "imageUrl": "product_photo"}

STANDARD_TYPES = {
    "listing_id": "bigint", "product_star_rating": "double", "product_num_ratings": "bigint",
    "price_missing": "boolean", "has_discount": "boolean",
}


def conform(df: DataFrame, columns: list[str], types: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order; a column the frame lacks becomes a typed null.

    Keeps the output schema stable when a rule set leaves out a rename.
    """
    types = {**STANDARD_TYPES, **(types or {})}
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types.get(c, "string")).alias(c)
                       for c in columns])


# ---------------------------------------------------------------- building blocks

def standardized_search(search: DataFrame, rules: RuleBook) -> DataFrame:
    """Search rows under the marketplace column names; a rule without a target keeps the usual one."""
    pairs = [(source, target or MARKETPLACE_NAMES.get(source)) for source, target in rules.pairs("rename")]
    return C.standardize_columns(search, pairs)


def clean_products(df: DataFrame, feed: str, rules: RuleBook) -> DataFrame:
    """The cleaning chain of one feed, per country.

    Search rows are renamed first. Prices are parsed with the currency-token parser,
    non-device rows are dropped, flags are set, and the first row per (country, asin)
    in ``listing_id`` order is kept; rows without an asin are dropped.
    """
    if feed == "search":
        df = standardized_search(df, rules)
    df = df.withColumns({c: F.lit(None).cast("string") for c in ("asin", "product_title", "product_price")
                         if c not in df.columns})
    df = C.parse_symbol_prices(df, rules.patterns("price_token"))
    df = C.exclude_non_devices(df, rules.patterns("non_device_marker"))
    df = C.flag_price_and_discount(df)
    df = C.require_values(df, ["asin"])
    return C.first_per_key(df, ["country", "asin"], ["listing_id"])


def cleaned_marketplace(spark: SparkSession, base_dir: str, rules: RuleBook | None = None) -> DataFrame:
    rules = rules or rule_book(spark, base_dir)
    return conform(clean_products(market_listings(spark, base_dir), "marketplace", rules),
                   MARKETPLACE_CLEAN_COLUMNS, {c: "double" for c in C.PRICE_COLUMNS})


def cleaned_search(spark: SparkSession, base_dir: str, rules: RuleBook | None = None) -> DataFrame:
    rules = rules or rule_book(spark, base_dir)
    return conform(clean_products(search_listings(spark, base_dir), "search", rules), SEARCH_CLEAN_COLUMNS,
                   {"product_price": "double"})


def market_catalog(marketplace: DataFrame, search: DataFrame) -> DataFrame:
    """One row per (country, asin) over both cleaned feeds; marketplace first, then listing_id."""
    feeds = [marketplace.withColumn("feed", F.lit("marketplace")), search.withColumn("feed", F.lit("search"))]
    return C.merge_feeds(feeds, key="asin", partition_keys=["country"]).select(*CATALOG_COLUMNS)


def catalog(spark: SparkSession, base_dir: str, rules: RuleBook | None = None) -> DataFrame:
    rules = rules or rule_book(spark, base_dir)
    return market_catalog(cleaned_marketplace(spark, base_dir, rules), cleaned_search(spark, base_dir, rules))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str],
                    columns: list[str], out_dir: str | None) -> DataFrame:
    path = out_dir or fresh_folder(spark, name)
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------- jobs

def standardize_search_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search rows renamed to the marketplace column names, values untouched."""
    rules = rule_book(spark, base_dir)
    return conform(standardized_search(search_listings(spark, base_dir), rules), [
        "listing_id", "country", "device_category", "asin", "product_title", "product_price",
        "product_star_rating", "product_num_ratings", "product_url", "product_photo", "source"])


def normalize_column_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trimmed, lower-cased name of every top-level column of both feeds."""
    rows = []
    for table, df in (("market_listings", market_listings(spark, base_dir)),
                      ("search_listings", search_listings(spark, base_dir))):
        renamed = C.normalize_column_names(df)
        for old, new in zip(df.columns, renamed.columns):
            rows.append((table, old, new))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("new_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def exclude_non_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marketplace rows without any book or consumable marker."""
    rules = rule_book(spark, base_dir)
    return C.exclude_non_devices(market_listings(spark, base_dir), rules.patterns("non_device_marker")).select(
        "listing_id", "country", "asin", "product_title")


def flag_price_and_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every marketplace row with parsed prices and the missing-price and discount flags."""
    rules = rule_book(spark, base_dir)
    df = market_listings(spark, base_dir).select("listing_id", "product_price", "product_original_price")
    df = C.parse_symbol_prices(df, rules.patterns("price_token"))
    return C.flag_price_and_discount(df).select(
        "listing_id", "product_price", "product_original_price", "price_missing", "has_discount")


def fill_listing_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ratings become 0 (and missing availability 'In Stock' where that column exists)."""
    df = C.fill_defaults(market_listings(spark, base_dir),
                         {"product_star_rating": 0.0, "product_availability": "In Stock"})
    return df.select("listing_id", "product_star_rating")


def dedupe_first_by_asin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first marketplace row per (country, asin) in file order; null asins form one group."""
    df = market_listings(spark, base_dir).select("listing_id", "country", "asin")
    return C.first_per_key(df, ["country", "asin"], ["listing_id"])


def union_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both feeds stacked under the marketplace column names, every row kept."""
    rules = rule_book(spark, base_dir)
    market = market_listings(spark, base_dir).withColumn("feed", F.lit("marketplace"))
    search = standardized_search(search_listings(spark, base_dir), rules).withColumn("feed", F.lit("search"))
    keep = set(UNION_COLUMNS)
    market = market.select(*[c for c in market.columns if c in keep])
    search = search.select(*[c for c in search.columns if c in keep])
    return conform(C.union_feeds([market, search]), UNION_COLUMNS)


def merge_feeds_by_asin(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (country, product id) over both raw feeds, the marketplace row winning."""
    market = market_listings(spark, base_dir).select("listing_id", "country", "asin").withColumn(
        "feed", F.lit("marketplace"))
    search = search_listings(spark, base_dir).select(
        "listing_id", "country", F.col("productId").alias("asin")).withColumn("feed", F.lit("search"))
    market, search = (C.require_values(d, ["asin"]) for d in (market, search))
    return C.merge_feeds([market, search], key="asin", partition_keys=["country"]).select(
        "country", "asin", "listing_id", "feed")


def clean_marketplace_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the marketplace feed and write it partitioned by country; returns the written rows."""
    df = cleaned_marketplace(spark, base_dir)
    return _write_and_read(spark, df, "cleaned-marketplace", ["country"], MARKETPLACE_CLEAN_COLUMNS, out_dir)


def clean_search_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the search feed and write it partitioned by country; returns the written rows."""
    df = cleaned_search(spark, base_dir)
    return _write_and_read(spark, df, "cleaned-search", ["country"], SEARCH_CLEAN_COLUMNS, out_dir)


def build_market_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge both cleaned feeds per market and write the catalog partitioned by country."""
    return _write_and_read(spark, catalog(spark, base_dir), "catalog", ["country"], CATALOG_COLUMNS, out_dir)


def tag_and_merge(marketplace: DataFrame, search: DataFrame) -> DataFrame:
    """Cleaned feeds with normalized column names, tagged KSA/US and stacked without dedupe."""
    def tag(df: DataFrame) -> DataFrame:
        df = C.normalize_column_names(df)
        return df.withColumn("market", F.when(F.col("country") == "SA", F.lit("KSA"))
                             .when(F.col("country") == "US", F.lit("US")).otherwise(F.col("country")))
    return C.union_feeds([tag(marketplace), tag(search)])


def missing_critical_counts(tagged: DataFrame, by: str = "market") -> DataFrame:
    """Per market: rows, and rows missing a parsed price or a title."""
    issue = F.col("product_price").isNull() | F.col("product_title").isNull()
    return tagged.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(issue).alias("issues"))


def tag_and_merge_markets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tagged, concatenated rows per market and count rows missing a price or title."""
    rules = rule_book(spark, base_dir)
    tagged = tag_and_merge(cleaned_marketplace(spark, base_dir, rules), cleaned_search(spark, base_dir, rules))
    path = out_dir or fresh_folder(spark, "tagged-markets")
    write_table(tagged, path, partition_by=["market"])
    written = spark.read.parquet(path)
    return missing_critical_counts(written).select("market", "rows", "issues")


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and country: input rows, rows kept after the exclusion, and cleaned counts."""
    rules = rule_book(spark, base_dir)
    markers = rules.patterns("non_device_marker")
    parts = []
    for feed, raw, cleaned in (
            ("marketplace", market_listings(spark, base_dir), cleaned_marketplace(spark, base_dir, rules)),
            ("search", search_listings(spark, base_dir), cleaned_search(spark, base_dir, rules))):
        present = [c for c in markers if c in raw.columns]
        kept = F.lit(True)
        for c in present:
            kept = kept & F.col(c).isNull()
        raw_counts = raw.groupBy("country").agg(F.count(F.lit(1)).alias("rows_in"),
                                                F.count_if(kept).alias("rows_kept"))
        clean_counts = cleaned.groupBy("country").agg(
            F.count(F.lit(1)).alias("cleaned_rows"),
            F.count_if("price_missing").alias("missing_price"),
            F.count_if("has_discount").alias("discounted"))
        parts.append(raw_counts.join(clean_counts, "country", "left").withColumn("feed", F.lit(feed)))
    out = parts[0].unionByName(parts[1])
    return out.select("feed", "country", "rows_in", "rows_kept",
                      F.coalesce("cleaned_rows", F.lit(0)).alias("cleaned_rows"),
                      F.coalesce("missing_price", F.lit(0)).alias("missing_price"),
                      F.coalesce("discounted", F.lit(0)).alias("discounted"))


def merge_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: cleaned rows entering the cross-feed merge and catalog rows leaving it."""
    rules = rule_book(spark, base_dir)
    market = cleaned_marketplace(spark, base_dir, rules).select("country", "asin")
    search = cleaned_search(spark, base_dir, rules).select("country", "asin")
    both = market.unionByName(search)
    return both.groupBy("country").agg(F.count(F.lit(1)).alias("rows_before"),
                                       F.count_distinct("asin").alias("rows_after"))
