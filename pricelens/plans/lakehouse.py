"""Lakehouse track: raw replies -> bronze -> silver -> gold.

* landing  every successful reply stored once, partitioned by platform and category
* bronze   one row per listing item, append-only, schema grows with new item keys
* silver   one row per title: v1 upserts loads in order (newest load wins),
           v2 rebuilds from all of bronze with market, category and riyal prices
* gold     brand summary, product dimension and product fact tables

Every step is idempotent: a re-run or a restart after a stop lands, appends and
publishes nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions import prices as P
from pricelens.functions import text as TX
from pricelens.operators import cleaning as C
from pricelens.operators import replies as R
from pricelens.operators.upsert import latest_per_key, read_parts, upsert_parts
from pricelens.plans.common import api_responses, bronze_listings, rule_book
from pricelens.rules import RuleBook
from pricelens.session import fresh_folder
from pricelens.sources import files as IO
from pricelens.sources.key_columns import columns_of_keys

SILVER_V1_COLUMNS = ["asin", "title", "price", "rating", "source", "ratingCount", "brand", "load_id"]
SILVER_V2_COLUMNS = ["asin", "product_title", "product_price", "product_star_rating", "source", "ratingCount",
                     "market", "category", "product_availability", "delivery", "product_photo", "brand"]
DIM_COLUMNS = ["product_title", "asin", "brand", "source"]
FACT_COLUMNS = ["product_title", "product_price", "product_star_rating", "ratingCount", "product_availability",
                "delivery", "product_photo", "market", "category"]
BRONZE_COLUMNS = ["response_id", "item_pos", "platform", "market", "category", "fetched_at", "asin", "productId",
                  "title", "price", "rating", "ratingCount", "source", "ingestion_timestamp"]
PLACEHOLDERS = {"product_availability": "In Stock", "delivery": "Free Shipping", "product_photo": "No Image"}
LANDED_SCHEMA = "response_id long, fetched_at timestamp, body string"
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

def newest_first() -> list[F.Column]:
    """Row order that puts the highest load, then the latest fetch, first."""
    return [F.col("load_id").desc(), F.col("fetched_at").desc()]


# ---------------------------------------------------------------- prices of landed rows

def parse_price_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct non-null landed price text read as a 32-bit float."""
    raw = bronze_listings(spark, base_dir).select(F.col("price").alias("raw_price")).where(
        F.col("raw_price").isNotNull()).distinct()
    return raw.select("raw_price", P.digits_price_float("raw_price").alias("value"))


def infer_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct landed price text (null included) with the market its text implies."""
    raw = bronze_listings(spark, base_dir).select(F.col("price").alias("raw_price")).distinct()
    return raw.select("raw_price", P.infer_market("raw_price").alias("market"))


def convert_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct non-null landed price in riyals (US prices times 3.75, no rounding)."""
    raw = bronze_listings(spark, base_dir).select(F.col("price").alias("raw_price")).where(
        F.col("raw_price").isNotNull()).distinct()
    market = P.infer_market("raw_price")
    return raw.select("raw_price", market.alias("market"),
                      P.to_riyal(P.digits_price_float("raw_price"), market).alias("price_sar"))


# ---------------------------------------------------------------- landing and bronze

def land_responses(responses: DataFrame, landing_path: str) -> DataFrame:
    """Land successful replies once each, partitioned by platform and lower-cased category.

    Bodies are stored unchanged (unparsed). Replies already landed under
    ``landing_path`` are skipped, so a re-run lands nothing new. Returns the landed rows.
    """
    spark = responses.sparkSession
    fresh = (responses.where((F.col("status") == 200) & F.col("body").isNotNull())
             .select("response_id", "platform", F.lower("category").alias("category"), "fetched_at", "body")
             .dropDuplicates(["response_id"]))
    landed = index_landed(spark, landing_path)
    if landed is not None:
        fresh = fresh.join(landed, "response_id", "left_anti")
    (fresh.write.mode("append").partitionBy("platform", "category")
     .option("timestampFormat", _TS_FORMAT).option("encoding", "UTF-8").json(landing_path))
    index_landed(spark, landing_path)
    return read_landed(spark, landing_path)


def index_landed(spark: SparkSession, landing_path: str) -> DataFrame | None:
    """Ids of all landed replies, kept in a small table beside the landing folder; None before the first landing.

    The table names the file of each id. Only files that it doesn't name yet are read, so landed
    bodies are read once, also if a run stopped between landing them and listing them.
    """
    if not IO.layer_exists(spark, landing_path, "json"):
        return None
    index = f"{landing_path.rstrip('/')}_ids"
    new = IO.files_not_in(spark, landing_path, IO.read_layer(spark, index)) if IO.layer_exists(spark, index) else landing_path
    if new:
        rows = spark.read.schema("response_id long").json(new)
        IO.append_evolving(rows.select("response_id", F.col("_metadata.file_path").alias("file")), index)
    return IO.read_layer(spark, index).select("response_id")


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    landed = (spark.read.schema(LANDED_SCHEMA).option("timestampFormat", _TS_FORMAT)
              .json(landing_path))
    return landed.select("response_id", "platform", "category", "fetched_at", "body")


BRONZE_ITEM_FIELDS = [("asin", "string"), ("productId", "string"), ("title", "string"),
                      ("product_title", "string"), ("price", "string"), ("product_price", "string"),
                      ("rating", "double"), ("product_star_rating", "double"), ("ratingCount", "bigint"),
                      ("product_num_ratings", "bigint"), ("source", "string")]


def unpack_replies(responses: DataFrame) -> DataFrame:
    """One row per object item of every distinct status-200 reply with a JSON body.

    Search replies carry items in 'shopping', marketplace replies in 'data.products'.
    Columns follow the bronze layout; ratings given as text are read as numbers.
    """
    parsed = R.with_parsed_body(R.distinct_replies(responses).where(F.col("status") == 200))
    parsed = parsed.where(F.col("doc").isNotNull())
    items = R.explode_items(parsed, ["response_id", "platform", "market", "category", "fetched_at"])
    fields = R.item_columns(BRONZE_ITEM_FIELDS)
    wide = items.select("response_id", "item_pos", "platform", "market", "category", "fetched_at", "item", *fields)
    return wide.select(
        "response_id", "item_pos", "platform", "market", "category", "fetched_at", "asin", "productId",
        F.coalesce("title", "product_title").alias("title"),
        F.coalesce("price", "product_price").alias("price"),
        F.coalesce("rating", "product_star_rating").alias("rating"),
        F.coalesce("ratingCount", "product_num_ratings").alias("ratingCount"),
        "source", "item")


def _item_map() -> F.Column:
    return F.try_variant_get("item", "$", "map<string,variant>")


def _item_text(key: str) -> F.Column:
    """The value of an item's key as text, whatever signs the key holds."""
    return F.try_variant_get(F.element_at(_item_map(), F.lit(key)), "$", "string")


def bad_replies(responses: DataFrame) -> DataFrame:
    """Distinct replies that cannot be unpacked, with the first reason that applies."""
    parsed = R.with_parsed_body(R.distinct_replies(responses))
    return parsed.withColumn("reason", R.reply_issue()).where(F.col("reason").isNotNull())


def load_bronze_batch(responses: DataFrame, bronze_path: str, quarantine_path: str | None = None,
                      at: dt.datetime | None = None, load_id: int | None = None) -> DataFrame:
    """Unpack replies and append them to the bronze table as one stamped batch.

    Replies whose response_id is already in bronze are skipped (re-runs append nothing
    twice). Every item key outside the bronze layout has a nullable text column, the same one in
    every load (see ``pricelens.sources.key_columns``; the list lies beside the table). Replies
    with a body that is not valid JSON go to ``quarantine_path``.
    Returns the appended rows.
    """
    spark = responses.sparkSession
    items = unpack_replies(responses)
    if IO.layer_exists(spark, bronze_path):
        done = IO.read_layer(spark, bronze_path).select("response_id").distinct()
        items = items.join(done, "response_id", "left_anti")
    fields = [k for k, _ in BRONZE_ITEM_FIELDS]
    keys = items.select(F.explode(F.map_keys(_item_map())).alias("key")).where(~F.col("key").isin(fields))
    extras = columns_of_keys(keys, f"{bronze_path.rstrip('/')}_keys", [*fields, *items.columns, "ingestion_timestamp", "load_id"])
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    batch = items.withColumns({column: _item_text(key) for key, column in extras.items()})
    batch = batch.drop("item").withColumn("ingestion_timestamp", stamp)
    if load_id is not None:
        batch = batch.withColumn("load_id", F.lit(load_id))
    batch = batch.persist()
    IO.append_evolving(batch, bronze_path)
    batch.unpersist()
    if quarantine_path is not None:
        bad = bad_replies(responses).where(F.col("reason") == "bad_json").drop("doc", "items")
        if IO.layer_exists(spark, quarantine_path):
            bad = bad.join(IO.read_layer(spark, quarantine_path).select("response_id"), "response_id", "left_anti")
        IO.append_evolving(bad, quarantine_path)
    return IO.read_layer(spark, bronze_path)


def land_responses_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every successful reply once, partitioned by platform and lower-cased category."""
    path = out_dir or fresh_folder(spark, "landing")
    return land_responses(api_responses(spark, base_dir), path)


def load_bronze(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack every reply into bronze rows, append them as one stamped batch and read them back."""
    root = out_dir or fresh_folder(spark, "bronze")
    bronze = load_bronze_batch(api_responses(spark, base_dir), f"{root}/bronze", f"{root}/quarantine")
    return bronze.select(*BRONZE_COLUMNS)


# ---------------------------------------------------------------- silver

def clean_bronze_v1(bronze: DataFrame, rules: RuleBook) -> DataFrame:
    """Bronze rows with a title and a parseable price (32-bit float) and their brand."""
    rows = C.require_values(bronze, ["title", "price"])
    rows = rows.withColumn("price", P.digits_price_float("price"))
    rows = C.require_values(rows, ["price"])
    rows = rows.withColumn("brand", TX.classify_brand("title", rules.pairs("brand")))
    return rows.select(*SILVER_V1_COLUMNS, "fetched_at")


def silver_v1(bronze: DataFrame, rules: RuleBook) -> DataFrame:
    """One row per exact title from the highest load, then the latest fetch."""
    return latest_per_key(clean_bronze_v1(bronze, rules), ["title"], newest_first())


def upsert_silver_v1(spark: SparkSession, batch: DataFrame, silver_root: str, rules: RuleBook) -> DataFrame:
    """Upsert a bronze batch into the silver v1 layer by title; the first run is a full load."""
    return upsert_parts(clean_bronze_v1(batch, rules), silver_root, ["title"], newest_first())


def silver_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver v1 over all bronze loads, written as the silver layer."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "silver-v1")
    silver = upsert_silver_v1(spark, bronze_listings(spark, base_dir), root, rules)
    return silver.select(*SILVER_V1_COLUMNS)


def silver_v2(bronze: DataFrame, rules: RuleBook) -> DataFrame:
    """Silver rebuilt from all of bronze with market, category, riyal price and brand."""
    rows = bronze.withColumns({
        "market": P.infer_market("price"),
        "category": TX.classify_category("title", rules.pairs("category")),
    })
    rows = C.require_values(rows, ["title", "price"])
    rows = rows.withColumn("product_price", P.to_riyal(P.digits_price_float("price"), "market"))
    rows = C.require_values(rows, ["product_price"])
    rows = latest_per_key(rows, ["title"], newest_first())
    rows = rows.withColumn("brand", TX.classify_brand("title", rules.pairs("brand")))
    rows = rows.withColumnsRenamed({"title": "product_title", "rating": "product_star_rating"})
    rows = rows.drop("delivery")
    return C.add_placeholders(rows, PLACEHOLDERS).select(*SILVER_V2_COLUMNS)


def silver_rebuild(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild silver v2 from bronze and overwrite the silver layer (rows and schema)."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "silver-v2")
    IO.overwrite_layer(spark, silver_v2(bronze_listings(spark, base_dir), rules), root)
    return IO.read_snapshot(spark, root).select(*SILVER_V2_COLUMNS)


# ---------------------------------------------------------------- gold

def _rounded_mean(col: str) -> F.Column:
    """Mean, rounded half up to 2 places, over a decimal copy of the values, so summation order cannot flip a rounding tie.

    Values or sums too large for that decimal are averaged as doubles.
    """
    value = F.col(col).cast("double")
    exact = F.when(F.count(value) == F.count(value.try_cast("decimal(38,18)")), F.try_avg(value.try_cast("decimal(38,18)")))
    return F.coalesce(P.round_half_up_exact(exact), F.round(F.avg(value), 2))


def brand_summary(silver: DataFrame, brand: str = "brand", count_col: str = "title",
                  price: str = "price", rating: str = "rating") -> DataFrame:
    """Per brand: product count, and average price and rating rounded half up to 2 places."""
    return (silver.groupBy(F.col(brand).alias("brand"))
            .agg(F.count(count_col).alias("total_products"),
                 _rounded_mean(price).alias("avg_price"), _rounded_mean(rating).alias("avg_rating")))


def brand_summary_by_id(silver: DataFrame) -> DataFrame:
    """Gold v2 summary: trimmed brand, products counted by non-null asin."""
    trimmed = silver.withColumn("brand", P.trim_edges("brand"))
    return brand_summary(trimmed, count_col="asin", price="product_price", rating="product_star_rating")


def publish_gold(spark: SparkSession, silver: DataFrame, root: str, summary: DataFrame,
                 dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Overwrite the gold summary layer and publish the dimension and fact tables."""
    IO.overwrite_layer(spark, summary, f"{root}/brand_summary")
    IO.publish_table(dim, "gold_dim_product", f"{root}/gold_dim_product")
    IO.publish_table(fact, "gold_fact_products", f"{root}/gold_fact_products")
    return IO.read_snapshot(spark, f"{root}/brand_summary")


def dimension(silver: DataFrame, title: str = "product_title") -> DataFrame:
    """One row per product title with its id, brand and store."""
    return latest_per_key(silver, [title], [F.col("asin").asc_nulls_last()]).select(
        F.col(title).alias(title), "asin", "brand", "source")


def build_gold(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish gold from the rebuilt silver; returns the brand summary."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "gold-v2")
    silver_root = f"{root}/silver"
    IO.overwrite_layer(spark, silver_v2(bronze_listings(spark, base_dir), rules), silver_root)
    silver = IO.read_snapshot(spark, silver_root)
    summary = publish_gold(spark, silver, root, brand_summary_by_id(silver),
                           silver.select(*DIM_COLUMNS), silver.select(*FACT_COLUMNS))
    return summary.select("brand", "total_products", "avg_price", "avg_rating")


def brand_summary_v1(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold v1 brand summary over the incrementally built silver, written as the gold table."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "gold-v1")
    silver = upsert_silver_v1(spark, bronze_listings(spark, base_dir), f"{root}/silver", rules)
    IO.overwrite_layer(spark, brand_summary(silver), f"{root}/brand_summary")
    return IO.read_snapshot(spark, f"{root}/brand_summary").select(
        "brand", "total_products", "avg_price", "avg_rating")


def dim_product(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gold product dimension from the rebuilt silver, published as a catalog table."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "gold-dim")
    dim = silver_v2(bronze_listings(spark, base_dir), rules).select(*DIM_COLUMNS)
    IO.publish_table(dim, "gold_dim_product", f"{root}/gold_dim_product")
    return spark.read.parquet(f"{root}/gold_dim_product").select(*DIM_COLUMNS)


def fact_products(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The gold product fact from the rebuilt silver, published as a catalog table."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "gold-fact")
    fact = silver_v2(bronze_listings(spark, base_dir), rules).select(*FACT_COLUMNS)
    IO.publish_table(fact, "gold_fact_products", f"{root}/gold_fact_products")
    return spark.read.parquet(f"{root}/gold_fact_products").select(*FACT_COLUMNS)


def dedupe_titles_any(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles surviving silver's dedupe on title (null counts as one title)."""
    return C.any_per_key(bronze_listings(spark, base_dir).select("title"), ["title"])


# ---------------------------------------------------------------- bronze reports

def load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bronze load: rows, exact repeats, distinct and new titles, late rows, first stamp."""
    bronze = bronze_listings(spark, base_dir)
    cols = bronze.columns
    copies = bronze.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    repeats = copies.groupBy("load_id").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    late = F.col("fetched_at") < F.col("ingestion_timestamp") - F.expr("INTERVAL 24 HOURS")
    base = bronze.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("title").alias("distinct_titles"),
        F.count_if(late).alias("late_rows"),
        F.min("ingestion_timestamp").alias("first_ingested"))
    first_seen = (bronze.where(F.col("title").isNotNull()).groupBy("title")
                  .agg(F.min("load_id").alias("load_id"))
                  .groupBy("load_id").agg(F.count(F.lit(1)).alias("new_titles")))
    out = base.join(repeats, "load_id", "left").join(first_seen, "load_id", "left")
    return out.select("load_id", "rows", F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
                      "distinct_titles", F.coalesce("new_titles", F.lit(0)).cast("long").alias("new_titles"),
                      "late_rows", "first_ingested")


def price_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every price change of a landed title between consecutive loads of one platform."""
    from pyspark.sql import Window

    rows = (bronze_listings(spark, base_dir).where(F.col("title").isNotNull())
            .select("platform", "title", "load_id", "fetched_at", P.digits_price("price").alias("price")))
    observed = latest_per_key(rows, ["platform", "title", "load_id"],
                              [F.col("fetched_at").desc(), F.col("price").asc_nulls_last()])
    w = Window.partitionBy("platform", "title").orderBy("load_id")
    logged = observed.select("platform", "title", "load_id", "price",
                             F.lag("load_id").over(w).alias("prev_load_id"),
                             F.lag("price").over(w).alias("prev_price"))
    changed = logged.where(F.col("price").isNotNull() & F.col("prev_price").isNotNull()
                           & (F.col("price") != F.col("prev_price")))
    pct = F.when(F.col("prev_price") != 0, (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100.0)
    return changed.select("platform", "title", "load_id", "prev_load_id", "prev_price", "price",
                          pct.alias("change_pct"))


# ---------------------------------------------------------------- entry point

def refresh_lakehouse_run(spark: SparkSession, responses: DataFrame, bronze_base: DataFrame, root: str,
                          rules: RuleBook, at: dt.datetime | None = None) -> DataFrame:
    """Land replies, append them to bronze as the next load, upsert silver, rewrite gold.

    ``bronze_base`` holds the loads that exist already; appended loads live under
    ``root``. Each step skips work that a previous, stopped run already did, so a
    restart finishes the run without appending a load twice.
    """
    landing = f"{root}/landing"
    appended = f"{root}/bronze"
    landed = land_responses(responses, landing).select("response_id")
    last_load = bronze_base.agg(F.max("load_id")).collect()[0][0] or 0
    if IO.layer_exists(spark, appended):
        last_load = max(last_load, IO.read_layer(spark, appended).agg(F.max("load_id")).collect()[0][0] or 0)
    to_unpack = responses.join(landed, "response_id", "left_semi")
    load_bronze_batch(to_unpack, appended, f"{root}/quarantine", at=at, load_id=last_load + 1)
    new_rows = IO.read_layer(spark, appended)
    silver_root = f"{root}/silver"
    if read_parts(spark, silver_root) is None:
        upsert_silver_v1(spark, bronze_base, silver_root, rules)
    silver = upsert_silver_v1(spark, new_rows, silver_root, rules)
    publish_gold(spark, silver, f"{root}/gold", brand_summary(silver),
                 dimension(silver, "title").withColumnRenamed("title", "product_title"),
                 silver.select(F.col("title").alias("product_title"), F.col("price").alias("product_price"),
                               F.col("rating").alias("product_star_rating"), "ratingCount"))
    return silver.select(*SILVER_V1_COLUMNS)


def refresh_lakehouse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the lakehouse refresh over the collected replies on top of the existing bronze loads."""
    rules = rule_book(spark, base_dir)
    root = out_dir or fresh_folder(spark, "lakehouse")
    return refresh_lakehouse_run(spark, api_responses(spark, base_dir), bronze_listings(spark, base_dir),
                                 root, rules)
