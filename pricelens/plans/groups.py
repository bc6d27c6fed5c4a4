"""Product groups: listings of both feeds and markets that refer to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.text import key_title
from pricelens.operators.graph import connected_components
from pricelens.plans.common import market_listings, search_listings


def product_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group listings linked by equal product ids or equal key titles within a country.

    ``group_id`` is the smallest listing_id of the group, ``group_size`` its row count.
    """
    market = market_listings(spark, base_dir).select(
        "listing_id", "country", F.col("asin").alias("pid"), F.col("product_title").alias("title"))
    search = search_listings(spark, base_dir).select(
        "listing_id", "country", F.col("productId").alias("pid"), "title")
    rows = market.unionByName(search).withColumn("ktitle", key_title("title"))
    id_edges = rows.where(F.col("pid").isNotNull()).select(
        F.col("listing_id").alias("node"), F.concat(F.lit("id\u0001"), F.col("pid")).alias("hub"))
    title_edges = rows.where(F.col("ktitle").isNotNull() & (F.col("ktitle") != "")).select(
        F.col("listing_id").alias("node"),
        F.concat_ws("\u0001", F.lit("title"), F.col("country"), F.col("ktitle")).alias("hub"))
    nodes = rows.select(F.col("listing_id").alias("node"))
    comps = connected_components(nodes, id_edges.unionByName(title_edges))
    return comps.select(F.col("node").alias("listing_id"), F.col("component").alias("group_id"),
                        F.col("size").alias("group_size"))
