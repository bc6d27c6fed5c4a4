"""Column renames, row filters, flags, de-duplication and feed unions.

Steps skip optional columns that a feed does not have, so the same chain runs on the
marketplace feed, the search feed, and tables that gained columns over time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.prices import symbols_price

PRICE_COLUMNS = ("product_price", "product_original_price", "product_minimum_offer_price")


def standardize_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Rename columns by exact name; absent sources are ignored, values are untouched.

    A renamed column replaces any existing column of the target name, so the result
    never holds two columns of one name. A rule without a target name is skipped.
    """
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    present = [(src, dst) for src, dst in pairs if src in df.columns and dst and src != dst]
    targets = {dst for _, dst in present}
    sources = {src for src, _ in present}
    keep = [c for c in df.columns if c not in targets or c in sources]
    out = df.select(*[F.col(f"`{c}`") for c in keep])
    return out.withColumnsRenamed(dict(present)) if present else out


def clean_column_name(name: str) -> str:
    return name.strip().lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name."""
    return df.toDF(*[clean_column_name(c) for c in df.columns])


def tag_market(df: DataFrame, market: str | Column) -> DataFrame:
    value = market if isinstance(market, Column) else F.lit(market)
    return df.withColumn("market", value)


def add_placeholders(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Set constant reporting fields on every row."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with defaults, only in columns that exist."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.fillna(present) if present else df


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    return df.dropna(subset=list(cols))


def exclude_non_devices(df: DataFrame, marker_cols: Sequence[str]) -> DataFrame:
    """Keep a row only if every marker column present is null (empty text is not null)."""
    present = [c for c in marker_cols if c in df.columns]
    if not present:
        return df
    cond = None
    for c in present:
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return df.where(cond)


def parse_symbol_prices(df: DataFrame, tokens: Sequence[str],
                        cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Parse whichever price columns exist with the currency-token parser."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: symbols_price(c, tokens) for c in present}) if present else df


def flag_price_and_discount(df: DataFrame, price: str = "product_price",
                            original: str = "product_original_price") -> DataFrame:
    """``price_missing`` for a null parsed price; ``has_discount`` for a stated original price.

    The discount flag is taken before a missing original price is filled with the price,
    and never compares the two values. Without an original-price column it is false.
    """
    flags: dict[str, Column] = {"price_missing": F.col(price).isNull()}
    if original in df.columns:
        flags["has_discount"] = F.col(original).isNotNull()
        flags[original] = F.coalesce(F.col(original), F.col(price))
    else:
        flags["has_discount"] = F.lit(False)
    return df.withColumns(flags)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key in the given order (null keys form one group).

    ``row_number() = 1`` lets Spark insert a partial group limit before the shuffle, so a
    hot key sends at most one row per input partition across the network.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key (null keys form one group)."""
    return df.dropDuplicates(list(keys))


def union_feeds(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates; absent columns are null."""
    aligned = _align_types(dfs)
    out = aligned[0]
    for other in aligned[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def _align_types(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast same-named columns of differing types to string so a union cannot fail."""
    types: dict[str, set[str]] = {}
    for df in dfs:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    clash = {name for name, ts in types.items() if len(ts) > 1}
    if not clash:
        return list(dfs)
    return [df.withColumns({c: F.col(c).cast("string") for c in df.columns if c in clash}) for df in dfs]


def merge_feeds(dfs: Sequence[DataFrame], key: str, order_col: str = "listing_id",
                partition_keys: Sequence[str] = ()) -> DataFrame:
    """Union feeds, then keep one row per key: the earlier feed wins, then the smallest order value."""
    ranked = [df.withColumn("_feed_rank", F.lit(i)) for i, df in enumerate(dfs)]
    merged = union_feeds(ranked)
    keys = [*partition_keys, key]
    return first_per_key(merged, keys, ["_feed_rank", order_col]).drop("_feed_rank")
