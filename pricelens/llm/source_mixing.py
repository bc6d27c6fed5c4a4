"""A training mix that takes a set share of its words from each source.

Every source gets a target, in words, in proportion to its weight. No source repeats its texts
more often than allowed; what it can't give is shared by the others. A document expects as many
copies as its source's target asks for, more or fewer by its own preference. The whole part of
that number is taken for certain. The rest is drawn by Pareto order sampling (Rosen, "On
sampling with probability proportional to size", 1997): each document's random odds are divided
by the odds of its inclusion, and those with the smallest quotients are taken until the target
is reached.

A source may hold any part of the corpus, so none is sorted as a whole: words are summed in narrow
ranges of the quotient, and only the range in which the target is reached is put in order. The
outcome is a few cuts for each source, which every document can be compared with where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import stored
from pricelens.llm.texts import free_name

#: Ranges of the quotient; one range of the largest source is sorted by one task.
RANGES = 65536
#: Preferences are rounded to so many steps for each doubling, so that a source has few different ones.
PREFERENCE_STEPS = 16
#: Rows of the table of sources and preferences up to which it is sent to every task.
BROADCAST_ROWS = 500_000
#: How often a source's last gap is filled with shorter documents.
FITTING = 5

WORD = r"[^ \t-\r]+"


def share_out(groups: DataFrame, within: list[str], total: Column, most: float) -> DataFrame:
    """Add ``copies``: each group's ``weight`` times one factor, at most ``most``, so that sizes times copies make ``total``.

    If the heaviest groups reach ``most``, the others share the rest by a larger factor. How many
    do so needs no search: taking too few or too many for capped always gives too small a factor.
    """
    ordered = Window.partitionBy(*within).orderBy(F.desc("weight"), "size")
    heavier = F.coalesce(F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("size") * F.col("weight")).over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factor = F.max("factor").over(Window.partitionBy(*within))
    return (groups.where("size > 0 and weight > 0").withColumn("factor", (total - most * heavier) / others)
            .withColumn("copies", F.least(F.lit(float(most)), factor * F.col("weight"))).drop("factor"))


def _quotient(expected: Column, draw: Column) -> Column:
    """Random odds over the odds of inclusion, q, written as q / (1 + q): from 0, taken first, to 1, never taken."""
    part = expected - F.floor(expected)
    chance = (F.shiftrightunsigned(draw, 11) + 0.5) / float(2 ** 53)
    above, below = chance * (1 - part), (1 - chance) * part
    return above / (above + below)


def _targets(groups: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Words of each source in ``groups`` and in the mix, by key."""
    sources = groups.groupBy("key").agg(F.sum("size").alias("size"))
    everything = sources.agg(F.sum("size")).first()[0] or 0
    weighted = sources.join(weights, "key").withColumn("weight", F.col("weight") / F.greatest("size", F.lit(1)))
    shares = share_out(weighted, [], F.lit(share * everything), most).select("key", "copies")
    target = F.coalesce(F.col("copies") * F.col("size"), F.lit(0.0))
    return sources.join(shares, "key", "left").select("key", F.col("size").alias("source_words"), target.alias("target"))


def _cut(rows: DataFrame, rests: DataFrame) -> DataFrame:
    """By key the last document, in order of quotient and draw, up to which the words fit the ``rest``; and what stays short."""
    ranges = rows.groupBy("key", "range").agg(F.sum("words").alias("drawn"))
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("drawn").over(before), F.lit(0)))
    reached = stored(ranges.join(rests, "key").where("before <= rest").groupBy("key").agg(
        F.max(F.struct("range", (F.col("rest") - F.col("before")).alias("rest"))).alias("at")).select("key", "at.*"), "mix-ranges")
    so_far = Window.partitionBy("key").orderBy("place", "draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.join(reached, ["key", "range"]).withColumn("sum", F.sum("words").over(so_far)).where("sum <= rest")
    last = inside.groupBy("key").agg(F.max(F.struct("place", "draw")).alias("last"), F.max("sum").alias("taken"))
    start = F.struct((F.col("range") / RANGES).alias("place"), F.lit(-2 ** 63).alias("draw"))
    return reached.join(last, "key", "left").select("key", F.coalesce("last", start).alias("last"),
                                                    (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("short"))


def _cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """By key the ``cuts``: a document is taken once more if it lies before one of them and is no longer than its limit.

    ``rows`` has each document's key, words, draw and expected copies. The first cut ends where the next
    document would pass the target; later ones go on with the documents that still fit in.
    """
    rows = rows.where("words > 0 and expected > 0")
    certain = rows.groupBy("key").agg(F.sum(F.floor("expected") * F.col("words")).alias("certain"))
    rests = targets.join(certain, "key").select("key", (F.col("target") - F.col("certain")).alias("rest"))
    rows = rows.withColumn("place", _quotient(F.col("expected"), F.col("draw"))).where("place < 1")
    rows = rows.withColumn("range", F.floor(F.col("place") * RANGES))
    found = rests.select("key", "rest", F.lit(2 ** 62).cast("double").alias("limit"),
                         F.array().cast("array<struct<place: double, draw: long, limit: double>>").alias("cuts"))
    for _ in range(FITTING):
        found = stored(found, "mix-cuts")
        left = rows.join(found.select("key", "limit", F.get("cuts", F.size("cuts") - 1).alias("cut")), "key").where(
            (F.col("words") <= F.col("limit")) & (F.col("cut").isNull() | (F.struct("place", "draw") > F.struct("cut.place", "cut.draw"))))
        cut = F.struct("last.place", "last.draw", "limit")
        found = found.join(_cut(left.select("key", "words", "place", "draw", "range"), found.select("key", "rest")), "key", "left").select(
            "key", F.coalesce("short", "rest").alias("rest"), F.coalesce("short", "limit").alias("limit"),
            F.when(F.col("last").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(cut))).alias("cuts"))
    return found.select("key", "cuts")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 3.0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", preference: Column | None = None,
                into: str = "mix") -> DataFrame:
    """All documents with what the mix takes of each, in the struct column ``into``.

    ``weights`` has a row for each source: ``source`` (may be null) and ``weight``. The mix holds
    ``share`` times the words of ``docs``; no document is taken more than ``most`` times.
    ``preference`` raises or lowers a document's odds within its source (null: 1; 0 or less: never).
    Fields: ``words``, ``source_words``, ``target`` (the source's words in the mix), ``copies``.

    The same rows always give the same mix, in any order. Rows alike in id and text are drawn together.
    Sources without a weight and texts without a word are not taken; null texts have no words.
    """
    def key(source: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))

    liking = F.lit(1.0)
    if preference is not None:
        wish = F.coalesce(preference.cast("double"), F.lit(1.0))
        liking = F.when(wish > 0, F.pow(F.lit(2.0), F.round(F.log2(wish) * PREFERENCE_STEPS) / PREFERENCE_STEPS)).otherwise(0.0)
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    into = free_name(docs, into)
    own = F.struct(key(source_col).alias("key"), words.alias("words"), liking.alias("liking"), F.xxhash64(id_col, text_col).alias("draw"))
    rows = stored(docs.select(own.alias("own")).select("own.*"), "mix-draws")
    groups = stored(rows.groupBy("key", "liking").agg(F.sum("words").alias("size")), "mix-sizes")
    targets = stored(_targets(groups, weights.select(key("source").alias("key"), "weight"), share, most), "mix-targets")
    wanted = share_out(groups.withColumn("weight", F.col("liking")).join(targets, "key"), ["key"], F.col("target"), most)
    plan = stored(groups.select("key", "liking").join(wanted.select("key", "liking", F.col("copies").alias("expected")), ["key", "liking"], "left")
                  .fillna(0.0).join(targets, "key"), "mix-plan")
    small = plan.count() <= BROADCAST_ROWS  # beyond it Spark picks the join, and splits large sources
    cuts = _cuts(rows.join(F.broadcast(plan) if small else plan, ["key", "liking"]), targets)
    name = free_name(docs, into + "_plan")
    plan = stored(plan.join(cuts, "key", "left").select(F.struct("*").alias(name)), "mix-plan")
    docs = docs.withColumn(into, own)
    mine, set_ = docs[into], plan[name]
    joined = docs.join(F.broadcast(plan) if small else plan, (mine["key"] == set_["key"]) & (mine["liking"] == set_["liking"]), "left")
    place = F.struct(_quotient(set_["expected"], mine["draw"]).alias("place"), mine["draw"].alias("draw"))
    drawn = F.exists(set_["cuts"], lambda cut: (place <= F.struct(cut["place"], cut["draw"])) & (mine["words"] <= cut["limit"]))
    copies = F.when((mine["words"] > 0) & (set_["expected"] > 0), F.floor(set_["expected"]) + F.coalesce(drawn, F.lit(False)).cast("int")).otherwise(0)
    result = F.struct(mine["words"].alias("words"), set_["source_words"].alias("source_words"), set_["target"].alias("target"), copies.cast("long").alias("copies"))
    return joined.withColumn(into, result).drop(name)
