"""The training mix: shares of the sources, limits on copies, and sampling odds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pricelens.llm.source_mixing import mix_sources


def _targets(sizes: dict, weights: dict, most: float) -> dict:
    """Share all words by weight; what a source can't give goes to the others, until none is above its limit."""
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = {s: rest * weights[s] / sum(weights[t] for t in sizes if t not in capped) for s in sizes if s not in capped}
        above = {s for s, t in free.items() if t > most * sizes[s]}
        if not above:
            return free | {s: most * sizes[s] for s in capped}
        capped |= above


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, "word\t" * rng.choice([3, 20, 50, 300]) + "end", rng.choice(["a"] * 12 + ["b", "c", "d", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "b"), (5002, " \n", "c"), (None, "no id", "a"), (5003, "w " * 40000, "a"), (5004, "", "only empty")]
    return spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, source string, mix double").repartition(5).cache()


def test_shares_and_limits(spark, docs):
    weights = {"a": 1.0, "b": 9.0, "c": 2.0, "d": 0.5, None: 3.0, "only empty": 7.0}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    found = mix_sources(docs, table)
    assert found.columns == [*docs.columns, "mix_"]
    rows = found.select("doc_id", "source", "mix_.*").collect()
    assert len(rows) == docs.count()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.words
        taken[r.source] = taken.get(r.source, 0) + r.words * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3 and (r.words or not r.copies)
    assert all(r.source_words == sizes[r.source] for r in rows)
    expected = _targets({s: n for s, n in sizes.items() if n}, weights, 3.0)
    for source, target in targets.items():
        assert target == pytest.approx(expected.get(source, 0.0))
        assert abs(taken[source] - target) <= 4
    again = mix_sources(docs.repartition(2), table).select("doc_id", "source", "mix_.*").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_odds_follow_the_preference(spark, docs):
    """Documents of one length: a preferred one is drawn about four times as often, a refused one never."""
    alike = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.lit("s").alias("source"),
                                     F.element_at(F.array(F.lit(1.0), F.lit(4.0), F.lit(0.0), F.lit(None)), (F.col("id") % 4 + 1).cast("int")).alias("liked"))
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mixed = mix_sources(alike, weights, share=0.3, preference=F.col("liked"))
    taken = {r.liked: r.n for r in mixed.groupBy("liked").agg(F.sum("mix.copies").alias("n")).collect()}
    assert sum(taken.values()) == 2400 and taken[0.0] == 0
    assert taken[4.0] == pytest.approx(1600, rel=0.06) and taken[1.0] == pytest.approx(400, rel=0.2)
    assert mix_sources(docs.where("false"), weights).count() == 0
    assert mix_sources(docs, weights.where("false")).agg(F.sum("mix_.copies")).first()[0] == 0
