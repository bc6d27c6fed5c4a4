"""The corpus pipeline on made-up documents: what goes, what stays, and in what form."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm import simhash
from pricelens.llm.tables import stored

ITEM = "A farmer has 12 apples and 12 pears and gives 5 apples to Maria before the market opens in the morning"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made up: plain texts, insults in every tenth, a copy, a benchmark item, an address, and odd rows."""
    rng, folder = random.Random(12), tmp_path_factory.mktemp("corpus")
    plain = [a + b for a in ("lo", "mer", "tas", "vin", "qua", "sil", "dro") for b in ("na", "ter", "mi", "pol", "gre", "shu")]
    texts: dict = {}
    for i in range(300):
        words = rng.choices(plain, k=60)
        if i % 10 == 0:
            for _ in range(8):
                words.insert(rng.randrange(60), rng.choice(["grumbold", "snarfle", "blackwit"]))
        texts[i] = " ".join(words)
    texts |= {1000: texts[1], 1001: texts[2] + " " + ITEM, 1002: texts[3] + " write to ann@example.org now", 1003: None, 1004: ""}
    rows = [(i, t, "en", "web", None if t is None else len(t), "extra") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage(spark, tables, word_vocabulary):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    every = {r.doc_id for r in docs.collect()}

    def left(name: str) -> set:
        kept = stages[name](spark, docs, tables)
        assert kept.columns == docs.columns
        return every - {r.doc_id for r in kept.select("doc_id").collect()}

    assert left("toxicity") == set(range(0, 300, 10))
    assert left("near duplicates") == {1000, 1004}
    assert left("decontamination") == {1001}
    assert left("personal data") == set()
    masked = stages["personal data"](spark, docs, tables).where("doc_id = 1002").first()
    assert masked.text.endswith(" write to <email> now") and masked.n_chars == len(masked.text)


def test_near_duplicates_are_linked_without_a_broadcast(spark, tables, monkeypatch):
    plans = {}

    def kept(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(simhash, "stored", kept)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    corpus_pipeline.drop_near_duplicates(spark, docs, tables)
    joins = [line for line in plans["fingerprint-links"].splitlines() if "Join [cell#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_whole_run(spark, tables, word_vocabulary):
    pieces = corpus_pipeline.run(spark, tables)
    want = {i for i in range(300) if i % 10} | {1002, 1003}
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == want
    ends = pieces.groupBy("sequence_id").agg(F.sum(F.octet_length("ids") / 4).alias("n")).orderBy("sequence_id").collect()
    assert all(r.n == 4096 for r in ends[:-1])
