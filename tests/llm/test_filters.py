"""Fingerprint groups against brute force, toxicity by held-out accuracy."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from pricelens.llm.simhash import close_pairs, fingerprint, near_duplicate_groups
from pricelens.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity, words_of


def test_fingerprint_of_one_run_is_its_hash(spark):
    text = "One two THREE"
    want = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()[0]
    assert fingerprint(text, 3) == want
    assert fingerprint(" \n", 3) == 0
    assert fingerprint("one  two", 3) == spark.range(1).select(F.xxhash64(F.lit("one two"))).first()[0]


def test_close_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    bits = {0, -1, 1, 3, 7, 1 << 62}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(4):
            bits.add((base := base ^ (1 << rng.randrange(64))) - (1 << 63))
    want = {(a, b) for a, b in itertools.combinations(sorted(bits), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    found = close_pairs(spark.createDataFrame([(b,) for b in bits], "bits long"))
    assert {tuple(r) for r in found.collect()} == want


def test_filed_fingerprints_are_never_broadcast(spark):
    plan = close_pairs(spark.range(1000).withColumnRenamed("id", "bits"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_odd_rows(odd_docs, no_docs):
    rows = near_duplicate_groups(odd_docs, 3, 2).collect()
    assert len(rows) == odd_docs.count()
    group = {r.id: r.component for r in rows}
    assert group[0] == group[1] == group[2] == group[3] == 0  # no words: one shared fingerprint
    assert group[17] == group[18] == 17
    assert group[5] == 5
    assert near_duplicate_groups(no_docs, 3, 2).count() == 0


def test_passages_equal_brute_force():
    """Each maximal passage beats all its parts, and the best one is the best of all segments."""
    rng = random.Random(4)
    model = ToxicityModel({"bad": 2.0, "worse": 3.5})
    for _ in range(200):
        words = rng.choices(["bad", "worse", "fine"], [1, 1, 30], k=rng.randint(1, 120))
        gains = [model.weights.get(w, -0.1) for w in words]
        best = max((sum(gains[a:b]) for a, b in itertools.combinations(range(len(words) + 1), 2)), default=0)
        found = model.passages(words)
        assert abs(max((s for *_, s in found), default=0) - max(best, 0)) < 1e-9
        for a, b, score in found:
            assert abs(sum(gains[a:b + 1]) - score) < 1e-9
        assert all(x[1] < y[0] for x, y in itertools.pairwise(found))


def test_toxicity_on_held_out_documents(spark):
    """Made up: plain words everywhere, three insults in toxic texts only."""
    rng = random.Random(5)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(plain, k=rng.randint(20, 300))
        if i % 5 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["Grumbold!", "snarfle,", "blackwit"]))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs, docs.where("doc_id < 400"))
    assert {"grumbold", "snarfle", "blackwit"} <= set(model.weights)
    scored = score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.toxicity.score >= 0.5) == bool(r.toxic) for r in scored) >= 0.98 * len(scored)


def test_toxicity_of_odd_rows(odd_docs, no_docs, spark):
    model = ToxicityModel({"same": 4.0})
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    score = {r.doc_id: r.toxicity.score for r in rows}
    assert score[17] == score[18] > score[0] == score[1]
    assert score_toxicity(no_docs, model).count() == 0
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, toxic int")
    assert learn_toxicity(odd_docs, labels).weights == {}
    assert words_of("Grr! (a*b)") == ["grr", "a", "b"]
