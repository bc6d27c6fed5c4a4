"""Hard negatives against brute force, with repeated vectors, ties and unusable rows."""

from __future__ import annotations

import numpy as np
import pytest

from pricelens.llm import hard_negatives as H


def _expected(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1] and all(
        x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    found = []
    for anchor, vector, label in usable:
        if anchor not in anchors:
            continue
        whole = [int(np.floor(256 * x)) for x in vector]
        scored = sorted((-sum(a * int(np.floor(256 * x)) for a, x in zip(whole, v)), i, other)
                        for i, v, other in usable if len(v) == len(vector) and i != anchor)
        for positive, which, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            found += [(anchor, which, rank + 1, i, -positive, -score) for rank, (score, i, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize(("chunk", "block"), [(16384, 1024), (60, 7)])
def test_against_brute_force(spark, monkeypatch, chunk, block):
    monkeypatch.setattr(H, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", block)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 11)) + 0.6
    vectors[40:90] = vectors[40]
    rows = [(i, v.tolist(), int(rng.integers(4))) for i, v in enumerate(vectors)]
    rows += [(400, [1.0, 2.0], 1), (410, [2.0, 2.0], 1), (420, [1.0, 1.0], 2), (430, [0.5] * 11, None), (440, None, 1), (450, [], 1),
             (460, [None] * 11, 1), (470, [float("nan")] * 11, 1), (None, [0.5] * 11, 1), (480, [0.0] * 11, 1), (490, [-3.0] * 11, 2)]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, embedding array<double>, label int, size string")
    anchors = table.where("vec_id % 10 = 0 or vec_id is null")
    found = H.mine_hard_negatives(table.union(table.where("vec_id < 20")), anchors).collect()
    assert sorted(map(tuple, found)) == _expected(rows, set(range(0, 500, 10)))
    assert H.mine_hard_negatives(table.where("false"), anchors).count() == 0
    assert H.mine_hard_negatives(table, anchors.where("false")).count() == 0


def test_lookups_give_exact_inner_products():
    rng = np.random.default_rng(3)
    rows, anchors = rng.integers(-5000, 5000, (70, 13)), rng.integers(-5000, 5000, (9, 13))
    rows[0] = -8192
    assert np.array_equal(H.inner_products(H.bit_planes(rows), H.subset_sums(anchors)), rows @ anchors.T)
