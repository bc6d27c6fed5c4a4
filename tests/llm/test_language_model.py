"""The language model: exact word-frequency scores, a true distribution, and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import language_model
from pricelens.llm.language_model import CONTEXT, TRAINED, count_pairs, draw_windows, fit_attention, group_ids, score_texts


def learned(ids: np.ndarray, vocabulary: int, end: int, steps: int = 60):
    pairs, n = np.unique(np.append(end, ids[:-1]) * vocabulary + ids, return_counts=True)
    windows = np.lib.stride_tricks.sliding_window_view(np.append(np.full(CONTEXT, end), ids), TRAINED)
    return fit_attention(windows, np.bincount(ids, minlength=vocabulary), (pairs, n), end, steps)


def test_probabilities_of_the_next_id_add_up_to_one():
    ids = np.random.default_rng(1).zipf(1.5, 5000) % 90
    model = learned(ids, 100, 99)
    for before in ([], [1], [1, 2, 3], [98] * 30):
        texts = [np.array([*before, i]) for i in range(100)]
        start = model.score([np.array(before)])[0] if before else 0
        assert sum(10 ** (model.score(texts) - start)) == pytest.approx(1, abs=1e-3)


def test_windows_score_like_one_id_at_a_time():
    """Each id alone with the ids before it, by the layer that training uses, against whole texts in windows."""
    rng = np.random.default_rng(7)
    model = learned(rng.zipf(1.4, 6000) % 90, 100, 99)
    for scale in (1, 40):  # large weights too
        model.weights["out"] = model.weights["out"] * np.float32(scale)
        texts = [np.append(rng.integers(0, 99, n), 99) for n in (0, 1, 7, 15, 16, 17, 100)]
        for text, score in zip(texts, model.score(texts), strict=True):
            padded, total = np.append(np.full(CONTEXT, 99), text), 0.0
            for i, after in enumerate(text):
                place = padded[i:i + CONTEXT]
                total += model.forward(place[None])[0][0, -1, model.class_of[after]]
                total += model.pairs(place[-1:], np.array([after]), model.class_of, model.within)[0][0]
            assert score == pytest.approx(total / np.log(10), rel=1e-4)


def test_gradient_equals_small_steps():
    ids = np.random.default_rng(2).integers(0, 40, 3000)
    model = learned(ids, 50, 49, steps=5)
    part = ids[:4 * (CONTEXT + 9)].reshape(4, -1)
    classes = model.class_of[part[:, CONTEXT:]]
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    found, _ = model.gradient(part[:, :-1], classes)
    for name in ("query", "key", "value", "seen", "last", "out", "bias", "reach"):
        weight = model.weights[name].reshape(-1)
        old = weight[3]
        weight[3] = old + 1e-4
        above = model.gradient(part[:, :-1], classes)[1]
        weight[3] = old - 1e-4
        below = model.gradient(part[:, :-1], classes)[1]
        weight[3] = old
        assert found[name].reshape(-1)[3] == pytest.approx((above - below) / 2e-4, abs=1e-4)


def test_pairs_are_counted_across_partitions(spark):
    rng = np.random.default_rng(3)
    texts = [np.append(rng.integers(0, 9, n), 9).astype("<u4") for n in (0, 1, 50, 400)]
    want = Counter((a, b) for t in texts for a, b in zip([9, *t.tolist()], t.tolist()))
    rows = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "ids binary").repartition(3)
    assert {divmod(r.pair, 10): r.n for r in count_pairs(rows, 10, 9).collect()} == want


def test_held_out_texts(spark, word_vocabulary):
    """Made up: words that mostly follow in a fixed order, so context tells more than frequency."""
    rng = random.Random(6)
    words = [a + b for a in ("ba", "ko", "ti", "mu", "re") for b in ("lan", "dor", "vex", "pim", "sul")]
    rows = []
    for i in range(300):
        at, text = rng.randrange(25), []
        for _ in range(rng.randint(20, 120)):
            at = (at * 7 + 3) % 25 if rng.random() < 0.9 else rng.randrange(25)
            text.append(words[at])
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") % 5 != 1, word_vocabulary, 49407, steps=150).where("id % 5 = 1").collect()
    assert len(found) == 60
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)


def test_windows_come_from_any_place(spark):
    """Made up: each id stands at one place of two long texts."""
    texts = [np.arange(n, n + 5000).astype("<u4") for n in (0, 5000)]
    rows = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "ids binary")
    windows = draw_windows(rows, 0.05, 10_000)
    assert 350 < len(windows) < 650
    assert np.histogram(windows[:, -1], 10, (0, 10_000))[0].min() > 15


def test_classes_follow_all_counted_pairs():
    """Ids that follow the same id share a class, however rare they are."""
    counts = np.zeros(400, int)
    counts[:2], counts[2:202], counts[202:402] = 1000, 5, 5
    keys = np.append(np.arange(2, 202), 400 + np.arange(202, 400))
    classes = group_ids(counts, keys, np.full(len(keys), 5))
    assert not set(classes[2:202]) & set(classes[202:])


def test_rare_pairs_count_as_much_as_frequent_ones(spark, word_vocabulary, monkeypatch):
    """Made up: random words, scored with all pairs sent to the executors and with most of them joined."""
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["red", "green", "blue", "stone", "river", "cloud", "lamp"], k=30))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = []
    for frequent in (8_000_000, 40):
        monkeypatch.setattr(language_model, "FREQUENT_PAIRS", frequent)
        found = score_texts(docs, F.col("doc_id") % 5 != 1, word_vocabulary, 49407, steps=5).collect()
        scores.append([r.score for r in sorted(found, key=lambda r: r.id)])
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_odd_rows(odd_docs, no_docs, word_vocabulary):
    docs = odd_docs
    rows = {r.id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1, word_vocabulary, 49407, steps=5).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, ws in split.items() if i is not None and i % 5 != 1 for w in ws)
    total = counts.total()
    assert rows.keys() == texts.keys()
    for i, ws in split.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert rows[i].base_score == pytest.approx(base)
        assert math.isfinite(rows[i].score) and rows[i].score < 0
    assert score_texts(no_docs, F.lit(True), word_vocabulary, 49407, steps=5).count() == 0
