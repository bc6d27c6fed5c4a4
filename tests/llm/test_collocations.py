"""Phrase mining against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pricelens.llm import collocations as C


def _expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"][()] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang, c in counts.items():
        frequent = {p: n for p, n in c.items() if len(p) > 1 and n >= least}
        rows = []
        for p, a in frequent.items():
            if any(n >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, n in frequent.items()):
                continue
            score, k = min((1000 * a * c[()] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, c[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.mark.parametrize("part_bytes", [16_000_000, 500])
def test_against_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(C, "PART_BYTES", part_bytes)
    rng = random.Random(4)
    words = ["New", "york", "Ünï", "the", "THE", "é", "x y", "\x1c", "a\0b", "日本", "of", "état", "ÉTAT"]
    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n", "\x0b"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)) + " in New York City today" * (i % 3), rng.choice(["en", "fr", None])) for i in range(150)]
    rows += [(900, None, "en"), (901, "", "en"), (902, " . ", "xx"), (903, "no end " * 3000, "en"), (None, "of the of the", "en")]
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "doc_id long, text string, lang string, prefix string, n int").repartition(3)
    for least, top in ((8, 2000), (4, 20)):
        assert sorted(map(tuple, C.mine_collocations(docs, least, top).collect())) == _expected(rows, least, top)
    assert C.mine_collocations(docs.where("false")).count() == 0
    assert C.mine_collocations(docs, least=10 ** 6).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    """Made-up counts: the product of phrase count and corpus size passes 64 bits."""
    a, total, left, right = 3 * 10 ** 12 + 1, 9 * 10 ** 14 + 7, 10 ** 13 + 3, 7 * 10 ** 12 + 9
    row = spark.createDataFrame([(a, total, left, right)], "a long, total long, l long, r long").select(C.chance_ratio()).first()
    assert row[0] == 1000 * a * total // (left * right)
