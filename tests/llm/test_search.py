"""Vector search against brute force, and benchmark passages with changed values."""

from __future__ import annotations

import random

import numpy as np

from pricelens.llm.decontamination import find_contamination
from pricelens.llm.neighbours import nearest_neighbours

ITEM = "A farmer has 12 apples and 12 pears and gives 5 apples to Maria before the market opens in the morning"


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[200:260] = vectors[200]  # a group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    assert found.keys() == set(range(0, 1500, 20))
    right = 0
    for query, hits in found.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -np.round(scores, 9))) if i != query][:20]
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, 21))
        assert np.allclose([h[2] for h in hits], [scores[h[1]] for h in hits])
        right += len(set(order) & {h[1] for h in hits})
    assert right >= 0.95 * 20 * len(found)
    assert nearest_neighbours(table.where("false"), table, k=20).count() == 0
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few, k=20).count() == 6


def test_changed_values_are_found_only_if_consistent(spark):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "Short item")], "item_id long, text string")
    before, after = "Some words come first, as in any text. ", " And the text goes on for a while after it."
    texts = {
        1: before + ITEM + after,
        2: before + ITEM.replace("12", "31").replace("5", "7").replace("Maria", "Olga") + after,
        3: before + ITEM.replace("12 pears", "13 pears") + after,  # one value became two
        4: before + after, 5: None, 6: "", 7: "short item!", 8: "a short item among other words",
        9: ITEM.upper() + " " + "word " * 20000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (7, 4), (9, 1)}
    assert find_contamination(docs.where("false"), items).count() == 0
    assert find_contamination(docs, items.where("false")).count() == 0


def test_copies_without_punctuation_or_case_are_found(spark):
    """Made up: every sentence begins with a word that looks like a name once the full stop before it is gone."""
    item = ("The baker rises early. Bread needs time. Flour comes from Anna and water from the well. Guests wait outside. "
            "Later the shop closes. Nobody is hungry.")
    bare = item.replace(".", "")
    texts = [item, bare, item.replace(".", ","), item.upper(), item.lower(), bare.replace("Anna", "Olga"), "The baker sleeps. " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.coverage for r in found} == dict.fromkeys(range(6), 1.0)


def test_one_inconsistent_value_spoils_only_its_windows(spark):
    """Made up: a long passage names a number twice, and copies change one of the two."""
    words = [a + b for a in ("lo", "mer", "tas", "vin", "qua", "sil", "dro") for b in ("na", "ter", "mi", "pol", "gre", "shu", "ka")]
    item = " ".join([*words[:20], "12", *words[20:40], "12", *words[40:]])
    texts = [item.replace("12", "13", 1), item.replace("12", "31", 1).replace("12", "32"), item.replace("12", "31")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.coverage * 47) for r in found} == {0: 42, 2: 47}


def test_tables_of_numbers(spark):
    """Made up: long tables of numbers, one number repeated, and items that list numbers."""
    rng = random.Random(6)
    def numbers(n: int) -> str:
        return " ".join(str(rng.randrange(10 ** 6)) for _ in range(n))
    items = [(i, numbers(60) if i % 2 else f"The values of series {i} are {numbers(50)} in all") for i in range(40)] + [(99, "0 " * 80)]
    tables = [numbers(10_000) for _ in range(30)] + ["0 " * 10_000, "1 0 " * 10_000]
    tables[3] += " " + items[1][1] + " " + numbers(500)
    tables[4] += " " + items[2][1] + " end"
    docs = spark.createDataFrame(list(enumerate(tables)), "doc_id long, text string").repartition(4)
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == (
        {(3, 1, 1.0), (30, 99, 1.0)} | {(4, i, 1.0) for i in range(0, 40, 2)})  # the series differ in their numbers only


def test_coverage_against_brute_force(spark):
    """Items copied into other words, with some words replaced; every window of an item is looked up one by one."""
    rng = random.Random(9)
    words = [a + b for a in ("lo", "mer", "tas", "vin", "qua") for b in ("na", "ter", "mi", "pol", "gre", "shu")]
    items = {i: rng.choices(words, k=rng.choice([5, 9, 30, 120])) for i in range(12)}
    docs = {}
    for d in range(80):
        item = list(items[d % 12])
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            item[rng.randrange(len(item))] = "other"
        docs[d] = rng.choices(words, k=rng.randrange(40)) + item + rng.choices(words, k=rng.randrange(40))

    def windows(text: list[str]) -> list[tuple]:
        return [tuple(text[i:i + 5]) for i in range(len(text) - 4)]

    expected = {}
    for d, text in docs.items():
        held = set(windows(text))
        for i, item in items.items():
            coverage = sum(w in held for w in windows(item)) / len(windows(item))
            if coverage >= 0.8:
                expected[d, i] = round(coverage, 9)
    found = find_contamination(
        spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.coverage, 9) for r in found} == expected
