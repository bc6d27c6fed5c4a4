"""Title rules: classification, known brands, normalization and token sets."""

from __future__ import annotations

import pytest

from pricelens.functions import text as TX
from pricelens.rules import RuleBook
from pricelens.sources.tables import read_table


@pytest.fixture(scope="module")
def rules(spark, tiny):
    return RuleBook.from_frame(read_table(spark, tiny, "title_rules"))


# (title, category, brand, known brand, sorted tokens)
CASES = [
    ("Apple iPhone 15 Pro 128GB", "Phone", "Apple", "Apple", ["128gb", "15", "apple", "iphone", "pro"]),
    ("أبل ايباد اير 11 بوصة", "Ipad", "Apple", "Other", ["11", "air", "apple", "inch", "ipad"]),
    ("سامسونج جالكسي تاب S9 128 جيجابايت", "Other", "Samsung", "Other",
     ["128", "galaxy", "gb", "s9", "samsung", "tab"]),
    ("MacBook Air 13", "Laptop", "Other", "MacBook", ["13", "air", "macbook"]),
    ("Dell Laptop with Touchpad", "Laptop", "Dell", "HP", ["dell", "laptop", "touchpad"]),
    ("Huawei Headphones", "Phone", "Other", "Huawei", ["headphones", "huawei"]),
    ("Case for iPad 9", "Ipad", "Other", "Other", ["ipad"]),
    ("كابل", "Other", "Other", "Other", ["apple"]),
    (None, "Other", "Other", "Unknown", []),
]


@pytest.fixture(scope="module")
def tagged(spark, rules):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, title string")
    out = df.select(
        "i", TX.classify_category("title", rules.pairs("category")).alias("category"),
        TX.classify_brand("title", rules.pairs("brand")).alias("brand"),
        TX.match_known_brand("title", rules.pairs("known_brand")).alias("known"),
        TX.title_tokens("title", rules.pairs("translation"), rules.patterns("stop_word")).alias("tokens"),
        TX.normalize_title("title", rules.pairs("translation")).alias("normalized"))
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_title_rules(tagged, i):
    title, category, brand, known, tokens = CASES[i]
    row = tagged[i]
    assert row["category"] == category, title
    assert row["brand"] == brand, title
    assert row["known"] == known, title
    assert row["tokens"] == tokens, title


def test_translation_order_and_null(tagged):
    assert tagged[7]["normalized"] == "كapple"
    assert tagged[8]["normalized"] == ""


def test_case_of_english_letters_does_not_change_classes(spark, rules):
    df = spark.createDataFrame([("Samsung GALAXY Tab",), ("samsung galaxy tab",), ("SAMSUNG galaxy TAB",)], "t string")
    rows = df.select(TX.classify_brand("t", rules.pairs("brand")).alias("b"),
                     TX.classify_category("t", rules.pairs("category")).alias("c")).collect()
    assert len({(r.b, r.c) for r in rows}) == 1


def test_key_title_collapses_space(spark):
    df = spark.createDataFrame([("  Apple  iPhone   15 ",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(TX.key_title("t")).collect()] == ["apple iphone 15", "", None]
