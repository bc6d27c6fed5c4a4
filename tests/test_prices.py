"""Price parsing and currency expressions on hand-made price texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.functions import prices as P

RLM = "‏"
TOKENS = [RLM, "ريال", "$", "USD"]

# (raw text, symbol parser, digits parser, market from text)
CASES = [
    ("$999.99", 999.99, 999.99, "US"),
    ("$1,299.00", None, 1299.0, "US"),
    ("USD 45", 45.0, 45.0, "US"),
    (f"{RLM}899 ريال", 899.0, 899.0, "SA"),
    ("SAR 899.00", None, 899.0, "SA"),
    ("899.00 ر.س", None, None, "SA"),
    ("ر.س 899", None, 0.899, "SA"),
    ("$10 - $20", None, 1020.0, "US"),
    ("-5", -5.0, 5.0, "SA"),
    ("١٢٩٩", None, None, "SA"),
    (".", None, None, "SA"),
    ("  12.5  ", 12.5, 12.5, "SA"),
    ("Currently unavailable", None, None, "SA"),
    ("usd 7", None, 7.0, "SA"),
    (None, None, None, "SA"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, raw string")
    rows = df.select("i", P.symbols_price("raw", TOKENS).alias("sym"), P.digits_price("raw").alias("dig"),
                     P.digits_price_float("raw").alias("flt"), P.infer_market("raw").alias("market")).collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_price_parsers(parsed, i):
    raw, sym, dig, market = CASES[i]
    row = parsed[i]
    assert row["sym"] == sym, raw
    assert row["dig"] == dig, raw
    assert row["market"] == market, raw


def test_float_parse_keeps_single_precision(parsed):
    assert parsed[0]["flt"] == pytest.approx(999.989990234375, abs=0)


def test_riyal_conversion_and_gap(spark):
    df = spark.createDataFrame([(4199.0, 999.0), (100.0, 0.0)], "ksa double, us double")
    row, zero = df.select(*[c.alias(k) for k, c in P.price_gap_columns("ksa", "us").items()]).collect()
    assert row["price_us_in_sar"] == 3746.25
    assert row["price_diff_sar"] == 452.75
    assert row["price_diff_percent"] == 12.09
    assert zero["price_diff_percent"] is None


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (-0.125,), (2.5,)], "x double")
    got = [r[0] for r in df.select(P.round_half_even("x")).collect()]
    assert got == [0.12, 0.14, -0.12, 2.5]


def test_to_riyal_only_converts_us(spark):
    df = spark.createDataFrame([(10.0, "US"), (10.0, "SA")], "p double, m string")
    assert [r[0] for r in df.select(P.to_riyal("p", "m")).collect()] == [37.5, 10.0]
    assert F is not None
