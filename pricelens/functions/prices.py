"""Price parsing and currency expressions.

Two parsers exist because the pipeline's two tracks read raw price text differently:

* ``symbols_price``  strips known currency tokens and accepts only a plain decimal,
  so thousands separators and unknown text give null (``$1,299.00`` -> null).
* ``digits_price``   keeps only ASCII digits and dots, so ``$1,299.00`` -> 1299.0,
  ``$10 - $20`` -> 1020.0 and the sign is lost; empty, ``.`` or two dots give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import as_column

USD_TO_SAR = 3.75

# White space trimmed from both ends of a price: ASCII and Unicode spaces, no-break
# space included (\p{Z}), plus the C0 separators and NEL that Python's strip removes.
_EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DIGITS_AND_DOTS = r"[^0-9.]"
_DIGIT_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trim_edges(col: Column | str) -> Column:
    """Strip white space, no-break space included, from both ends."""
    return F.regexp_replace(as_column(col), _EDGE_SPACE, "")


def symbols_price(col: Column | str, tokens: Sequence[str]) -> Column:
    """Remove each price token, trim, and parse a plain decimal; anything else is null."""
    text = as_column(col)
    for token in tokens:
        text = F.replace(text, F.lit(token), F.lit(""))
    text = trim_edges(text)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def digits_text(col: Column | str) -> Column:
    """The raw text reduced to ASCII digits and dots."""
    return F.regexp_replace(as_column(col), _DIGITS_AND_DOTS, "")


def digits_price(col: Column | str) -> Column:
    """Keep ASCII digits and dots and read a double; empty, lone '.' or several dots give null."""
    text = digits_text(col)
    return F.when(text.rlike(_DIGIT_NUMBER), text.try_cast("double"))


def digits_price_float(col: Column | str) -> Column:
    """As ``digits_price`` but to the nearest 32-bit float."""
    text = digits_text(col)
    return F.when(text.rlike(_DIGIT_NUMBER), text.try_cast("float"))


def infer_market(raw_price: Column | str) -> Column:
    """'US' when the raw price text shows '$' or 'USD' (case-sensitive), else 'SA'."""
    raw = as_column(raw_price)
    is_us = raw.contains("$") | raw.contains("USD")
    return F.when(is_us, F.lit("US")).otherwise(F.lit("SA"))


def to_riyal(price: Column | str, market: Column | str, rate: float = USD_TO_SAR) -> Column:
    """Multiply US prices by the fixed rate; other markets are unchanged."""
    value = as_column(price).cast("double")
    return F.when(as_column(market) == "US", value * F.lit(rate)).otherwise(value)


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round half to even at ``places`` decimals, the way binary-float reports do."""
    scale = float(10 ** places)
    return F.rint(as_column(col) * F.lit(scale)) / F.lit(scale)


def round_half_up_exact(col: Column | str, places: int = 2) -> Column:
    """Round a decimal value half away from zero and return a double."""
    return F.round(as_column(col), places).cast("double")


def price_gap_columns(ksa_price: Column | str, us_price: Column | str,
                      rate: float = USD_TO_SAR) -> dict[str, Column]:
    """Riyal conversion of the US price and the gap, each rounded half to even to 2 places.

    All three are computed from unrounded inputs; the percentage is null when the
    converted US price is zero.
    """
    ksa = as_column(ksa_price)
    us_sar = as_column(us_price) * F.lit(rate)
    diff = ksa - us_sar
    percent = F.when(us_sar != 0, diff / us_sar * F.lit(100.0))
    return {
        "price_us_in_sar": round_half_even(us_sar),
        "price_diff_sar": round_half_even(diff),
        "price_diff_percent": round_half_even(percent),
    }
