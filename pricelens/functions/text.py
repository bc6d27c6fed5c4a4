"""Title rules compiled into native expressions.

Every rule list is ordered; the first rule that matches wins, and translations are
applied one after the other, so the order of the list is part of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.columns import as_column


def first_substring_label(col: Column | str, rules: Sequence[tuple[str, str | None]],
                          default: str = "Other") -> Column:
    """Label of the first rule whose pattern occurs in the lower-cased text, else ``default``.

    A null text gives ``default``. Patterns are compared as given, so Arabic spellings
    that differ by one letter are different rules. A rule without a label is incomplete
    and is skipped.
    """
    text = F.lower(as_column(col))
    expr = None
    for pattern, label in rules:
        if label is None:
            continue
        cond = text.contains(F.lit(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def classify_category(col: Column | str, rules: Sequence[tuple[str, str | None]]) -> Column:
    """Device category from ordered substring rules; 'Other' when none matches."""
    return first_substring_label(col, rules, "Other")


def classify_brand(col: Column | str, rules: Sequence[tuple[str, str | None]]) -> Column:
    """Canonical brand from ordered substring rules; 'Other' when none matches."""
    return first_substring_label(col, rules, "Other")


def match_known_brand(col: Column | str, brands: Sequence[tuple[str, str | None]]) -> Column:
    """First listed brand found case-insensitively, returned as spelled in the list.

    A null title gives 'Unknown'; a title without a listed brand gives 'Other'.
    """
    title = as_column(col)
    lowered = F.lower(title)
    expr = F.when(title.isNull(), F.lit("Unknown"))
    for pattern, label in brands:
        expr = expr.when(lowered.contains(F.lower(F.lit(pattern))), F.lit(label or pattern))
    return expr.otherwise(F.lit("Other"))


def normalize_title(col: Column | str, translations: Sequence[tuple[str, str | None]]) -> Column:
    """Lower-case (null gives '') and apply each translation in order, replacing every occurrence."""
    text = F.lower(F.coalesce(as_column(col), F.lit("")))
    for pattern, replacement in translations:
        text = F.replace(text, F.lit(pattern), F.lit(replacement or ""))
    return text


def title_tokens(col: Column | str, translations: Sequence[tuple[str, str | None]],
                 stop_words: Sequence[str], min_len: int = 2) -> Column:
    """The token set the matcher compares: sorted distinct ASCII alphanumeric runs.

    Stop words and tokens shorter than ``min_len`` are dropped; a title without tokens
    gives an empty array, never null.
    """
    normalized = normalize_title(col, translations)
    runs = F.regexp_extract_all(normalized, F.lit("[a-z0-9]+"), 0)
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    kept = F.filter(runs, lambda t: (F.length(t) >= min_len) & ~F.array_contains(stops, t))
    return F.array_sort(F.array_distinct(kept))


def key_title(col: Column | str) -> Column:
    """Trimmed, lower-cased title with runs of white space collapsed to one space."""
    from pricelens.functions.prices import trim_edges

    collapsed = F.regexp_replace(F.lower(as_column(col)), r"[\s\p{Z}]+", " ")
    return trim_edges(collapsed)


def contains_arabic(col: Column | str) -> Column:
    """True when the text holds at least one code point in U+0600..U+06FF."""
    return as_column(col).rlike(r"[\x{0600}-\x{06FF}]")
