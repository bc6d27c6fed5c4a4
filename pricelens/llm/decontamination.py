"""Benchmark passages in documents, found even when their numbers, names or units were changed.

Both sides are written as templates: numbers, units after a number and names within a sentence
become typed placeholders, case and punctuation go. Windows of five words are hashed and
joined, as templates and as plain words: what counts as a name depends on the punctuation
and case around it, which a copy can lack. Each match lines the document up with the item;
there, words are compared one by one in both forms. Changed values must map to each other one
to one, so that "3 apples and 3 pears" matches "7 apples and 7 pears" but not "7 apples and 8
pears"; one that doesn't counts as another word and spoils only the windows that hold it.

Only DataFrame functions are used. Windows of the documents start at every few words,
windows of the items at every word, which is enough to meet every long match.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Share of an item's windows that a document must hold.
COVERAGE = 0.8
#: Windows of benchmark items sent to all executors at once; more items take more passes.
BLOCK_WINDOWS = 400_000
#: Matched windows can lie this far apart in a match of the required coverage.
LONGEST_STEP = 4

NUMBER = r"(?<![\p{L}\d])\d+(?:[.,]\d+)*"
UNITS = "km/h|km|cm|mm|kg|mg|ml|mph|ft|lbs?|oz|m|g|l|h|s|min|hours?|minutes?|seconds?|days?|metres?|meters?|miles?|dollars?|euros?|percent"
NAME = r"(?<=[^.!?\s]\s)\p{Lu}\p{Ll}+"
PUNCTUATION = ".,;:!?\"'()[]{}*`´’“”«»…"


def _words(text: Column) -> Column:
    plain = F.lower(F.translate(text, PUNCTUATION, ""))
    return F.filter(F.split(plain, r"\s+"), lambda w: w != "")


def template_words(text: Column) -> Column:
    """The text's words with typed placeholders, one for one with ``_words``."""
    text = F.regexp_replace(text, NAME, "⟨name⟩")
    text = F.regexp_replace(text, rf"(?<=\d\s?)(?:{UNITS})\b", "⟨unit⟩")
    return _words(F.regexp_replace(text, NUMBER, "⟨number⟩"))


def _window_hashes(template: Column, plain: Column, step: int) -> Column:
    """Two hashes for each window that starts at every ``step``-th word: of its template and of its plain words.

    The second is null where both are equal, and the first where all words are
    placeholders: five numbers in a row say nothing unless they are the same numbers. A shorter text is one window.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size(template) - WINDOW, F.lit(0)), F.lit(step))

    def both(i: Column) -> Column:
        typed, raw = F.slice(template, i + 1, WINDOW), F.slice(plain, i + 1, WINDOW)
        telling = (typed == raw) | F.exists(typed, lambda w: ~w.contains("⟨"))
        return F.array(F.when(telling, F.xxhash64(typed)), F.when(typed != raw, F.xxhash64(raw)))

    return F.flatten(F.transform(starts, both))


def _run_ends(hashes: Column) -> Column:
    """The hashes without those that equal the windows before and after them in the same form.

    In a long run of equal words, or of words that keep coming in turn, the first and the last
    window line the document up with an item; those between would only match the same words again.
    """
    return _with(hashes, lambda all_: F.transform(all_, lambda h, i: F.when(
        ~(h.eqNullSafe(F.get(all_, i - 2)) & h.eqNullSafe(F.get(all_, i + 2))), h)))


def _places() -> Column:
    return F.sequence(F.lit(0), F.size("item_words") - 1)


def _at(words: str, i: Column) -> Column:
    """The document's word that the alignment puts beside the item's word ``i``; null outside the document."""
    return F.get(F.col(words), i + F.col("shift"))


def _same_word(i: Column) -> Column:
    return _at("doc_raw", i).eqNullSafe(F.col("item_raw")[i])


def _matched(fits: Column) -> Column:
    """The item's window starts whose words all fit."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("item_words") - WINDOW, F.lit(0)))
    return F.filter(starts, lambda q: ~F.array_contains(F.slice(fits, q + 1, WINDOW), F.lit(False)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _consistent(i: Column, pairs: Column) -> Column:
    """Whether the item's value at ``i`` stands for one value of the document everywhere, and the other way round."""
    return ~F.exists(pairs, lambda p: (p["item"] == F.col("item_raw")[i]) != p["doc"].eqNullSafe(_at("doc_raw", i)))


def _value_pairs(matched: Column) -> Column:
    """What stands at the placeholders of the matched windows: distinct pairs of ``item`` and ``doc``."""
    slots = F.filter(_places(), lambda i: F.col("item_words")[i].contains("⟨")
                     & F.exists(matched, lambda q: (q <= i) & (i < q + WINDOW)))
    return F.array_distinct(F.transform(slots, lambda i: F.struct(
        F.col("item_raw")[i].alias("item"), _at("doc_raw", i).alias("doc"))))


def _find(docs: DataFrame, items: DataFrame, step: int) -> DataFrame:
    """Matches of one block of items.

    The outer form of explode keeps the optimizer from adding a filter on the windows' number,
    which would compute every document's template a second time.
    """
    hashes = _window_hashes(F.col("item_words"), F.col("item_raw"), 1)
    windows = (items.select("item_id", F.posexplode_outer(hashes).alias("q", "hash"))
               .select("item_id", F.shiftright("q", 1).alias("q"), "hash"))
    hits = (docs.select("doc_id", "doc_raw", "doc_words", F.posexplode_outer("hashes").alias("p", "hash"))
            .join(F.broadcast(windows), "hash").join(F.broadcast(items), "item_id")
            .withColumn("shift", F.shiftright("p", 1) * step - F.col("q")))
    same_size = (F.size("item_words") >= WINDOW) | (F.size("doc_words") == F.size("item_words"))
    fits = F.transform(_places(), lambda i: _same_word(i) | _at("doc_words", i).eqNullSafe(F.col("item_words")[i]))
    matched = _with(fits, lambda fit: _with(_value_pairs(_matched(fit)), lambda pairs: F.when(same_size, _matched(
        F.transform(_places(), lambda i: fit[i] & (_same_word(i) | _consistent(i, pairs)))))))
    covered = F.size(F.array_distinct(F.flatten(F.collect_set("matched"))))
    return (hits.select("doc_id", "item_id", "item_windows", matched.alias("matched")).groupBy("doc_id", "item_id")
            .agg((covered / F.first("item_windows")).alias("coverage")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                       item_text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with the ``coverage`` of the item's windows, if it is 0.8 or more.

    Texts without words, null ones included, match nothing. Items of fewer than five words
    match only documents of the same words. Rows with equal ids count as one document (or item).
    """
    text = F.col(item_text_col)
    items = (benchmark.select(F.col(item_id_col).alias("item_id"), template_words(text).alias("item_words"),
                              _words(text).alias("item_raw"))
             .where(F.size("item_words") > 0)
             .withColumn("item_windows", F.greatest(F.size("item_words") - WINDOW + 1, F.lit(1))))
    known = items.agg(F.min("item_windows").alias("least"), F.sum("item_windows").alias("total")).first()
    step = min(LONGEST_STEP, known.least or 1)
    blocks = 1 + 2 * (known.total or 0) // BLOCK_WINDOWS  # a window can have two hashes
    words = (docs.select(F.col(id_col).alias("doc_id"), _words(F.col(text_col)).alias("doc_raw"),
                         template_words(F.col(text_col)).alias("doc_words"))
             .withColumn("hashes", _run_ends(_window_hashes(F.col("doc_words"), F.col("doc_raw"), step))))
    found = [_find(words, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), step) for b in range(blocks)]
    return reduce(DataFrame.union, found).where(F.col("coverage") >= COVERAGE)
