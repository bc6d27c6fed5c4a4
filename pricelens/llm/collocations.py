"""Phrases whose words stand together far more often than their parts would by chance.

Counting uses stripes: every prefix of words keys a counter of the words that follow it. A
task counts the stripes of its texts, and Spark merges equal prefixes by adding the counters
entry by entry. A merged stripe tells all that scoring needs: its entries are the counts of the
prefix's extensions, the entry of the empty word is the total, and its largest entry shows
whether a longer phrase covers the prefix. Merged stripes stay one row an entry, so that no
prefix, however common, has to fit one task.

Stripes are counted for one phrase length after another. A phrase can only be frequent if both
phrases that are one word shorter are, so each pass counts just the words that continue a
frequent phrase of the pass before. Tasks know those by a bitmap of a fixed size; where two
phrases share a bit, some rare ones are counted too, and the merged counts drop them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import stored
from pricelens.session import checkpoint_root

MAX_WORDS = 5
#: Bits of the bitmap that tells frequent phrases from rare ones: 16 MB, whatever the corpus.
FILTER_BITS = 2 ** 27
#: Bytes of text that a task counts at once; stripes of one part are merged before they leave the task.
PART_BYTES = 16_000_000
#: Entries of the stripes that leave a task in one row.
BLOCK_ENTRIES = 5000

#: UTF-8 never holds this byte, so it can mark the end of a piece.
_END = b"\xff"
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + _END * 10)
_BITMAP_BITS = 32768


def _parts(texts: list[bytes]) -> Iterator[bytes]:
    """The texts with folded letters and a marker after every piece, in parts that end with a piece."""
    data = _END.join(texts).translate(_FOLDED)
    begin = 0
    while begin < len(data):
        end = data.find(_END, begin + PART_BYTES)
        end = len(data) if end < 0 else end
        yield data[begin:end]
        begin = end


def _words(part: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of a part, and the place among them of each word and marker in turn."""
    spaced = part.replace(_END, b" \xff ")
    offsets = pa.py_buffer(np.array([0, len(spaced)], np.int32))
    split = pc.ascii_split_whitespace(pa.StringArray.from_buffers(1, offsets, pa.py_buffer(spaced))).flatten().dictionary_encode()
    return np.array(split.dictionary.view(pa.binary()).to_pylist(), object), split.indices.to_numpy().astype(np.int64)


def _known(bitmap: np.ndarray, language: str, words: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """Whether a phrase of ``length`` words that may be frequent begins at each place."""
    count = max(0, len(words) - length + 1)
    mixed = np.full(count, xxhash.xxh64_intdigest(language.encode(), 42), np.uint64)
    for i in range(length):
        mixed = (mixed << np.uint64(5) | mixed >> np.uint64(59)) ^ hashes[words[i:i + count]]
    bit = mixed % np.uint64(FILTER_BITS)
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def count_stripes(language: str, part: bytes, length: int, bitmap: np.ndarray | None) -> pa.RecordBatch:
    """Stripes of the prefixes of ``length - 1`` words in a part of the texts, many in a row."""
    spelled, words = _words(part)
    real = np.array([w not in (b"", _END) for w in spelled], bool)[words]
    places = max(0, len(words) - length + 1)
    starts = real[:places].copy()
    for i in range(1, length):
        starts &= real[i:i + places]
    if length > 1:
        hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in spelled], np.uint64)
        known = _known(bitmap, language, words, hashes, length - 1)
        starts &= known[:-1] & known[1:]
    starts = np.flatnonzero(starts)
    if length == 1:
        prefix, prefixes = np.zeros(len(starts), np.int64), np.array([b""], object)
    else:
        prefix, prefixes = words[starts], spelled
        for i in range(1, length - 1):
            _, first, prefix = np.unique(prefix * len(spelled) + words[starts + i], return_index=True, return_inverse=True)
        if length > 2:
            prefixes = np.array([b" ".join(spelled[words[s:s + length - 1]]) for s in starts[first]], object)
    pairs, counts = np.unique(prefix * len(spelled) + words[starts + length - 1], return_counts=True)
    key, following = np.divmod(pairs, len(spelled))
    begins = np.flatnonzero(np.diff(key, prepend=-1))
    following = spelled[following]
    if length == 1 and len(starts):  # the total of the empty prefix: all words
        following, counts = np.append(following, b""), np.append(counts, len(starts))
    counters = pa.MapArray.from_arrays(pa.array(np.append(begins, len(counts)), pa.int32()), _texts(following), pa.array(counts, pa.int64()))
    blocks = np.flatnonzero(np.diff(begins // BLOCK_ENTRIES, prepend=-1))
    stripes = pa.MapArray.from_arrays(pa.array(np.append(blocks, len(begins)), pa.int32()), _texts(prefixes[key[begins]]), counters)
    return pa.RecordBatch.from_arrays([pa.array([language] * len(blocks), pa.string()), stripes], ["language", "stripes"])


def _texts(spelled: np.ndarray) -> pa.Array:
    return pa.array(spelled, pa.binary()).cast(pa.string())


def _merged_stripes(texts: DataFrame, length: int, bitmap: np.ndarray | None, least: int) -> DataFrame:
    """Entries of at least ``least`` occurrences of the merged stripes: prefix, following word, count."""
    sent = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), 0
        for batch in batches:
            for language, text in zip(batch.column("language").to_pylist(),
                                      batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                waiting[language].append(text)
                size += len(text)
                if size >= PART_BYTES:
                    yield from flush(waiting)
                    waiting, size = defaultdict(list), 0
        yield from flush(waiting)

    def flush(waiting: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for language, some in waiting.items():
            for part in _parts(some):
                yield count_stripes(language, part, length, sent.value)

    def entries(stripe: Column) -> Column:
        # One text as the key makes a shorter row to shuffle than three; no phrase holds a line end.
        return F.transform(F.map_entries(stripe["value"]), lambda e: F.struct(F.concat_ws("\n", "language", F.when(
            stripe["key"] == "", e["key"]).otherwise(F.concat_ws(" ", stripe["key"], e["key"]))).alias("entry"), e["value"].alias("n")))

    stripes = texts.mapInArrow(count, "language string, stripes map<string, map<string, long>>")
    listed = stripes.select(F.inline(F.flatten(F.transform(F.map_entries("stripes"), entries))))
    summed = listed.groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    named = summed.select(F.expr("left(entry, length(entry) - length(substring_index(entry, '\n', -1)) - 1)").alias("language"),
                          F.substring_index("entry", "\n", -1).alias("phrase"), "n")
    prefix = F.expr("left(phrase, greatest(length(phrase) - length(substring_index(phrase, ' ', -1)) - 1, 0))")
    return stored(named.select("language", prefix.alias("prefix"), F.substring_index("phrase", " ", -1).alias("following"), "phrase", "n"),
                  f"phrases-{length}")


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """The bits of all frequent phrases; at most FILTER_BITS of them reach the driver."""
    def mix(acc: Column, word: Column) -> Column:
        return F.shiftleft(acc, 5).bitwiseOR(F.shiftrightunsigned(acc, 59)).bitwiseXOR(F.xxhash64(word))

    # The remainder of an unsigned number: the bitmap's size is a power of two, so its low bits.
    mixed = F.aggregate(F.split("phrase", " "), F.xxhash64("language"), mix).bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = (frequent.select(mixed.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    bitmap = np.zeros((FILTER_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def frequent_phrases(docs: DataFrame, least: int, max_words: int = MAX_WORDS, text_col: str = "text",
                     language_col: str = "lang") -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``least`` times in its language.

    Columns: ``language``, ``prefix`` (all words but the last), ``following`` (the last),
    ``phrase``, ``n``. The empty phrase stands for all words of the language.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(language_col).cast("string"), F.lit("und")).alias("language"),
                        F.col(text_col).alias("text")).where(F.length("text") > 0)
    levels, bitmap = [], None
    for length in range(1, max_words + 1):
        levels.append(_merged_stripes(texts, length, bitmap, least))
        if length < max_words:
            bitmap = _bitmap(levels[-1].where("phrase != ''"))
            if not bitmap.any():
                break
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def chance_ratio() -> Column:
    """1000 * a * total / (l * r), rounded down: products of counts pass 64 bits, so they are decimals of 38 digits."""
    return F.expr("cast((1000BD * cast(a as decimal(16)) * cast(total as decimal(16))) div "
                  "(cast(l as decimal(16)) * cast(r as decimal(16))) as long)")


def mine_collocations(docs: DataFrame, least: int = 100, top: int = 2000, max_words: int = MAX_WORDS,
                      text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much they exceed chance.

    Texts are lower-cased (A-Z), cut at ``. , ; : ! ?`` and line ends into pieces, and these at
    spaces and tabs into words; no phrase crosses a piece. A phrase of 2 to ``max_words`` words
    counts if it occurs ``least`` times. Cut in two anywhere, it scores 1000 * a * n / (l * r),
    rounded down, for its own count ``a``, its parts' counts ``l`` and ``r`` and all words
    ``n``; the lowest score of its cuts counts, the first cut on ties. A phrase that always
    stands in the same longer phrase is left out. Ties go to the higher ``a``, then by phrase.

    Columns: ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.
    Null texts are empty, and null languages are ``und``. Repeated rows count each time; an
    empty table gives no rows.
    """
    found = frequent_phrases(docs, least, max_words, text_col, language_col)
    counts = found.select("language", "phrase", "n")
    longer = found.where("prefix != ''").select("language", "n", F.explode(F.array(
        "prefix", F.expr("substring(phrase, instr(phrase, ' ') + 1)"))).alias("phrase"))
    covered = longer.groupBy("language", "phrase").agg(F.max("n").alias("most"))
    words = F.split("phrase", " ")
    phrases = (found.where("prefix != ''").select("language", "phrase", F.col("n").alias("a"))
               .join(covered, ["language", "phrase"], "left").where("most is null or most < a"))
    cuts = phrases.select("language", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cuts = cuts.select("language", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    left = counts.select("language", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("language", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    totals = counts.where("phrase = ''").select("language", F.col("n").alias("total"))
    scored = (cuts.join(left, ["language", "first"]).join(right, ["language", "rest"]).join(totals, "language")
              .groupBy("language", "phrase", "a", "total")
              .agg(F.min(F.struct(chance_ratio().alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select(F.col("language").alias("lang"), "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
