"""Exact token counts of every prefix of a text, by dynamic programming over its bytes.

Byte-pair encoding has a local rule: a row of tokens is the encoding of its text exactly
when each two neighbours are the encoding of theirs. So the last token of a prefix is the
only vocabulary entry that ends there and fits the last token of the prefix before it, and
the count is one more than that shorter prefix has. With the counts stored, questions such
as "does this fit 1,024 tokens?" or "where must I cut?" are lookups; nothing is encoded again.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.llm.encoding import LONG_CHUNK, REMEMBERED, SPACES, byte_signs, encoder, plain_pieces
from pricelens.llm.texts import append_results

RESULT = T.StructType([T.StructField("n_tokens", T.LongType()),
                       T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))])

#: Characters of a chunk whose counts fit 16 bits for certain: a character has at most 4 bytes, and a token at least one.
COUNTED_CHUNK = 65_535 // 4

#: White space as the vocabulary's split pattern sees it; a run of it before a word is split before its last sign.
_RUN = re.compile("[\t-\r \x85\xa0  -     　]{2,}(?=\\S)")


class PrefixCounter(dict):
    """Maps chunks of text to the token counts of their prefixes, one per character."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.encoder = encoder(path)
        self.tokenizer = self.encoder.tokenizer
        self.vocabulary = frozenset(self.tokenizer.get_vocab())
        self.endings = frozenset(t[i:] for t in self.vocabulary for i in range(len(t)))
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fits: dict[tuple[str, str], bool] = {}

    def _fit(self, left: str, right: str) -> bool:
        """Whether the two tokens are the encoding of their joined text (``left`` may be empty)."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        found = [t.value for t in self.encoder.one_word(left + right)]
        ok = self.fits[left, right] = found == ([left, right] if left else [right])
        return ok

    def _word(self, signs: str) -> list[int]:
        """Token counts after each sign of one word, spelled as byte signs."""
        last, counts = [""], [0]
        vocabulary, endings, fits = self.vocabulary, self.endings, self.fits
        for end in range(1, len(signs) + 1):
            begin = end - 1
            while (token := signs[begin:end]) in endings:
                if token in vocabulary:
                    pair = last[begin], token
                    ok = fits.get(pair)
                    if self._fit(*pair) if ok is None else ok:
                        last.append(token)
                        counts.append(counts[begin] + 1)
                        break
                begin -= 1
        return counts

    def _piece(self, piece: str) -> list[int]:
        """Counts after each character of one word."""
        counts = self._word(byte_signs(piece))
        if piece.isascii():
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode()) for c in piece)]

    def __missing__(self, chunk: str) -> bytes:
        pieces = plain_pieces(chunk)
        if pieces is None:
            found = self._split(chunk).astype("<u2").tobytes()
        elif len(pieces) == 1:
            found = array("H", self._piece(chunk)).tobytes()
        else:
            counts, base = array("H"), 0
            for piece in pieces:
                counts.extend([n + base for n in array("H", self[piece])])
                base = counts[-1]
            found = counts.tobytes()
        if len(chunk) < LONG_CHUNK:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = found
        return found

    def _split(self, text: str) -> np.ndarray:
        """Counts for any text without special tokens, split by the library itself."""
        spans = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        counts = np.zeros(len(text), np.int32)
        base = 0
        for begin, end in spans:
            counts[begin:end] = np.array(self._piece(text[begin:end])) + base
            base = int(counts[end - 1])
        for run in _RUN.finditer(text):  # a prefix that ends with the whole run has it as one word
            before = counts[run.start() - 1] if run.start() else 0
            counts[run.end() - 1] = before + self._word(byte_signs(run[0]))[-1]
        return counts

    def _ordinary(self, text: str) -> tuple[np.ndarray, int]:
        """Counts after each character, and the count of the whole text."""
        chunks = text.replace(" ", "\0 ").split("\0")
        if SPACES.search(text) or len(chunks) != text.count(" ") + 1 or max(map(len, chunks)) > COUNTED_CHUNK:
            counts = self._split(text)
            return counts, int(counts[-1]) if len(counts) else 0
        found = list(map(self.__getitem__, chunks))
        within = np.frombuffer(b"".join(found), "<u2")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 2
        ends = np.cumsum(sizes)
        totals = np.where(sizes > 0, within[np.maximum(ends - 1, 0)] if len(within) else 0, 0).astype(np.int64)
        counts = (np.repeat(np.cumsum(totals) - totals, sizes) + within).astype(np.int32)
        return counts, int(totals.sum())

    def count(self, text: str) -> np.ndarray:
        """Entry i is the number of tokens of the first i characters."""
        out, base = [np.zeros(1, np.int32)], 0
        while True:
            at, special = min(((i, s) for s in self.special if (i := text.find(s)) >= 0), default=(-1, ""))
            if at < 0:
                out.append(self._ordinary(text)[0] + base)
                return np.concatenate(out).astype(np.int32)
            whole = self._ordinary(text[:at])[1] if at else 0
            part = self._ordinary(text[:at + len(special) - 1])[0]  # an unfinished special token is plain text
            out += [part + base, np.array([base + whole + 1], np.int32)]
            base += whole + 1
            text = text[at + len(special):]


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter:
    """This worker process's counter for a byte-level vocabulary."""
    return PrefixCounter(path)


def count_prefix_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", into: str = "tokens",
                        keep: list[str] | None = None) -> DataFrame:
    """Add ``into``: the token count of each text and of every prefix of it.

    ``vocabulary`` is the path of a byte-level vocabulary file. ``prefix_tokens[i]`` counts the
    tokens of the first i characters (so it has one entry more than the text has characters).
    Null texts count as empty: 0 tokens. Rows are never dropped, merged or reordered.
    """
    def make():
        counter = prefix_counter(vocabulary)

        def function(texts: list[str]) -> list[dict]:
            counts = map(counter.count, texts)
            return [{"n_tokens": int(c[-1]), "prefix_tokens": c} for c in counts]
        return function

    return append_results(docs, text_col, into, RESULT, make, keep)


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    return F.array_max(F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))).cast("long")
