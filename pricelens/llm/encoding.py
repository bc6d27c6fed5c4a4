"""Fast exact encoding of whole texts with the vocabularies of the tokenizers library.

Real text repeats its words, and both kinds of vocabulary used here (byte-level BPE, and BPE
with word ends) split a text before every word. So a text is cut at single spaces, each
distinct chunk is encoded once by the library, and the ids of a text are the joined ids
of its chunks. Texts with longer runs of white space, where a cut could change the split,
go through the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Distinct chunks remembered by one worker process; beyond it the memory is cleared and refilled.
REMEMBERED = 800_000
#: Longer chunks seldom occur again, so they are encoded each time and never push out short ones.
LONG_CHUNK = 16

SPACES = re.compile(r"\s\s")

#: Byte-level vocabularies write a byte as itself if it is printable in Latin-1, else as 256 plus its rank.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: How both kinds of vocabulary split Latin words, marks and single white space.
_PIECES = re.compile(rf" ?[{_LETTERS}]+| ?[-!\"#$%&()*+,./:;=>?@\[\\\]^_{{}}~]+|[ \n]")


def plain_pieces(chunk: str) -> list[str] | None:
    """The words and marks of a plain Latin chunk, or None if it holds anything else."""
    pieces = _PIECES.findall(chunk)
    return pieces if sum(map(len, pieces)) == len(chunk) else None


def vocabulary_path(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_signs(text: str) -> str:
    """The text as byte-level vocabularies spell it: one sign for each byte of its UTF-8 form."""
    if text.isascii() and text.isprintable():
        return text.replace(" ", "Ġ")
    return text.encode().decode("latin-1").translate(BYTE_SIGNS)


class TextEncoder(dict):
    """Maps chunks to their ids as little-endian unsigned 32-bit integers; ``encode`` joins them."""

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = self.tokenizer.normalizer is None
        self.one_word = self.tokenizer.model.tokenize

    def __missing__(self, chunk: str) -> bytes:
        pieces = plain_pieces(chunk)
        if pieces is None:
            ids = self._whole(chunk)
        elif len(pieces) > 1:
            ids = b"".join([self[p] for p in pieces])
        else:
            word = chunk if self.keeps_spaces else chunk.strip().lower()
            ids = array("I", [t.id for t in self.one_word(byte_signs(word))]).tobytes() if word else b""
        if len(chunk) < LONG_CHUNK:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, exactly as the library gives them without added special tokens."""
        if SPACES.search(text):
            return self._whole(text)
        if self.keeps_spaces:
            chunks = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        else:
            chunks = text.split(" ")
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this worker process for a vocabulary; later tasks find its chunks warm."""
    return TextEncoder(path)
