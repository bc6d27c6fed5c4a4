"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import glob
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelens.llm.encoding import TextEncoder
from pricelens.llm.packing import join_pieces, pack_documents
from pricelens.llm.token_counts import PrefixCounter, count_prefix_tokens, longest_prefix
from pricelens.llm.token_files import DamagedFile, new_token_folder, read_documents, token_file_index, write_token_files


def words(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def expected(rows, vocabulary: str, end: int) -> dict:
    library = Tokenizer.from_file(vocabulary)
    return {r.doc_id: words([*library.encode(r.text or "", add_special_tokens=False).ids, end]) for r in rows}


def random_texts(seed: int, n: int) -> list[str]:
    """Made up: short texts over signs that the vocabularies split in unusual ways."""
    rng = random.Random(seed)
    return ["".join(rng.choice(["a", "the", "re", "'", "'ll", " ", " ", "\n", "\t", ".", "!", "9", "é", "ß", "日", "T", "\xa0"])
                    for _ in range(rng.randint(1, 14))) for _ in range(n)]


def test_encoder_equals_library(byte_vocabulary, word_vocabulary):
    for path in (byte_vocabulary, word_vocabulary):
        mine, library = TextEncoder(path), Tokenizer.from_file(path)
        for text in random_texts(1, 3000):
            assert mine.encode(text) == words(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_every_prefix_has_the_librarys_count(byte_vocabulary):
    counter, library = PrefixCounter(byte_vocabulary), Tokenizer.from_file(byte_vocabulary)
    extra = ["they're we've I'll 'll", "x <|endoftext|> y<|endo", "unbelievable antidisestablishmentarianism", "a  \n b"]
    for text in [*random_texts(2, 1200), *extra]:
        whole = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.count(text).tolist() == whole, repr(text)


def test_long_text_without_spaces(byte_vocabulary):
    """Made up: rare signs take up to three tokens each, so the count passes 65,535."""
    text = "".join(map(chr, range(0x4e00, 0x9f00))) * 2
    for part in (text, text[:25_000], "a b " + text):
        counts = PrefixCounter(byte_vocabulary).count(part)
        library = Tokenizer.from_file(byte_vocabulary)
        assert counts[-1] == len(library.encode(part, add_special_tokens=False).ids)
        assert (counts[1:] >= counts[:-1] - 2).all()
    assert counts[-1] > 65_535


def test_token_counts_of_odd_rows(odd_docs, no_docs, byte_vocabulary):
    library = Tokenizer.from_file(byte_vocabulary)
    counted = count_prefix_tokens(odd_docs, byte_vocabulary, into="counted")
    assert counted.columns == [*odd_docs.columns, "counted"]
    rows = counted.withColumn("fits", longest_prefix(F.col("counted.prefix_tokens"), 2)).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = r.text or ""
        assert r.counted.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert len(r.counted.prefix_tokens) == len(text) + 1
        assert len(library.encode(text[:r.fits], add_special_tokens=False).ids) <= 2
    assert count_prefix_tokens(no_docs, byte_vocabulary).count() == 0


def test_token_files_give_back_every_document(spark, odd_docs, no_docs, byte_vocabulary):
    path = new_token_folder(spark)
    write_token_files(odd_docs, path, byte_vocabulary, 2, files=3)
    want = expected(odd_docs.collect(), byte_vocabulary, 2)
    start = 0
    index = sorted(token_file_index(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in index] == sorted(want, key=lambda k: -1 if k is None else k)
    for r in index:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want[r.id]) // 4, zlib.crc32(want[r.id]))
        start += r.n_tokens
    found = {}
    for name in glob.glob(path.removeprefix("file:") + "/part-*"):
        with open(name, "rb") as file:
            found |= dict(read_documents(file, wanted=[3, 19]))
    assert found == {3: want[3], 19: want[19]}
    empty = new_token_folder(spark)
    write_token_files(no_docs, empty, byte_vocabulary, 2, files=2)
    assert token_file_index(spark, empty).count() == 0


def test_damaged_frames_are_noticed(tmp_path):
    from pricelens.llm.token_files import SEPARATOR, FrameWriter
    writer = FrameWriter(frame_bytes=8)
    frames = [f for i in range(4) for f in writer.add(i, words([i, i + 1]))] + list(writer.close())
    data = bytearray(SEPARATOR.join(frames) + SEPARATOR)
    good, bad = tmp_path / "good", tmp_path / "bad"
    good.write_bytes(data)
    data[5] ^= 1  # deliberately corrupts the first frame
    bad.write_bytes(data)
    with good.open("rb") as file:
        assert list(read_documents(file)) == [(i, words([i, i + 1])) for i in range(4)]
    with bad.open("rb") as file:
        assert dict(read_documents(file, [3])) == {3: words([3, 4])}
        with pytest.raises(DamagedFile):
            list(read_documents(file))


def test_packing_is_a_gapless_round_trip(odd_docs, no_docs, word_vocabulary):
    pieces = pack_documents(odd_docs, word_vocabulary, 2, 64).cache()
    want = expected(odd_docs.collect(), word_vocabulary, 2)
    docs: dict = {}
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        assert len(docs.get(r.id, b"")) == r.start * 4 and r.doc_tokens * 4 == len(want[r.id])
        docs[r.id] = docs.get(r.id, b"") + r.ids
    assert docs == want
    sequences = sorted(join_pieces(pieces).collect(), key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in sequences] == list(range(len(sequences)))
    assert all(r.n_tokens == 64 for r in sequences[:-1]) and 0 < sequences[-1].n_tokens <= 64
    assert sum(r.n_tokens for r in sequences) * 4 == sum(map(len, want.values()))
    assert pack_documents(no_docs, word_vocabulary, 2, 64).count() == 0
