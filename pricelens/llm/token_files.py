"""Token ids in compressed files that can be read one document at a time.

A file is a row of independent zstandard frames, each with the ids of some whole documents,
and ends with a seek table: for each document its id, frame and place, for each frame its
place, size and checksum. All of it is valid zstandard data, since the table sits in a
frame that decoders skip. Spark's own text writer stores the frames, so the files arrive on
any file system and a lost task is written again; the separator it puts after each frame
is an empty skippable frame.

Layout of the last frame: skippable header (8 bytes), the table as compressed Arrow data, its
size and the sum of its bytes' CRC-32 (two little-endian 32-bit integers), separator (8 bytes).
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.encoding import encoder
from pricelens.llm.tables import running_bases, stored
from pricelens.llm.texts import slices
from pricelens.session import fresh_folder

SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
FRAME_BYTES = 1 << 20
_TAIL = struct.Struct("<II")


class DamagedFile(ValueError):
    """A seek table or frame whose checksum doesn't hold."""


class FrameWriter:
    """Collects documents into frames; ``close`` gives the frame with the seek table."""

    def __init__(self, frame_bytes: int = FRAME_BYTES) -> None:
        self.frame_bytes, self.place = frame_bytes, 0
        self.pending: list[bytes] = []
        self.pending_size = 0
        self.docs: list[tuple] = []
        self.frames: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[bytes]:
        self.docs.append((doc_id, len(self.frames), self.pending_size, len(ids)))
        self.pending.append(ids)
        self.pending_size += len(ids)
        if self.pending_size >= self.frame_bytes:
            yield self._frame()

    def _frame(self) -> bytes:
        frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(b"".join(self.pending))
        self.frames.append((self.place, len(frame), zlib.crc32(frame)))
        self.place += len(frame) + len(SEPARATOR)
        self.pending, self.pending_size = [], 0
        return frame

    def close(self) -> Iterator[bytes]:
        if self.pending:
            yield self._frame()
        table = io.BytesIO()
        for names, rows in ((("doc_id", "frame", "at", "size"), self.docs), (("at", "size", "crc32"), self.frames)):
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * len(names)
            data = pa.table(columns, names=list(names))
            with pa.ipc.new_stream(table, data.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(data)
        body = table.getvalue()
        body += _TAIL.pack(len(body), zlib.crc32(body))
        yield struct.pack("<II", 0x184D2A50, len(body) + len(SEPARATOR)) + body


def read_seek_table(file) -> tuple[pa.Table, pa.Table]:
    """The documents and frames of a file (any seekable binary file object)."""
    end = file.seek(0, io.SEEK_END)
    file.seek(end - len(SEPARATOR) - _TAIL.size)
    size, crc = _TAIL.unpack(file.read(_TAIL.size))
    file.seek(end - len(SEPARATOR) - _TAIL.size - size)
    body = file.read(size)
    if zlib.crc32(body) != crc:
        raise DamagedFile("the seek table's checksum doesn't hold")
    stream = io.BytesIO(body)
    docs = pa.ipc.open_stream(stream).read_all()
    return docs, pa.ipc.open_stream(stream).read_all()


def read_documents(file, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, bytes]]:
    """Ids of the wanted documents (all by default); only the frames that hold them are read."""
    docs, frames = read_seek_table(file)
    if wanted is not None:
        docs = docs.filter(pc.is_in(docs["doc_id"], pa.array(list(wanted), pa.int64())))
    held, data = -1, b""
    places = list(zip(*(frames[c].to_pylist() for c in ("at", "size", "crc32")), strict=True))
    for doc_id, frame, at, size in zip(*(docs[c].to_pylist() for c in docs.column_names), strict=True):
        if frame != held:
            begin, length, crc = places[frame]
            file.seek(begin)
            packed = file.read(length)
            if zlib.crc32(packed) != crc:
                raise DamagedFile(f"the checksum of frame {frame} doesn't hold")
            held, data = frame, zstandard.ZstdDecompressor().decompress(packed)
        yield doc_id, data[at:at + size]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, text_col: str = "text",
                      id_col: str = "doc_id", files: int | None = None) -> None:
    """Encode every text, add ``end_id`` and write the ids to ``path`` in ascending order of ``id_col``.

    The names of the files ascend with the ids in them. ``files`` is their number (the
    session's shuffle partitions by default); choose it so that a file fits a task's memory.
    Null texts count as empty and leave the end id alone; rows without an id come first; rows
    with equal ids are all kept, ordered by text.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.repartitionByRange(files, "id").sortWithinPartitions("id", "text")
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, any_rows = encoder(vocabulary).encode, FrameWriter(), False
        for batch in batches:
            for part in slices(batch, "text"):
                any_rows = True
                for doc_id, text in zip(part["id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    for frame in writer.add(doc_id, encode(text) + end):
                        yield pa.RecordBatch.from_pydict({"frame": pa.array([frame], pa.binary())})
        for frame in writer.close() if any_rows else ():
            yield pa.RecordBatch.from_pydict({"frame": pa.array([frame], pa.binary())})

    frames = rows.mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_token_files(spark, path: str) -> DataFrame:
    """Every document of the files: ``file``, ``id``, ``start`` (its ids' place in the file) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. All checksums are verified.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                start, held, size = 0, [], 0
                for doc_id, ids in read_documents(pa.BufferReader(content.as_buffer())):
                    held.append({"file": name.as_py(), "id": doc_id, "start": start, "ids": ids})
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size >= 4 * FRAME_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("file", pa.string()), ("id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return found.mapInArrow(run, "file string, id long, start long, ids binary")


def token_file_index(spark, path: str) -> DataFrame:
    """Per document: id, ``start`` over all files, number of ids and their CRC-32."""
    docs = read_token_files(spark, path).select(
        "file", "id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    docs = stored(docs, "token-index")
    totals = docs.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    bases = running_bases(totals, "file", "total", "base")
    return docs.join(F.broadcast(bases), "file").select(
        "id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def new_token_folder(spark) -> str:
    """A new folder for token files beside the session's checkpoints."""
    return fresh_folder(spark, "token-files")
