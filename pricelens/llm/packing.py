"""Packing documents into fixed-length token sequences by concatenating and cutting.

All documents form one long row of ids, cut every ``length`` ids. No step needs that row in one
place: the first pass encodes each partition and numbers its ids from 0; the partitions'
totals, summed up in order, turn those numbers into places in the whole row; the second pass
cuts each document where its places cross a multiple of ``length``. A document that crosses
one leaves a record on each side. Only the last sequence can be short.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.encoding import encoder
from pricelens.llm.tables import running_bases, stored
from pricelens.llm.texts import slices


def encode_partitions(docs: DataFrame, vocabulary: str, end_id: int, text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """First pass: ids of each document (with ``end_id``) and their ``place`` within the ``part`` that encoded them."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = [encode(t) + end for t in rows["text"].to_pylist()]
                places = []
                for x in ids:
                    places.append(place)
                    place += len(x) // 4
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64()),
                     pa.array(ids, pa.binary())], ["id", "part", "place", "ids"])

    return stored(rows.mapInArrow(run, "id long, part int, place long, ids binary"), "encoded")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """Cut all documents into sequences of ``length`` ids; one row for each piece.

    Columns: ``id``, ``start`` (ids of its document before the piece), ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence), ``ids`` (little-endian unsigned 32-bit
    integers). Null and empty texts consist of the end id alone; rows with equal ids are
    packed each. No documents give no pieces.
    """
    encoded = encode_partitions(docs, vocabulary, end_id, text_col, id_col)
    n_ids = (F.octet_length("ids") / 4).cast("long")
    totals = encoded.groupBy("part").agg(F.sum(n_ids).alias("total"))
    bases = running_bases(totals, "part", "total", "base")
    first = F.col("base") + F.col("place")
    window = F.explode(F.sequence(F.floor(first / length), F.floor((first + n_ids - 1) / length)))
    pieces = encoded.join(F.broadcast(bases), "part").select(
        "id", "ids", first.alias("first"), n_ids.alias("doc_tokens"), window.alias("sequence_id"))
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    end = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    start = begin - F.col("first")
    piece = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - begin) * 4).cast("int"))
    return pieces.select("id", start.alias("start"), "doc_tokens", "sequence_id",
                         (begin - F.col("sequence_id") * length).alias("offset"), piece.alias("ids"))


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Sequences from their pieces: ``sequence_id``, ``n_tokens``, ``doc_ids`` and all ``ids`` in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "id", "ids")))
    joined = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return joined.select("sequence_id", (F.octet_length(ids) / 4).cast("int").alias("n_tokens"),
                         F.col("parts.id").alias("doc_ids"), ids.alias("ids"))
