"""Hard negatives for training an embedding model: rows of another label that lie almost as near as a positive.

Scores are exact inner products of whole numbers, by the method of the Four Russians. Each
anchor gets a table for every eight dimensions with the sum of its components over each of the
256 subsets. Candidates are packed into bit planes, so one byte of a plane names a subset, and
looking it up adds eight dimensions at once; from the highest plane down, doubling the sum
before each plane weighs the bits.

Every anchor meets every candidate, in blocks: candidates are dealt to chunks, anchors to
blocks, and each pair of a chunk and a block is a task's work that keeps a few rows an anchor. A
first pass over candidates of the anchor's own label finds its positives; a second over the
others finds the negatives in the range that each positive's score sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import stored

CHUNK_ROWS, BLOCK_ANCHORS = 16384, 1024
#: Anchors and candidates scored at once, so that tables and sums stay in the processor's cache.
_TABLES, _SLICE = 128, 1024


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight dimensions and row; the first plane holds the signs (two's complement)."""
    planes = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    bits = vectors[None] >> np.arange(planes - 1, -1, -1)[:, None, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2).transpose(0, 2, 1).copy()


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables by group of eight dimensions and byte: the sum of each anchor's components whose bits are set."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(anchors.dtype)
    return np.stack([bits @ padded[:, i:i + 8].T for i in range(0, padded.shape[1], 8)])


def inner_products(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Scores by candidate and anchor, from lookups, shifts and additions only."""
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    looked_up = np.empty_like(total)
    for i, plane in enumerate(planes):
        if i:
            total <<= 1
        for table, subset in zip(tables, plane, strict=True):
            np.take(table, subset, 0, out=looked_up, mode="clip")
            total = np.subtract(total, looked_up, total) if i == 0 else np.add(total, looked_up, total)
    return total


def score_blocks(planes: np.ndarray, anchors: np.ndarray) -> Iterator[np.ndarray]:
    """Scores of all candidates with one anchor after another."""
    bound = anchors.shape[1] * float(np.abs(anchors).max(initial=0)) * 2.0 ** len(planes)
    if bound >= 2 ** 62:
        raise ValueError("inner products of these vectors can pass 64 bits; use a smaller scale")
    anchors = anchors.astype(np.int32 if bound < 2 ** 31 else np.int64)
    for begin in range(0, len(anchors), _TABLES):
        tables = subset_sums(anchors[begin:begin + _TABLES])
        yield from np.hstack([inner_products(planes[:, :, i:i + _SLICE], tables).T for i in range(0, planes.shape[2], _SLICE)])


def _usable(table: DataFrame, id_col: str, vector_col: str, label: Column, scale: float) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x * scale))
    return (table.where(F.col(id_col).isNotNull() & label.isNotNull() & finite & (F.size(vector) > 0))
            .select(F.col(id_col).cast("long").alias("id"), label.cast("string").alias("label"), whole.alias("vector"),
                    F.size(vector).alias("size")))


def _dealt(rows: DataFrame, limit: int, into: str) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of each vector size to parts of about ``limit``; also the number of parts by size."""
    sizes = stored(rows.groupBy("size").agg(F.ceil(F.count("*") / limit).alias("parts")), "vector-sizes")
    return rows.join(sizes, "size").withColumn(into, F.pmod(F.xxhash64("id"), "parts")).drop("parts"), sizes


def _pack_chunk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "label"]).drop_duplicates("id")
    planes = bit_planes(np.stack(rows["vector"].to_numpy()).astype(np.int64))
    labels, codes = np.unique(rows["label"].to_numpy(str), return_inverse=True)
    return pd.DataFrame({"size": [key[0]], "chunk": [key[1]], "rows": [len(rows)], "planes": [planes.tobytes()],
                         "ids": [rows["id"].to_numpy("<i8").tobytes()], "labels": [list(labels)], "codes": [codes.astype("<i4").tobytes()]})


def _each_pair(chunks: DataFrame, sizes: DataFrame, anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Rows that ``find`` gives for every chunk with every block of anchors of the same vector size."""
    anchors, blocks = _dealt(anchors, BLOCK_ANCHORS, "block")
    pairs = sizes.join(blocks.withColumnRenamed("parts", "blocks"), "size").agg(F.sum(F.col("parts") * F.col("blocks"))).first()[0] or 1
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    left = chunks.join(blocks, "size").withColumn("block", every).drop("parts")
    right = anchors.join(sizes, "size").withColumn("chunk", every).drop("parts")
    tasks, keys = min(pairs, 100_000), ["size", "chunk", "block"]

    def run(chunk: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
        rows = _found(find, chunk.iloc[0], some) if len(chunk) and len(some) else ()
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]).astype("int64")

    return (left.repartition(tasks, *keys).groupBy(*keys).cogroup(right.repartition(tasks, *keys).groupBy(*keys))
            .applyInPandas(run, schema))


def _found(find: Callable, chunk: pd.Series, anchors: pd.DataFrame) -> Iterator[tuple]:
    planes = np.frombuffer(chunk["planes"], np.uint8).reshape(-1, -(-chunk["size"] // 8), chunk["rows"])
    ids, codes = np.frombuffer(chunk["ids"], "<i8"), np.frombuffer(chunk["codes"], "<i4")
    numbers = {label: i for i, label in enumerate(chunk["labels"])}
    for label, some in anchors.sort_values(["id", "label"]).drop_duplicates("id").groupby("label"):
        rows = np.flatnonzero(find.wanted(codes, numbers.get(label, -1)))
        scores = score_blocks(planes[:, :, rows], np.stack(some["vector"].to_numpy()).astype(np.int64))
        for (_, anchor), score in zip(some.iterrows(), scores, strict=True):
            yield from find.best(anchor, ids[rows], score)


class _Positives:
    """The best candidates of the anchor's own label."""

    def __init__(self, count: int) -> None:
        self.count = count

    wanted = staticmethod(np.equal)

    def best(self, anchor: pd.Series, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        order = np.argsort(-scores, kind="stable")[:self.count + 1]
        for i in order[ids[order] != anchor["id"]][:self.count]:
            yield anchor["id"], ids[i], scores[i]


class _Negatives:
    """The best candidates of other labels, for each positive, in a range of its score."""

    def __init__(self, count: int, percent: tuple[int, int]) -> None:
        self.count, self.percent = count, percent

    wanted = staticmethod(np.not_equal)

    def best(self, anchor: pd.Series, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        positive = np.asarray(anchor["positive_scores"], np.int64)
        least, greatest = -(-positive * self.percent[0] // 100), positive * self.percent[1] // 100
        near = np.flatnonzero((scores >= least.min()) & (scores <= greatest.max()))
        near = near[np.argsort(-scores[near], kind="stable")]
        begins = np.searchsorted(-scores[near], -greatest)
        for which, score, low, begin in zip(anchor["positives"], positive, least, begins, strict=True):
            for i in near[begin:begin + self.count]:
                if scores[i] >= low:
                    yield anchor["id"], which, score, ids[i], scores[i]


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return rows.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: float = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels that score clearly lower.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of
    these whole numbers, higher ones first, ties by the smaller id. The positives of an anchor are
    its first rows of the same label. A negative's score lies between the two ``percent`` of
    the positive's score, ends included.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``,
    ``negative_score``. Rows without an id or label, and vectors that are null, empty or hold null or
    non-finite components take no part; only vectors of the same size are compared. Of rows that
    share an id, the one with the first label counts. Empty tables give no rows. Scores that
    could pass 64 bits end the job with an error.
    """
    rows = _usable(table, id_col, vector_col, F.col(label_col), scale)
    dealt, sizes = _dealt(rows, CHUNK_ROWS, "chunk")
    chunks = stored(dealt.groupBy("size", "chunk").applyInPandas(
        _pack_chunk, "size int, chunk long, rows int, planes binary, ids binary, labels array<string>, codes binary"), "packed-vectors")
    asked = stored(_usable(anchors, id_col, vector_col, F.col(label_col), scale), "anchors")
    found = _each_pair(chunks, sizes, asked, _Positives(positives), "anchor long, id long, score long")
    best = (_first(found, ["anchor"], "score", "id", positives).groupBy("anchor")
            .agg(F.collect_list(F.struct("id", "score")).alias("best"))
            .select(F.col("anchor").alias("id"), F.col("best.id").alias("positives"), F.col("best.score").alias("positive_scores")))
    found = _each_pair(chunks, sizes, stored(asked.join(best, "id"), "anchors-with-positives"), _Negatives(negatives, percent),
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
