"""Approximate nearest neighbours by inner product, with a pruned graph for each shard.

Vectors are dealt to shards of a bounded size. Within one, greedy searches from a fixed entry
propose neighbours for each vector, and robust pruning keeps the near ones that no kept
neighbour already leads to (Subramanya et al., "DiskANN", 2019). A query walks each shard's
graph with a beam, and the shards' best are merged. One more coordinate, which gives all
vectors of a shard the same length, makes the largest inner product the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.tables import stored

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
DEGREE, BUILD_BEAM, SLACK = 24, 48, 1.2
#: Points that are linked anew at once; their links back are pruned together.
BUILD_BLOCK = 2048
SEARCH_BEAM = 160
_OPEN = 4


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """Per query the ``beam`` nearest points that a walk along the edges met, nearest first.

    ``edges`` has a row for each point; its length stands for "none", there and in the result.
    """
    none, rows = len(points), len(queries)
    squares = (points ** 2).sum(1)
    ids = np.full((rows, beam), none)
    near = np.full((rows, beam), np.inf, np.float32)
    opened = np.ones((rows, beam), bool)
    seen = np.zeros((rows, none + 1), bool)
    seen[:, none] = True
    ids[:, 0], near[:, 0], opened[:, 0] = 0, squares[0] - 2 * queries @ points[0], False
    seen[:, 0] = True
    while True:
        chosen = ~opened & (np.cumsum(~opened, 1) <= _OPEN)
        row, col = np.nonzero(chosen)
        if not len(row):
            return ids
        opened |= chosen
        keys = (row[:, None] * (none + 1) + edges[ids[row, col]]).ravel()
        keys = np.unique(keys[~seen.ravel()[keys]])
        seen.ravel()[keys] = True
        row, new = np.divmod(keys, none + 1)
        counts = np.bincount(row, minlength=rows)
        place = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
        more = np.full((rows, counts.max(initial=0)), none)
        far = np.full(more.shape, np.inf, np.float32)
        more[row, place] = new
        far[row, place] = squares[new] - 2 * np.einsum("ij,ij->i", points[new], queries[row])
        ids, near = np.hstack([ids, more]), np.hstack([near, far])
        opened = np.hstack([opened, more == none])
        best = np.argsort(near, 1, kind="stable")[:, :beam]
        ids, near, opened = (np.take_along_axis(x, best, 1) for x in (ids, near, opened))


def prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
    """Up to DEGREE diverse neighbours of each node, nearest first, from its row of candidates."""
    none = len(points)
    candidates = np.sort(np.where(candidates == nodes[:, None], none, candidates), 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = none
    padded = np.vstack([points, np.zeros_like(points[:1])])
    around = padded[candidates]
    squares = (around ** 2).sum(2)
    to_node = ((around - points[nodes][:, None]) ** 2).sum(2)
    to_node[candidates == none] = np.inf
    between = squares[:, :, None] + squares[:, None] - 2 * around @ around.transpose(0, 2, 1)
    kept = np.full((len(nodes), DEGREE), none)
    alive, rows = candidates != none, np.arange(len(nodes))
    for i in range(DEGREE):
        nearest = np.where(alive, to_node, np.inf).argmin(1)
        has = alive[rows, nearest]
        if not has.any():
            break
        kept[has, i] = candidates[rows, nearest][has]
        alive &= slack ** 2 * between[rows, nearest] > to_node
        alive[rows, nearest] = False
    return kept


def _relink(points: np.ndarray, edges: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> None:
    for some in np.array_split(np.arange(len(nodes)), len(nodes) // 512 + 1):
        edges[nodes[some]] = prune(points, nodes[some], candidates[some], SLACK)


def build_graph(points: np.ndarray, seed: int = 0) -> np.ndarray:
    """Edges of the pruned graph: DEGREE places for each point."""
    rng, none = np.random.default_rng(seed), len(points)
    edges = rng.integers(0, none, (none, DEGREE))
    for nodes in np.array_split(rng.permutation(none), none // BUILD_BLOCK + 1):
        found = np.hstack([beam_search(points, edges, points[nodes], BUILD_BEAM), edges[nodes]])
        _relink(points, edges, nodes, found)
        source, target = np.repeat(nodes, DEGREE), edges[nodes].ravel()
        order = np.argsort(target, kind="stable")
        order = order[target[order] < none]
        source, target = source[order], target[order]
        back, counts = np.unique(target, return_counts=True)
        row = np.repeat(np.arange(len(back)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        for begin in range(0, int(counts.max(initial=0)), DEGREE):  # as many links back at a time as a node has places
            part = (place >= begin) & (place < begin + DEGREE)
            incoming = np.full((len(back), DEGREE), none)
            incoming[row[part], place[part] - begin] = source[part]
            some = counts > begin
            _relink(points, edges, back[some], np.hstack([edges[back[some]], incoming[some]]))
    return edges


def _level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that makes all of them equally long."""
    squares = (vectors ** 2).sum(1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]]).astype(np.float32)


def build_index(vectors: DataFrame) -> DataFrame:
    """One row per shard: its distinct vectors, their graph, and the ids that share each vector."""
    sizes = vectors.groupBy("size").agg(F.count("*").alias("n"))
    shards = F.ceil(F.col("n") / SHARD_VECTORS)
    dealt = vectors.join(F.broadcast(sizes), "size").select(
        "size", F.pmod(F.xxhash64("id"), shards).alias("shard"), "id", "vector")

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        points, which = np.unique(np.stack(rows["vector"].to_numpy()).astype(float), axis=0, return_inverse=True)
        scale = np.abs(points).max()
        edges = build_graph(_level(points / scale))
        return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "points": [points.tobytes()],
                             "edges": [edges.astype("<i4").tobytes()], "ids": [rows["id"].to_numpy("<i8").tobytes()],
                             "which": [which.ravel().astype("<i4").tobytes()]})

    return stored(dealt.groupBy("size", "shard").applyInPandas(
        build, "size int, shard long, points binary, edges binary, ids binary, which binary"), "vector-graphs")


def _search_shard(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[tuple]:
    shard = index.iloc[0]
    points = np.frombuffer(shard["points"]).reshape(-1, shard["size"])
    edges = np.frombuffer(shard["edges"], "<i4").reshape(-1, DEGREE)
    ids, which = np.frombuffer(shard["ids"], "<i8"), np.frombuffer(shard["which"], "<i4")
    order = np.argsort(which, kind="stable")
    ends = np.cumsum(np.bincount(which, minlength=len(points)))
    wanted = np.stack(queries["vector"].to_numpy()).astype(float)
    scaled = np.hstack([wanted / np.abs(wanted).max(1, keepdims=True), np.zeros((len(wanted), 1))]).astype(np.float32)
    found = beam_search(_level(points / np.abs(points).max()), edges, scaled, max(SEARCH_BEAM, 2 * k))
    for query, vector, nodes in zip(queries["id"], wanted, found, strict=True):
        nodes = nodes[nodes < len(points)]
        scores = (points[nodes] * vector).sum(1)
        best = []
        for i in np.argsort(-scores, kind="stable"):
            if len(best) >= k and scores[i] < best[k - 1][0]:
                break
            same = ids[order[ends[nodes[i] - 1] if nodes[i] else 0:ends[nodes[i]]]][:k + 1]
            best += [(scores[i], c) for c in same if c != query]
        for score, candidate in sorted(best, key=lambda x: (-x[0], x[1]))[:k]:
            yield query, candidate, score


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each query, found by graph search.

    Columns: ``query_id``, ``rank`` from 1, ``id``, ``score`` (in double precision); ties go to the
    smaller id, and rows with the query's own id are left out. Vectors that are null, all zero
    or hold null or non-finite components take no part; lengths are only compared with their own.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (df.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
                .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size")))

    index, asked = build_index(usable(table)), usable(queries)
    blocks = F.lit(1 + asked.count() // QUERY_BLOCK)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), blocks))
    shards = index.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    asked = asked.join(F.broadcast(shards), "size").withColumn("shard", F.explode("shards")).drop("shards")
    spread = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1)))

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = _search_shard(index, queries, k) if len(index) and len(queries) else ()
        return pd.DataFrame(rows, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": float})

    keys = ["size", "shard", "block"]
    found = spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.distinct().select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
