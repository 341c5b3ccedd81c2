"""Nearest neighbours by searching pruned neighbour graphs.

Equal vectors are one vertex. The vertices are dealt into shards, and each shard gets a directed
graph: greedy searches through the graph so far propose neighbours for a new vertex, and pruning
keeps an edge only if no kept neighbour lies much closer to its end, which leaves few but diverse
edges. A query walks every shard's graph, keeping a beam of the best vertices found.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripmart.llm.storage import stored
from tripmart.operators.joins import sized_broadcast

#: Vertices of one shard, on average.
SHARD_SIZE = 8_192
#: Queries that walk one shard's graph in one task.
QUERIES_PER_TASK = 65_536
#: Most edges from a vertex, and vertices that a search keeps in view.
EDGES, BEAM = 32, 48
#: An edge goes if a kept neighbour is this many times closer to its end than the vertex itself.
RELAXED = 1.2
#: Vertices searched for at once; bounds the arrays.
BATCH = 512


def _squares(points: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each point to its own row of ``ids``; infinite for -1."""
    gap = vectors[ids]
    gap -= points[:, None]
    found = np.einsum("qcd,qcd->qc", gap, gap)
    found[ids < 0] = np.inf
    return found


def beam_search(points: np.ndarray, vectors: np.ndarray, edges: np.ndarray, entry: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` vertices nearest to each point that a walk from ``entry`` finds, and their squared distances.

    Every step expands the nearest vertices not yet expanded, until the beam holds none. Places
    without a vertex hold -1 at an infinite distance.
    """
    rows = np.arange(len(points))
    seen = np.zeros((len(points), len(vectors) + 1), bool)  # the last column stands for "no vertex"
    seen[:, [entry, -1]] = True
    ids = np.full((len(points), beam), -1)
    ids[:, 0] = entry
    far = np.full((len(points), beam), np.inf, np.float32)
    far[:, 0] = _squares(points, vectors, ids[:, :1])[:, 0]
    open_ = ids >= 0
    active = rows
    while len(active):
        waiting = np.where(open_[active], far[active], np.inf)
        nearest = np.argpartition(waiting, 1, axis=1)[:, :2] if beam > 2 else np.argmin(waiting, axis=1)[:, None]
        chosen = np.where(np.take_along_axis(open_[active], nearest, 1), ids[active[:, None], nearest], -1)
        open_[active[:, None], nearest] = False
        new = np.where(chosen[:, :, None] >= 0, edges[chosen], -1).reshape(len(active), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[active[:, None], new]] = -1
        seen[active[:, None], new] = True
        all_far = np.hstack([far[active], _squares(points[active], vectors, new)])
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        far[active] = np.take_along_axis(all_far, best, 1)
        ids[active] = np.take_along_axis(np.hstack([ids[active], new]), best, 1)
        open_[active] = np.take_along_axis(np.hstack([open_[active], new >= 0]), best, 1)
        active = active[open_[active].any(axis=1)]
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)


def prune(own: np.ndarray, candidates: np.ndarray, vectors: np.ndarray, edges: int, relaxed: float = RELAXED) -> np.ndarray:
    """Up to ``edges`` diverse neighbours for each vertex of ``own`` from its row of ``candidates`` (-1: none).

    The nearest candidate is kept in turn, and those that lie ``relaxed`` times closer to it than
    to the vertex are passed over.
    """
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == own[:, None]] = -1
    far = _squares(vectors[own], vectors, candidates)
    kept = np.full((len(own), edges), -1)
    places = vectors[candidates]
    norms = np.einsum("qcd,qcd->qc", places, places)
    rows = np.arange(len(own))
    left = far.copy()
    for k in range(edges):
        nearest = np.argmin(left, axis=1)
        usable = left[rows, nearest] < np.inf
        if not usable.any():
            break
        kept[usable, k] = candidates[rows, nearest][usable]
        between = norms + norms[rows, nearest][:, None] - 2 * np.matmul(places, places[rows, nearest][:, :, None])[:, :, 0]
        left[relaxed**2 * between <= far] = np.inf
        left[rows, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray, edges: int = EDGES, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """The edges of each vertex (-1: none) and the vertex where walks begin, the one nearest to the mean.

    Vertices enter in a fixed random order, in batches that at most double the graph. Each batch
    is searched for in the graph so far and linked both ways.
    """
    n = len(vectors)
    entry = int(np.argmin(((vectors - vectors.mean(0)) ** 2).sum(1)))
    graph = np.full((n, edges), -1)
    order = np.random.default_rng(0).permutation(n)
    order = np.r_[entry, order[order != entry]]
    done = 1
    while done < n:
        batch = order[done : done + min(done, BATCH)]
        found, _ = beam_search(vectors[batch], vectors, graph, entry, beam)
        # Vertices that enter together do not find each other by walking.
        peers = np.broadcast_to(batch[-edges:], (len(batch), len(batch[-edges:])))
        graph[batch] = prune(batch, np.hstack([found, peers]), vectors, edges)
        ends = graph[batch]
        source, end = np.repeat(batch, edges)[ends.ravel() >= 0], ends[ends >= 0]
        by_end = np.argsort(end, kind="stable")
        source, end = source[by_end], end[by_end]
        targets, first, counts = np.unique(end, return_index=True, return_counts=True)
        by_count = np.argsort(counts)
        targets, first, counts = targets[by_count], first[by_count], counts[by_count]
        for low in range(0, len(targets), BATCH):
            own, count = targets[low : low + BATCH], counts[low : low + BATCH]
            back = np.full((len(own), int(count.max())), -1)
            row = np.repeat(np.arange(len(own)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            back[row, place] = source[np.repeat(first[low : low + BATCH], count) + place]
            merged = np.hstack([graph[own], back])
            full = (merged >= 0).sum(1) > edges
            merged.sort(axis=1)
            graph[own] = merged[:, -edges:]
            if full.any():
                graph[own[full]] = prune(own[full], merged[full], vectors, edges)
        done += len(batch)
    return graph, entry


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: finite numbers only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_size: int = SHARD_SIZE) -> DataFrame:
    """The ``k`` nearest vectors found for each query, without the query's own row.

    Both tables need a unique integer ``vec_id`` and an ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in double precision; ties
    go to the smaller ``vec_id``. All vectors are indexed and every query walks every shard, but a
    walk can miss a neighbour. Vectors that are null, zero or hold a null or non-finite number take
    no part, and vectors of different lengths are never compared. A query with fewer than ``k``
    others gets them all. Empty tables give an empty result.
    """
    members = vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(usable(F.col("embedding")))
    # Equal vectors stand in for each other, and no query needs more than k of them besides itself.
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = members.withColumn("copy", F.row_number().over(first)).where(F.col("copy") <= k + 1)
    vertices = stored(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vertices")
    shards = max(1, round(vertices.count() / shard_size))
    shard = F.struct(F.size("embedding").alias("size"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("part"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        exact = np.stack(rows["embedding"].to_numpy())
        graph, entry = build_graph(exact.astype(np.float32))
        index = pickle.dumps((exact, rows["ids"].tolist(), graph.astype(np.int32), entry))
        return pd.DataFrame({"size": [key[0]], "part": [key[1]], "index": [index]})

    dealt = vertices.select(shard.alias("shard"), "*").select("shard.*", "embedding", "ids")
    index = stored(dealt.groupBy("size", "part").applyInPandas(build, "size int, part int, index binary"), "graphs")

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    asked = stored(asked.where(usable(F.col("embedding"))).withColumn("size", F.size("embedding")), "queries")
    blocks = -(-asked.count() // QUERIES_PER_TASK) or 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    # One copy of the queries per shard, and one copy of a shard's graph per block of queries.
    shards_of = index.select(F.col("size").alias("size"), F.col("part").alias("part"))
    walks = asked.withColumn("block", block).join(sized_broadcast(shards_of), "size")
    graphs = index.select(F.col("size").alias("size"), F.col("part").alias("part"), "index", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def search(asked: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(asked) and len(graphs):
            exact, ids, graph, entry = pickle.loads(graphs["index"].iloc[0])
            found = _walk(asked, exact, ids, graph, entry, k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    key = ["size", "part", "block"]
    found = walks.groupBy(*key).cogroup(graphs.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast(DoubleType()))


def _walk(asked: pd.DataFrame, exact: np.ndarray, ids: list, graph: np.ndarray, entry: int, k: int) -> list[np.ndarray]:
    """Query ids, vector ids and distances of the ``k`` nearest rows of one shard for each query."""
    vectors = exact.astype(np.float32)
    sizes = np.array(list(map(len, ids)))
    first = np.cumsum(sizes) - sizes
    flat = np.concatenate(ids)
    out = []
    for low in range(0, len(asked), BATCH):
        part = asked.iloc[low : low + BATCH]
        points = np.stack(part["embedding"].to_numpy())
        near, _ = beam_search(points.astype(np.float32), vectors, graph, entry, max(2 * BEAM, 10 * k))
        row, place = np.nonzero(near >= 0)
        vertex = near[row, place]
        score = np.sqrt(((points[row] - exact[vertex]) ** 2).sum(1))
        # Every vertex gives the rows that share its vector.
        spread = np.repeat(np.arange(len(row)), sizes[vertex])
        member = flat[np.repeat(first[vertex], sizes[vertex]) + np.arange(len(spread)) - np.repeat(np.cumsum(sizes[vertex]) - sizes[vertex], sizes[vertex])]
        query = part["query_id"].to_numpy()[row[spread]]
        score, row = score[spread], row[spread]
        other = member != query
        query, member, score, row = query[other], member[other], score[other], row[other]
        order = np.lexsort((member, score, row))
        row = row[order]
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        out.append((query[best], member[best], score[best]))
    return [np.concatenate(column) for column in zip(*out, strict=True)]
