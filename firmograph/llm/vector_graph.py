"""Nearest vectors by inner product, from one search graph per shard.

Each shard links its vectors into a directed graph: a greedy search for a vector proposes
neighbours, and pruning keeps one only if no kept neighbour is clearly closer to it than the
vector is, so that edges lead in different directions. A query walks every shard's graph with
a beam of candidates, and the best of all shards are ranked by their exact inner product.

Vectors that are null, all zero, or hold null or non-finite components take no part. Equal
vectors are one point of the graph, which stands for the smallest of their ids: as many as
can appear in a result. Ties go to the smaller id. Ids are taken to be unique; null ids are
left out. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmograph.session import fresh_dir

SHARD_ROWS = 10_000
LEAST_SHARDS = 8
DEGREE = 24
RELAX = 1.2


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component, so that the largest inner product is the smallest distance."""
    norms = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    return np.concatenate([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]], 1).astype(np.float32)


def distances(points: np.ndarray, ids: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``to`` to the points named in its row of ``ids``."""
    gap = points[ids] - to[:, None]
    return np.einsum("nkd,nkd->nk", gap, gap)


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, to: np.ndarray, beam: int, wide: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``to``, the nearest points met and their distances, nearest first."""
    n, rows = len(to), np.arange(len(to))[:, None]
    ids = np.full((n, beam), -1)
    ids[:, 0] = entry
    far = np.full((n, beam), np.inf, np.float32)
    far[:, 0] = distances(points, ids[:, :1], to)[:, 0]
    open_ = np.isfinite(far)
    while open_.any():
        turn = np.argsort(np.where(open_, far, np.inf), 1, kind="stable")[:, :wide]
        valid = open_[rows, turn]
        open_[rows, turn] = False
        new = np.where(valid[:, :, None], edges[ids[rows, turn]], -1).reshape(n, -1)
        new.sort(1)
        fresh = new >= 0
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        fresh &= ~(new[:, :, None] == ids[:, None, :]).any(2)
        away = np.where(fresh, distances(points, new, to), np.inf).astype(np.float32)
        all_ids, all_far = np.concatenate([ids, new], 1), np.concatenate([far, away], 1)
        best = np.argsort(all_far, 1, kind="stable")[:, :beam]
        ids, far = all_ids[rows, best], all_far[rows, best]
        open_ = np.concatenate([open_, np.isfinite(away)], 1)[rows, best]
    return ids, far


def prune(points: np.ndarray, at: np.ndarray, ids: np.ndarray, relax: float) -> np.ndarray:
    """Up to ``DEGREE`` of the candidates ``ids`` (-1: none) of each point of ``at``, in diverse directions."""
    rows = np.arange(len(at))[:, None]
    ids = np.where(ids == at[:, None], -1, np.sort(ids, 1))
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    far = np.where(ids >= 0, distances(points, ids, points[at]), np.inf)
    order = np.argsort(far, 1, kind="stable")
    ids, far = ids[rows, order], far[rows, order]
    near = points[ids]
    norms = np.einsum("nkd,nkd->nk", near, near)
    apart = norms[:, :, None] + norms[:, None] - 2 * near @ near.transpose(0, 2, 1)
    alive, kept = np.isfinite(far), np.full((len(at), DEGREE), -1)
    count = np.zeros(len(at), np.int64)
    for i in range(ids.shape[1]):
        take = np.flatnonzero(alive[:, i] & (count < DEGREE))
        kept[take, count[take]] = ids[take, i]
        count[take] += 1
        alive[take] &= relax * relax * apart[take, i] > far[take]
    return kept


def build(points: np.ndarray, beam: int = 48, batch: int = 256) -> tuple[np.ndarray, int]:
    """Edges of every point (-1: none), and the point at which searches start."""
    n, rng = len(points), np.random.default_rng(7)
    edges = rng.integers(0, n, (n, DEGREE))
    entry = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
    for relax in (1.0, RELAX):
        for some in np.array_split(rng.permutation(n), -(-n // batch)):
            met, _ = beam_search(points, edges, entry, points[some], beam)
            edges[some] = prune(points, some, np.concatenate([met, edges[some]], 1), relax)
            # Add the way back, and prune again those points that get new edges.
            ends, starts = edges[some].ravel(), np.repeat(some, DEGREE)
            order = np.argsort(ends, kind="stable")
            ends, starts = ends[order], starts[order]
            ends, starts = ends[ends >= 0], starts[ends >= 0]
            to, first, times = np.unique(ends, return_index=True, return_counts=True)
            back = np.full((len(to), int(times.max(initial=0))), -1)
            back[np.repeat(np.arange(len(to)), times), np.arange(len(ends)) - np.repeat(first, times)] = starts
            for part in np.array_split(np.arange(len(to)), -(-len(to) // batch) or 1):
                edges[to[part]] = prune(points, to[part], np.concatenate([edges[to[part]], back[part]], 1), relax)
    return edges, entry


def usable(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, count: int = 20, key: str = "vec_id", vector: str = "embedding", beam: int = 96) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``count`` nearest rows of each row that ``queries`` selects.

    Graphs are written once to the shared folder, a row per shard of about 10,000 vectors.
    Every query visits every shard.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "vectors")
    valid = vectors.where(usable(vector) & F.col(key).isNotNull())
    rows = valid.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))

    # Of equal vectors no more than count + 1 can matter: the smallest ids.
    same = Window.partitionBy("print", "check")
    told = rows.withColumn("print", F.xxhash64("vector")).withColumn("check", F.xxhash64(F.lit(1), "vector"))
    copies = told.select("id", "print", "check").withColumn("copy", F.row_number().over(same.orderBy("id"))).where(F.col("copy") <= count + 1)
    copies.withColumn("point", F.min("id").over(same)).select("id", "point").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    points = rows.join(copies.where("id = point").select("id"), "id", "left_semi")
    shards = max(LEAST_SHARDS, -(-copies.where("id = point").count() // SHARD_ROWS))

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        data = np.stack(shard["vector"])
        edges, _ = build(lifted(data))
        return pd.DataFrame({"shard": shard["shard"].iloc[:1], "ids": [shard["id"].to_numpy().tobytes()], "data": [data.tobytes()],
                             "edges": [edges.astype(np.int32).tobytes()]})

    sharded = points.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    sharded.groupBy("shard").applyInPandas(index, "shard int, ids binary, data binary, edges binary").write.parquet(f"{folder}/graphs")

    def search(parts):
        """Answers a shard's queries, which follow its graph (a row without one: an empty shard)."""
        graph = None
        for part in parts:
            if graph is None:
                graph, part = part.iloc[0], part.iloc[1:]
                if graph["ids"] is not None:
                    ids = np.frombuffer(graph["ids"], np.int64)
                    data = np.frombuffer(graph["data"]).reshape(len(ids), -1)
                    edges = np.frombuffer(graph["edges"], np.int32).reshape(len(ids), -1)
                    points = lifted(data)
                    entry = int(np.argmin(((points - points.mean(0)) ** 2).sum(1)))
            if graph["ids"] is None or not len(part):
                continue
            for ask in np.array_split(np.arange(len(part)), -(-len(part) // 256)):
                wanted = np.stack(part["vector"].iloc[ask])
                found, _ = beam_search(points, edges, entry, np.pad(wanted, ((0, 0), (0, 1))).astype(np.float32), beam)
                at, place = np.nonzero(found >= 0)
                hit = found[at, place]
                out = pd.DataFrame({"query_id": part["id"].to_numpy(np.int64)[ask][at], "point": ids[hit], "score": np.einsum("nd,nd->n", wanted[at], data[hit])})
                yield out.sort_values(["query_id", "score", "point"], ascending=[True, False, True]).groupby("query_id").head(count + 1)

    # One task a shard: its graph moves once, and its queries stream past it.
    asks = rows.where("asks").select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    graphs = spark.read.parquet(f"{folder}/graphs").withColumn("id", F.lit(0).cast("long"))
    visits = graphs.unionByName(asks, allowMissingColumns=True)
    met = (visits.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.col("ids").isNull())
           .select("id", "vector", "ids", "data", "edges").mapInPandas(search, "query_id long, point long, score double"))

    best = Window.partitionBy("query_id")
    near = met.withColumn("place", F.row_number().over(best.orderBy(F.desc("score"), "point"))).where(F.col("place") <= count + 1)
    every = near.join(copies, "point").where("id <> query_id")
    ranked = every.withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), "id"))).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
