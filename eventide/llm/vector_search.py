"""Approximate nearest neighbours by inner product, over one robustly pruned directed graph per shard.

Vectors are dealt to shards that grow with the square root of the table, up to a bound. In a shard, points are added in batches: a
greedy beam search over the graph so far proposes neighbours, and pruning keeps those that no closer kept neighbour already leads to.
Queries then run a beam search in every shard: a task reads a shard's graph once, and the queries stream past it. One added
coordinate turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.session import run_folder
from eventide.sources import read_table

#: Vectors in a shard: about the root of the table's rows times the first number, and about the second at most.
SHARD_GROWTH, LARGEST_SHARD = 2048, 32768
#: Edges of a node; width of the beam when building and when searching; how much longer a detour may be to prune an edge.
EDGES, BUILD_BEAM, SEARCH_BEAM, RELAX = 32, 64, 96, 1.2

_BATCH, _STEP = 256, 4


def _squares(points: np.ndarray, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distance from each query to its own row of points; infinite where the id is -1."""
    gap = np.einsum("qcd,qcd->qc", *(2 * [points[ids] - queries[:, None, :]]))
    return np.where(ids < 0, np.inf, gap)


def _once(ids: np.ndarray) -> np.ndarray:
    """Each row's ids with repeats replaced by -1."""
    order = np.argsort(ids, axis=1, kind="stable")
    ranked = np.take_along_axis(ids, order, axis=1)
    ranked[:, 1:][ranked[:, 1:] == ranked[:, :-1]] = -1
    out = np.empty_like(ids)
    np.put_along_axis(out, order, ranked, axis=1)
    return out


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """Ids of the ``beam`` nearest points met from ``start``, nearest first, padded with -1; all queries move together."""
    n = len(queries)
    ids = np.full((n, beam), -1)
    ids[:, 0] = start
    gaps = _squares(points, ids, queries)
    seen = ids < 0
    live = np.arange(n)
    while len(live):
        ranked = np.where(seen[live], np.inf, gaps[live])
        chosen = np.argpartition(ranked, _STEP - 1, axis=1)[:, :_STEP]
        open_ = np.isfinite(np.take_along_axis(ranked, chosen, axis=1))
        going = open_.any(axis=1)
        live, chosen, open_ = live[going], chosen[going], open_[going]
        if not len(live):
            break
        seen[live[:, None], chosen] = True
        own = ids[live]
        near = np.where(open_[:, :, None], edges[np.take_along_axis(own, chosen, axis=1)], -1).reshape(len(live), -1)
        near = _once(near)
        near[(near[:, :, None] == own[:, None, :]).any(axis=2)] = -1
        all_ids = np.concatenate((own, near), axis=1)
        all_gaps = np.concatenate((gaps[live], _squares(points, near, queries[live])), axis=1)
        all_seen = np.concatenate((seen[live], near < 0), axis=1)
        best = np.argsort(all_gaps, axis=1, kind="stable")[:, :beam]
        ids[live], gaps[live], seen[live] = (np.take_along_axis(x, best, axis=1) for x in (all_ids, all_gaps, all_seen))
        ids[live] = np.where(np.isfinite(gaps[live]), ids[live], -1)
    return ids


def prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``EDGES`` diverse neighbours for each owner.

    The nearest candidate is kept and drops those that it is nearer to, even ``RELAX`` times as far, than the owner is; and so on.
    """
    candidates = _once(np.where(candidates == owners[:, None], -1, candidates))
    gaps = _squares(points, candidates, points[owners])
    order = np.argsort(gaps, axis=1, kind="stable")
    candidates, gaps = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(gaps, order, axis=1)
    own = points[candidates]
    norms = (own * own).sum(axis=2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * own @ own.transpose(0, 2, 1)
    alive, rows = np.isfinite(gaps), np.arange(len(owners))
    kept = np.full((len(owners), EDGES), -1)
    for k in range(EDGES):
        first = alive.argmax(axis=1)
        found = alive[rows, first]
        if not found.any():
            break
        kept[found, k] = candidates[rows, first][found]
        alive &= RELAX ** 2 * between[rows, first] > gaps
        alive[rows, first] = False
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of every point (padded with -1) and the point to start searches from."""
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(3).permutation(n)
    order = np.concatenate(([start], order[order != start]))
    edges = np.full((n, EDGES), -1)
    done = 0
    while done < n:
        batch = order[done:done + _BATCH]
        if done:
            met = beam_search(points, edges, start, points[batch], BUILD_BEAM)
        else:
            met = np.broadcast_to(batch, (len(batch), len(batch)))
        edges[batch] = prune(points, batch, met)
        # the other ends get the edge too, and are pruned when they have too many
        source, target = np.repeat(batch, EDGES), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        ends, first, counts = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(ends), counts.max(initial=1)), -1)
        incoming[np.repeat(np.arange(len(ends)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        for k in range(0, len(ends), _BATCH):
            some = ends[k:k + _BATCH]
            edges[some] = prune(points, some, np.concatenate((edges[some], incoming[k:k + _BATCH]), axis=1))
        done += len(batch)
    return edges, start


def _index_shard(frame: pd.DataFrame) -> pd.DataFrame:
    """One row per distinct vector of a shard: the ids that have it, its edges, and whether searches start there."""
    frame = frame.sort_values("vec_id")
    vectors = np.stack(frame["embedding"]).astype(np.float32)
    distinct, of = np.unique(vectors, axis=0, return_inverse=True)
    edges, start = build_graph(_raised(distinct))
    ids = pd.Series(frame["vec_id"].to_numpy()).groupby(of.ravel()).agg(list)
    return pd.DataFrame({"shard": frame["shard"].iloc[0], "node": np.arange(len(distinct)), "embedding": list(distinct),
                         "ids": ids.tolist(), "edges": list(edges), "start": np.arange(len(distinct)) == start})


def _raised(vectors: np.ndarray) -> np.ndarray:
    """Vectors with a coordinate that makes all equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack((vectors, np.sqrt(squares.max() - squares))).astype(np.float32)


_ROW = ("shard", "block", "node", "embedding", "ids", "edges", "start")
_FOUND = "query_id long, vec_id long, score double"


class _Shard:
    """A shard's graph in memory, made from its index rows in the order of their nodes."""

    def __init__(self, index: pd.DataFrame):
        self.vectors, self.edges = np.stack(index["embedding"]), np.stack(index["edges"])
        self.ids, self.start = index["ids"].tolist(), int(index["start"].to_numpy(bool).argmax())
        self.points = _raised(self.vectors)

    def search(self, queries: pd.DataFrame, k: int) -> pd.DataFrame:
        """The ``k`` nearest vectors met for each query, other than its own row."""
        asked, own, out = np.stack(queries["embedding"]), [i[0] for i in queries["ids"]], []
        for at in range(0, len(asked), _BATCH):
            part = asked[at:at + _BATCH]
            met = beam_search(self.points, self.edges, self.start, np.column_stack((part, np.zeros(len(part), np.float32))),
                              max(SEARCH_BEAM, 2 * k))
            scores = np.zeros(met.shape)
            for d in range(part.shape[1]):  # in order, so that equal vectors have equal scores everywhere
                scores += self.vectors[met, d].astype(np.float64) * part[:, d, None].astype(np.float64)
            for query, nodes, values in zip(own[at:at + _BATCH], met, scores):
                found = [(-v, i) for node, v in zip(nodes, values) if node >= 0 for i in self.ids[node][:k + 1] if i != query]
                out += [(query, i, -v) for v, i in sorted(found)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _search(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Search shards in rows sorted by shard and block, where a shard's index comes before its queries (without a node)."""
    place, index, shard = None, [], None
    for frame in frames:
        for key, rows in frame.groupby(["shard", "block"]):
            if key != place:
                place, index, shard = key, [], None
            asked = rows["node"].isna()
            if not asked.all():
                index.append(rows[~asked])
            if asked.any():
                if shard is None:
                    shard, index = _Shard(pd.concat(index)), []
                yield shard.search(rows[asked], k)


def _usable(vector: str) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the largest inner product.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (floats). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``
    (the product in double precision); ties go to the smaller id. Every row is indexed. Vectors that are null, zero or hold a null or
    non-finite component, vectors of another length than most, and null ids take no part. Of rows repeated under
    one id, the smallest vector counts. An empty table gives an empty result.

    Memory per task is bounded by ``LARGEST_SHARD`` vectors; queries stream past them. A shard is sent once for every as many queries as
    it has vectors, so copies of the index never outweigh the queries. Equal vectors share a node of the graph.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vectors")
    usable = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), is_query.alias("asked")) \
        .where(F.col("vec_id").isNotNull() & _usable("embedding"))
    sizes = usable.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("asked").alias("asked")).orderBy(F.desc("n"), "length").first()
    length, n, asked = sizes or (0, 1, 0)
    size = min(LARGEST_SHARD, math.isqrt(SHARD_GROWTH * n) + 1)
    shards, blocks = -(-n // size), max(1, -(-asked // size))
    # one row per id, the same for the index and the queries
    usable = usable.where(F.size("embedding") == length).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"), F.max("asked").alias("asked"))
    # Shards are few bytes but long work: more partitions than shards keep most of them in tasks of their own.
    index = usable.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")) \
        .repartition(4 * shards, "shard").groupBy("shard").applyInPandas(_index_shard, "shard long, node int, embedding array<float>, ids array<long>, "
                                                      "edges array<int>, start boolean")
    index.write.parquet(folder)
    index = spark.read.parquet(folder).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    queries = usable.where("asked").select(
        every_shard.alias("shard"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        "embedding", F.array("vec_id").alias("ids"))
    found = index.unionByName(queries, allowMissingColumns=True).select(*_ROW) \
        .repartition(4 * shards * blocks, "shard", "block").sortWithinPartitions("shard", "block", F.asc_nulls_last("node")) \
        .mapInPandas(lambda frames: _search(frames, k), _FOUND)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of ``embeddings``, searched among all rows."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
