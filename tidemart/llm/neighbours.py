"""Nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into equally large parts that
keep neighbours together. A small classifier learns the parts and then places every vector
of the table. It also names the parts in which the neighbours of a query probably lie; all
vectors there are compared with the query exactly.

How many parts a query needs depends on how sure the classifier is. The bar is set on sample
vectors that it has not seen, so that the wanted share of their neighbours is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.tables import read_table
from tidemart.session import cut_lineage

#: Neighbours returned for each query.
NEIGHBOURS = 20
PARTS = 32
#: The partitions are fitted on about so many distinct vectors.
SAMPLE = 12_000
#: Share of the neighbours that the searched parts hold, on unseen vectors of the sample.
RECALL = 0.96
#: Most vectors, and most queries, of one comparison.
BLOCK = 16_384


class Router(NamedTuple):
    """The classifier: one row of ``weights`` per part, and how much probability a query covers."""

    weights: np.ndarray
    bias: np.ndarray
    cover: float

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        logits = vectors @ self.weights.T + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The most probable part of each vector."""
        return self.probabilities(vectors).argmax(axis=1).astype(np.int32)

    def before(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector and part, the probability of all parts that are more probable."""
        chance = self.probabilities(vectors)
        order = np.argsort(-chance, axis=1, kind="stable")
        ranked = np.take_along_axis(chance, order, axis=1)
        out = np.empty_like(chance)
        np.put_along_axis(out, order, np.cumsum(ranked, axis=1) - ranked, axis=1)
        return out


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product with each row, itself left out."""
    found = []
    for at in range(0, len(vectors), 256):
        near = vectors[at:at + 256] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())  # a view would hold the whole block
    return np.concatenate(found)


def cut_graph(graph: np.ndarray, parts: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Split the nodes into ``parts`` of nearly equal size with few edges between them.

    Each round, nodes move to the part that holds most of their neighbours and still has
    room; those with the clearest preference choose first.
    """
    n, k = graph.shape
    rng = np.random.default_rng(seed)
    room = -(-n * 21 // (parts * 20))  # 5 % above the mean
    part = np.full(n, -1)
    seeds = rng.permutation(n)
    start = 0
    for p in range(parts):  # grow each part from a node along the edges
        todo, size = [], 0
        while size < n // parts:
            if not todo:
                while start < n and part[seeds[start]] >= 0:
                    start += 1
                if start == n:
                    break
                todo = [seeds[start]]
            grown = [x for x in dict.fromkeys(todo) if part[x] < 0][:n // parts - size]
            part[grown] = p
            size += len(grown)
            todo = [x for x in graph[grown].ravel().tolist() if part[x] < 0] if grown else []
    part[part < 0] = rng.integers(0, parts, (part < 0).sum())
    a, b = np.repeat(np.arange(n), k), graph.ravel()
    for _ in range(rounds):
        votes = np.bincount(a * parts + part[b], minlength=n * parts) + np.bincount(b * parts + part[a], minlength=n * parts)
        votes = votes.reshape(n, parts) + 0.5 * (part[:, None] == np.arange(parts))
        choices = np.argsort(-votes, axis=1, kind="stable")
        best = np.take_along_axis(votes, choices[:, :2], axis=1)
        free = np.full(parts, room)
        for x in np.argsort(best[:, 1] - best[:, 0], kind="stable").tolist():
            p = next(p for p in choices[x] if free[p])
            free[p] -= 1
            part[x] = p
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTS, k: int = NEIGHBOURS, recall: float = RECALL, seed: int = 0) -> Router:
    """Learn the parts of the neighbour graph, and set the bar on a fifth of the vectors.

    Too few vectors for two neighbours a part make a single part.
    """
    n, width = vectors.shape
    if n < 2 * parts:
        return Router(np.zeros((1, width)), np.zeros(1), 1.0)
    k = min(k, n - 1)
    graph = neighbour_graph(vectors, k)
    part = cut_graph(graph, parts, seed=seed)
    aim = np.bincount(np.repeat(np.arange(n), k) * parts + part[graph].ravel(), minlength=n * parts).reshape(n, parts) / k
    aim = (aim + (part[:, None] == np.arange(parts))) / 2
    scale = 1 / max(np.sqrt(np.mean(np.sum(vectors**2, axis=1))), 1e-30)
    rng = np.random.default_rng(seed)
    order = rng.permutation(n)
    unseen, seen = order[:n // 5], order[n // 5:]
    x = np.c_[vectors * scale, np.ones(n)]
    weights, mean, spread = (np.zeros((parts, width + 1)) for _ in range(3))
    step = 0
    for _ in range(30):
        for rows in np.array_split(rng.permutation(seen), -(-len(seen) // 256)):
            step += 1
            logits = x[rows] @ weights.T
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = (odds / odds.sum(axis=1, keepdims=True) - aim[rows]).T @ x[rows] / len(rows)
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
            weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    router = Router(weights[:, :-1] * scale, weights[:, -1], 1.0)
    needed = np.take_along_axis(router.before(vectors[unseen]), router.place(vectors)[graph[unseen]], axis=1)
    return router._replace(cover=float(np.quantile(needed, recall, method="higher")) + 1e-9)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _usable(vectors: DataFrame) -> DataFrame:
    """One row per id with ``id`` and ``vector``, for vectors that can be compared."""
    vector = F.col("embedding")
    whole = vectors.select(F.col("vec_id").cast("long").alias("id"), vector.cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    return whole.groupBy("id").agg(F.min("vector").alias("vector"))


def _compare(k: int):
    """The ``k`` best ids for each query of a group, compared with all vectors of the group."""
    schema = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return schema.empty_table()
        x, asked = _matrix(rows["vector"]), _matrix(queries["vector"])
        lists = rows["ids"].combine_chunks()
        ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        names, found = queries["query"].to_pylist(), []
        for at in range(0, len(asked), 256):
            near = asked[at:at + 256] @ x.T
            bar = np.partition(near, -k, axis=1)[:, -k] if k < len(x) else np.full(len(near), -np.inf)
            for query, v, line, low in zip(names[at:at + 256], asked[at:at + 256], near, bar):
                # ties count in full, and rounding must not drop one
                close = np.flatnonzero(line >= low - 1e-9 * abs(low))
                score = (x[close] * v).sum(axis=1)
                each = [ids[(ends[c - 1] if c else 0):ends[c]] for c in close]
                owner = np.concatenate(each)
                score = np.repeat(score, [len(e) for e in each])
                best = np.lexsort((owner, -score))[:k]
                found.append((np.full(len(best), query), owner[best], score[best]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)

    return compare


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, parts: int = PARTS, sample: int = SAMPLE,
           recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors nearest to each query by inner product, nearly all of them found.

    Both tables have ``vec_id`` and ``embedding``; further columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. A row is no neighbour of a query with its own id.

    Vectors that are NULL, all zeros, or hold NULL or non-finite components take no part, nor
    do those whose length is not the most common one. Of rows that repeat an id, the smallest
    vector counts. Equal vectors are compared once. Empty tables give no rows, and a table of
    fewer than ``k`` other vectors gives all of them.
    """
    usable = cut_lineage(_usable(vectors), "vectors")
    lengths = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = lengths["width"] if lengths else 0
    # no neighbour list can hold more than k + 1 ids of one vector, its own among them
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (usable.where(F.size("vector") == width).withColumn("place", place).where(F.col("place") <= k + 1)
                .groupBy("vector").agg(F.collect_list("id").alias("ids")))
    distinct = cut_lineage(distinct, "distinct_vectors")

    share = min(1.0, sample / max(distinct.count(), 1))
    sampled = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector")
    points = _matrix(sampled.orderBy("vector").toArrow()["vector"])
    router = fit_router(points, parts, k, recall) if len(points) else Router(np.zeros((1, width)), np.zeros(1), 1.0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.place(_matrix(batch.column(0)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=["vector", "ids", "part"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, part = np.nonzero(router.before(_matrix(batch.column(1))) < router.cover)
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(part.astype(np.int32))],
                                                 names=["query", "vector", "part"])

    placed = cut_lineage(distinct.select("vector", "ids").mapInArrow(assign, "vector array<double>, ids array<long>, part int"), "placed")
    asked = cut_lineage(_usable(queries).where(F.size("vector") == width), "queries")
    own = F.min("id").over(Window.partitionBy("vector"))
    members = cut_lineage(asked.select(own.alias("query"), "id", "vector"), "members")
    routed = cut_lineage(members.where("query = id").select("query", "vector").mapInArrow(
        route, "query long, vector array<double>, part int"), "routed")

    # parts are compared in blocks: every block of queries meets every block of vectors
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = F.broadcast(blocks(placed, "row_blocks").join(blocks(routed, "query_blocks"), "part"))  # one row per part
    deal = lambda n: F.pmod(F.xxhash64("vector"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = placed.join(sizes, "part").withColumn("row_block", deal("row_blocks")).withColumn("query_block", every("query_blocks"))
    asked = routed.join(sizes, "part").withColumn("query_block", deal("query_blocks")).withColumn("row_block", every("row_blocks"))
    group = ["part", "row_block", "query_block"]
    near = (asked.select(*group, "query", "vector").groupBy(*group)
            .cogroup(rows.select(*group, "vector", "ids").groupBy(*group))
            .applyInArrow(_compare(k + 1), "query long, vec_id long, score double"))

    rank = lambda key: F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "vec_id"))
    best = (near.withColumn("rank", rank("query")).where(F.col("rank") <= k + 1)
            .groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("near")))
    return (members.select("query", F.col("id").alias("query_id")).join(best, "query")
            .select("query_id", F.explode("near").alias("n")).select("query_id", "n.*").where("vec_id <> query_id")
            .withColumn("rank", rank("query_id")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all of them."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors.where("vec_id % 20 = 0"))
