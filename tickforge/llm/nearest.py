"""Approximate nearest neighbours by learned partitions.

A sample's neighbour graph is cut into balanced parts that separate few neighbours, and a small
network learns to predict a vector's part.  It files every vector under its most probable part and
sends each query to the parts where its neighbours probably lie, where all vectors are compared.
Equal vectors count as one throughout.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.work import read_file, salted_join, staged, write_file
from tickforge.session import fresh_dir

BLOCK = 4096                                    # vectors in a stored block of the index
QUERIES = 500                                   # about as many queries are answered by one task


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Each vector's ``k`` nearest others by inner product."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(vectors) - 1)
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def balanced_parts(graph: np.ndarray, parts: int, passes: int = 12, slack: float = 1.15) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size with few neighbours apart.

    Parts are grown one by one along the graph; then vertices move, while there is room, to the
    part that holds most of their neighbours.
    """
    count = len(graph)
    near = [[] for _ in range(count)]
    for i, row in enumerate(graph.tolist()):
        near[i] += row
        for j in row:
            near[j].append(i)
    part, size = np.full(count, -1), -(-count // parts)
    rest = iter(range(count))
    for p in range(parts):
        grown, edge = 0, []
        while grown < size:
            i = edge.pop(0) if edge else next(rest, None)
            if i is None:
                break
            if part[i] < 0:
                part[i] = p
                grown += 1
                edge += [j for j in near[i] if part[j] < 0]
    room = np.full(parts, int(size * slack) + 1) - np.bincount(part, minlength=parts)
    for _ in range(passes):
        moved = 0
        for i in range(count):
            votes = np.bincount(part[near[i]], minlength=parts)
            votes[(room <= 0) & (np.arange(parts) != part[i])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[i]]:
                room[part[i]] += 1
                room[best] -= 1
                part[i] = best
                moved += 1
        if moved < count / 200:
            break
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives each part's probability for a vector."""

    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def fit(vectors: np.ndarray, part: np.ndarray, parts: int, hidden: int = 128, epochs: int = 40) -> Router:
        rng = np.random.default_rng(3)
        x = np.hstack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones((len(vectors), 1))])
        weights = [rng.normal(0, 1, (x.shape[1], hidden)), rng.normal(0, hidden ** -0.5, (hidden + 1, parts))]
        mean, spread, step = [0.0, 0.0], [0.0, 0.0], 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
                step += 1
                inner = np.hstack([np.maximum(x[rows] @ weights[0], 0), np.ones((len(rows), 1))])
                error = softmax(inner @ weights[1])
                error[np.arange(len(rows)), part[rows]] -= 1
                error /= len(rows)
                back = (error @ weights[1][:-1].T) * (inner[:, :-1] > 0)
                for k, slope in enumerate((x[rows].T @ back, inner.T @ error)):
                    slope = slope + 1e-4 * weights[k]
                    mean[k] = 0.9 * mean[k] + 0.1 * slope
                    spread[k] = 0.99 * spread[k] + 0.01 * slope ** 2
                    weights[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
        return Router(*weights)

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return softmax(np.maximum(x @ self.first[:-1] + self.first[-1], 0) @ self.second[:-1] + self.second[-1])


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def visits(router: Router, asks: np.ndarray, sample: np.ndarray, k: int, recall: float) -> int:
    """The fewest parts per query that hold this share of the neighbours that ``asks`` have in ``sample``.

    ``asks`` took no part in the router's training, so the number also holds for unseen vectors."""
    k = min(k, len(sample))
    near = np.argpartition(-(asks @ sample.T), k - 1, axis=1)[:, :k]
    rank = np.argsort(np.argsort(-router.chances(asks), axis=1), axis=1)
    depth = np.sort(rank[np.arange(len(asks))[:, None], router.chances(sample).argmax(1)[near]].ravel())
    return int(depth[min(len(depth) - 1, int(np.ceil(recall * len(depth))))]) + 1


@dataclass
class BestFound:
    """The best vectors found so far for each of some queries, equal scores by id."""

    keep: int
    scores: list[list[float]]
    ids: list[list[int]]

    def add(self, queries: np.ndarray, asks: np.ndarray, table: np.ndarray, ids: list[list[int]]) -> None:
        """Compare ``asks``, the vectors of ``queries``, with a block of the index."""
        for begin in range(0, len(queries), 512):
            own = queries[begin:begin + 512]
            rough = asks[begin:begin + 512] @ table.T
            bound = np.partition(rough, -min(self.keep, len(table)), axis=1)[:, -min(self.keep, len(table))]
            for query, ask, row, low in zip(own.tolist(), asks[begin:begin + 512], rough, bound):
                known = self.scores[query]
                low = max(low, known[-1]) if len(known) == self.keep else low
                near = np.flatnonzero(row >= low - 1e-9 * max(1.0, abs(low)))
                exact = (table[near] * ask).sum(axis=1).tolist()
                found = sorted([*zip([-s for s in known], self.ids[query]), *((-s, i) for s, n in zip(exact, near) for i in ids[n])])[:self.keep]
                self.scores[query], self.ids[query] = [-s for s, _ in found], [i for _, i in found]


def nearest(vectors: DataFrame, queries: str, k: int = 20, recall: float = 0.95, sample_size: int = 4000,
            part_size: int = 2500, most_parts: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on ``vec_id``.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller ``vec_id`` and a query never finds its own row.  Vectors that are NULL or zero,
    hold NULL or non-finite components, or differ in length from most others take no part.  The
    partitions are learned from at most ``sample_size`` vectors; a table of few vectors has one
    part and exact results.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.expr("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
                    " AND exists(vector, x -> x <> 0)")
    rows = rows.where(usable).withColumn("key", F.xxhash64("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = staged(rows.where(F.size("vector") == length["n"]), "vectors")
    # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest of anything.
    order = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    asked = rows.where(queries).select("key", F.col("vec_id").alias("query_id"))
    index = staged(rows.withColumn("_n", order).where(F.col("_n") <= k + 1).groupBy("key").agg(
        F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .join(asked.select("key").distinct().withColumn("asked", F.lit(True)), "key", "left"), "distinct-vectors")
    total = index.count()
    parts = int(min(most_parts, max(1, round(total / part_size))))
    # Keys are hashes, so a range of them is a random sample; about sample_size vectors reach the driver.
    drawn = index.where(F.pmod(F.xxhash64("key"), F.lit(total)) < sample_size)
    sample = np.array([r["vector"] for r in sorted(drawn.select("key", "vector").collect())])
    if parts > 1:
        asks, seen = sample[::4], np.delete(sample, np.s_[::4], axis=0)
        router = Router.fit(seen, balanced_parts(neighbour_graph(seen, 10), parts), parts)
        several = visits(router, asks, seen, k, recall)
    else:
        router, several = Router(np.zeros((length["n"] + 1, 1)), np.zeros((2, 1))), 1

    def route(batches):
        for batch in batches:
            chances = router.chances(np.stack(batch["vector"].to_numpy()))
            order = np.argsort(-chances, axis=1, kind="stable")
            yield batch.assign(part=order[:, 0], route=list(order))

    routed = staged(index.mapInPandas(
        route, "key long, vector array<double>, ids array<long>, asked boolean, part int, route array<int>"), "routed")
    sizes = {r["part"]: r["n"] for r in routed.groupBy("part").agg(F.count("*").alias("n")).collect()}
    blocks = F.create_map(*[F.lit(x) for p in range(parts) for x in (p, max(1, -(-sizes.get(p, 0) // BLOCK)))])
    folder = fresh_dir(spark, "index-blocks")

    def write_block(rows: pd.DataFrame) -> pd.DataFrame:
        data = pickle.dumps((np.stack(rows["vector"].to_numpy()), [i.tolist() for i in rows["ids"]]))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "file": write_file(folder, ".block", data)})

    # Every vector is stored once, in blocks; one short row per block tells where.
    written = staged(routed.select("vector", "ids", "part", F.pmod("key", F.element_at(blocks, F.col("part"))).alias("block"))
                     .groupBy("part", "block").applyInPandas(write_block, "part int, file string"), "index-files")
    files = {}
    for row in written.collect():
        files.setdefault(row["part"], []).append(row["file"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Go through the parts one after the other, for all queries of a batch that want them."""
        for batch in batches:
            asks, route = np.stack(batch["vector"].to_numpy()), np.stack(batch["route"].to_numpy())
            held = np.cumsum(np.array([sizes.get(p, 0) for p in range(parts)])[route], axis=1)
            # A query goes on beyond its usual number of parts until they hold enough vectors.
            goes = (np.arange(parts) < several) | (np.hstack([np.zeros((len(route), 1)), held[:, :-1]]) < k + 1)
            best = BestFound(k + 1, [[] for _ in asks], [[] for _ in asks])
            for part in np.unique(route[goes]).tolist():
                queries = np.flatnonzero((goes & (route == part)).any(axis=1))
                for file in files.get(part, []):
                    best.add(queries, asks[queries], *pickle.loads(read_file(file)))
            yield pd.DataFrame({"key": batch["key"], "ids": best.ids, "scores": best.scores})

    queries = routed.where("asked").select("key", "vector", "route")
    lists = (queries.repartition(max(1, -(-queries.count() // QUERIES)), "key")
             .mapInPandas(search, "key long, ids array<long>, scores array<double>")
             .select("key", F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score")).alias("found")))
    answers = salted_join(asked, lists, ["key"], "inner", spread=F.xxhash64("query_id"))
    own = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (answers.select("query_id", F.posexplode(own).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", "one.score"))
