"""Approximate nearest neighbours with a forest of random-projection trees.

The hyperplanes of each tree are fitted on a bounded sample; then every vector
is put into a leaf of each tree.  A query walks all trees through one shared
priority queue, which opens the most promising branch of any tree next, until
it has seen enough leaves.  The candidates in those leaves are ranked by their
exact cosine.

Equal vectors are kept once for the search, with the few smallest ids that can
appear in a result, so a vector that is everywhere makes no leaf large.

Vectors that are null or zero, or hold a null or non-finite component, take no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, stored

#: Vectors that the trees are fitted on, chosen by a hash of the id.
SAMPLE = 20_000
#: Queries that are also answered by brute force, to learn how many leaves a search must open.
TRIALS = 100


@dataclass
class Tree:
    """Inner node i sends a vector to ``children[i]`` by the side of its hyperplane; a leaf is -1 - its number."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), np.int64) if len(self.planes) else np.full(len(x), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            right = np.einsum("ij,ij->i", x[inner], self.planes[node]) > self.offsets[node]
            at[inner] = self.children[node, right.astype(int)]
        return -1 - at


def grow_tree(x: np.ndarray, leaf_size: int, rng: np.random.Generator) -> Tree:
    planes, offsets, children, leaves = [], [], [], 0
    todo = [(np.arange(len(x)), None)]
    while todo:
        rows, parent = todo.pop()
        node = None
        if len(rows) > leaf_size:
            a, b = x[rng.choice(rows, 2, replace=False)]
            plane = (a - b) / (np.linalg.norm(a - b) or 1)
            side = x[rows] @ plane
            cut = np.median(side)
            right = side > cut
            if 0 < right.sum() < len(rows):
                node = len(planes)
                planes.append(plane)
                offsets.append(cut)
                children.append([0, 0])
                todo += [(rows[~right], (node, 0)), (rows[right], (node, 1))]
        if node is None:
            node, leaves = -1 - leaves, leaves + 1
        if parent:
            children[parent[0]][parent[1]] = node
    return Tree(np.array(planes).reshape(-1, x.shape[1]), np.array(offsets), np.array(children, np.int64).reshape(-1, 2))


def search_leaves(trees: list[Tree], q: np.ndarray) -> Iterator[tuple[int, int]]:
    """All (tree, leaf) pairs, the most promising for a query first, from one queue over all trees.

    A branch is as promising as the largest margin by which the query lies on the
    wrong side of a hyperplane on the way to it is small.
    """
    margins = [t.planes @ q - t.offsets for t in trees]
    queue = [(0.0, i, 0 if len(t.planes) else -1) for i, t in enumerate(trees)]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        while node >= 0:
            margin = margins[tree][node]
            near = int(margin > 0)
            heapq.heappush(queue, (max(cost, abs(margin)), tree, int(trees[tree].children[node, 1 - near])))
            node = int(trees[tree].children[node, near])
        yield tree, -1 - node


def leaves_needed(forest: list[Tree], vectors: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Leaves to open so that trial queries find ``recall`` of their true neighbours."""
    trial = queries.orderBy(F.xxhash64("id"), "id").limit(TRIALS).toArrow()
    ids, q = trial["id"].to_numpy(), _matrix(trial["vector"].combine_chunks())
    if not len(q):
        return 1
    q /= np.linalg.norm(q, axis=1, keepdims=True)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            held, v = part.column(0).to_numpy(), _matrix(part.column(1))
            score = q @ v.T / np.linalg.norm(v, axis=1) - 9 * (ids[:, None] == held)
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            rows = part.take(pa.array(best.ravel()))
            asked = np.repeat(np.arange(len(q)), best.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(np.take_along_axis(score, best, 1).ravel()), rows.column(1)], ["query", "score", "vector"])

    nth = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score")))
    true = vectors.mapInArrow(exact, "query long, score double, vector array<double>").withColumn("_n", nth).where(F.col("_n") <= k)
    true = true.select("query", "vector").toArrow()
    v = _matrix(true["vector"].combine_chunks())
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    at = np.stack([tree.leaves(v) for tree in forest], axis=1)
    needed = []
    for i, own in pd.Series(range(len(v))).groupby(true["query"].to_numpy()):
        missing = set(own)
        for n, (tree, leaf) in enumerate(search_leaves(forest, q[i]), 1):
            found = {m for m in missing if at[m, tree] == leaf}
            needed += [n] * len(found)
            missing -= found
            if not missing:
                break
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, vector) whose vector has a direction."""
    v = F.col(vector)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(v.isNotNull() & fine).select(F.col(key).cast("long").alias("id"), v.cast("array<double>").alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, trees: int = 8, leaf_size: int = 1024, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score.

    Both have columns (id, vector); a query's own id is no answer.  Ties go to
    the smaller id.  Searches open as many leaves as trial queries need to find
    ``recall`` of their true neighbours.
    """
    spark = vectors.sparkSession
    # One more than k ids of each vector, as the query may be among them.
    same = W.partitionBy("vector").orderBy("id")
    kept = stored(vectors.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1), "vectors")
    sample = kept.where("_n = 1").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    x = _matrix(sample)
    if not len(x):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    # A leaf of the sample grows with the share of the vectors that the sample leaves out.
    total = kept.where("_n = 1").count()
    leaf = max(2, int(leaf_size * len(x) / total))
    rng = np.random.default_rng(7)
    grown = [grow_tree(x, leaf, rng) for _ in range(trees)]
    forest = spark.sparkContext.broadcast(grown)
    # Different query vectors, each known by the smallest id that asks for it.
    asks = queries.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    search = leaves_needed(grown, kept.where("_n = 1").select("id", "vector"), asks, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            v = _matrix(part.column(1))
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            for i, tree in enumerate(forest.value):
                leaves = pa.array(tree.leaves(v) * trees + i, pa.int64())
                yield pa.RecordBatch.from_arrays([leaves, *part.columns], ["leaf", "id", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            v = _matrix(part.column(1))
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            found = [list(islice(search_leaves(forest.value, q), search)) for q in v]
            rows = np.repeat(np.arange(len(v)), [len(f) for f in found])
            leaves = pa.array([leaf * trees + tree for f in found for tree, leaf in f], pa.int64())
            yield pa.RecordBatch.from_arrays([leaves, *part.take(pa.array(rows)).columns], ["leaf", "id", "vector"])

    def rank(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        ids = held["id"].to_numpy()
        order = np.argsort(ids)
        ids, v, q = ids[order], np.stack(held["vector"])[order], np.stack(asked["vector"])
        v_norm, q_norm = np.linalg.norm(v, axis=1), np.linalg.norm(q, axis=1)
        out = []
        for at in range(0, len(q), 256):
            score = q[at : at + 256] @ v.T / (q_norm[at : at + 256, None] * v_norm)
            best = np.argsort(-score, axis=1, kind="stable")[:, : k + 1]
            asked_ids = np.repeat(asked["id"].to_numpy()[at : at + 256], best.shape[1])
            out.append(pd.DataFrame({"query": asked_ids, "vec_id": ids[best].ravel(), "score": np.take_along_axis(score, best, 1).ravel()}))
        return pd.concat(out)

    schema = "leaf long, id long, vector array<double>"
    held = kept.where("_n = 1").select("id", "vector").mapInArrow(place, schema)
    asked = asks.mapInArrow(ask, schema)
    near = asked.groupBy("leaf").cogroup(held.groupBy("leaf")).applyInPandas(rank, "query long, vec_id long, score double")
    best = W.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # The same candidate may come from several trees.
    near = near.groupBy("query", "vec_id").agg(F.max("score").alias("score")).withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= k + 1)
    # Back from different vectors to the ids that have them, on both sides.
    first = F.min("id").over(W.partitionBy("vector"))
    copies = kept.select("id", F.min("id").over(W.partitionBy("vector")).alias("vec_id"))
    owners = queries.select(F.col("id").alias("query_id"), first.alias("query"))
    answers = near.join(copies, "vec_id").select("query", F.col("id").alias("vec_id"), "score")
    nth = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top = answers.withColumn("_r", F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("_r") <= k + 1)
    return (
        owners.join(top, "query").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(nth)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("id % 50 = 0"), k=5)
