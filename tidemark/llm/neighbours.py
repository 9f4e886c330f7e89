"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree splits a bounded sample at the median of random projections until a leaf holds
few vectors. Every row then drops into one leaf per tree. A query walks all trees
at once: one priority queue holds their unexplored branches, the one whose split
plane is closest first, until enough leaves are open. Leaves join queries with rows, and
the candidates are ranked by their exact inner products in double precision.

Leaves that hold many rows, for instance copies of one vector, are cut into blocks, so no
task holds more than about ``BLOCK_ROWS`` of them. The queries of a leaf are cut likewise.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.tables import read_table, staged

BLOCK_ROWS = 20_000
SAMPLE_ROWS = 50_000


@dataclass
class Tree:
    """Inner node ``i`` sends a vector left if ``planes[i] @ v <= cuts[i]``. Leaves are ``~number``."""

    planes: np.ndarray
    cuts: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), dtype=np.int64) if len(self.cuts) else np.full(len(vectors), -1)
        while len(inner := np.flatnonzero(at >= 0)):
            node = at[inner]
            side = np.einsum("ij,ij->i", self.planes[node], vectors[inner]) > self.cuts[node]
            at[inner] = self.children[node, side.astype(int)]
        return ~at


def grow_tree(sample: np.ndarray, leaf_rows: int, seed: int) -> Tree:
    """A tree whose leaves hold at most ``leaf_rows`` of the sample, unless vectors are equal."""
    rng = np.random.default_rng(seed)
    planes, cuts, children, leaves = [], [], [], 0
    todo = [(np.arange(len(sample)), -1, 0)]
    while todo:
        rows, parent, side = todo.pop()
        node = None
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            plane = a - b + 1e-6 * rng.standard_normal(sample.shape[1])
            along = sample[rows] @ plane
            cut = np.median(along)
            right = along > cut
            if right.any():
                node = len(cuts)
                planes.append(plane / np.linalg.norm(plane))
                cuts.append(cut / np.linalg.norm(plane))
                children.append([0, 0])
                todo += [(rows[~right], node, 0), (rows[right], node, 1)]
        if node is None:
            node, leaves = ~leaves, leaves + 1
        if parent >= 0:
            children[parent][side] = node
    return Tree(np.array(planes).reshape(len(cuts), sample.shape[1]), np.array(cuts),
                np.array(children, dtype=np.int64).reshape(len(cuts), 2))


def search(forest: list[Tree], vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
    """The first ``leaves`` ``(tree, leaf)`` pairs in order of distance to the planes crossed."""
    gaps = [tree.planes @ vector - tree.cuts for tree in forest]
    queue = [(0.0, t, 0 if len(tree.cuts) else -1) for t, tree in enumerate(forest)]
    heapq.heapify(queue)
    found = []
    while queue and len(found) < leaves:
        far, t, node = heapq.heappop(queue)
        while node >= 0:
            side = int(gaps[t][node] > 0)
            heapq.heappush(queue, (max(far, abs(gaps[t][node])), t,
                                   int(forest[t].children[node, 1 - side])))
            node = int(forest[t].children[node, side])
        found.append((t, ~node))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _place(shared, leaves: int | None):
    """Leaves of every row: one per tree, or the ``leaves`` closest ones of a query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            if leaves is None:
                tree = np.repeat(np.arange(len(forest)), len(batch))
                leaf = np.concatenate([t.leaves(vectors) for t in forest])
                row = np.tile(np.arange(len(batch)), len(forest))
            else:
                found = [search(forest, v, leaves) for v in vectors]
                row = np.repeat(np.arange(len(batch)), [len(f) for f in found])
                tree, leaf = np.array([x for f in found for x in f]).T
            for at in range(0, len(row), 10_000):
                part = slice(at, at + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree[part], pa.int32()), pa.array(leaf[part], pa.int32()),
                     *batch.take(pa.array(row[part])).columns], names=["tree", "leaf", "id", "vector"])
    return run


def _rank(count: int):
    """The ``count`` nearest rows of one leaf block for each query that opened the leaf."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not len(queries) or not len(rows):
            return pa.table([pa.array([], pa.int64())] * 2 + [pa.array([], pa.float64())], names=names)
        # A repeated row asks and is found once.
        queries, rows = (t.take(np.unique(t["id"], return_index=True)[1]) for t in (queries, rows))
        ids = rows["id"].to_numpy()
        vectors = _matrix(rows["vector"].combine_chunks())
        out = []
        for query, vector in zip(queries["id"].to_pylist(), _matrix(queries["vector"].combine_chunks()),
                                 strict=True):
            # Row by row, so that equal vectors get equal scores wherever they lie.
            score = (vectors * vector).sum(axis=1)
            score[ids == query] = -np.inf
            near = np.arange(len(ids))
            if len(ids) > count + 1:
                near = np.flatnonzero(score >= np.partition(score, -count)[-count])
            near = near[np.lexsort((ids[near], -score[near]))][:count]
            near = near[score[near] > -np.inf]
            out.append((np.full(len(near), query), ids[near], score[near]))
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], names=names)
    return run


def nearest(vectors: DataFrame, is_query: Column | str, id_col: str = "vec_id", vector_col: str = "embedding",
            count: int = 20, trees: int = 4, leaf_share: float = 0.01, open_leaves: int = 116,
            sample_rows: int = SAMPLE_ROWS, seed: int = 11) -> DataFrame:
    """``(query_id, rank, id, score)``: up to ``count`` nearest other rows of each query row.

    Ties go to the smaller id. A row that is there repeatedly counts once. Vectors that are null, zero, of another length than most,
    or hold null or non-finite numbers take no part. ``leaf_share`` is the part of the rows
    that a leaf holds. More ``trees`` and ``open_leaves`` raise recall and cost.
    """
    is_query = F.expr(is_query) if isinstance(is_query, str) else is_query
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"),
                            F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0))
    widths = usable.groupBy(F.size("vector").alias("w")).count().orderBy(F.desc("count"), "w").first()
    usable = usable.where(F.size("vector") == (widths["w"] if widths else 0))
    share = min(1.0, sample_rows / max(widths["count"] if widths else 1, 1))
    taken = usable.select("vector") if share == 1 else usable.sample(share, seed=seed).select("vector")
    table = taken.toArrow()
    sample = _matrix(table["vector"].combine_chunks()) if len(table) else np.zeros((0, 1))
    leaf_rows = max(count, int(len(sample) * leaf_share))
    shared = vectors.sparkSession.sparkContext.broadcast(
        [grow_tree(sample, leaf_rows, seed + t) for t in range(trees)])

    kind = usable.schema["vector"].dataType.simpleString()
    placed = f"tree int, leaf int, id long, vector {kind}"
    rows = usable.select("id", "vector").mapInArrow(_place(shared, None), placed)
    asked = usable.where("asks").select("id", "vector").mapInArrow(_place(shared, open_leaves), placed)
    sizes = staged(rows.groupBy("tree", "leaf").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_ROWS)).cast("int").alias("blocks")))
    rows = rows.join(sizes, ["tree", "leaf"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    asked = asked.join(sizes, ["tree", "leaf"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Queries are cut too: each part of them meets every block of the leaf.
    parts = max(1, round(usable.where("asks").count() * open_leaves * leaf_share / trees / BLOCK_ROWS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = ["tree", "leaf", "block", "part"]
    found = (asked.select(*keys, "id", "vector").groupBy(*keys)
             .cogroup(rows.select(*keys, "id", "vector").groupBy(*keys))
             .applyInArrow(_rank(count), "query_id long, id long, score double"))
    # A query has at most open_leaves x blocks x count candidates, copies from several trees included.
    best = found.distinct().groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "id"))), 1, count).alias("near"))
    return best.select("query_id", F.posexplode("near").alias("place", "n")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias(id_col),
        (-F.col("n.far")).alias("score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
