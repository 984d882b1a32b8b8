"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then dealt to one of its
leaves.  A query walks the tree best bin first: a priority queue holds the open
branches ordered by the inner product with their centres, and leaves come out in
the order in which they deserve a visit.  Neighbouring leaves stand on one shelf of
a few thousand vectors; the first visit to a leaf opens its shelf, which is searched
exactly and gives a query's best rows once.  How many shelves to open is calibrated:
for a bounded set of probe queries the exact neighbours are found by comparing
with all vectors, and visits are widened until the wanted share of them is
reached.  A leaf that holds a large part of all vectors has a shelf of its own,
which is cut into parts and shared by many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Inner nodes hold child numbers and centres; a negative child -1 - k is leaf k."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    def add(self, vectors: np.ndarray, leaf_size: int, branching: int, rng: np.random.Generator) -> int:
        """Split the vectors recursively; returns the number of the subtree's root."""
        if len(vectors) > leaf_size:
            centres, member = k_means(vectors, branching, rng)
            if len(centres) > 1:
                node = len(self.centres)
                self.centres.append(centres)
                self.children.append(np.zeros(len(centres), dtype=np.int64))
                for k in range(len(centres)):
                    self.children[node][k] = self.add(vectors[member == k], leaf_size, branching, rng)
                return node
        self.leaves += 1
        return -self.leaves

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector: down the nearest centre at every level."""
        out = np.zeros(len(vectors), dtype=np.int64)
        todo = [(0, np.arange(len(vectors)))] if self.centres else []
        while todo:
            node, rows = todo.pop()
            nearest = nearest_centre(vectors[rows], self.centres[node])
            for k in np.unique(nearest):
                child, some = int(self.children[node][k]), rows[nearest == k]
                if child < 0:
                    out[some] = -1 - child
                else:
                    todo.append((child, some))
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the most to the least promising branch."""
        if not self.centres:
            yield 0
            return
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for near, child in zip(self.centres[node] @ query, self.children[node]):
                heapq.heappush(queue, (-float(near), int(child)))


@dataclass
class Shelves:
    """A tree with the shelf number of each of its leaves."""

    tree: Tree
    of_leaf: np.ndarray

    @classmethod
    def fill(cls, tree: Tree, sizes: dict[int, int], room: int) -> Shelves:
        """Put leaves on shelves in their order in the tree, so that siblings stand together."""
        of_leaf, shelf, held = np.zeros(max(tree.leaves, 1), dtype=np.int64), 0, 0
        for leaf in range(len(of_leaf)):
            size = sizes.get(leaf, 0)
            if held and held + size > room:
                shelf, held = shelf + 1, 0
            of_leaf[leaf] = shelf
            held += size
        return cls(tree, of_leaf)

    def best(self, query: np.ndarray) -> Iterator[int]:
        """Shelves in the order in which the best-bin-first walk first reaches them."""
        opened: set[int] = set()
        for leaf in self.tree.best_bins(query):
            shelf = int(self.of_leaf[leaf])
            if shelf not in opened:
                opened.add(shelf)
                yield shelf
            if len(opened) > self.of_leaf[-1]:
                return


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)


def k_means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centres and the member numbers; equal vectors end in one cluster, empty clusters are left out."""
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    centres = np.unique(centres, axis=0)
    for _ in range(rounds):
        member = nearest_centre(vectors, centres)
        used, member = np.unique(member, return_inverse=True)
        centres = np.stack([vectors[member == j].mean(axis=0) for j in range(len(used))])
    return centres, nearest_centre(vectors, centres) if len(centres) > 1 else member


def valid_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding) as doubles, without NULL, zero and non-finite vectors.

    Vectors of another length than the most frequent one cannot be compared and
    are left out too.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    kept = table.where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    sizes = kept.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size(v) == (sizes.n if sizes else 0)).select("vec_id", v.cast("array<double>").alias("embedding"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def nearest(query_ids, queries, ids, vectors, k: int) -> pd.DataFrame:
    """Exact top k rows of a block for every query, ties to the smaller id, without the query's own row."""
    parts = []
    ids = np.asarray(ids)
    for at in range(0, len(query_ids), 256):
        own = np.asarray(query_ids[at : at + 256])
        scores = queries[at : at + 256] @ vectors.T
        scores[own[:, None] == ids[None, :]] = -np.inf
        if len(ids) > k:
            edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
            row, col = np.nonzero((scores >= edge) & (scores > -np.inf))
        else:
            row, col = np.nonzero(scores > -np.inf)
        order = np.lexsort((ids[col], -scores[row, col], row))
        row, col = row[order], col[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, col = row[place < k], col[place < k]
        exact = np.einsum("ij,ij->i", queries[at + row], vectors[col])
        parts.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[col], "score": exact}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of every query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Brute force for a bounded query set: its vectors go to every task, and every block gives its best k."""
    rows = queries.select("vec_id", "embedding").toArrow()
    held = vectors.sparkSession.sparkContext.broadcast((rows.column(0).to_numpy(), matrix(rows.column(1).combine_chunks())))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked = held.value
        for batch in batches:
            if len(ids) and batch.num_rows:
                found = nearest(ids, asked, batch.column(0).to_numpy(), matrix(batch.column(1)), k)
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return best(vectors.mapInArrow(searched, FOUND), k)


def search(
    table: DataFrame,
    is_query,
    k: int = 20,
    recall: float = 0.97,
    sample: int = 20_000,
    probes: int = 200,
    leaf_size: int = 40,
    branching: int = 12,
    shelf_size: int = 8192,
    seed: int = 7,
) -> DataFrame:
    """The k nearest rows of every row for which ``is_query`` holds: query_id, rank, vec_id, score.

    The tree is fitted on at most ``sample`` vectors and calibrated on at most
    ``probes`` queries, both chosen by hash of the id; all rows are indexed.  A
    query opens at least so many shelves that they hold k other vectors, if the
    table does.  An empty table gives an empty result.
    """
    spark = table.sparkSession
    vectors = valid_vectors(table)
    by_hash = lambda df, n: df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n)
    fitted = by_hash(vectors, sample).select("embedding").toArrow().column(0).combine_chunks()
    tree = Tree()
    if len(fitted):
        tree.add(matrix(fitted), leaf_size, branching, np.random.default_rng(seed))
    leaves = _placed(vectors, Shelves(tree, np.arange(max(tree.leaves, 1))))
    in_leaf = {r.shelf: r["count"] for r in leaves.groupBy("shelf").count().collect()}
    shelves = Shelves.fill(tree, in_leaf, shelf_size)
    sizes: dict[int, int] = {}
    for leaf, size in in_leaf.items():
        shelf = int(shelves.of_leaf[leaf])
        sizes[shelf] = sizes.get(shelf, 0) + size
    placed = _placed(vectors, shelves)
    queries = vectors.where(is_query)
    probe_rows = by_hash(queries, probes)
    visits = _visits_for(shelves, probe_rows, exact_neighbours(probe_rows, vectors, k), placed, recall)
    held = spark.sparkContext.broadcast(shelves)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shelf, part = [], [], []
            for r, query in enumerate(matrix(batch.column(1)) if batch.num_rows else []):
                seen = 0
                for visit, opened in enumerate(held.value.best(query)):
                    if visit >= visits and seen > k:
                        break
                    size = sizes.get(opened, 0)
                    seen += size
                    for block in range(-(-size // shelf_size)):
                        row.append(r), shelf.append(opened), part.append(block)
            for at in range(0, len(row), 10_000):
                some = slice(at, at + 10_000)
                taken = batch.take(pa.array(row[some], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(shelf[some], pa.int64()), pa.array(part[some], pa.int32())],
                    ["vec_id", "embedding", "shelf", "part"],
                )

    visited = queries.mapInArrow(routed, "vec_id long, embedding array<double>, shelf long, part int")
    asked = {r.shelf: r["count"] for r in visited.where("part = 0").groupBy("shelf").count().collect()}
    split = spark.sparkContext.broadcast(
        {shelf: (-(-n // shelf_size), asked.get(shelf, 0) // (4 * shelf_size) + 1) for shelf, n in sizes.items()}
    )

    @F.pandas_udf("int")
    def share(shelf: pd.Series, key: pd.Series, which: pd.Series) -> pd.Series:
        shares = pd.Series([split.value[x][w] for x, w in zip(shelf, which)], dtype="int64")
        return (key % shares).astype("int32")

    # Large shelves are cut into parts and their queries into crowds: every part meets every crowd once.
    key = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    crowds = F.create_map(*[F.lit(x) for shelf, n in asked.items() if n >= 4 * shelf_size for x in (shelf, n // (4 * shelf_size))])
    extra = F.coalesce(crowds[F.col("shelf")], F.lit(0)) if any(n >= 4 * shelf_size for n in asked.values()) else F.lit(0)
    visited = visited.withColumn("crowd", share("shelf", key, F.lit(1)))
    stored = placed.withColumn("part", share("shelf", key, F.lit(0)))
    stored = stored.withColumn("crowd", F.explode(F.sequence(F.lit(0), extra.cast("int"))))

    def compared(asked: pa.Table, kept: pa.Table) -> pa.Table:
        if not asked.num_rows or not kept.num_rows:
            return pa.Table.from_pylist([], pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
        flat = lambda t: (t.column("vec_id").to_numpy(), matrix(t.column("embedding").combine_chunks()))
        return pa.Table.from_pandas(nearest(*flat(asked), *flat(kept), k), preserve_index=False)

    keys = ["shelf", "part", "crowd"]
    found = visited.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(compared, FOUND)
    return best(found, k)


def _placed(vectors: DataFrame, shelves: Shelves) -> DataFrame:
    """All vectors with the shelf on which they stand."""
    held = vectors.sparkSession.sparkContext.broadcast(shelves)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                shelf = held.value.of_leaf[held.value.tree.assign(matrix(batch.column(1)))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shelf)], ["vec_id", "embedding", "shelf"])

    return vectors.mapInArrow(run, "vec_id long, embedding array<double>, shelf long")


def _visits_for(shelves: Shelves, probes: DataFrame, truth: DataFrame, placed: DataFrame, recall: float) -> int:
    """The fewest shelves to open with which the probes find the wanted share of their true neighbours."""
    homes = placed.join(F.broadcast(truth), "vec_id").select("query_id", "shelf").collect()
    places = {}
    for row in probes.collect():
        places[row.vec_id] = {shelf: place for place, shelf in enumerate(shelves.best(np.array(row.embedding)))}
    needed = sorted(places[r.query_id][r.shelf] + 1 for r in homes)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)] if needed else 1
