"""Approximate nearest neighbours with a forest of hash prefixes.

Every vector gets a long string of sign bits per tree.  In each tree the vectors
lie in the order of their strings, so all that share a prefix lie next to each
other.  A query goes down every tree along its own string, then up all trees at
the same time, one bit at a step, until the prefixes it shares hold
enough candidates, and these are compared exactly.

How many are enough is measured: a sample of queries is compared with all
vectors, and the smallest number that finds ``RECALL`` of their true neighbours
is used.  Where vectors have little structure, that can be most of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_search.functions.vectors import all_finite
from catalog_search.sources.tables import materialize
from catalog_search.workers import ensure_importable

TREES = 8
BITS = 16  # a tree has 2**16 lowest prefixes, so tables of them stay small whatever the data
SAMPLE = 400  # queries compared with all vectors to measure recall
RECALL = 0.97
BLOCK = 32_768  # vectors, or queries, that one comparison holds

FOUND = "query_id bigint, vec_ids array<bigint>, score double"


@dataclass
class Forest:
    """Planes, prefix counts and measured number of candidates for vectors of one length."""

    longest: float
    planes: np.ndarray
    below: np.ndarray = None  # per tree, how many vectors have a smaller string
    enough: int = 0

    def strings(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Hash strings, one column per tree.

        Stored vectors get one more component that makes all equally long, so
        that the smallest angle to a query means the largest inner product.
        """
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        signs = np.column_stack([vectors, rest]) @ self.planes > 0
        return signs.reshape(len(vectors), TREES, BITS) @ (1 << np.arange(BITS - 1, -1, -1))

    def ranges(self, strings: np.ndarray, up: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last string (exclusive) of the prefix that is left ``up`` bits above the lowest."""
        return strings >> up << up, (strings >> up) + 1 << up

    def counts(self, strings: np.ndarray) -> np.ndarray:
        """Candidates in all trees together, by number of steps up."""
        trees = np.arange(TREES)
        sizes = []
        for up in range(BITS + 1):
            low, high = self.ranges(strings, up)
            sizes.append((self.below[trees, high] - self.below[trees, low]).sum(1))
        return np.column_stack(sizes)

    def steps_up(self, strings: np.ndarray) -> np.ndarray:
        """Steps up until a query has enough candidates, or all vectors."""
        reached = self.counts(strings) >= self.enough
        return np.where(reached.any(1), reached.argmax(1), BITS)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.empty((0, 0))


def _spread(ids: np.ndarray) -> np.ndarray:
    """Numbers from 0 that spread ids evenly over any number of blocks."""
    return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64)


def _keyed(rows: pa.RecordBatch, tree: int, block: np.ndarray, part: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """The rows behind the columns that say where they are compared."""
    keys = {"tree": np.full(len(block), tree), "block": block, "part": part, **more}
    return pa.record_batch([*map(pa.array, keys.values()), *rows.columns], names=[*keys, *rows.schema.names])


def _nearest(queries: np.ndarray, vectors: np.ndarray, allowed, first_ids: np.ndarray, k: int) -> tuple:
    """The ``k`` best (query row, vector row, inner product), equal scores by first id."""
    rough = (queries @ vectors.T)
    if allowed is not None:
        rough[~allowed] = -np.inf
    k = min(k, rough.shape[1])
    least = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
    size = np.abs(queries).sum(1) * np.abs(vectors).max(initial=0)
    q, v = np.nonzero((rough >= (least - 1e-12 * size)[:, None]) & (rough > -np.inf))
    score = (queries[q] * vectors[v]).sum(1)
    order = np.lexsort((first_ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], score[place < k]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that can be compared: no nulls, all finite, not zero."""
    emb = F.col("embedding")
    return vectors.where(F.col("vec_id").isNotNull() & all_finite(emb) & F.exists(emb, lambda x: x != 0)).select("vec_id", "embedding")


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each distinct vector once, with its ``k`` smallest ids: no more of its copies can be among the ``k`` nearest."""
    copies = vectors.distinct().withColumn("n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("n") <= k)
    return copies.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids"))


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest distinct vectors of each query over all blocks and trees."""
    once = found.groupBy("query_id", F.col("vec_ids")[0].alias("first")).agg(F.max("score").alias("score"), F.first("vec_ids").alias("vec_ids"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "first"))
    return once.withColumn("place", place).where(F.col("place") <= k)


def _plant(points: DataFrame, queries: DataFrame, dims: int, k: int, seed: int) -> Forest:
    """Draw the planes, count the prefixes and measure how many candidates are enough."""
    longest = points.select(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2)))).first()[0]
    forest = Forest(longest, np.random.default_rng([seed, dims]).normal(size=(dims + 1, TREES * BITS)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((TREES, 2**BITS), np.int64)
        for batch in batches:
            strings = forest.strings(_matrix(batch.column(0).to_numpy(zero_copy_only=False)))
            for tree in range(TREES):
                total[tree] += np.bincount(strings[:, tree], minlength=2**BITS)
        tree, string = np.nonzero(total)
        yield pa.record_batch([pa.array(tree), pa.array(string), pa.array(total[tree, string])], names=["tree", "string", "n"])

    counts = points.select("embedding").mapInArrow(count, "tree bigint, string bigint, n bigint").groupBy("tree", "string").agg(F.sum("n").alias("n"))
    sizes = np.zeros((TREES, 2**BITS + 1), np.int64)
    for tree, string, n in counts.toLocalIterator():  # at most TREES * 2**BITS rows
        sizes[tree, string + 1] = n
    forest.below = sizes.cumsum(1)

    sample = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(SAMPLE).toPandas()
    asked, asked_ids = _matrix(sample["embedding"]), sample["query_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors, ids = _matrix(batch["embedding"]), batch["vec_ids"].to_numpy()
            q, v, score = _nearest(asked, vectors, None, np.array([i[0] for i in ids]), k + 1)
            yield pd.DataFrame({"query_id": asked_ids[q], "vec_ids": ids[v], "score": score, "embedding": batch["embedding"].to_numpy()[v]})

    near = points.mapInPandas(compare, FOUND + ", embedding array<float>")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.col("vec_ids")[0]))
    near = near.withColumn("place", place).where((F.col("place") <= k + 1) & ~F.array_contains("vec_ids", F.col("query_id"))).toPandas()
    if near.empty:
        return forest
    row = pd.Series(np.arange(len(asked_ids)), asked_ids)[near["query_id"]].to_numpy()
    strings = forest.strings(asked, query=True)
    differ = forest.strings(_matrix(near["embedding"])) ^ strings[row]
    met = np.ceil(np.log2(differ.min(1) + 1)).astype(int)  # steps up until a shared prefix holds the neighbour
    # A neighbour is found if the query has gone up as far, so its number of candidates one step lower was too small.
    sizes = np.column_stack([np.zeros(len(strings), np.int64), forest.counts(strings)])
    needed = np.sort(sizes[row, met])
    forest.enough = int(needed[int(np.ceil(RECALL * len(needed))) - 1]) + 1
    return forest


def _search(points: DataFrame, queries: DataFrame, forest: Forest, k: int) -> DataFrame:
    """The nearest candidates of every query, block by block of the sorted trees."""
    # A tree is cut into blocks of about BLOCK vectors; those of one full string may lie in several.
    first_block = forest.below[:, :-1] // BLOCK
    last_block = (forest.below[:, 1:] - 1) // BLOCK
    parts = max(1, -(-queries.count() // BLOCK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = forest.strings(_matrix(batch.column("embedding").to_numpy(zero_copy_only=False)))
            spread = _spread(np.array([i[0].as_py() for i in batch.column("vec_ids")], np.int64))
            for tree in range(TREES):
                s = strings[:, tree]
                first, last = first_block[tree, s], last_block[tree, s]
                for part in range(parts):
                    yield _keyed(batch, tree, first + spread % (last - first + 1), np.full(len(s), part), string=s)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = forest.strings(_matrix(batch.column("embedding").to_numpy(zero_copy_only=False)), query=True)
            low, high = forest.ranges(strings, forest.steps_up(strings)[:, None])
            part = _spread(batch.column("query_id").to_numpy()) % parts
            for tree in range(TREES):
                a, b = forest.below[tree, low[:, tree]], forest.below[tree, high[:, tree]]
                first = a // BLOCK
                n = np.where(b > a, (b - 1) // BLOCK - first + 1, 0)
                rows = np.repeat(np.arange(len(n)), n)
                block = first[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
                yield _keyed(batch.take(pa.array(rows)), tree, block, part[rows], low=low[rows, tree], high=high[rows, tree])

    def compare(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_ids": [], "score": []})
        vectors, ids, strings = _matrix(stored["embedding"]), stored["vec_ids"].to_numpy(), stored["string"].to_numpy()
        first = np.array([i[0] for i in ids])
        out = []
        for start in range(0, len(asked), 256):
            some = asked.iloc[start:start + 256]
            allowed = (strings >= some["low"].to_numpy()[:, None]) & (strings < some["high"].to_numpy()[:, None])
            q, v, score = _nearest(_matrix(some["embedding"]), vectors, allowed, first, k + 1)
            out.append(pd.DataFrame({"query_id": some["query_id"].to_numpy()[q], "vec_ids": ids[v], "score": score}))
        return pd.concat(out)

    where = "tree bigint, block bigint, part bigint, "
    keys = ["tree", "block", "part"]
    stored = points.mapInArrow(place, where + "string bigint, embedding array<float>, vec_ids array<bigint>")
    asked = queries.mapInArrow(ask, where + "low bigint, high bigint, query_id bigint, embedding array<float>")
    return asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(compare, FOUND)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 1) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, itself left out.

    Both tables have ``vec_id, embedding``.  Nearest means the largest inner product,
    computed in double precision; equal ones go by smaller ``vec_id``.  Vectors that
    are null or zero, or hold a null or non-finite component, take no part, and
    only vectors of equal length are compared.  A repeated ``vec_id`` counts
    with each of its different vectors.  About 3% of the true neighbours may be missed.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    points = materialize(distinct_vectors(usable(vectors), k + 1))
    asked = materialize(usable(queries).distinct().withColumnRenamed("vec_id", "query_id"))
    found = spark.createDataFrame([], FOUND)
    for (dims,) in asked.select(F.size("embedding")).distinct().collect():
        same = points.where(F.size("embedding") == dims)
        if not same.isEmpty():
            own = asked.where(F.size("embedding") == dims)
            found = found.union(_search(same, own, _plant(same, own, dims, k, seed), k))
    each = _best(found, k + 1).select("query_id", "score", F.explode("vec_ids").alias("vec_id")).where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
