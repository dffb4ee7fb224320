"""Exact nearest-neighbour search that skips whole cells of vectors.

Some vectors serve as pivots, and every vector belongs to the cell of its nearest
pivot.  A query is first compared with its own cell.  By the triangle
inequality, no vector of another cell is nearer to the query than the distance
between query and pivot less the cell's radius; if that exceeds the distance of the k-th
vector found so far, the cell is skipped.  What is left is searched by the
blocked kernel, so results equal those of a comparison with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.operators.knn_kernel import blocked_topk, merge_partial
from catalog_search.sources.tables import materialize
from catalog_search.workers import ensure_importable

PIVOTS = 256  # held by every task, whatever the number of vectors
SLACK = 1e-6  # rounding errors of distances, relative to the longest vector


def _distances(vectors: pd.Series, pivots: np.ndarray) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1), 0))


def choose_pivots(points: DataFrame, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` distinct vectors of ``points``, chosen by hash."""
    rows = points.select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(n).collect()
    return np.array([r[0] for r in rows], np.float64)


def in_cells(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``rows`` with the ``cell`` of the nearest pivot and the distance ``away`` from it."""
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = _distances(batch["embedding"], pivots)
            cell = distances.argmin(1)
            yield batch.assign(cell=cell.astype(np.int32), away=distances[np.arange(len(batch)), cell])

    ensure_importable(rows.sparkSession)
    return rows.mapInPandas(nearest, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", cell int, away double")


def cells_to_visit(queries: DataFrame, pivots: np.ndarray, near: np.ndarray, far: np.ndarray) -> DataFrame:
    """Each query with every ``cell`` but its own that may hold a vector within its distance ``bound``.

    ``near`` and ``far`` are the smallest and largest distance of a cell's vectors from its pivot (NaN if empty).
    """
    slack = SLACK * (1 + np.abs(pivots).sum(1).max())

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distances = _distances(batch["embedding"], pivots)
            least = np.maximum(distances - far, near - distances)
            bound = batch["bound"].fillna(np.inf).to_numpy()[:, None] + slack
            row, cell = np.nonzero((least <= bound) & (np.arange(len(pivots)) != batch["cell"].to_numpy()[:, None]))
            yield batch.drop(columns=["bound"]).iloc[row].assign(cell=cell.astype(np.int32))

    return queries.mapInPandas(possible, queries.drop("bound").schema)


def pruned_topk(queries: DataFrame, points: DataFrame, exclude_self: bool = False, pivots: int = PIVOTS) -> DataFrame:
    """``qid, text_id, distance, rank``: the ``k`` nearest points of every query by Euclidean distance.

    ``queries`` has ``qid, k, embedding`` and ``points`` has ``text_id, embedding``, all of one length.
    Keys may have several rows, of which the nearest counts.
    """
    chosen = choose_pivots(points, pivots)
    if not len(chosen):
        return queries.sparkSession.createDataFrame([], "qid bigint, text_id bigint, distance double, rank int")
    stored = materialize(in_cells(points.select("text_id", "embedding"), chosen))
    near, far = np.full(len(chosen), np.nan), np.full(len(chosen), np.nan)
    for cell, least, most in stored.groupBy("cell").agg(F.min("away"), F.max("away")).collect():  # a row per pivot
        near[cell], far[cell] = least, most
    asked = materialize(in_cells(queries.select("qid", "k", "embedding"), chosen).drop("away"))
    search = lambda some: blocked_topk(some, stored.drop("away"), ["cell"], exclude_self=exclude_self, merge=False, min_tasks=1)
    home = materialize(search(asked))
    bounds = home.where("rank = k").groupBy("qid").agg(F.min("distance").alias("bound"))
    others = materialize(cells_to_visit(asked.join(bounds, "qid", "left"), chosen, near, far))
    most = queries.agg(F.max("k")).first()[0]
    return merge_partial(home.unionByName(search(others)), most or 0)
