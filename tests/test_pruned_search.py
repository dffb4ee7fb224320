"""Search that skips cells gives the results of a comparison with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from catalog_search.operators import pruned_search
from catalog_search.operators.knn_kernel import BLOCK_BYTES, blocked_topk, rows_per_block
from catalog_search.plans import answer


def _points(spark, groups, n=300, dims=5):
    rng = np.random.default_rng(groups)
    centres = rng.normal(size=(groups, dims)) * 20
    rows = [(int(i) % (n - 20), [float(np.float32(x)) for x in centres[i % groups] + rng.normal(size=dims)]) for i in range(n)]
    return spark.createDataFrame(rows + rows[:5], "text_id bigint, embedding array<float>")


@pytest.mark.parametrize("exclude_self", [True, False])
def test_far_cells_are_skipped(spark, monkeypatch, exclude_self):
    points = _points(spark, groups=10)
    queries = points.select(F.col("text_id").alias("qid"), F.lit(4).alias("k"), "embedding")
    visits = []
    original = pruned_search.cells_to_visit

    def counted(asked, pivots, *bounds):
        found = original(asked, pivots, *bounds)
        visits.append((found.count(), asked.count() * (len(pivots) - 1)))
        return found

    monkeypatch.setattr(pruned_search, "cells_to_visit", counted)
    rows = lambda df: sorted((r.qid, r["rank"], r.text_id, round(r.distance, 9)) for r in df.collect())
    got = rows(pruned_search.pruned_topk(queries, points, exclude_self, pivots=12))
    assert got == rows(blocked_topk(queries.withColumn("g", F.lit(1)), points.withColumn("g", F.lit(1)), ["g"], exclude_self=exclude_self))
    assert visits[0][0] < 0.5 * visits[0][1]


def test_no_points(spark):
    points = _points(spark, 1).limit(0)
    assert pruned_search.pruned_topk(points.select(F.col("text_id").alias("qid"), F.lit(4).alias("k"), "embedding"), points).count() == 0


def test_long_vectors_make_small_blocks():
    assert rows_per_block(3072) * 3072 * 8 <= BLOCK_BYTES
