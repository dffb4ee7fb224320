"""Exact search: the worked ranking fixture and brute-force comparisons."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from catalog_search.operators import search as srch
from catalog_search.operators.knn_kernel import blocked_topk
from catalog_search.operators.search import knn, knn_one
from catalog_search.plans.search import first_answerable_ask

ASKS = "ask_id bigint, question string, top_k int, model string, embedding array<float>"
TEXTS = "text_id bigint, obj_type string, catalog string, namespace string, table_name string, column_name string, data_type string, description string, source_ref string"
VECS = "text_id bigint, model string, dims int, embedding array<float>"

# The six-item ranking fixture: query [1, 0].
FIXTURE = [(1, "column", [1.0, 0.0]), (2, "table", [0.0, 1.0]), (3, "column", [0.6, 0.8]),
           (4, "table", [3.0, 0.0]), (5, "column", [0.6, -0.8]), (6, "table", [0.8, 0.6])]


def _store(spark):
    texts = spark.createDataFrame([(i, t, "bank", "gold", f"t{i}", None if t == "table" else f"c{i}", None, f"d{i}", None)
                                   for i, t, _ in FIXTURE], TEXTS)
    vecs = spark.createDataFrame([(i, "m", 2, v) for i, _, v in FIXTURE], VECS)
    return texts, vecs


def test_cosine_catches_the_metric(spark):
    texts, vecs = _store(spark)
    asks = spark.createDataFrame([(7, "q", 3, "m", [1.0, 0.0])], ASKS)
    assert [r.text_id for r in srch.knn(asks, vecs, texts, "cosine").orderBy("rank").collect()] == [1, 4, 6]


def _brute(q, qk, pts, tids, metric, exclude=None):
    res = {}
    for qi, (qid, qv) in enumerate(q):
        best = {}
        for t, p in zip(tids, pts):
            if exclude is not None and t == qid:
                continue
            if metric == "l2":
                d = float(np.sqrt(((np.asarray(p, float) - np.asarray(qv, float)) ** 2).sum()))
            else:
                a, b = np.asarray(qv, float), np.asarray(p, float)
                d = 1.0 - float((a * b).sum()) / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))
            best[t] = min(best.get(t, np.inf), d)
        res[qid] = sorted(best.items(), key=lambda x: (x[1], x[0]))[:qk[qi]]
    return res


@pytest.mark.parametrize("metric", ["l2", "cosine"])
def test_blocked_kernel_equals_brute_force(spark, metric):
    rng = np.random.default_rng(7)
    pts = rng.normal(size=(300, 8)).round(1)
    pts[50] = pts[10]            # identical vectors: ties broken by text_id
    tids = list(range(300))
    tids[299] = 298              # one text with two vectors
    q = [(1000 + i, rng.normal(size=8).round(1).tolist()) for i in range(40)]
    # Mixed result counts within one block: each query must read its own k-th score.
    qk = [int(x) for x in rng.integers(1, 40, size=40)]
    queries = spark.createDataFrame([(qid, k, "m", v) for (qid, v), k in zip(q, qk)],
                                    "qid bigint, k int, g string, embedding array<float>")
    points = spark.createDataFrame([(t, "m", [float(x) for x in p]) for t, p in zip(tids, pts)],
                                   "text_id bigint, g string, embedding array<float>")
    got = blocked_topk(queries, points, ["g"], metric=metric, query_block=7, point_block=64)
    rows = got.collect()
    want = _brute([(qid, np.float32(v)) for qid, v in q], qk, np.float32(pts), tids, metric)
    for qid, exp in want.items():
        mine = sorted((r.rank, r.text_id, r.distance) for r in rows if r.qid == qid)
        assert [t for _, t, _ in mine] == [t for t, _ in exp]
        assert np.allclose([d for _, _, d in mine], [d for _, d in exp], atol=1e-9)


def test_similar_items_excludes_self(spark):
    texts, vecs = _store(spark)
    got = srch.similar_items(vecs, texts, model="m", k=2).collect()
    assert all(r.text_id != r.neighbor_id for r in got)
    assert {r.text_id for r in got} == {1, 2, 3, 4, 5, 6}
    assert max(r.rank for r in got) == 2


def test_identical_questions_share_one_search_but_keep_their_own_k(spark):
    texts, vecs = _store(spark)
    asks = spark.createDataFrame([(1, "q", 1, "m", [1.0, 0.0]), (2, "same question", 3, "m", [1.0, 0.0]),
                                  (3, "q", None, "m", [1.0, 0.0]), (4, "q", 2, "m", [0.0, 1.0])], ASKS)
    hits = srch.knn(asks, vecs, texts).collect()
    per_ask = {}
    for r in hits:
        per_ask.setdefault(r.ask_id, []).append((r.rank, r.text_id))
    assert [t for _, t in sorted(per_ask[1])] == [1]
    assert [t for _, t in sorted(per_ask[2])] == [1, 6, 3]
    assert [t for _, t in sorted(per_ask[3])] == [1, 6, 3, 5, 2, 4]
    assert [t for _, t in sorted(per_ask[4])] == [2, 3]


def test_a_very_large_top_k_is_answered_in_full(spark):
    texts, vecs = _store(spark)
    asks = spark.createDataFrame([(1, "q", 5000, "m", [1.0, 0.0]), (2, "q", 1, "m", [1.0, 0.0])], ASKS)
    found = srch.knn(asks, vecs, texts).groupBy("ask_id").count().collect()
    everything = srch.search_candidates(vecs.where("model = 'm'"), texts, "l2").select("text_id").distinct().count()
    assert {r.ask_id: r["count"] for r in found} == {1: everything, 2: 1}


def test_one_question_gets_its_rows_of_the_batch(spark, small_dir):
    asks, vectors, texts = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("asks", "item_vectors", "item_texts"))
    ask_id = first_answerable_ask(asks)
    for metric in ("l2", "cosine"):
        rows = lambda df: [(r["rank"], r.text_id, round(r.distance, 9)) for r in df.orderBy("rank").collect()]
        one = knn_one(asks, vectors, texts, ask_id, metric)
        assert rows(one) == rows(knn(asks, vectors, texts, metric).where(F.col("ask_id") == ask_id))
    assert knn_one(asks, vectors, texts, -1).count() == 0
