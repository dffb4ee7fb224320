"""Nearest neighbours against a comparison with all vectors."""

import numpy as np

from catalog_search.llm.hash_forest import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string, rank int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 0)
                                  for i, v in vectors], SCHEMA)


def found(spark, vectors, queries, k):
    rows = nearest_neighbours(table(spark, vectors), table(spark, queries), k).orderBy("query_id", "rank").collect()
    out = {}
    for r in rows:
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def exact(vectors, query_id, query, k):
    q = np.float32(query).astype(float)
    scores = [(-(np.float32(v).astype(float) * q).sum(), i) for i, v in vectors if i != query_id]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24)) * 3
    vectors = [(i, centres[i % 30] + rng.normal(size=24) * rng.uniform(0.2, 2)) for i in range(3000)]
    queries = vectors[::20]
    got = found(spark, vectors, queries, 10)
    hits = 0
    for i, q in queries:
        want = exact(vectors, i, q, 10)
        hits += len({v for v, _ in want} & {v for v, _ in got[i]})
        stored = dict(vectors)
        for v, score in got[i]:
            assert abs(score - (np.float32(stored[v]).astype(float) * np.float32(q).astype(float)).sum()) < 1e-12
    assert hits >= 0.9 * 10 * len(queries)


def test_copies_and_ties_go_by_id(spark):
    vectors = [(i, [1, 0]) for i in range(50)] + [(100 + i, [0, 1]) for i in range(3)] + [(200, [1, 0])]
    got = found(spark, vectors, [(10, [1, 0]), (200, [1, 0]), (101, [0, 1])], 4)
    assert [v for v, _ in got[10]] == [0, 1, 2, 3]
    assert [v for v, _ in got[200]] == [0, 1, 2, 3]
    assert [v for v, _ in got[101]] == [100, 102, 0, 1]


def test_unusable_vectors_take_no_part(spark):
    vectors = [(0, [1, 2]), (1, [2, 1]), (2, None), (3, [0, 0]), (4, [1, None]), (5, [float("nan"), 1]),
               (6, [float("inf"), 1]), (7, []), (8, [1, 1, 1]), (1, [2, 1])]
    got = found(spark, vectors, vectors, 5)
    assert got == {0: [(1, 4.0)], 1: [(0, 4.0)]}


def test_empty_tables(spark):
    assert found(spark, [], [], 5) == {}
    assert found(spark, [], [(1, [1, 2])], 5) == {}
    assert found(spark, [(1, [1, 2])], [], 5) == {}
