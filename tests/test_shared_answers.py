"""Questions that share their hits get the results they would have on their own, worked out once."""

import pytest
from catalog_search.operators import search as srch

TEXTS = ("text_id bigint, obj_type string, catalog string, namespace string, table_name string, column_name string, "
         "data_type string, description string")
ASKS = "ask_id bigint, question string, top_k int, model string, embedding array<float>"


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def store(spark):
    texts = [(i, "table" if i % 4 == 0 else "column", "c", "n", f"t{i % 3}" if i != 7 else None, f"x{i}", "int", f"about {i % 5}")
             for i in range(12)]
    vectors = [(i, "m", 2, [float(i % 6), 1.0]) for i in range(12)]
    return (spark.createDataFrame(vectors, "text_id bigint, model string, dims int, embedding array<float>"),
            spark.createDataFrame(texts, TEXTS))


@pytest.fixture(scope="module")
def asks(spark):
    asked = [(i, f"q{i % 4}", (5, 3, 0)[i % 3], "m", [float(i % 2), 2.0]) for i in range(18)]
    return spark.createDataFrame([*asked, asked[4], (90, None, 3, "m", [1.0, 1.0]), (91, "q", -1, "m", [1.0, 1.0])], ASKS)


@pytest.fixture(scope="module")
def shared(asks, store):
    owners, hits = srch.shared_knn(asks, srch.Candidates(*store))
    return owners.localCheckpoint(), hits.localCheckpoint()


def test_candidates_join_no_text_by_whole_vectors(store):
    vectors, texts = store
    owners, distinct = srch.by_digest(vectors)
    assert "embedding" not in owners.columns and distinct.count() == 6
    got = srch.search_candidates(vectors.union(vectors), texts.where("text_id > 2"), "cosine")
    assert sorted((r.text_id, r.n, r.embedding) for r in got.collect()) == [(i, 2, [float(i % 6), 1.0]) for i in range(3, 12)]
