"""Long vectors are embedded and compared a few at a time, with the same results."""

import tracemalloc

import numpy as np
import pandas as pd
from catalog_search.operators import knn_kernel


def test_comparing_many_ties_of_long_vectors_needs_little_memory():
    rng = np.random.default_rng(3)
    vectors = np.zeros((300, 3072), np.float32)
    vectors[np.arange(300), rng.integers(0, 3072, 300)] = 1  # all equally far from each other
    rows = pd.DataFrame({"text_id": np.arange(300), "qid": np.arange(300), "k": 5, "embedding": list(vectors)})
    kernel = knn_kernel.make_kernel("l2", False)
    tracemalloc.start()
    got = kernel(rows[["qid", "k", "embedding"]], rows[["text_id", "embedding"]])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6  # the pairs side by side take 2 GB
    assert len(got) == 1500 and set(got[got["rank"] == 1]["distance"]) == {0.0}
    assert np.allclose(got["distance"].unique(), [0, np.sqrt(2)])
