"""Properties of the top-k kernel on random small blocks (no Spark needed)."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catalog_search.operators.knn_kernel import make_kernel


def _brute(qv, pts, tids, k, metric):
    best = {}
    for t, p in zip(tids, pts):
        if metric == "l2":
            d = float(np.sqrt(((p - qv) ** 2).sum()))
        else:
            d = 1.0 - float((p * qv).sum()) / (np.sqrt((qv * qv).sum()) * np.sqrt((p * p).sum()))
        best[t] = min(best.get(t, np.inf), d)
    return [t for t, _ in sorted(best.items(), key=lambda x: (x[1], x[0]))[:k]]


@settings(max_examples=40, deadline=None)
@given(seed=st.integers(0, 10_000), n_pts=st.integers(1, 60), n_q=st.integers(1, 8),
       dims=st.integers(1, 5), metric=st.sampled_from(["l2", "cosine"]))
def test_kernel_equals_brute_force_and_prefixes(seed, n_pts, n_q, dims, metric):
    rng = np.random.default_rng(seed)
    # Coarse values make exact ties and repeated vectors likely.
    pts = rng.integers(-2, 3, size=(n_pts, dims)).astype(np.float32)
    pts[np.abs(pts).sum(axis=1) == 0] = 1.0
    tids = rng.integers(0, max(1, n_pts // 2) + 1, size=n_pts)
    qs = rng.integers(-2, 3, size=(n_q, dims)).astype(np.float32)
    qs[np.abs(qs).sum(axis=1) == 0] = 1.0
    ks = rng.integers(1, n_pts + 2, size=n_q)
    vdf = pd.DataFrame({"text_id": tids, "embedding": list(pts)})
    kernel = make_kernel(metric, False)
    out = kernel(pd.DataFrame({"qid": np.arange(n_q), "k": ks, "embedding": list(qs)}), vdf)
    for q in range(n_q):
        mine = out[out.qid == q].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(mine) + 1))
        want = _brute(qs[q].astype(np.float64), pts.astype(np.float64), tids, int(ks[q]), metric)
        assert list(mine["text_id"]) == want
        more = kernel(pd.DataFrame({"qid": [q], "k": [int(ks[q]) + 1], "embedding": [qs[q]]}), vdf)
        assert list(more.sort_values("rank")["text_id"])[:len(want)] == want


@pytest.mark.parametrize("metric", ["l2", "cosine"])
def test_preselection_in_single_precision_tells_very_close_points_apart(metric):
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(40, 8))
    # Points crowd around few places, closer together than single precision can tell from their products.
    pts = (middle[rng.integers(0, 40, 20_003)] + 1e-5 * rng.normal(size=(20_003, 8))).astype(np.float32)
    qs = (middle[rng.integers(0, 40, 400)] + 1e-5 * rng.normal(size=(400, 8))).astype(np.float32)
    vdf = pd.DataFrame({"text_id": rng.permutation(len(pts)), "embedding": list(pts)})
    qdf = pd.DataFrame({"qid": np.arange(400), "k": 7, "embedding": list(qs)})
    tracemalloc.start()
    out = make_kernel(metric, False)(qdf, vdf)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for q in range(0, 400, 20):
        mine = out[out.qid == q].sort_values("rank")
        near = pts.astype(np.float64) - qs[q] if metric == "l2" else pts.astype(np.float64)
        dist = (np.sqrt((near * near).sum(axis=1)) if metric == "l2" else
                1 - (near * qs[q]).sum(axis=1) / (np.sqrt((near * near).sum(axis=1)) * np.sqrt((qs[q].astype(np.float64) ** 2).sum())))
        assert np.allclose(mine["distance"], np.sort(dist)[:7], rtol=0, atol=1e-14)
    assert peak < 64e6  # what the scores alone take in double precision
