import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from catalog_search.llm import fingerprints, ngram_join
from catalog_search.llm.fingerprints import draw_samples, fingerprint_documents, signatures, weighted_shingles
from catalog_search.llm.ngram_join import join_similar
from catalog_search.llm.prefix_tree import similar_links
from catalog_search.llm.substring_dedup import remove_repeated_passages
from catalog_search.llm.words import WordHashes


def _texts(seed):
    """Made-up documents: copies with edits, shared passages, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(3000)
    base = [word() for _ in range(120)]
    passage = [word() for _ in range(60)]
    texts = [None, "", " ", "one two", "ONE  two", "one two three four five"]
    for _ in range(25):
        copy = [w if rng.random() > 0.02 else word() for w in base]
        texts.append(" ".join(copy))
        texts.append(" ".join([word() for _ in range(30)] + passage[rng.randrange(9):] + [word() for _ in range(30)]))
    return texts + texts[-3:] + [" ".join(base * 2)]


def _frame(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, set string")


def _roots(n, links):
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return root


def test_components_match_all_pairs(spark):
    texts = _texts(1)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    near = [sum(i != j and bool(a and b) and 100 * len(a & b) >= 80 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)]
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    out = join_similar(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in out} == {
        k: (len(s), root[k], near[k]) for k, s in enumerate(sets)}
    assert join_similar(_frame(spark, texts).limit(0)).count() == 0


def test_one_shared_band_makes_neighbours(spark):
    sets = spark.createDataFrame([(1, [10, 20]), (2, [10, 30]), (3, [40, 30]), (4, [50, 60])], "set long, bands array<long>")
    assert {(r.a, r.b) for r in ngram_join._neighbours(sets).collect()} == {(2, 1), (3, 2)}


def test_large_blocks_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 12_000)
    rng = np.random.default_rng(7)
    base = np.arange(100, dtype=np.uint64)
    # A family of sets that are alike but mostly below the threshold, with one close copy of each.
    sets = [np.unique(np.where(rng.random(100) < 0.2, rng.integers(1000, 2**40, 100).astype(np.uint64), base))
            for _ in range(150)]
    sets += [s[1:] for s in sets]
    members = spark.createDataFrame([(1, k, 1, bytearray(s.tobytes())) for k, s in enumerate(sets)],
                                    "block long, set long, copies long, shingles binary")
    tasks = ngram_join._tasks(members).groupBy("block", "low", "high").agg(
        F.count_distinct("part").alias("parts"), F.count("*").alias("sets")).collect()
    assert len(tasks) > 10 and max(t.parts for t in tasks) == 2 and max(t.sets for t in tasks) < 120
    links = ngram_join._links(members, 80).collect()
    want = [(i, j) for i in range(300) for j in range(i) if 180 * len(
        np.intersect1d(sets[i], sets[j])) >= 80 * (len(sets[i]) + len(sets[j]))]
    assert _roots(300, {(r.a, r.b) for r in links}) == _roots(300, want)
    assert sum(r.matches for r in links) == 2 * len(want)


def test_prefix_tree_finds_every_component():
    rng = np.random.default_rng(5)
    base = rng.choice(10_000, 60, replace=False)
    sets = [np.unique(np.where(rng.random(60) < 0.1, rng.integers(10_000, 20_000, 60), base)).astype(np.uint64)
            for _ in range(120)]
    labels = list(range(120))
    near = [sum(i != j and 180 * len(np.intersect1d(a, b)) >= 80 * (len(a) + len(b)) for j, b in enumerate(sets))
            for i, a in enumerate(sets)]
    for _ in range(8):
        for i in range(120):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                    labels[i] = labels[j] = min(labels[i], labels[j])
    found = list(range(120))
    links, matches = similar_links(sets, np.ones(120, np.int64))
    assert matches.tolist() == near
    for _ in range(120):
        for i, j in links:
            found[i] = found[j] = min(found[i], found[j])
    assert found == labels and len(links) == 120 - len(set(labels))


def test_repeated_passages_match_all_windows(spark):
    texts = _texts(2)
    first, want = {}, {}
    for k, t in enumerate(texts):
        w = (t or "").split()
        gone = set()
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i:i + 50]), k) < k:
                gone.update(range(i, i + 50))
        want[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    out = remove_repeated_passages(_frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out} == want


def test_fingerprints(spark):
    texts = _texts(3)
    rows = {r.doc_id: r for r in fingerprint_documents(_frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, t in enumerate(texts):
        t, after = t or "", texts[k - 1] or ""
        half = len(t) // 2
        edited = t[:len(t) - half] + after[:half]
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].n_chars == len(t) and 0 <= rows[k].near_edited <= 1
        for j in range(k):
            if t == (texts[j] or ""):
                assert rows[k].fingerprint == rows[j].fingerprint
    near = [rows[k].near_edited for k in range(7, 50, 2)]
    assert 0.2 < sum(near) / len(near) < 0.5
    assert fingerprint_documents(_frame(spark, texts).limit(0)).count() == 0


def _likeness(a, b):
    found = signatures([weighted_shingles(t.encode(), WordHashes()) for t in (a, b)])
    return (found[0] == found[1]).mean()


def test_likeness_weighs_repeated_passages():
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    line = " ".join([words("w", 20)] * 500)
    pairs = [(f"{line} {words('a', 1000)}", f"{line} {words('b', 1000)}", 0.83), (words("a", 8), words("a", 9), 0.8),
             (words("a", 300), words("b", 300), 0.0), ("one", "one", 1.0), ("", "one", 0.0), ("", "", 1.0)]
    assert all(abs(_likeness(a, b) - want) < 0.12 for a, b, want in pairs)
    near = [_likeness(words(f"p{k}x", 16), words(f"p{k}x", 28)) for k in range(40)]
    assert abs(sum(near) / 40 - 0.5) < 0.03


def test_collision_rate_is_generalised_jaccard_similarity():
    rng = np.random.default_rng(3)
    for top in (1.5, 4.0, 60.0):
        found, want = [], []
        for _ in range(150):
            terms = rng.integers(0, 2**63, 12).astype(np.uint64)
            a, b = rng.uniform(0.2, top, (2, 12))
            one, two = signatures([(terms, a), (terms, b)])
            found.append((one == two).mean())
            want.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
        assert abs(np.mean(found) - np.mean(want)) < 0.015
        assert np.std(np.subtract(found, want)) < 0.06


def test_terms_win_slots_in_proportion_to_their_weights():
    weights = np.array([1.0, 2.0, 5.5])
    rng = np.random.default_rng(4)
    ranks = np.concatenate([draw_samples(rng.integers(0, 2**63, 3).astype(np.uint64), weights) for _ in range(300)], axis=1)
    assert np.allclose(ranks.mean(axis=1) * weights, 1, atol=0.03)
    assert np.allclose(np.bincount(ranks.argmin(axis=0)) / ranks.shape[1], weights / weights.sum(), atol=0.01)


def test_signatures_do_not_depend_on_how_terms_are_held(monkeypatch):
    texts = [t.encode() for t in _texts(6) if t]
    bags = [weighted_shingles(t, WordHashes()) for t in texts]
    want = signatures(bags)
    monkeypatch.setattr(fingerprints, "HELD_TERMS", 100)
    monkeypatch.setattr(fingerprints, "DRAWN_TERMS", 7)
    assert (signatures(bags) == want).all()
    assert all((signatures([bag])[0] == row).all() for bag, row in zip(bags, want))
