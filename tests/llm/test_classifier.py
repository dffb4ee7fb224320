import random

from catalog_search.llm import quality_classifier
from catalog_search.llm.quality_classifier import score_documents
from catalog_search.sources.tables import written


def test_held_out_documents_are_told_apart(spark):
    """Made-up documents: every third one holds an invented bad word."""
    rng = random.Random(4)
    docs, bad = [], set()
    for k in range(360):
        text = ["w%d" % rng.randrange(400) for _ in range(30)]
        if k % 3 == 0:
            bad.add(k)
            text[rng.randrange(30)] = rng.choice(["Blarg.", "blarg", "blarg,"])
        docs.append((k, " ".join(text), "en", "a"))
    docs += [(1000, None, None, None), (1000, "", "en", "a"), (None, "w1 w2", "en", "a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, k not in bad) for k in range(240)], "doc_id long, good boolean")
    rows = score_documents(frame, labels, rounds=1).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    right = [r.kept == (r.doc_id not in bad) for r in rows if r.doc_id is not None and 240 <= r.doc_id < 360]
    assert sum(right) >= 0.9 * len(right)
    unlabelled = score_documents(frame, labels.limit(0))
    assert all(r.kept and r.score is None for r in unlabelled.collect())


def test_all_unlabelled_documents_are_judged(spark, monkeypatch):
    """The bound holds for what a fit reads, not for the documents that may teach.  Made-up texts."""
    sizes = {}

    def count(df, purpose):
        table = written(df, purpose)
        sizes.setdefault(purpose, []).append(table.count())
        return table

    monkeypatch.setattr(quality_classifier, "written", count)
    docs = spark.createDataFrame([(k, f"{'blarg' if k % 2 else 'fine'} w{k % 7}", "en", "ab"[k % 2]) for k in range(300)] * 2,
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, k % 2 == 0) for k in range(100)], "doc_id long, good boolean")
    rows = score_documents(docs, labels, rounds=1, max_pseudo=10).collect()
    assert len(rows) == 600 and all(r.kept == (r.doc_id % 2 == 0) for r in rows)
    assert sizes["labelled-sample"] == [100] and sizes["pseudo-labels"] == [200]
    assert 10 < sizes["training-sample"][0] < 110
