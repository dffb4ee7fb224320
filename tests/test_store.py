"""Store checks and rewrites on a small made-up store."""

from catalog_search.operators import store_ops as so
from catalog_search.sources.store import Store

TEXTS = "text_id bigint, obj_type string, catalog string, namespace string, table_name string, column_name string, data_type string, description string, source_ref string"
VECS = "text_id bigint, model string, dims int, embedding array<float>"


def _store(spark):
    texts = spark.createDataFrame([
        (1, "table", "bank", "gold", "a", None, None, "gold.a: A", "describe_extended"),
        (2, "column", "bank", "gold", "a", "x", "int", "X", "describe"),
        (3, "column", "bank", "gold", "a", "x", "int", "X", "describe"),
        (4, "column", "bank", "gold", "gone", "y", "int", "Y", "describe"),
        (5, "glossary", None, None, None, None, None, None, "manual"),
    ], TEXTS)
    vecs = spark.createDataFrame([
        (1, "m", 2, [1.0, 0.0]), (1, "m", 2, [1.0, 0.0]), (2, None, 2, [0.0, 1.0]), (3, "m", 2, None),
        (4, "m", 2, [1.0]), (4, "old", 1, [float("nan")]), (9, "m", 2, [0.5, 0.5]),
    ], VECS)
    tables = spark.createDataFrame([("bank", "gold", "a", False), ("bank", "gold", "gone", True)],
                                   "catalog string, namespace string, table_name string, is_temporary boolean")
    return texts, vecs, tables


def test_violations(spark):
    texts, vecs, _ = _store(spark)
    got = {(r.text_id, r.violation) for r in so.vector_violations(vecs, texts).collect()}
    assert got == {(1, "duplicate_key"), (2, "null_model"), (3, "null_embedding"), (4, "duplicate_key"),
                   (4, "wrong_length"), (4, "not_finite"), (9, "orphan")}
    assert {(r.text_id, r.n_rows) for r in so.orphan_vectors(vecs, texts).collect()} == {(9, 1)}


def test_unsearchable(spark):
    texts, vecs, _ = _store(spark)
    got = {r.text_id: r.reason for r in so.unsearchable_texts(texts, vecs, "m").collect()}
    assert got == {2: "other_model", 3: "invalid_vector", 4: "invalid_vector", 5: "no_vector"}


def test_dedupe_twice_removes_nothing_more(spark, tmp_path):
    texts, vecs, _ = _store(spark)
    target = Store.at(str(tmp_path / "a"))
    kept = {r.text_id: r.n_removed for r in so.dedupe(texts, vecs, target).collect()}
    assert kept == {1: 0, 2: 1, 4: 0, 5: 0}
    assert {r.text_id for r in target.vectors(spark).collect()} == {1, 2, 4, 9}
    again = so.dedupe(target.texts(spark), target.vectors(spark), Store.at(str(tmp_path / "b")))
    assert all(r.n_removed == 0 for r in again.collect())


def test_purge_leaves_no_stale_items(spark, tmp_path):
    texts, vecs, tables = _store(spark)
    report = so.purge_dropped_tables(texts, vecs, tables, Store.at(str(tmp_path))).collect()
    assert [(r.table_name, r.texts_deleted, r.vectors_deleted) for r in report] == [("gone", 1, 2)]
    after = Store.at(str(tmp_path))
    assert so.stale_items(after.texts(spark), tables).count() == 0


def test_stats(spark):
    texts, vecs, _ = _store(spark)
    got = {r.obj_type: (r.n_texts, r.n_with_vector, r.n_descriptions) for r in so.store_stats(texts, vecs).collect()}
    assert got == {"table": (1, 1, 1), "column": (3, 3, 2), "glossary": (1, 0, 0)}


def test_upsert_twice_changes_nothing(spark, tmp_path):
    from catalog_search.operators import catalog as cat
    ns = spark.createDataFrame([("bank.gold", "bank", "gold", None)],
                               "namespace_path string, catalog string, namespace string, parent string")
    tables = spark.createDataFrame([(1, "bank", "gold", "a", False), (2, "bank", "gold", "new", False)],
                                   "table_id bigint, catalog string, namespace string, table_name string, is_temporary boolean")
    rows = spark.createDataFrame([
        (1, 1, "x", "int", "X"), (1, 2, "z", "int", "Z"), (1, 3, "", "", ""),
        (1, 4, "# Detailed Table Information", "", ""), (1, 5, "Comment", "A, revised", ""),
        (2, 1, "w", "string", None)], "table_id bigint, row_no int, col_name string, data_type string, comment string")
    fresh = cat.extract_items(tables, ns, rows)
    texts, vecs, _ = _store(spark)
    first = {(r.table_name, r.ordinal): (r.text_id, r.status)
             for r in so.upsert(fresh, texts, vecs, "bank", Store.at(str(tmp_path / "one"))).collect()}
    # gold.a's table item changed text, column x is unchanged (newest copy kept), z and gold.new are new.
    assert first[("a", 0)][1] == "updated" and first[("a", 1)] == (3, "kept")
    assert first[("a", 2)][1] == "inserted" and first[("new", 1)][1] == "inserted"
    one = Store.at(str(tmp_path / "one"))
    kept_ids = {r.text_id for r in one.texts(spark).collect()}
    # Older copy 2 and the item of table gone (absent from the crawl) are deleted; non-crawler text 5 stays.
    assert 2 not in kept_ids and 4 not in kept_ids and 5 in kept_ids
    second = {(r.table_name, r.ordinal): (r.text_id, r.status)
              for r in so.upsert(fresh, one.texts(spark), one.vectors(spark), "bank",
                                 Store.at(str(tmp_path / "two"))).collect()}
    assert all(status == "kept" for _, status in second.values())
    assert {k: v[0] for k, v in second.items()} == {k: v[0] for k, v in first.items()}
    two = Store.at(str(tmp_path / "two"))
    assert sorted(map(tuple, two.texts(spark).collect())) == sorted(map(tuple, one.texts(spark).collect()))
