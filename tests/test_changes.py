"""Changed texts, undone requests, suggested comments, frequent questions and a growing index, on made-up tables."""

from datetime import datetime

from pyspark.sql import functions as F
from catalog_search.operators import catalog as cat
from catalog_search.operators import store_ops as so
from catalog_search.plans import answer, store
from catalog_search.sources.store import Store
from catalog_search.sources.tables import at_or_after


def _day(n):
    return datetime(2026, 1, n)


def test_stale_vectors_follow_the_first_edit_since_embedding(spark):
    texts = spark.createDataFrame([(1, "new"), (2, "same"), (3, None), (4, "d"), (5, "x")],
                                  "text_id long, description string")
    origins = spark.createDataFrame([(k, _day(5)) for k in (1, 2, 3, 4)], "text_id long, embedded_at timestamp")
    edits = spark.createDataFrame([
        (10, 1, _day(4), "older"), (11, 1, _day(6), "old"), (12, 1, _day(7), "new"),
        (20, 2, _day(6), "same"), (21, 2, _day(7), "other"),  # undone since
        (30, 3, _day(6), "was set"), (31, 3, _day(6), None),
        (40, 4, _day(5), "at the same moment"), (50, 5, _day(6), "no origin")],
        "edit_id long, text_id long, edited_at timestamp, old_description string")
    vectors = spark.createDataFrame([(1, "m"), (1, "m"), (1, None), (2, "m"), (3, "m"), (4, "m"), (5, "m")],
                                    "text_id long, model string")
    got = so.stale_vectors(vectors, texts, origins, edits).collect()
    assert sorted((r.text_id, r.model or "", r.embedded_at) for r in got) == [
        (1, "", _day(5)), (1, "m", _day(5)), (3, "m", _day(5))]


def test_undone_requests_go_whole(spark):
    texts = spark.createDataFrame([(1,), (2,), (3,), (9,)], "text_id long")
    vectors = spark.createDataFrame([(1,), (1,), (3,), (4,), (9,)], "text_id long")
    origins = spark.createDataFrame([
        (1, 100, "crawler", _day(9)), (2, 100, "crawler", _day(1)), (4, 101, "crawler", _day(9)),
        (5, 102, "crawler", _day(9)), (3, 103, "manual", _day(9))],
        "text_id long, request_id long, producer string, stored_at timestamp")
    report, gone = so.undo_requests(texts, vectors, origins, "crawler", "2026-01-09 00:00:00")
    assert sorted(map(tuple, report.collect())) == [(100, 2, 2), (101, 0, 1), (102, 0, 0)]
    assert sorted(r.text_id for r in gone.collect()) == [1, 2, 4, 5]


def test_time_limits_are_utc_in_any_session(spark):
    times = spark.createDataFrame([(1, "2026-06-30 23:59:59Z"), (2, "2026-07-01 00:00:00Z")], "text_id long, t string").select(
        "text_id", F.col("t").cast("timestamp").alias("stored_at"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Baku")
    try:
        late = times.where(at_or_after(times, "stored_at", "2026-07-01 00:00:00")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.text_id for r in late] == [2]


def test_undo_ingest_writes_the_rest(spark, small_dir, tmp_path):
    report = store.undo_ingest(spark, small_dir, out_dir=str(tmp_path)).collect()
    before, after = Store.in_data_dir(small_dir), Store.at(str(tmp_path))
    lost = lambda table: getattr(before, table)(spark).count() - getattr(after, table)(spark).count()
    assert report and lost("texts") == sum(r.texts_deleted for r in report) > 0
    assert lost("vectors") == sum(r.vectors_deleted for r in report) > 0


def test_suggested_comments(spark):
    namespaces = spark.createDataFrame([("bank.gold", "bank", "gold", None)],
                                       "namespace_path string, catalog string, namespace string, parent string")
    tables = spark.createDataFrame([(k, "bank", "gold", f"t{k}", False) for k in range(1, 6)],
                                   "table_id long, catalog string, namespace string, table_name string, is_temporary boolean")
    rows = spark.createDataFrame([
        (1, 1, "x", "int", " B "), (2, 1, "x", "int", "A"), (3, 1, "x", "int", None), (4, 1, "x", "string", " "),
        (5, 1, "X", "int", "C"), (1, 2, "y", "int", "once"), (2, 2, "y", "int", "twice"), (3, 2, "y", "int", "twice"),
        (4, 2, "y", "int", "")], "table_id long, row_no int, col_name string, data_type string, comment string")
    got = cat.suggest_column_comments(tables, namespaces, rows).collect()
    assert sorted((r.table_id, r.ordinal, r.suggestion, r.n_columns) for r in got) == [
        (3, 1, "A", 1), (4, 1, None, 0), (4, 2, "twice", 2)]


def test_hot_questions_have_the_answers_of_their_first_ask(spark, small_dir):
    rows = answer.hot_questions(spark, small_dir).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert all((r.answer is None) == (r.ask_id is None) for r in rows)
    assert any(r.hit_tables for r in rows) and all(len(set(r.hit_tables)) == len(r.hit_tables) for r in rows)
