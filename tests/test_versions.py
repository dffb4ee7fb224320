"""Stores that only grow, and indexes that follow them."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from catalog_search.operators.store_ops import stale_items
from catalog_search.plans import ingest
from catalog_search.sources.store import Store, write_store
from catalog_search.sources.tables import TEXTS_SCHEMA, VECTORS_SCHEMA
from catalog_search.sources.versions import VersionedStore


def _rows(spark, keys, length=3):
    """Texts and vectors; every seventh vector gives a wrong length."""
    rng = np.random.default_rng(min(keys, default=0))
    texts = spark.createDataFrame([(k, "column", "bank", "gold", "t", f"c{k}", "int", f"d{k % 5}", "describe") for k in keys], TEXTS_SCHEMA)
    vectors = spark.createDataFrame([(k, "m", 99 if k % 7 == 0 else length, [float(x) for x in rng.normal(size=length)]) for k in keys], VECTORS_SCHEMA)
    return texts, vectors


def _keys(df):
    return sorted(r.text_id for r in df.select("text_id").collect())


def test_every_version_stays_readable(spark, tmp_path):
    base = write_store(*_rows(spark, range(5)), Store.at(str(tmp_path / "base")))
    store = VersionedStore.over(spark, str(tmp_path / "store"), base)
    texts, vectors = _rows(spark, [10, 11])
    assert store.commit(texts=texts, vectors=vectors) == 1
    assert store.commit(deleted=texts.where("text_id = 10").union(texts.where("text_id = 10"))) == 2
    assert [_keys(store.texts(v)) for v in (0, 1, 2)] == [[0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 10, 11], [0, 1, 2, 3, 4, 11]]
    assert _keys(store.vectors()) == [0, 1, 2, 3, 4, 11]
    assert len(store.folders(2)["texts"]) == 2  # the deletion wrote keys only


def test_a_stopped_run_leaves_nothing_visible(spark, tmp_path):
    store = VersionedStore.over(spark, str(tmp_path / "store"), write_store(*_rows(spark, [1]), Store.at(str(tmp_path / "base"))))
    texts, vectors = _rows(spark, [2])
    with pytest.raises(Exception, match="stopped"):
        store.commit(texts=texts, vectors=vectors.withColumn("dims", F.raise_error(F.lit("stopped")).cast("int")))
    assert store.latest() == 0 and _keys(store.texts()) == [1]
    assert store.commit(texts=texts, vectors=vectors) == 1
    with pytest.raises(Exception, match="exist"):
        store._publish(1, store.folders())


def _payload_dir(spark, tmp_path, bodies):
    """A data folder with a small store and made-up request bodies."""
    write_store(*_rows(spark, [3, 8]), Store.at(str(tmp_path)))
    spark.createDataFrame(bodies, "payload_id bigint, received string, producer string, body string").select(
        "payload_id", F.col("received").cast("timestamp").alias("received_at"), "producer", "body").write.parquet(
        str(tmp_path / "ingest_payloads.parquet"))
    return str(tmp_path)


def test_monthly_runs(spark, tmp_path):
    two = '{"items": [{"obj_type": "a", "description": "x"}, {"obj_type": "b", "description": "d3"}]}'
    data = _payload_dir(spark, tmp_path, [
        (1, "2026-03-01 00:00:00Z", "p", two), (2, "2026-01-31 23:59:59Z", "p", two), (3, "2026-02-10 00:00:00Z", "p", '{"items": []}'),
        (4, "2026-02-11 00:00:00Z", "p", "{"), (5, "2026-01-01 00:00:00Z", "p", two)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Baku")
    try:
        got = [tuple(r) for r in ingest.versioned_ingest(spark, data, out_dir=str(tmp_path / "out")).orderBy("version").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(0, None, 0, 8, 2, 2, 1), (1, date(2026, 1, 1), 4, 12, 6, 6, 2), (2, date(2026, 3, 1), 2, 14, 8, 8, 2)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "rejected_payloads.parquet")).collect()] == [(4, "malformed_json")]
