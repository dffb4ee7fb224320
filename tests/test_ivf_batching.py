"""Index laws and request batching."""

import json

import numpy as np
from catalog_search.operators.batching import items_to_payloads

TEXTS = "text_id bigint, obj_type string, catalog string, namespace string, table_name string, column_name string, data_type string, description string, source_ref string"
VECS = "text_id bigint, model string, dims int, embedding array<float>"


def _random_store(spark, n=200, d=6, seed=3):
    rng = np.random.default_rng(seed)
    pts = rng.normal(size=(n, d))
    pts[5] = pts[4]
    texts = spark.createDataFrame([(i, "column", None, None, None, None, None, f"d{i}", None) for i in range(n)], TEXTS)
    vecs = spark.createDataFrame([(i, "m", d, [float(x) for x in p]) for i, p in enumerate(pts)], VECS)
    return texts, vecs, rng


def _items(spark, sizes):
    rows = []
    for t, n in enumerate(sizes):
        for o in range(n):
            rows.append((t, o, "column", "bank", f"ns{t % 3}", f"t{t:03d}", f"c{o}", "int", f"d{t}-{o}", "describe"))
    return spark.createDataFrame(rows, "table_id long, ordinal int, obj_type string, catalog string, namespace string, "
                                       "table_name string, column_name string, data_type string, description string, "
                                       "source_ref string")


def test_payload_batching_matches_sequential_rule(spark):
    rng = np.random.default_rng(11)
    sizes = [int(x) for x in rng.integers(1, 9, size=60)]
    items = _items(spark, sizes)
    got = items_to_payloads(items.repartition(5), min_items=10).orderBy("batch_no").collect()
    order = sorted(range(len(sizes)), key=lambda t: (f"ns{t % 3}", f"t{t:03d}"))
    expected, buf = [], []
    for t in order:
        buf.append(t)
        if sum(sizes[x] for x in buf) >= 10:
            expected.append(buf)
            buf = []
    if buf:
        expected.append(buf)
    assert [r.batch_no for r in got] == list(range(1, len(expected) + 1))
    for r, tables in zip(got, expected):
        body = json.loads(r.body)["items"]
        assert r.n_tables == len(tables) and r.n_items == sum(sizes[t] for t in tables) == len(body)
        assert [(i["table_name"], i["column_name"]) for i in body] == [
            (f"t{t:03d}", f"c{o}") for t in tables for o in range(sizes[t])]
        assert "source_ref" in body[0] and body[0]["catalog"] == "bank"


def test_bodies_round_trip_through_files(spark, tmp_path):
    from catalog_search.operators.ingest import read_ingest_payloads
    from catalog_search.sources.payloads import read_payload_files
    items = _items(spark, [3, 1, 4, 1, 5, 9, 2, 6])
    bodies = items_to_payloads(items, min_items=5)
    bodies.select("batch_no", "body").write.json(str(tmp_path / "bodies"))
    back = read_ingest_payloads(read_payload_files(spark, str(tmp_path / "bodies")))
    fields = ["obj_type", "catalog", "namespace", "table_name", "column_name", "data_type", "description", "source_ref"]
    assert sorted(tuple(r[f] for f in fields) for r in back.collect()) == sorted(
        tuple(r[f] for f in fields) for r in items.collect())
