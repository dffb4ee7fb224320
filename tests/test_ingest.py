"""Request bodies: parsing, rejection, validation, keys and the ingest job."""

import json
import os

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catalog_search.operators import ingest as ing
from catalog_search.sources.payloads import compact, decode, decode_deep
from catalog_search.sources.store import Store

# Made-up request bodies covering well-formed, malformed and partly invalid payloads.
BODIES = [
    (1, '{"items": [{"obj_type": "table", "description": "gold.t: x", "catalog": "bank"}, '
        '{"obj_type": "column", "description": "", "extra": 1}]}'),
    (2, '{"items": []}'),
    (3, '{"items": null}'),
    (4, '{}'),
    (5, '{"items": {"a": 1}}'),
    (6, '{"items": [{"obj_type": "x"'),
    (7, '{"items": [{"obj_type": "metric", "description": 42}]}'),
    (8, '{"items": [{"description": "no type"}, 5]}'),
    (9, '{"items": [{"obj_type": "view", "description": "\\u00dcnvan", "table_name": null}]}'),
    (10, '[1, 2]'),
]


def _payloads(spark):
    return spark.createDataFrame(BODIES, "payload_id bigint, body string")


def test_rejections(spark):
    got = {r.payload_id: r.reason for r in ing.payload_rejections(_payloads(spark)).collect()}
    assert got == {3: "no_items_list", 4: "no_items_list", 5: "no_items_list", 6: "malformed_json",
                   7: "bad_item", 8: "bad_item", 10: "no_items_list"}


def test_read_and_validate(spark):
    p = _payloads(spark)
    items = {(r.payload_id, r.item_no): r for r in ing.read_ingest_payloads(p).collect()}
    assert items[(1, 1)].catalog == "bank" and items[(1, 2)].description == ""
    assert items[(7, 1)].description == "42"
    assert items[(9, 1)].description == "Ünvan" and items[(9, 1)].table_name is None
    assert (8, 2) not in items
    v = {(r.payload_id, r.item_no): r.reason for r in ing.validate_items(p).collect()}
    assert v[(1, 1)] is None and v[(1, 2)] is None
    assert v[(7, 1)] == "not_a_string"
    assert v[(8, 1)] == "missing_obj_type" and v[(8, 2)] == "missing_obj_type"


def test_only_valid_json_is_accepted(spark):
    item = '{"obj_type": "table", "description": "d"}'
    large = json.dumps({"items": [{"obj_type": "table", "description": "d" * 20_000_000}]})
    bodies = ['{"items": []} trailing', '{"items": []}}', '{"items": [NaN]}', "", None,
              '{"items": [%s], "items": [%s, %s]}' % (item, item, item), large]
    p = spark.createDataFrame(list(enumerate(bodies)), "payload_id bigint, body string")
    assert {r.payload_id: r.reason for r in ing.payload_rejections(p).collect()} == dict.fromkeys(
        range(5), "malformed_json")
    stored = ing.accepted_items(p).select("payload_id", F.char_length("description").alias("n")).collect()
    assert sorted(map(tuple, stored)) == [(5, 1), (5, 1), (6, 20_000_000)]


def test_other_values_keep_their_own_text(spark):
    values = ["1.0", "1" * 50, '{"b":1,"a":[2e3,null,"\u00fc"]}', "true", '{"a":1,"a":2}']
    body = '{"items": [%s]}' % ", ".join('{"description": %s}' % v.replace(",", " , ") for v in values)
    p = spark.createDataFrame([(1, body)], "payload_id bigint, body string")
    assert [r.description for r in ing.read_ingest_payloads(p).orderBy("item_no").collect()] == values


def test_repeated_bodies(spark):
    bodies = ["{}", "a", "{}", None, "A", "{}", None, "a "]
    p = spark.createDataFrame(list(enumerate(bodies)), "payload_id bigint, body string")
    assert sorted(map(tuple, ing.duplicate_payloads(p).collect())) == [(2, 0), (5, 0)]


def test_summary_and_keys(spark):
    p = _payloads(spark)
    s = {r.payload_id: (r.ok, r["count"]) for r in ing.ingest_summary(p).collect()}
    assert s[1] == (True, 2) and s[2] == (True, 0) and s[7] == (False, 0)
    texts = spark.createDataFrame([(40, "table")], "text_id bigint, obj_type string")
    keys = ing.assign_text_ids(ing.accepted_items(p), texts).orderBy("text_id").collect()
    assert [(r.payload_id, r.item_no, r.text_id) for r in keys] == [(1, 1, 41), (1, 2, 42), (9, 1, 43)]


def test_keys_over_many_partitions(spark):
    rows = [(pid, json.dumps({"items": [{"obj_type": "c", "description": f"d{pid}-{i}"} for i in range(pid % 4)]}))
            for pid in range(1, 300)]
    p = spark.createDataFrame(rows, "payload_id bigint, body string").repartition(7)
    keyed = ing.assign_text_ids(ing.accepted_items(p), start_after=1000).collect()
    order = sorted(keyed, key=lambda r: (r.payload_id, r.item_no))
    assert [r.text_id for r in order] == list(range(1001, 1001 + len(order)))


def test_ingest_twice_duplicates(spark, tmp_path):
    p = _payloads(spark).filter(F.col("payload_id").isin(1, 9))
    empty = spark.createDataFrame([], "text_id bigint, obj_type string")
    store = Store.at(str(tmp_path))
    first = ing.ingest(p, empty, store)
    assert first.count() == 3
    second = ing.ingest(p, store.texts(spark), store)
    assert sorted(r.text_id for r in second.collect()) == [4, 5, 6]
    assert store.texts(spark).count() == 6 and store.vectors(spark).count() == 6
    assert os.path.exists(store.vectors_path)


def test_bodies_of_any_depth(spark):
    """Made-up bodies nested far deeper than any recursive parser follows."""
    deep = '[{"a": ' * 50_000 + " 1e2 " + "}]" * 50_000
    field = '{"items": [{"obj_type": "t", "description": %s}]}' % deep
    unknown = '{"items": [{"obj_type": "t", "description": "d", "x": %s}], "y": [%s, {}]}' % (deep, deep)
    bodies = [field, unknown, unknown[:-1], field.replace("1e2", "01"), '{"items": []}']
    p = spark.createDataFrame(list(enumerate(bodies)), "payload_id bigint, body string")
    assert {r.payload_id: r.reason for r in ing.payload_rejections(p).collect()} == {
        0: "bad_item", 2: "malformed_json", 3: "malformed_json"}
    items = {r.payload_id: r.description for r in ing.read_ingest_payloads(p).collect()}
    assert items == {0: deep.replace(" ", ""), 1: "d"}


@given(st.recursive(st.none() | st.booleans() | st.integers() | st.text(), lambda x: st.lists(x) | st.dictionaries(st.text(), x)),
       st.integers(0, 3), st.sampled_from(["", " ", "\n", ",", "]", "}", "0", '"', "x", ":"]), st.integers(0, 200))
def test_both_decoders_agree(value, indent, noise, at):
    text = json.dumps(value, indent=indent or None)
    assert json.loads(compact(decode_deep(text))) == value
    text = text[:at] + noise + text[at:]
    results = []
    for read in (decode, decode_deep):
        try:
            results.append(read(text))
        except ValueError:
            results.append("not JSON")
    assert results[0] == results[1]
