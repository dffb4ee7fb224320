"""Parsing many request bodies holds only a few of them as Python objects."""

import json
import tracemalloc

import pyarrow as pa

from catalog_search.sources import payloads


def _bodies(n):
    # Made up for the test.
    item = {"obj_type": "column", "description": "made-up column", "column_name": "c"}
    return pa.array([json.dumps({"items": [item | {"table_name": f"t{i}-{j}"} for j in range(50)]}) for i in range(n)])


def test_python_memory_does_not_grow_with_the_batch():
    peaks = []
    for n in (100, 800):
        bodies = _bodies(n)
        tracemalloc.start()
        parsed = payloads._parse_bodies(bodies)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(parsed) == n and parsed[n - 1].as_py()["items"][49]["table_name"] == f"t{n - 1}-49"
    assert peaks[1] < 1.5 * peaks[0]


def test_no_bodies():
    assert len(payloads._parse_bodies(pa.array([], pa.string()))) == 0


def test_results_leave_the_task_a_few_bodies_at_a_time():
    bodies = ['{"items": [{"obj_type": "table", "description": "made up for the test"}]}', "{", None] * 20
    batch = pa.RecordBatch.from_pydict({"payload_id": list(range(60)), "body": bodies})
    out = list(payloads._parse_batches([batch]))
    assert max(map(len, out)) <= payloads.BODIES_AT_ONCE
    rows = pa.Table.from_batches(out).to_pylist()
    assert [r["payload_id"] for r in rows] == list(range(60))
    assert [r["valid"] for r in rows] == [True, False, False] * 20 and len(rows[0]["items"]) == 1
