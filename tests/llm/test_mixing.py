"""The mix of sources against a plain loop over the sorted documents."""

import pytest
from pyspark.sql import functions as F

from catalog_search.llm.columns import uniform
from catalog_search.llm.mixing import WEIGHTS, default_quality, mix

SCHEMA = "doc_id bigint, source string, text string"


def _targets(sizes):
    """Share 150% of all words by weight; whoever would get more than twice its own words gets just that."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % 3] for k, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > 2 * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_mix_equals_a_plain_loop(spark, coalesce):
    rows = [(k, "big" if k % 3 else ["a", "b", None][k // 3 % 3], " ".join(["w", "#$%&"][k % 2:] * (1 + k % 11))) for k in range(600)]
    rows += [(1000, "a", None), (1001, None, ""), (1002, "void", None), rows[1], rows[1], (None, "b", "x y z")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("slice", F.lit("clashing name")).withColumn("target", F.lit(None).cast("int"))
    size = F.coalesce(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), 0)), F.lit(0))
    size = F.when(F.col("text").isNull(), 0).otherwise(size)
    key = -F.log(uniform(F.xxhash64("doc_id", F.xxhash64("text"), F.lit(17)))) / default_quality(F.col("text"), size)
    drawn = docs.select("doc_id", "source", size.alias("size"), key.alias("key")).collect()
    sizes = {}
    for r in drawn:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    expected = []
    for source, target in _targets(sizes).items():
        epochs = int(target // sizes[source]) if sizes[source] else 0
        budget, before = target - epochs * sizes[source], 0
        for r in sorted((r for r in drawn if r.source == source), key=lambda r: r.key):
            taken = epochs + (before + r["size"] / 2 < budget)
            expected.append((str(r.doc_id), str(source), r["size"] * min(taken, 2)))
            before += r["size"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)  # false: each source spans several slices
    try:
        got = [(str(r.doc_id), str(r.source), r.taken) for r in mix(docs).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got) == sorted(expected)


def test_an_empty_table_gives_an_empty_mix(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).collect() == []
