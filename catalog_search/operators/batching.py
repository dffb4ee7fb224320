"""Grouping extracted items into ingest request bodies, as the extraction job sends them.

Tables are visited in (namespace, table_name) order; a table's items are
appended to a buffer, and once the buffer holds ``min_items`` or more it is
sent and emptied.  A table is never split.  This greedy rule is sequential,
but its state is only the buffer fill (0 .. min_items-1), so it runs as a
parallel scan: each partition of the per-table counts computes, for every
possible starting fill, where it ends and how many bodies it sends; the
driver chains those small tables (one per partition) and a second pass
numbers the bodies.  Only per-table counts pass through Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.sources.tables import ITEM_FIELDS, materialize
from catalog_search.workers import ensure_importable

ORDER = ["namespace", "table_name", "table_id"]


def _transitions(min_items: int):
    def run(batches):
        starts = np.arange(min_items, dtype=np.int64)
        fill, sent, part = starts.copy(), np.zeros(min_items, dtype=np.int64), None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            part = int(pdf["_part"].iloc[0])
            for n in pdf["n_items"].to_numpy(np.int64):
                fill += n
                full = fill >= min_items
                sent += full
                fill[full] = 0
        if part is not None:
            yield pd.DataFrame({"_part": part, "start": starts, "end": fill, "sent": sent})
    return run


def _assign(min_items: int, plan: dict):
    def run(batches):
        fill, base = None, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            part = int(pdf["_part"].iloc[0])
            if fill is None:
                fill, base = plan[part]
            out = np.empty(len(pdf), dtype=np.int64)
            for i, n in enumerate(pdf["n_items"].to_numpy(np.int64)):
                out[i] = base + 1
                fill += n
                if fill >= min_items:
                    base += 1
                    fill = 0
            yield pd.DataFrame({"table_id": pdf["table_id"].to_numpy(np.int64), "batch_no": out})
    return run


def assign_batches(items: DataFrame, min_items: int = 200) -> DataFrame:
    """``table_id, batch_no`` for every table with at least one item."""
    spark = items.sparkSession
    ensure_importable(spark)
    per_table = items.groupBy(*ORDER).agg(F.count("*").alias("n_items"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = materialize(per_table.repartitionByRange(max(1, parts), *ORDER).sortWithinPartitions(*ORDER)
                         .withColumn("_part", F.spark_partition_id()))
    trans = (ranged.select("_part", "n_items")
             .mapInPandas(_transitions(min_items), "_part int, start long, end long, sent long").collect())
    table = {}
    for r in trans:
        table.setdefault(r["_part"], {})[r["start"]] = (r["end"], r["sent"])
    plan, fill, done = {}, 0, 0
    for part in sorted(table):
        plan[part] = (fill, done)
        end, sent = table[part][fill]
        fill, done = int(end), done + int(sent)
    return ranged.select("_part", "table_id", "n_items").mapInPandas(
        _assign(min_items, plan), "table_id long, batch_no long")


def items_to_payloads(items: DataFrame, min_items: int = 200) -> DataFrame:
    """One row per request body: ``batch_no, n_tables, n_items, body`` (JSON ``{"items": [...]}``)."""
    batches = assign_batches(items, min_items)
    item = F.struct(*[F.col(f) for f in ITEM_FIELDS])
    keyed = items.join(batches, "table_id")
    per_batch = keyed.groupBy("batch_no").agg(
        F.countDistinct("table_id").cast("int").alias("n_tables"),
        F.count("*").cast("int").alias("n_items"),
        F.sort_array(F.collect_list(F.struct("namespace", "table_name", "table_id", "ordinal",
                                             item.alias("item")))).alias("_items"))
    body = F.to_json(F.struct(F.transform("_items", lambda x: x["item"]).alias("items")),
                     {"ignoreNullFields": "false"})
    return per_batch.select(F.col("batch_no").cast("int"), "n_tables", "n_items", body.alias("body"))
