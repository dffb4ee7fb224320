"""The ingest service as batch jobs over tables of request bodies.

A request is accepted or rejected whole.  Items of accepted requests get new
text keys in arrival order (payload_id, then position), continuing after the
largest stored key, and one vector each from the configured embedder.  Texts
are written before vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.functions.embedding import HashedTokenEmbedder
from catalog_search.operators.sequence import number_rows
from catalog_search.sources.payloads import elements, item_problem, item_rows, parsed, payload_status, rejection
from catalog_search.sources.store import Store, max_text_id, write_texts, write_vectors
from catalog_search.sources.tables import ITEM_FIELDS, materialize


def read_ingest_payloads(payloads: DataFrame) -> DataFrame:
    """One row per object element of each well-formed items array (payloads sent twice read twice)."""
    return item_rows(elements(parsed(payloads)).where("item.is_object"))


def payload_rejections(payloads: DataFrame) -> DataFrame:
    """Payloads rejected whole, with the first reason that applies."""
    return payload_status(payloads).filter(F.col("reason").isNotNull()).select("payload_id", "reason")


def validate_items(payloads: DataFrame) -> DataFrame:
    """Every element of every items array, with ``valid`` and the first failing ``reason``."""
    return (elements(parsed(payloads))
            .select("payload_id", "item_no", item_problem(F.col("item")).alias("reason"))
            .select("payload_id", "item_no", F.col("reason").isNull().alias("valid"), "reason"))


def ingest_summary(payloads: DataFrame) -> DataFrame:
    """The service's answer per request: ``ok`` and the number of items stored."""
    st = payload_status(payloads)
    return st.select("payload_id", F.col("reason").isNull().alias("ok"), F.col("n_items").alias("count"))


def accepted_items(payloads: DataFrame) -> DataFrame:
    """Items of accepted payloads (all elements of an accepted payload are valid objects)."""
    return item_rows(elements(parsed(payloads).where(rejection().isNull())))


def assign_text_ids(items: DataFrame, stored_texts: DataFrame | None = None, start_after: int | None = None) -> DataFrame:
    """``text_id`` = M + n for the n-th item by (payload_id, item_no); M the largest stored key."""
    if start_after is None:
        start_after = max_text_id(stored_texts) if stored_texts is not None else 0
    return number_rows(items, ["payload_id", "item_no"], start_after, out_col="text_id")


def duplicate_payloads(payloads: DataFrame, spread: int = 16) -> DataFrame:
    """Payloads whose exact body was already received under a smaller payload_id.

    Bodies are compared by digest, so no body text is shuffled.  The copies of
    one body are spread over ``spread`` tasks, since some (``{}``) recur often.
    """
    bodies = payloads.where("body IS NOT NULL").select("payload_id", F.sha2("body", 256).alias("digest"))
    first = (bodies.groupBy("digest").agg(F.min("payload_id").alias("first_payload_id"),
                                          F.max("payload_id").alias("last"))
             .where("first_payload_id < last")
             .select("digest", "first_payload_id", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part")))
    return (bodies.withColumn("part", F.pmod(F.xxhash64("payload_id"), F.lit(spread)).cast("int"))
            .join(first, ["digest", "part"])
            .where("payload_id > first_payload_id")
            .select("payload_id", "first_payload_id"))


def ingest(payloads: DataFrame, stored_texts: DataFrame, target: Store, embedder=None,
           rejected_path: str | None = None) -> DataFrame:
    """Append the items of accepted payloads to ``target`` as texts, then their vectors.

    Returns the appended rows (``text_id, payload_id, item_no``, the eight
    fields, ``model, dims``), read back from the checkpointed frame that was
    written.  Rejected payloads are written to ``rejected_path`` with their
    reason when it is given.
    """
    embedder = embedder or HashedTokenEmbedder()
    if rejected_path:
        payload_rejections(payloads).write.mode("append").parquet(rejected_path)
    keyed = assign_text_ids(accepted_items(payloads), stored_texts)
    embedded = materialize(embedder.embed(keyed, "description"))
    write_texts(embedded.select("text_id", *ITEM_FIELDS), target.texts_path, mode="append")
    write_vectors(embedded.select("text_id", "model", "dims", "embedding"), target.vectors_path, mode="append")
    return embedded.select("text_id", "payload_id", "item_no", *ITEM_FIELDS, "model", "dims")
