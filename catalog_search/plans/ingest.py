"""Ingest jobs: read request bodies, validate, key, embed and append to the store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.functions.embedding import DEFAULT_DIMS, DEFAULT_MODEL, HashedTokenEmbedder
from catalog_search.operators import ingest as ing
from catalog_search.operators.search import distinct_asks
from catalog_search.sources.store import Store, max_text_id
from catalog_search.sources.tables import ITEM_FIELDS, materialize, new_output_dir, read_table, utc_month
from catalog_search.sources.vector_cache import CachedEmbedder
from catalog_search.sources.versions import VersionedStore


def read_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.read_ingest_payloads(read_table(spark, data_dir, "ingest_payloads"))


def payload_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.payload_rejections(read_table(spark, data_dir, "ingest_payloads"))


def validate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.validate_items(read_table(spark, data_dir, "ingest_payloads"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.ingest_summary(read_table(spark, data_dir, "ingest_payloads"))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.duplicate_payloads(read_table(spark, data_dir, "ingest_payloads"))


def assign_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys for the items of accepted payloads, continuing after the stored keys."""
    payloads = read_table(spark, data_dir, "ingest_payloads")
    keyed = ing.assign_text_ids(ing.accepted_items(payloads), read_table(spark, data_dir, "item_texts"))
    return keyed.select("payload_id", "item_no", "text_id")


def embed_texts(spark: SparkSession, data_dir: str, dims: int = DEFAULT_DIMS, model: str = DEFAULT_MODEL) -> DataFrame:
    """Default offline embedding of every stored description."""
    texts = read_table(spark, data_dir, "item_texts")
    return HashedTokenEmbedder(dims, model).embed(texts.select("text_id", "description"), "description").select(
        "text_id", "model", "dims", "embedding")


def embed_questions(spark: SparkSession, data_dir: str, dims: int = DEFAULT_DIMS, model: str = DEFAULT_MODEL) -> DataFrame:
    """Default offline embedding of every logged question (one row per ask_id)."""
    asks = distinct_asks(read_table(spark, data_dir, "asks")).select("ask_id", "question")
    return HashedTokenEmbedder(dims, model).embed(asks, "question").select("ask_id", "model", "dims", "embedding")


def embed_requests(spark: SparkSession, data_dir: str, embedder=None, cache_dir: str | None = None) -> DataFrame:
    """Vectors for the items of all accepted requests, without embedding a description again that the store has.

    The cache in ``cache_dir`` first takes in the stored descriptions.  With the folder of an
    earlier run, the model only sees descriptions that are new since.  ``reused`` tells which
    items needed no model.
    """
    cached = CachedEmbedder(embedder or HashedTokenEmbedder(), cache_dir or new_output_dir(spark, "vector-cache"))
    cached.embed(read_table(spark, data_dir, "item_texts").select("description"), "description")
    items = ing.accepted_items(read_table(spark, data_dir, "ingest_payloads"))
    return cached.embed(items, "description", reused_col="reused").select(
        "payload_id", "item_no", "model", "dims", "embedding", "reused")


def ingest_items(spark: SparkSession, data_dir: str, embedder=None, out_dir: str | None = None) -> DataFrame:
    """The ingest job over the logged request bodies.

    ``out_dir``, a fresh shared folder by default, becomes a ``VersionedStore`` over the
    stored tables; the job writes only the appended texts and vectors to it, and beside
    them the rejected payloads with their reason and a summary.  Returns the appended rows.
    """
    out_dir = out_dir or new_output_dir(spark, "ingest")
    store = VersionedStore.over(spark, out_dir, Store.in_data_dir(data_dir))
    payloads = read_table(spark, data_dir, "ingest_payloads")
    ing.payload_rejections(payloads).write.parquet(f"{out_dir}/rejected_payloads.parquet")
    keyed = ing.assign_text_ids(ing.accepted_items(payloads), store.texts())
    new = materialize((embedder or HashedTokenEmbedder()).embed(keyed, "description"))
    store.commit(texts=new, vectors=new)
    ing.ingest_summary(payloads).write.parquet(f"{out_dir}/ingest_summary.parquet")
    return new.select("text_id", "payload_id", "item_no", *ITEM_FIELDS, "model", "dims")


def versioned_ingest(spark: SparkSession, data_dir: str, embedder=None, out_dir: str | None = None) -> DataFrame:
    """Load the logged request bodies month by month (UTC), and describe the store as it was after every run.

    Each month with items makes one version of the store in ``out_dir``; earlier versions stay
    readable.  Keys continue from run to run, within a run in order of payload and item.
    """
    out_dir = out_dir or new_output_dir(spark, "monthly-ingest")
    store = VersionedStore.over(spark, out_dir, Store.in_data_dir(data_dir))
    payloads = read_table(spark, data_dir, "ingest_payloads")
    ing.payload_rejections(payloads).write.parquet(f"{out_dir}/rejected_payloads.parquet")
    months = payloads.select("payload_id", utc_month(payloads, "received_at").alias("month"))
    items = materialize((embedder or HashedTokenEmbedder()).embed(
        ing.accepted_items(payloads).join(months, "payload_id"), "description"))
    runs, last = [(0, None, 0)], max_text_id(store.texts())
    for month, n in items.groupBy("month").count().orderBy("month").collect():
        new = ing.assign_text_ids(items.where(F.col("month") == month), start_after=last)
        runs.append((store.commit(texts=new, vectors=new), month, n))
        last += n
    # One version at a time, so that no plan spans the files of all versions.
    described = [_described(store, *run) for run in runs]
    return spark.createDataFrame([version.first() for version in described], described[0].schema)


def _described(store: VersionedStore, version: int, month: date | None, n_new: int) -> DataFrame:
    """One row about the store as it was in ``version``."""
    texts = store.texts(version).agg(F.max("text_id").alias("max_text_id"), F.count("*").alias("n_texts"),
                                     F.countDistinct("description").alias("n_descriptions"))
    return texts.crossJoin(store.vectors(version).agg(F.count("*").alias("n_vectors"))).select(
        F.lit(version).alias("version"), F.lit(month).cast("date").alias("month"), F.lit(n_new).cast("bigint").alias("n_new"),
        "max_text_id", "n_texts", "n_vectors", "n_descriptions")
