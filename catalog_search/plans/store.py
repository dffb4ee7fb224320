"""Store upkeep jobs: checks, deletes, deduplication, re-embedding, crawl merges.

Jobs that change the store read it from the data folder and write to
``out_dir``, a fresh shared folder by default: those that only add rows write a
new version (see ``VersionedStore``), the others the whole new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.functions.embedding import DEFAULT_DIMS, DEFAULT_MODEL, HashedTokenEmbedder
from catalog_search.operators import catalog as cat
from catalog_search.operators import store_ops as so
from catalog_search.operators.sequence import number_rows
from catalog_search.sources.store import Store, max_text_id, write_store
from catalog_search.sources.tables import ITEM_FIELDS, materialize, new_output_dir, read_table
from catalog_search.sources.versions import VersionedStore

SEARCH_MODEL = "vecmodel-m64"
SEARCH_DIMS = 64


def _store(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "item_texts"), read_table(spark, data_dir, "item_vectors")


def _target(spark: SparkSession, out_dir: str | None, purpose: str) -> Store:
    return Store.at(out_dir or new_output_dir(spark, purpose))


def _appended_store(spark: SparkSession, data_dir: str, out_dir: str | None, purpose: str) -> VersionedStore:
    """A store that starts as the one in ``data_dir``, without copying it."""
    return VersionedStore.over(spark, out_dir or new_output_dir(spark, purpose), Store.in_data_dir(data_dir))


def attach_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, vectors = _store(spark, data_dir)
    return so.attach_texts(vectors, texts)


def vector_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, vectors = _store(spark, data_dir)
    return so.vector_violations(vectors, texts)


def orphan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, vectors = _store(spark, data_dir)
    return so.orphan_vectors(vectors, texts)


def unsearchable_texts(spark: SparkSession, data_dir: str, model: str = SEARCH_MODEL) -> DataFrame:
    texts, vectors = _store(spark, data_dir)
    return so.unsearchable_texts(texts, vectors, model)


def duplicate_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.duplicate_item_groups(read_table(spark, data_dir, "item_texts"))


def stale_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return so.stale_items(read_table(spark, data_dir, "item_texts"), read_table(spark, data_dir, "catalog_tables"))


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    texts, vectors = _store(spark, data_dir)
    return so.store_stats(texts, vectors)


def delete_items_cascade(spark: SparkSession, data_dir: str, catalog: str = "bank", namespace: str = "gold",
                         table_name: str = "customer_360_wide", out_dir: str | None = None) -> DataFrame:
    """Delete one table's items and their vectors; the rewritten store goes to ``out_dir``."""
    texts, vectors = _store(spark, data_dir)
    report = materialize(so.delete_table_items(texts, vectors, catalog, namespace, table_name))
    so.delete_texts(texts, vectors, report, _target(spark, out_dir, "delete"))
    return report


def dedupe_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    texts, vectors = _store(spark, data_dir)
    kept = materialize(so.dedupe(texts, vectors))
    ids = kept.select("text_id")
    removed = texts.select("text_id").join(ids, "text_id", "left_anti")
    write_store(texts.join(ids, "text_id", "left_semi"), vectors.join(removed, "text_id", "left_anti"),
                _target(spark, out_dir, "dedupe"))
    return kept


def purge_dropped_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    texts, vectors = _store(spark, data_dir)
    tables = read_table(spark, data_dir, "catalog_tables")
    report = materialize(so.purge_dropped_tables(texts, vectors, tables))
    so.delete_texts(texts, vectors, so.stale_items(texts, tables), _target(spark, out_dir, "purge"))
    return report


def stale_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored vectors whose text has changed since they were made, to embed only these again."""
    texts, vectors = _store(spark, data_dir)
    return so.stale_vectors(vectors, texts, read_table(spark, data_dir, "text_origins"),
                            read_table(spark, data_dir, "text_edits"))


def undo_ingest(spark: SparkSession, data_dir: str, producer: str = "extract-metadata",
                since: str = "2026-07-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Delete all that one producer's requests have stored since a time (UTC); the rest goes to ``out_dir``."""
    texts, vectors = _store(spark, data_dir)
    report, gone = so.undo_requests(texts, vectors, read_table(spark, data_dir, "text_origins"), producer, since)
    report = materialize(report)
    so.delete_texts(texts, vectors, gone, _target(spark, out_dir, "undo"))
    return report


def backfill_missing_vectors(spark: SparkSession, data_dir: str, model: str = SEARCH_MODEL,
                             dims: int = SEARCH_DIMS, embedder=None, out_dir: str | None = None) -> DataFrame:
    """New vectors of ``model`` for every text search under it cannot return.

    ``embedder`` must produce ``model`` vectors of length ``dims``; without
    one, the offline hashed-token embedder is used under that model's name,
    which keeps the job runnable without the hosted model.
    """
    texts, vectors = _store(spark, data_dir)
    embedder = embedder or HashedTokenEmbedder(dims, model)
    missing = so.unsearchable_texts(texts, vectors, model).select("text_id")
    new = materialize(embedder.embed(texts.join(missing, "text_id", "left_semi").select("text_id", "description"),
                                     "description").select("text_id", "model", "dims", "embedding"))
    _appended_store(spark, data_dir, out_dir, "backfill").commit(vectors=new)
    return new


def reembed_store(spark: SparkSession, data_dir: str, dims: int = DEFAULT_DIMS, model: str = DEFAULT_MODEL,
                  embedder=None, out_dir: str | None = None) -> DataFrame:
    """Replace every vector with one new vector per text from the new model."""
    texts, _ = _store(spark, data_dir)
    embedder = embedder or HashedTokenEmbedder(dims, model)
    target = _target(spark, out_dir, "reembed")
    new = embedder.embed(texts.select("text_id", "description"), "description").select(
        "text_id", "model", "dims", "embedding")
    # Written in full to the new store before it replaces the old one.
    write_store(texts, new, target)
    return target.vectors(spark)


def _fresh_items(spark: SparkSession, data_dir: str, catalog: str) -> DataFrame:
    return cat.extract_items(read_table(spark, data_dir, "catalog_tables"),
                             read_table(spark, data_dir, "catalog_namespaces"),
                             read_table(spark, data_dir, "describe_rows"), catalog)


def catalog_store_diff(spark: SparkSession, data_dir: str, catalog: str = "bank") -> DataFrame:
    texts = read_table(spark, data_dir, "item_texts")
    diff = so.store_diff(_fresh_items(spark, data_dir, catalog), texts, catalog)
    return (diff.filter(F.col("change").isNotNull())
            .select(*so.NATURAL_KEY, "change", "text_id"))


def _crawl_order(items: DataFrame) -> list[str]:
    return ["namespace", "table_name", "ordinal"]


def index_catalog(spark: SparkSession, data_dir: str, catalog: str = "bank", embedder=None,
                  out_dir: str | None = None) -> DataFrame:
    """Crawl one catalog and append its items as new texts and vectors after the stored keys."""
    embedder = embedder or HashedTokenEmbedder()
    out_dir = out_dir or new_output_dir(spark, "index")
    texts = read_table(spark, data_dir, "item_texts")
    tables = read_table(spark, data_dir, "catalog_tables")
    namespaces = read_table(spark, data_dir, "catalog_namespaces")
    rows = read_table(spark, data_dir, "describe_rows")
    items = cat.extract_items(tables, namespaces, rows, catalog)
    cat.crawl_failures(tables, namespaces, rows, catalog).write.mode("overwrite").parquet(f"{out_dir}/errors")
    keyed = number_rows(items, _crawl_order(items), max_text_id(texts), out_col="text_id")
    new = materialize(embedder.embed(keyed, "description"))
    _appended_store(spark, data_dir, out_dir, "index").commit(texts=new, vectors=new)
    tables_found = cat.list_tables(tables, namespaces, catalog).count()
    (new.agg(F.count("*").alias("items_ingested"))
     .select(F.lit(tables_found).cast("bigint").alias("tables_found"), "items_ingested")
     .write.mode("overwrite").parquet(f"{out_dir}/summary"))
    return new.select("text_id", *ITEM_FIELDS, "model", "dims")


def rebuild_store(spark: SparkSession, data_dir: str, catalog: str = "bank", embedder=None,
                  out_dir: str | None = None) -> DataFrame:
    """Replace the store with a fresh crawl, keys from 1 in crawl order."""
    embedder = embedder or HashedTokenEmbedder()
    items = _fresh_items(spark, data_dir, catalog)
    keyed = number_rows(items, _crawl_order(items), 0, out_col="text_id")
    new = materialize(embedder.embed(keyed, "description"))
    target = _target(spark, out_dir, "rebuild")
    write_store(new.select("text_id", *ITEM_FIELDS), new.select("text_id", "model", "dims", "embedding"), target)
    return new.select("text_id", *ITEM_FIELDS, "model", "dims")


def upsert_catalog_items(spark: SparkSession, data_dir: str, catalog: str = "bank", embedder=None,
                         out_dir: str | None = None) -> DataFrame:
    """Merge a fresh crawl into the store by natural key (see ``store_diff``).

    Unchanged keys keep their current text (other copies go), changed keys
    get one new text (all old copies go), new keys get one new text, removed
    keys lose all copies; deleted texts lose their vectors.  New keys
    continue after the largest stored key in crawl order.
    """
    texts, vectors = _store(spark, data_dir)
    fresh = _fresh_items(spark, data_dir, catalog)
    return so.upsert(fresh, texts, vectors, catalog, _target(spark, out_dir, "upsert"), embedder)
