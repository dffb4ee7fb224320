"""Checks and rewrites of the item store.

The store has no constraints of its own (Parquet keeps nulls and duplicate
keys), so its rules are checked here as queries, and deletes are rewrites:
each job writes the surviving rows to a new store location, texts first.
Per-key facts come from single aggregations on ``text_id``; nothing is
collected per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.functions.embedding import HashedTokenEmbedder
from catalog_search.functions.vectors import all_finite, usable_vector
from catalog_search.operators.sequence import number_rows
from catalog_search.sources.store import Store, max_text_id, write_store, write_texts, write_vectors
from catalog_search.sources.tables import ITEM_FIELDS, at_or_after, materialize

CRAWLER_SOURCES = ("describe", "describe_extended")
NATURAL_KEY = ["catalog", "namespace", "table_name", "obj_type", "column_name"]


def attach_texts(vectors: DataFrame, texts: DataFrame) -> DataFrame:
    """Vectors joined to their texts: one row per vector that has a text."""
    return (vectors.select("text_id", "model").join(texts, "text_id")
            .select("text_id", "model", *ITEM_FIELDS[:-1]))


def vector_violations(vectors: DataFrame, texts: DataFrame) -> DataFrame:
    """Every (text_id, violation) of the vector table's constraints, each once."""
    emb = F.col("embedding")
    per_key = vectors.groupBy("text_id").agg(
        F.count("*").alias("n"),
        F.max(F.col("model").isNull().cast("int")).alias("null_model"),
        F.max(emb.isNull().cast("int")).alias("null_embedding"),
        F.max((emb.isNotNull() & (F.size(emb) != F.col("dims"))).cast("int")).alias("wrong_length"),
        F.max((emb.isNotNull() & ~all_finite(emb)).cast("int")).alias("not_finite"))
    known = texts.select("text_id").withColumn("has_text", F.lit(1))
    flagged = per_key.join(known, "text_id", "left")
    checks = F.array(
        F.when(F.col("n") > 1, F.lit("duplicate_key")),
        F.when(F.col("null_model") == 1, F.lit("null_model")),
        F.when(F.col("null_embedding") == 1, F.lit("null_embedding")),
        F.when(F.col("wrong_length") == 1, F.lit("wrong_length")),
        F.when(F.col("not_finite") == 1, F.lit("not_finite")),
        F.when(F.col("has_text").isNull(), F.lit("orphan")))
    return (flagged.select("text_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("violation")))


def orphan_vectors(vectors: DataFrame, texts: DataFrame) -> DataFrame:
    """Vector keys with no text, with their number of vector rows."""
    return (vectors.groupBy("text_id").agg(F.count("*").alias("n_rows"))
            .join(texts.select("text_id"), "text_id", "left_anti"))


def unsearchable_texts(texts: DataFrame, vectors: DataFrame, model: str = "vecmodel-m64") -> DataFrame:
    """Texts with no usable vector of ``model``: 'no_vector', 'other_model' or 'invalid_vector'."""
    per_key = vectors.groupBy("text_id").agg(
        F.count("*").alias("n"),
        F.max(F.coalesce(F.col("model") == F.lit(model), F.lit(False)).cast("int")).alias("has_model"),
        F.max(usable_vector(F.col("model"), F.col("embedding"), F.col("dims"), model).cast("int")).alias("usable"))
    reason = (F.when(F.col("n").isNull(), F.lit("no_vector"))
              .when(F.col("has_model") == 0, F.lit("other_model"))
              .when(F.col("usable") == 0, F.lit("invalid_vector")))
    return (texts.select("text_id").join(per_key, "text_id", "left")
            .select("text_id", reason.alias("reason")).filter(F.col("reason").isNotNull()))


def vector_counts(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("text_id").agg(F.count("*").alias("n_vectors"))


def delete_texts(texts: DataFrame, vectors: DataFrame, deleted_ids: DataFrame, target: Store | None = None):
    """Remove the given text keys and all their vectors; write the rest to ``target``.

    Returns ``(remaining_texts, remaining_vectors)``.
    """
    ids = deleted_ids.select("text_id").distinct()
    kept_t = texts.join(ids, "text_id", "left_anti")
    kept_v = vectors.join(ids, "text_id", "left_anti")
    if target is not None:
        write_store(kept_t, kept_v, target)
    return kept_t, kept_v


def delete_table_items(texts: DataFrame, vectors: DataFrame, catalog: str, namespace: str, table_name: str,
                       target: Store | None = None) -> DataFrame:
    """Delete the items of one table and their vectors; one row per deleted text."""
    gone = texts.filter((F.col("catalog") == F.lit(catalog)) & (F.col("namespace") == F.lit(namespace))
                        & (F.col("table_name") == F.lit(table_name))).select("text_id")
    report = (gone.join(vector_counts(vectors), "text_id", "left")
              .select("text_id", F.coalesce("n_vectors", F.lit(0)).cast("bigint").alias("vectors_deleted")))
    delete_texts(texts, vectors, gone, target)
    return report


def duplicate_groups(texts: DataFrame) -> DataFrame:
    """Groups of identical items (all eight fields equal, null equal to null)."""
    return (texts.groupBy(*ITEM_FIELDS)
            .agg(F.min("text_id").alias("keep_text_id"), F.count("*").alias("n_copies")))


def duplicate_item_groups(texts: DataFrame) -> DataFrame:
    return duplicate_groups(texts).filter(F.col("n_copies") > 1).select("keep_text_id", "n_copies")


def dedupe(texts: DataFrame, vectors: DataFrame, target: Store | None = None) -> DataFrame:
    """Keep the smallest text_id of each group of identical items; drop the vectors of the others."""
    groups = duplicate_groups(texts)
    kept = groups.select(F.col("keep_text_id").alias("text_id"),
                         (F.col("n_copies") - 1).cast("bigint").alias("n_removed"))
    if target is not None:
        ids = kept.select("text_id")
        removed = texts.select("text_id").join(ids, "text_id", "left_anti")
        write_store(texts.join(ids, "text_id", "left_semi"), vectors.join(removed, "text_id", "left_anti"), target)
    return kept


def crawler_items(texts: DataFrame) -> DataFrame:
    return texts.filter(F.col("source_ref").isin(*CRAWLER_SOURCES))


def stale_items(texts: DataFrame, tables: DataFrame) -> DataFrame:
    """Crawler items whose (catalog, namespace, table_name) is no longer a listed table."""
    live = tables.filter(~F.col("is_temporary")).select("catalog", "namespace", "table_name")
    return (crawler_items(texts)
            .filter(F.col("catalog").isNotNull() & F.col("namespace").isNotNull() & F.col("table_name").isNotNull())
            .join(live, ["catalog", "namespace", "table_name"], "left_anti")
            .select("text_id", "catalog", "namespace", "table_name"))


def purge_dropped_tables(texts: DataFrame, vectors: DataFrame, tables: DataFrame,
                         target: Store | None = None) -> DataFrame:
    """Delete stale items and their vectors; one row per dropped table with counts."""
    stale = stale_items(texts, tables)
    per_text = stale.join(vector_counts(vectors), "text_id", "left")
    report = (per_text.groupBy("catalog", "namespace", "table_name")
              .agg(F.count("*").alias("texts_deleted"),
                   F.coalesce(F.sum("n_vectors"), F.lit(0)).cast("bigint").alias("vectors_deleted")))
    delete_texts(texts, vectors, stale, target)
    return report


def stale_vectors(vectors: DataFrame, texts: DataFrame, origins: DataFrame, edits: DataFrame) -> DataFrame:
    """Vectors (text_id, model) made from another description than the text has now, with ``embedded_at``.

    The first edit after a text was embedded tells what its vectors were made
    from.  Edits undone since, or of other fields, leave a vector up to date.
    """
    embedded = origins.select("text_id", "embedded_at")
    # A text edited over and over is reduced in parts before its edits meet.
    later = (edits.join(embedded, "text_id").filter(F.col("edited_at") > F.col("embedded_at"))
             .withColumn("part", F.pmod("edit_id", F.lit(64))).repartition("text_id", "part"))
    first = F.min(F.struct("edited_at", "edit_id", "old_description", "embedded_at"))
    source = (later.groupBy("text_id", "part").agg(first.alias("e"))
              .groupBy("text_id").agg(F.min("e").alias("e")))
    stale = (source.join(texts.select("text_id", "description"), "text_id")
             .filter(~F.col("e.old_description").eqNullSafe(F.col("description")))
             .select("text_id", F.col("e.embedded_at").alias("embedded_at")))
    return (vectors.select("text_id", "model").join(stale, "text_id").distinct()
            .select("text_id", "model", "embedded_at"))


def undo_requests(texts: DataFrame, vectors: DataFrame, origins: DataFrame, producer: str, since: str):
    """What the ingest requests of ``producer`` stored at or after ``since`` (UTC).

    Returns ``(report, text_ids)``: one row per request with the numbers of
    texts and vectors still stored, and the keys to delete.
    """
    late = (F.col("producer") == F.lit(producer)) & at_or_after(origins, "stored_at", since)
    requests = origins.filter(late).select("request_id").distinct()
    gone = origins.join(requests, "request_id", "left_semi").select("request_id", "text_id").distinct()
    n_texts = texts.groupBy("text_id").agg(F.count("*").alias("n_texts"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    report = (gone.join(n_texts, "text_id", "left").join(vector_counts(vectors), "text_id", "left")
              .groupBy("request_id").agg(total("n_texts").alias("texts_deleted"),
                                         total("n_vectors").alias("vectors_deleted")))
    return report, gone.select("text_id")


def store_stats(texts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per exact obj_type: texts, texts with any vector row, distinct non-null descriptions."""
    has_vec = vectors.select("text_id").distinct().withColumn("_v", F.lit(1))
    return (texts.join(has_vec, "text_id", "left")
            .groupBy("obj_type")
            .agg(F.count("*").alias("n_texts"),
                 F.count("_v").alias("n_with_vector"),
                 F.countDistinct("description").alias("n_descriptions")))


def current_crawler_items(texts: DataFrame, catalog: str) -> DataFrame:
    """Per natural key of the stored crawler items of ``catalog``: the copy with the largest text_id."""
    stored = (crawler_items(texts)
              .filter((F.col("catalog") == F.lit(catalog)) & F.col("obj_type").isin("table", "column")))
    return (stored.groupBy(*NATURAL_KEY)
            .agg(F.max("text_id").alias("text_id"),
                 F.max_by(F.struct("description", "data_type"), "text_id").alias("_cur"))
            .select(*NATURAL_KEY, "text_id", F.col("_cur.description").alias("description"),
                    F.col("_cur.data_type").alias("data_type")))


def store_diff(fresh: DataFrame, texts: DataFrame, catalog: str) -> DataFrame:
    """Fresh crawl versus stored crawler items, per natural key: added, removed, changed.

    Columns: the key, ``change`` (null when unchanged), the current stored
    ``text_id`` and the fresh item's ``ordinal`` and ``table_id``.
    """
    cur = current_crawler_items(texts, catalog)
    f = fresh.select(*NATURAL_KEY, "table_id", "ordinal",
                     F.col("description").alias("f_description"), F.col("data_type").alias("f_data_type"))
    cond = [f[k].eqNullSafe(cur[k]) for k in NATURAL_KEY]
    joined = f.join(cur, cond, "full_outer")
    key_cols = [F.coalesce(f[k], cur[k]).alias(k) for k in NATURAL_KEY]
    change = (F.when(cur["text_id"].isNull(), F.lit("added"))
              .when(f["ordinal"].isNull(), F.lit("removed"))
              .when(~f["f_description"].eqNullSafe(cur["description"]) | ~f["f_data_type"].eqNullSafe(cur["data_type"]),
                    F.lit("changed")))
    return joined.select(*key_cols, change.alias("change"), cur["text_id"].alias("text_id"),
                         f["ordinal"].alias("ordinal"), f["table_id"].alias("table_id"))


def upsert(fresh: DataFrame, texts: DataFrame, vectors: DataFrame, catalog: str, target: Store,
           embedder=None) -> DataFrame:
    """Merge a fresh crawl into the store by natural key and write the merged store to ``target``.

    Unchanged keys keep their current text (other copies go), changed keys
    get one new text (all old copies go), new keys get one new text, removed
    keys lose all copies; deleted texts lose their vectors and new texts get
    one vector each.  New keys continue after the largest stored key in
    (namespace, table_name, ordinal) order.  Returns one row per fresh item
    with its ``text_id`` and ``status`` ('kept', 'updated', 'inserted').
    """
    embedder = embedder or HashedTokenEmbedder()
    diff = materialize(store_diff(fresh, texts, catalog))
    kept_ids = diff.filter(F.col("change").isNull() & F.col("ordinal").isNotNull()).select("text_id")
    new_keys = diff.filter(F.col("change").isin("added", "changed")).select("table_id", "ordinal", "change")
    new_items = fresh.join(new_keys, ["table_id", "ordinal"])
    keyed = number_rows(new_items, ["namespace", "table_name", "ordinal"], max_text_id(texts), out_col="text_id")
    new = materialize(embedder.embed(keyed, "description"))
    crawler = (crawler_items(texts)
               .filter((F.col("catalog") == F.lit(catalog)) & F.col("obj_type").isin("table", "column")))
    dropped = crawler.select("text_id").join(kept_ids, "text_id", "left_anti")
    surviving_t = texts.join(dropped, "text_id", "left_anti")
    surviving_v = vectors.join(dropped, "text_id", "left_anti")
    write_texts(surviving_t.select("text_id", *ITEM_FIELDS).unionByName(new.select("text_id", *ITEM_FIELDS)),
                target.texts_path)
    write_vectors(surviving_v.select("text_id", "model", "dims", "embedding")
                  .unionByName(new.select("text_id", "model", "dims", "embedding")), target.vectors_path)
    kept = (diff.filter(F.col("change").isNull() & F.col("ordinal").isNotNull())
            .select("catalog", "namespace", "table_name", "ordinal", "text_id", F.lit("kept").alias("status")))
    added = new.select("catalog", "namespace", "table_name", "ordinal", "text_id",
                       F.when(F.col("change") == "changed", "updated").otherwise("inserted").alias("status"))
    return kept.unionByName(added).select("catalog", "namespace", "table_name",
                                          F.col("ordinal").cast("int"), "text_id", "status")
