"""Question validation and exact nearest-item search over the stored vectors.

Search follows the question service: Euclidean distance by default (cosine
on request), candidates restricted to vectors of the question's own model
and length that are finite and have a text, each text counted once at its
smallest distance, ties broken by ``text_id``.  Texts are joined after the
top-k cut, so only k rows per question carry item fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_search.functions.vectors import all_finite, cosine_distance, l2_distance, norm, vector_digest
from catalog_search.operators.knn_kernel import blocked_topk, merge_partial
from catalog_search.sources.tables import HIT_FIELDS, materialize

DEFAULT_TOP_K = 12


def distinct_asks(asks: DataFrame) -> DataFrame:
    """One row per ask_id (repeated log rows are exact copies of each other)."""
    return asks.dropDuplicates(["ask_id"])


def validate_questions(asks: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """``ask_id, effective_top_k, status`` with status 'ok' or the first problem found."""
    k = F.coalesce(F.col("top_k"), F.lit(default_k)).cast("int")
    status = (F.when(F.col("top_k") < 0, F.lit("negative_top_k"))
              .when(F.col("question").isNull(), F.lit("no_question"))
              .when(F.col("embedding").isNull() | F.col("model").isNull(), F.lit("no_embedding"))
              .otherwise(F.lit("ok")))
    # Before copies are removed, so that no vector is shuffled for its status.
    return distinct_asks(asks.select("ask_id", k.alias("effective_top_k"), status.alias("status")))


def answerable_questions(asks: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """Questions with status 'ok': ``ask_id, question, k, model, embedding``."""
    # Repeated log rows are exact copies, so filtering before removing them
    # is the same and shuffles less.
    return distinct_asks(answerable_rows(asks, default_k))


def answerable_rows(asks: DataFrame, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """``answerable_questions`` with repeated log rows, for steps that can do without their vectors first."""
    k = F.coalesce(F.col("top_k"), F.lit(default_k)).cast("int")
    ok = asks.filter((F.coalesce(F.col("top_k"), F.lit(0)) >= 0) & F.col("question").isNotNull()
                     & F.col("embedding").isNotNull() & F.col("model").isNotNull())
    return ok.select("ask_id", "question", k.alias("k"), "model", "embedding")


def _usable(vectors: DataFrame, metric: str) -> DataFrame:
    emb = F.col("embedding")
    usable = vectors.filter(F.col("model").isNotNull() & emb.isNotNull() & all_finite(emb))
    return usable.filter(norm(emb) > 0) if metric == "cosine" else usable


def by_digest(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``vectors`` as ``text_id, digest``, and the distinct vectors as ``digest, model, embedding``.

    Joins of the first part shuffle no vector; the second is as small as the vectors are few.
    """
    digest = vector_digest(F.col("model"), F.col("embedding")).alias("digest")
    return vectors.select("text_id", digest), vectors.select("model", "embedding").distinct().select(digest, "model", "embedding")


def search_candidates(vectors: DataFrame, texts: DataFrame, metric: str = "l2") -> DataFrame:
    """Vectors search may return: model and embedding set, finite, with an existing text.

    Exact copies are dropped; ``n`` is the vector's length.  For cosine, zero
    vectors (which have no direction) are dropped too.
    """
    owners, distinct = by_digest(_usable(vectors, metric))
    return owners.join(texts.select("text_id"), "text_id", "left_semi").distinct().join(distinct, "digest").select(
        "text_id", "model", "embedding", F.size("embedding").alias("n"))


def embedded_once(rows: DataFrame, text_col: str, embedder) -> DataFrame:
    """``rows`` with ``model, dims, embedding`` of a text column; each different text is embedded once."""
    digest = F.coalesce(F.sha2(text_col, 256), F.lit("")).alias("digest")
    vectors = materialize(embedder.embed(rows.select(text_col).distinct(), text_col).select(digest, "model", "dims", "embedding"))
    return rows.select("*", digest).join(vectors, "digest").drop("digest")


class Candidates:
    """The distinct vectors that search may return, each with the first of the texts that have it.

    Texts are matched by digests of their vectors, so that a vector itself is shuffled once,
    after its copies in a task have been removed.  Searches that share an object share this work.
    """

    def __init__(self, vectors: DataFrame, texts: DataFrame, metric: str = "l2"):
        self._owners, self._distinct = by_digest(_usable(vectors, metric))
        self._texts, self._n, self._found = texts.select("text_id"), 0, None

    def first(self, n: int) -> DataFrame:
        """``model, n, hash, embedding, text_ids``: with at least ``n`` of a vector's smallest keys, if it has as many."""
        if self._found is None or n > self._n:
            place = F.dense_rank().over(Window.partitionBy("digest").orderBy("text_id"))
            owners = (self._owners.join(self._texts, "text_id", "left_semi")
                      .withColumn("place", place).filter(F.col("place") <= F.lit(n))
                      .groupBy("digest").agg(F.sort_array(F.collect_set("text_id")).alias("text_ids")))
            self._found = materialize(self._distinct.join(owners, "digest").select(
                "model", F.size("embedding").alias("n"), F.xxhash64("embedding").alias("hash"), "embedding", "text_ids"))
            self._n = n
        return self._found


def shared_knn(asks: DataFrame, candidates: Candidates, metric: str = "l2", default_k: int = DEFAULT_TOP_K,
               **block_opts) -> tuple[DataFrame, DataFrame]:
    """The hits of all answerable questions, once for those that must have the same.

    Questions with equal vectors and the same ``k`` (a popular question asked many times) have
    the same hits.  Returns ``ask_id, leader`` for every question, where ``leader`` is the first
    such ask, and the hits of the leaders: ``ask_id, rank, text_id, distance``.
    """
    qs = answerable_rows(asks, default_k)
    if metric == "cosine":
        qs = qs.filter(norm(F.col("embedding")) > 0)
    # Leaders that differ in k alone share one search, for the largest k among them.
    same = Window.partitionBy("model", "embedding")
    leaders = materialize(qs.groupBy("model", "embedding", "k").agg(F.min("ask_id").alias("leader"))
                          .withColumn("qid", F.min("leader").over(same)).withColumn("most", F.max("k").over(same)))
    # Copies of a log row are removed after the vectors have been left behind.
    digest = vector_digest(F.col("model"), F.col("embedding")).alias("digest")
    owners = distinct_asks(qs.select("ask_id", "k", digest)).join(
        leaders.select("k", digest, "leader"), ["digest", "k"]).select("ask_id", "leader")
    queries = leaders.filter("leader = qid AND most > 0").select(
        "qid", F.col("most").alias("k"), "model", F.size("embedding").alias("n"), "embedding")
    most = queries.agg(F.max("k")).first()[0] or 0
    hits = blocked_topk(queries, candidates.first(most + 1), ["model", "n"], metric=metric, **block_opts)
    return owners, leaders.select("leader", "k", "qid").join(hits, "qid").filter(F.col("rank") <= F.col("k")).select(
        F.col("leader").alias("ask_id"), "rank", "text_id", "distance")


def for_every_ask(owners: DataFrame, shared: DataFrame) -> DataFrame:
    """Rows of leaders (in ``ask_id``), repeated for every question that a leader stands for."""
    return owners.join(shared.withColumnRenamed("ask_id", "leader"), "leader").drop("leader")


def knn(asks: DataFrame, vectors: DataFrame, texts: DataFrame, metric: str = "l2",
        default_k: int = DEFAULT_TOP_K, **block_opts) -> DataFrame:
    """``ask_id, rank, text_id, distance`` for every answerable question.

    Each question gets its own ``k`` (top_k, default 12; 0 gives no rows).
    """
    found = shared_knn(asks, Candidates(vectors, texts, metric), metric, default_k, **block_opts)
    return for_every_ask(*found).select("ask_id", "rank", "text_id", "distance")


def with_hit_fields(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the seven item fields a hit shows (after the top-k cut)."""
    return hits.join(texts.select("text_id", *HIT_FIELDS), "text_id")


def knn_one(asks: DataFrame, vectors: DataFrame, texts: DataFrame, ask_id: int, metric: str = "l2",
            default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """The rows of ``knn`` for one ask_id.

    Stored vectors stay where they are read: each is compared with the
    question's own, and only text keys and distances are shuffled.
    """
    one = answerable_questions(asks.filter(F.col("ask_id") == F.lit(ask_id)), default_k).filter(F.col("k") > 0).first()
    if one is None:
        return vectors.sparkSession.createDataFrame([], "ask_id bigint, rank int, text_id bigint, distance double")
    question = F.lit(one["embedding"]).cast("array<float>")
    emb = F.col("embedding")
    distance = cosine_distance(emb, question) if metric == "cosine" else l2_distance(emb, question)
    near = (vectors.filter((F.col("model") == one["model"]) & (F.size(emb) == len(one["embedding"])) & all_finite(emb))
            .select("text_id", distance.alias("distance")).filter(F.col("distance").isNotNull())
            .groupBy("text_id").agg(F.min("distance").alias("distance"))
            .join(texts.select("text_id"), "text_id", "left_semi")
            .orderBy("distance", "text_id").limit(one["k"]))
    rank = F.row_number().over(Window.orderBy("distance", "text_id"))  # k rows
    return near.select(F.lit(ask_id).cast("bigint").alias("ask_id"), rank.alias("rank"), "text_id", "distance")


def knn_single(asks: DataFrame, vectors: DataFrame, texts: DataFrame, ask_id: int, metric: str = "l2",
               default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """The one-request search: ``rank, text_id, distance`` and the hit fields for one ask_id."""
    hits = knn_one(asks, vectors, texts, ask_id, metric, default_k)
    return with_hit_fields(hits, texts).select("rank", "text_id", "distance", *HIT_FIELDS)


def similar_items(vectors: DataFrame, texts: DataFrame, model: str = "vecmodel-m64", k: int = DEFAULT_TOP_K,
                  **block_opts) -> DataFrame:
    """For each searchable text of ``model``, its ``k`` nearest other texts by Euclidean distance.

    Texts with equal vectors share one search for ``k`` + 1 texts, from which each leaves out itself.
    """
    emb = F.col("embedding")
    pts = materialize(vectors.filter((F.col("model") == F.lit(model)) & emb.isNotNull()
                                     & (F.size(emb) == F.col("dims")) & all_finite(emb))
                      .join(texts.select("text_id"), "text_id", "left_semi")
                      .select("text_id", "embedding", F.size(emb).alias("n"))
                      .dropDuplicates(["text_id", "embedding"]))
    reps = materialize(pts.select("n", "embedding").distinct().withColumn("qid", F.monotonically_increasing_id()))
    hits = blocked_topk(reps.withColumn("k", F.lit(k + 1)), pts, ["n"], metric="l2", **block_opts)
    others = (pts.select("text_id", "n", "embedding").join(reps, ["n", "embedding"])
              .select("qid", F.col("text_id").alias("owner")).join(hits, "qid").filter("owner != text_id"))
    # A text with several vectors takes the nearest over all of them.
    near = merge_partial(others.select(F.col("owner").alias("qid"), "text_id", "distance"), k, k)
    return near.select(F.col("qid").alias("text_id"), "rank", F.col("text_id").alias("neighbor_id"), "distance")
