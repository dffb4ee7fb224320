"""Question jobs: from logged questions to answers with references."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.functions.embedding import HashedTokenEmbedder
from catalog_search.functions.render import DEFAULT_INSTRUCTIONS, NO_MATCH_TEXT, item_context_line, qualified_name
from catalog_search.operators import answer as ans
from catalog_search.operators import catalog as cat
from catalog_search.operators import search as srch
from catalog_search.plans.search import first_answerable_ask
from catalog_search.plans.store import rebuild_store
from catalog_search.sources.store import Store
from catalog_search.sources.tables import materialize, new_output_dir, read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "asks"), read_table(spark, data_dir, "item_vectors"),
            read_table(spark, data_dir, "item_texts"))


def table_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return ans.table_intent(read_table(spark, data_dir, "asks"))


def qualified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "item_texts")
    return t.select("text_id", qualified_name(F.col("catalog"), F.col("namespace"), F.col("table_name"),
                                              F.col("column_name"), F.col("obj_type")).alias("qualified_name"))


def context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "item_texts")
    return t.select("text_id", item_context_line().alias("line"))


def _shared_hits(spark: SparkSession, data_dir: str):
    asks, vectors, texts = _inputs(spark, data_dir)
    return asks, texts, *srch.shared_knn(asks, srch.Candidates(vectors, texts))


def tables_first(spark: SparkSession, data_dir: str) -> DataFrame:
    _, texts, owners, hits = _shared_hits(spark, data_dir)
    ordered = ans.tables_first(hits, texts).select("ask_id", "position", "rank", "text_id", "obj_type")
    return srch.for_every_ask(owners, ordered)


def build_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, texts, owners, hits = _shared_hits(spark, data_dir)
    return srch.for_every_ask(owners, ans.shared_contexts(hits, texts, owners).select("ask_id", "context", "n_refs"))


def _prompts(spark: SparkSession, data_dir: str, instructions=DEFAULT_INSTRUCTIONS) -> DataFrame:
    asks, texts, owners, hits = _shared_hits(spark, data_dir)
    return ans.prompts(ans.shared_contexts(hits, texts, owners), asks, instructions, owners)


def build_prompts(spark: SparkSession, data_dir: str, instructions=DEFAULT_INSTRUCTIONS) -> DataFrame:
    return _prompts(spark, data_dir, instructions).select("ask_id", "prompt")


def generate_answers(spark: SparkSession, data_dir: str, no_match: str = NO_MATCH_TEXT, generator=None) -> DataFrame:
    generator = generator or ans.FirstLineGenerator(no_match)
    return generator.generate(_prompts(spark, data_dir)).select("ask_id", "answer")


def answer_questions(spark: SparkSession, data_dir: str, generator=None, out_dir: str | None = None) -> DataFrame:
    """Answer every logged question; the answers are written to ``out_dir``/answers and read back."""
    asks, texts, owners, hits = _shared_hits(spark, data_dir)
    out = os.path.join(out_dir or new_output_dir(spark, "answers"), "answers")
    ans.answer(asks, hits, texts, generator, owners=owners).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def hot_questions(spark: SparkSession, data_dir: str, model: str = "vecmodel-m64", generator=None) -> DataFrame:
    """Every question text by how often it is asked, with an answer and its tables, to cache answers."""
    asks, vectors, texts = _inputs(spark, data_dir)
    ranked = materialize(ans.question_counts(asks, model))
    # Kept, since search and answers read them several times: one shuffle of the questions' vectors.
    chosen = materialize(asks.join(ranked.select("ask_id"), "ask_id", "left_semi").withColumn("top_k", F.lit(srch.DEFAULT_TOP_K)))
    answers = ans.answer(chosen, srch.knn(chosen, vectors, texts, "l2"), texts, generator).select(
        "ask_id", "answer", ans.hit_tables("references").alias("hit_tables"))
    return ranked.join(answers, "ask_id", "left").select(
        "rank", "question", "n_asks", "ask_id", "answer",
        F.coalesce("hit_tables", F.array().cast("array<string>")).alias("hit_tables"))


def answer_one_question(spark: SparkSession, data_dir: str, ask_id: int | None = None, generator=None) -> DataFrame:
    """The single-request path for ``ask_id`` (default: the first answerable ask)."""
    asks, vectors, texts = _inputs(spark, data_dir)
    if ask_id is None:
        ask_id = first_answerable_ask(asks)
    one = asks.filter(F.col("ask_id") == F.lit(ask_id))
    hits = srch.knn_one(one, vectors, texts, ask_id)
    return ans.answer(one, hits, texts, generator)


def table_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, texts, owners, hits = _shared_hits(spark, data_dir)
    return ans.table_hit_counts(hits, texts, owners)


def ask_catalog(spark: SparkSession, data_dir: str, catalog: str = "bank", embedder=None, generator=None,
                out_dir: str | None = None) -> DataFrame:
    """The whole service in one run: crawl a catalog into a fresh store and answer every question from it.

    Items and questions are embedded by the same embedder, so every question with a text is
    answered.  Distances are compared after rounding to 6 decimals.  ``out_dir`` receives the store,
    the tables that could not be described (``errors``) and the ``answers``.
    """
    out_dir = out_dir or new_output_dir(spark, "ask-catalog")
    embedder = embedder or HashedTokenEmbedder()
    cat.crawl_failures(*[read_table(spark, data_dir, t) for t in ("catalog_tables", "catalog_namespaces", "describe_rows")],
                       catalog).write.parquet(os.path.join(out_dir, "errors"))
    rebuild_store(spark, data_dir, catalog, embedder, os.path.join(out_dir, "store"))
    store = Store.at(os.path.join(out_dir, "store"))
    asks = srch.embedded_once(srch.distinct_asks(read_table(spark, data_dir, "asks").drop("model", "embedding")), "question", embedder)
    owners, hits = srch.shared_knn(asks, srch.Candidates(store.vectors(spark), store.texts(spark)), decimals=6)
    ans.answer(asks, hits, store.texts(spark), generator, owners=owners).write.parquet(os.path.join(out_dir, "answers"))
    return spark.read.parquet(os.path.join(out_dir, "answers"))
