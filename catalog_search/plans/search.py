"""Search jobs over the logged questions and the stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.operators import search as srch
from catalog_search.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "asks"), read_table(spark, data_dir, "item_vectors"),
            read_table(spark, data_dir, "item_texts"))


def validate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return srch.validate_questions(read_table(spark, data_dir, "asks"))


def knn_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean top-k for every answerable question."""
    asks, vectors, texts = _inputs(spark, data_dir)
    return (srch.knn(asks, vectors, texts, "l2")).select("ask_id", "rank", "text_id", "distance")


def knn_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine top-k for every answerable question."""
    asks, vectors, texts = _inputs(spark, data_dir)
    return (srch.knn(asks, vectors, texts, "cosine")).select("ask_id", "rank", "text_id", "distance")


def first_answerable_ask(asks: DataFrame) -> int | None:
    """The smallest ask_id whose question can be answered with at least one result."""
    row = srch.answerable_questions(asks).filter(F.col("k") > 0).agg(F.min("ask_id")).first()
    return None if row is None else row[0]


def knn_single(spark: SparkSession, data_dir: str, ask_id: int | None = None) -> DataFrame:
    """The one-request search for ``ask_id`` (default: the first answerable ask)."""
    asks, vectors, texts = _inputs(spark, data_dir)
    if ask_id is None:
        ask_id = first_answerable_ask(asks)
    return (srch.knn_single(asks, vectors, texts, ask_id))


def similar_items(spark: SparkSession, data_dir: str, model: str = "vecmodel-m64", k: int = 12) -> DataFrame:
    _, vectors, texts = _inputs(spark, data_dir)
    return (srch.similar_items(vectors, texts, model, k))
