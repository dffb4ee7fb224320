"""The item store: a text table and a vector table, both Parquet.

``item_texts`` holds ``text_id`` plus the eight item fields; ``item_vectors``
holds ``text_id, model, dims, embedding``.  Writes follow the store's rule of
texts first, vectors last: search starts from the vectors, so a job that
fails before the vector write leaves nothing half-searchable.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.sources.tables import ITEM_FIELDS, TEXTS_SCHEMA, VECTORS_SCHEMA, read_table


@dataclass(frozen=True)
class Store:
    """Locations of the two store tables."""

    texts_path: str
    vectors_path: str

    @classmethod
    def at(cls, root: str) -> "Store":
        return cls(os.path.join(root, "item_texts.parquet"), os.path.join(root, "item_vectors.parquet"))

    @classmethod
    def in_data_dir(cls, data_dir: str) -> "Store":
        return cls.at(data_dir)

    def texts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TEXTS_SCHEMA).parquet(self.texts_path)

    def vectors(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(VECTORS_SCHEMA).parquet(self.vectors_path)


def load_store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored texts and vectors of a data folder."""
    return read_table(spark, data_dir, "item_texts"), read_table(spark, data_dir, "item_vectors")


def text_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("text_id").cast("bigint"), *[F.col(f).cast("string") for f in ITEM_FIELDS])


def vector_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("text_id").cast("bigint"), F.col("model").cast("string"),
                     F.col("dims").cast("int"), F.col("embedding").cast("array<float>"))


def write_texts(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    text_columns(df).write.mode(mode).parquet(path)


def write_vectors(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    vector_columns(df).write.mode(mode).parquet(path)


def write_store(texts: DataFrame, vectors: DataFrame, store: Store, mode: str = "overwrite") -> Store:
    """Write texts, then vectors (both complete before the next starts)."""
    write_texts(texts, store.texts_path, mode)
    write_vectors(vectors, store.vectors_path, mode)
    return store


def max_text_id(texts: DataFrame) -> int:
    """Largest stored key, 0 for an empty store (one small aggregate)."""
    return int(texts.agg(F.coalesce(F.max("text_id"), F.lit(0))).first()[0])
