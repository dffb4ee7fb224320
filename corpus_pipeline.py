"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents of the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.llm import line_dedup, mixing, ngram_join, packing, quality_rules
from catalog_search.llm.columns import words
from catalog_search.sources.tables import new_output_dir, read_table


def _folded(docs: DataFrame, *apart: str) -> DataFrame:
    """The columns in ``apart``, and all others in one column ``rest``."""
    rest = F.struct(F.lit(True).alias("_"), *[F.col(c) for c in docs.columns if c not in apart])
    return docs.select(*apart, rest.alias("rest"))


def _unfolded(folded: DataFrame, like: DataFrame, *apart: str) -> DataFrame:
    return folded.select(*[F.col(c if c in apart else f"rest.`{c}`").alias(c) for c in like.columns])


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared across sites, and documents that held nothing else."""
    apart = ("doc_id", "text", "source")
    left = line_dedup.remove_shared_lines(_folded(docs, *apart), carry=("source", "rest"))
    left = left.where((F.col("n_removed") == 0) | (F.size(words(F.col("text"))) > 0))
    return _measured(_unfolded(left, docs, *apart))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = ngram_join.join_similar(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target shares."""
    drawn = mixing.mix(docs).where("copies > 0").groupBy("doc_id", "version").agg(F.max("copies").alias("copies"))
    folded = _folded(docs, "doc_id", "text").withColumn("version", F.xxhash64("text"))
    repeated = folded.join(drawn, ["doc_id", "version"]).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return _unfolded(repeated, docs, "doc_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.pack(docs, f.read())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("n-gram join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing each stage's result before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
