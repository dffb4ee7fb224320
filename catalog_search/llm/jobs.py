"""Corpus jobs over the tables of a data folder, each returning one row per document, page or piece."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.llm import (fingerprints, hash_forest, line_dedup, mixing, ngram_join, packing, quality_classifier,
                                quality_rules, substring_dedup, token_counts, url_filter)
from catalog_search.sources.tables import read_table

#: Addresses judged by hand; the longest matching entry decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def good_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled documents: good ones have quality 1 and are not toxic."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """The label of each page: that of the document whose number ends the page's path."""
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"/([0-9]+)/?$", 1).try_cast("bigint")
    return pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "good")


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that ten or more sites share."""
    return line_dedup.remove_shared_lines(read_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address; a page's label is that of the document it was made from."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, page_labels(pages, good_labels(spark, data_dir)), URL_RULES)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and a digest of what is left without repeated passages."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def count_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Unigram token counts of every document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     _tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, learned from the labelled ones."""
    return quality_classifier.score_documents(read_table(spark, data_dir, "documents"), good_labels(spark, data_dir))


def join_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents."""
    return ngram_join.join_similar(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"),
                        _tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode())


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the rules' verdict for every document."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, data_dir, "documents"))


def find_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return hash_forest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
