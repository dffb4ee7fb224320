"""Document fingerprints by consistent weighted sampling of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_search.llm.words import BASE, WordHashes, Windows, mixed, slices, texts_of
from catalog_search.sources.tables import new_output_dir
from catalog_search.workers import ensure_importable

SLOTS = 128
SHINGLE_WORDS = 5
BATCH_BYTES = 500_000
#: Weighted terms whose samples are held at a time (16 MB), and those drawn at a time (caches hold them).
HELD_TERMS, DRAWN_TERMS = 32_768, 256
FACTORS = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
LOW = np.uint64(2**32 - 1)


def weighted_shingles(text: bytes, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's five-word shingles and how often each occurs; a shorter text is one shingle."""
    h = hashes.of(text.split())
    n = min(len(h), SHINGLE_WORDS)
    found = Windows(h).hash(np.arange(len(h) - n + 1), n) if n else h
    terms, counts = np.unique(found, return_counts=True)
    return terms, counts.astype(np.float64)


def _uniforms(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers strictly between 0 and 1 from each 64-bit hash."""
    return ((bits >> np.uint64(32)) + 0.5) / 2.0**32, ((bits & LOW) + 0.5) / 2.0**32


def draw_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rank of each weighted term in each slot, as terms x ``SLOTS``; the smallest rank wins a slot.

    Each term has gamma variates r and c (shape 2) and a uniform b in each slot,
    all fixed by its hash.  A weight w counts as the largest step y <= w of the
    grid exp(r (t - b)), and the rank is c / (y exp(r)).  Ranks are exponential
    with rate w, so a term wins in proportion to its weight, and texts whose
    weights fall on the same step draw the same rank.  As r b and r (1 - b) are
    independent exponentials, one uniform gives each, and weight 1 needs no grid.
    """
    bits = mixed(terms[:, None] * FACTORS)
    u1, u2 = _uniforms(bits)
    below, above = _uniforms(mixed(bits ^ np.uint64(BASE)))
    ranks = -np.log(u1 * u2) * below
    heavy = np.flatnonzero(weights != 1)
    if len(heavy):
        rb = -np.log(above[heavy])
        r = rb - np.log(below[heavy])
        ranks[heavy] *= np.exp(-r * np.floor((np.log(weights[heavy])[:, None] + rb) / r))
    return ranks.astype(np.float32)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of ``SLOTS`` smallest ranks per bag of weighted terms; infinite for an empty bag.

    Two bags agree in a slot with a probability equal to their generalised
    Jaccard similarity: the sum of the smaller weights over that of the larger.
    A weighted term that several bags share is drawn once.
    """
    found = np.full((len(bags), SLOTS), np.inf, np.float32)
    terms, weights = (np.concatenate([bag[k] for bag in bags]) for k in (0, 1))
    _, first, place = np.unique(terms + weights.view(np.uint64) * np.uint64(BASE), return_index=True, return_inverse=True)
    ends = np.cumsum([len(bag[0]) for bag in bags])
    places = [np.sort(place[end - len(bag[0]):end]) for bag, end in zip(bags, ends)]
    for low in range(0, len(first), HELD_TERMS):
        held = first[low:low + HELD_TERMS]
        ranks = np.concatenate([draw_samples(terms[held[a:a + DRAWN_TERMS]], weights[held[a:a + DRAWN_TERMS]])
                                for a in range(0, len(held), DRAWN_TERMS)])
        for k, own in enumerate(places):
            a, b = np.searchsorted(own, (low, low + HELD_TERMS))
            if a < b:
                np.minimum(found[k], ranks[own[a:b] - low].min(axis=0), out=found[k])
    return found


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches, BATCH_BYTES):
        columns = [texts_of(batch.column(name)) for name in ("text", "edited", "next_text")]
        rows: dict[bytes, int] = {}
        own, edited, after = ([rows.setdefault(x, len(rows)) for x in column] for column in columns)
        found = signatures([weighted_shingles(x, hashes) for x in rows])
        names = [x.astype(">f4").tobytes().hex() if np.isfinite(x[0]) else "" for x in found]
        near = lambda other: pa.array((found[own] == found[other]).mean(axis=1), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_chars"), batch.column("edited_sha256"),
             pa.array([names[k] for k in own], pa.string()), pa.array([names[k] for k in edited], pa.string()),
             near(edited), near(after)],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one, by descending ``doc_id``; the first follows the last.

    Documents are split into key ranges, and the first document of each range
    also goes to the range before it, so that no task orders all documents.
    Returns part, doc_id, text, next_text and guest (true for the copies that
    only serve the range before).
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = max(2, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    cuts = sorted(set(cuts or []), reverse=True)
    part = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<bigint>"), lambda c: c > F.col("doc_id")))
    texts = texts.withColumn("part", part)
    path = new_output_dir(spark, "range-heads")
    texts.groupBy("part").agg(F.max("doc_id").alias("head")).write.parquet(path)
    heads = spark.read.parquet(path)
    order = Window.orderBy("part")
    before = F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy()))
    heads = F.broadcast(heads.select("part", "head", before.alias("before")))
    texts = texts.join(heads, "part")
    copies = F.when(F.col("doc_id") == F.col("head"), F.array(
        F.struct(F.col("part").alias("part"), F.lit(False).alias("guest")),
        F.struct(F.col("before").alias("part"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("guest"))))
    texts = texts.select("doc_id", "text", F.explode(copies).alias("at")).select("doc_id", "text", "at.*")
    order = Window.partitionBy("part").orderBy("guest", F.desc("doc_id"), F.xxhash64("text"))
    return texts.withColumn("next_text", F.lead("text").over(order))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, and compare them.

    The edited text has the last half of the characters replaced by the first
    as many of the next document (by descending ``doc_id``, the first following
    the last).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document, 0 to 1).  A fingerprint is eight hex digits for
    each slot, or empty for a text without words; two such texts are alike.  A
    null text is an empty one, and equal texts have equal fingerprints.  Rows
    without a key are left out; rows that share a key follow each other.
    """
    ensure_importable(docs.sparkSession)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    return (with_next_text(docs).where(~F.col("guest"))
            .select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text")
            .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
            .mapInArrow(_compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))
