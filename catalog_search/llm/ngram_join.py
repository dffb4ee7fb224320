"""Similarity join of documents on their word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.llm.components import connected_components
from catalog_search.llm.prefix_tree import similar_links
from catalog_search.llm.words import WordHashes, Windows, mixed, signed, slices, texts_of
from catalog_search.sources.tables import written
from catalog_search.workers import ensure_importable

SHINGLE_WORDS = 5
PERCENT = 80
#: A pair at the threshold shares a band with probability 0.8^5 = 0.33, and none of 56 with 2e-10.
BANDS, BAND_ROWS = 56, 5
#: Shingles that one task compares at a time; larger groups are split.
GROUP_SHINGLES = 3_000_000
#: Shingles that a set counts for besides its own, so that many short sets are split too.
SET_SHINGLES = 100
BATCH_BYTES = 4_000_000
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("matches", pa.int64())])


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams of lower-case words; a shorter text is one n-gram."""
    h = hashes.of(text.lower().split())
    if not len(h):
        return h
    n = min(len(h), SHINGLE_WORDS)
    return np.unique(Windows(h).hash(np.arange(len(h) - n + 1), n))


def set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` keys per set (none empty): hashes of ``BAND_ROWS`` minima each."""
    tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    factors = mixed(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    keys = np.empty((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, np.uint64)
        for f in factors[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = mixed(key * np.uint64(31) + np.minimum.reduceat(tokens * f, starts))
        keys[:, band] = key
    return keys


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches, BATCH_BYTES):
        sets = [shingle_set(x, hashes) for x in texts_of(batch.column("text"))]
        full = [k for k, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        if full:
            for k, row in zip(full, signed(band_keys([sets[k] for k in full]))):
                bands[k] = row
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
             pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set", "bands"])


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches, BATCH_BYTES):
        sets = [shingle_set(x, hashes) for x in texts_of(batch.column("text"))]
        keep = [set_key(s) == k for s, k in zip(sets, batch.column("set").to_pylist())]
        batch = batch.filter(pa.array(keep))
        yield pa.RecordBatch.from_arrays(
            [batch.column("block"), batch.column("set"), batch.column("copies"),
             pa.array([s.tobytes() for s, k in zip(sets, keep) if k], pa.binary())],
            ["block", "set", "copies", "shingles"])


def _linker(percent: int) -> Callable:
    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        part = group.column("part").to_numpy()
        keys = group.column("set").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        within = group.column("low")[0] == group.column("high")[0]
        split = 0 if within else int(np.searchsorted(part, part[-1]))
        if not within and not split:
            return LINKS.empty_table()
        links, matches = similar_links(sets, group.column("copies").to_numpy(), split, percent)
        some = np.flatnonzero(matches)
        a, b = (np.array([link[k] for link in links], np.int64) for k in (0, 1))
        return pa.table([np.concatenate([keys[a], keys[some]]), np.concatenate([keys[b], keys[some]]),
                         np.concatenate([np.zeros(len(links), np.int64), matches[some]])], schema=LINKS)

    return link


def _neighbours(sets: DataFrame) -> DataFrame:
    """Edges from each set to the smallest one in each of its bands.

    A band's members link to one leader, so a group of any size gives as many edges as members,
    and sets that share any band are connected.
    """
    bands = sets.select("set", F.explode("bands").alias("band"))
    leaders = (bands.groupBy("band").agg(F.min("set").alias("leader"), F.max("set").alias("other"))
               .where("leader != other").select("band", "leader"))
    return (bands.join(leaders, "band").where("set != leader")
            .select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct())


def _tasks(members: DataFrame) -> DataFrame:
    """Deal the sets of each block to tasks, named by ``block``, ``low`` and ``high``.

    A block beyond ``GROUP_SHINGLES`` is split into parts of half that size.
    Each task compares two parts with each other, or one within itself.
    """
    size = F.sum(F.octet_length("shingles") / 8 + SET_SHINGLES)
    parts = F.when(size <= GROUP_SHINGLES, 1).otherwise(F.ceil(2 * size / GROUP_SHINGLES)).cast("int")
    dealt = (members.join(members.groupBy("block").agg(parts.alias("parts")), "block")
             .withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return dealt.select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                        "part", "set", "copies", "shingles")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links within each block, and the matches of each set as links to itself.

    ``members``: block, set, copies (documents with this set), shingles.
    """
    return _tasks(members).groupBy("block", "low", "high").applyInArrow(_linker(percent), "a bigint, b bigint, matches bigint")


def join_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` percent or more.

    Documents with the same set collapse first.  Min-hash bands then gather
    possible neighbours into blocks, and a prefix tree over each block's sets
    decides every link exactly.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links) and n_links (how many other documents
    are that similar), one row per input row with a key.  Documents without
    words are linked with nothing.
    """
    ensure_importable(docs.sparkSession)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = written(texts.mapInArrow(
        _sketches, "doc_id bigint, n_shingles bigint, set bigint, bands array<bigint>"), "set-sketches")
    filled = sketches.where("set IS NOT NULL")
    firsts = written(filled.groupBy("set").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")),
                     "set-firsts")
    blocks = connected_components(_neighbours(filled.select("set", "bands").distinct()))
    wanted = blocks.withColumnsRenamed({"node": "set", "root": "block"}).join(firsts, "set").select(
        F.col("first_doc").alias("doc_id"), "set", "block", "copies")
    members = texts.join(wanted, "doc_id").select("block", "set", "copies", "text").mapInArrow(
        _members, "block bigint, set bigint, copies bigint, shingles binary").dropDuplicates(["set"])
    links = written(_links(written(members, "set-members"), percent), "links")
    roots = written(connected_components(links.select("a", "b")), "components").withColumnRenamed("node", "set")
    matches = links.groupBy(F.col("a").alias("set")).agg(F.sum("matches").alias("matches"))
    ids = roots.join(firsts, "set").groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = written(firsts.join(roots, "set", "left").join(ids, "root", "left").join(matches, "set", "left").select(
        "set", F.coalesce("component_id", "first_doc").alias("component_id"),
        (F.coalesce("matches", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "set-components")
    return sketches.join(named, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
