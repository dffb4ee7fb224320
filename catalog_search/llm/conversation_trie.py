"""Prefix tree of conversations: which openings are shared, by how many, and what sharing saves.

The tree is built in van Emde Boas order.  Conversations are cut at half
depth and the prefixes up to the cut get names; the upper tree and the forests
below the cut are then cut at half their own depth, all at the same time, until
each piece is one turn high.  Totals take the way back: the sums of the pieces
below a cut are grafted onto the piece above it, the smallest pieces first.
The number of steps grows with the logarithm of the longest conversation.

Rows are keyed by (conversation, depth) throughout, so neither a conversation
with very many turns nor an opening shared by very many gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_search.sources.tables import materialize
from catalog_search.workers import ensure_importable

ORDER = ("conv_id", "turn", "role", "text")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, depth`` (position in the conversation, from 1), ``role, text``.

    Turns are in order of ``turn``, null first; equal ones in order of role and
    text.  A missing role or text is empty.  Rows without a ``conv_id`` are left out.
    """
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Ids grow along each sorted partition; the checkpoint fixes them.
    rows = materialize(filled.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return rows.join(starts, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("shift")).alias("depth"), "role", "text")


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _prefix_names(turns: DataFrame, levels: int) -> DataFrame:
    """``conv_id, depth, name``: equal names at one depth are equal prefixes."""
    blocks = [turns.select("conv_id", (F.col("depth") - 1).alias("block"), "name")]
    for _ in range(levels - 1):
        half = lambda bit: F.max(F.when(F.col("block") % 2 == bit, F.col("name")))
        blocks.append(materialize(
            blocks[-1].groupBy("conv_id", F.floor(F.col("block") / 2).alias("pair")).agg(half(0).alias("a"), half(1).alias("b"))
            .where("a IS NOT NULL AND b IS NOT NULL")
            .select("conv_id", F.col("pair").alias("block"), _digest(F.col("a"), F.col("b")).alias("name"))))
    names = None
    for level in reversed(range(levels)):
        height = 2**level
        pieces = blocks[level].where("block % 2 = 0").select(
            "conv_id", (F.col("block") * height).alias("cut"), F.col("name").alias("piece"))
        new = pieces.where("cut = 0").select("conv_id", F.lit(height).cast("bigint").alias("depth"), F.col("piece").alias("name"))
        if names is not None:
            above = names.withColumnRenamed("depth", "cut")
            new = new.union(pieces.where("cut > 0").join(above, ["conv_id", "cut"]).select(
                "conv_id", F.col("cut") + height, _digest(F.col("name"), F.col("piece"))))
        new = materialize(new)
        names = new if names is None else names.union(new)
    return names


def _graft_totals(nodes: DataFrame, places: DataFrame, levels: int, sums: list[str]) -> DataFrame:
    """``conv_id, depth`` and the ``sums`` columns of ``nodes``, each added up over the node's subtree."""
    add = [F.sum(c).alias(c) for c in sums]
    totals = nodes.select("conv_id", "depth", "parent", *sums)
    for level in range(levels):
        height = 2**level
        below = (totals.where((F.col("depth") - 1) % (2 * height) == height)
                 .groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("cut")).agg(*add))
        grafts = (below.withColumn("depth", F.explode(F.sequence(F.col("cut") - height + 1, F.col("cut"))))
                  .join(places, ["conv_id", "depth"])
                  .select(F.col("node").alias("conv_id"), "depth", F.lit(None).cast("bigint").alias("parent"), *sums))
        totals = materialize(totals.union(grafts).groupBy("conv_id", "depth").agg(F.max("parent").alias("parent"), *add))
    return totals.drop("parent")


def _stream_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per run of equal (node, depth), fed with member after member."""
    key, digest = None, None
    for batch in batches:
        done = []
        for node, depth, member in zip(*(c.to_pylist() for c in batch.columns)):
            if (node, depth) != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (node, depth), hashlib.sha256(str(member).encode())
            else:
                digest.update(b",%d" % member)
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                           names=["conv_id", "depth", "ends_sha256"])


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the members that end at each node, ascending and comma-joined.

    A digest has to be fed in order, so one task reads the members of a node,
    but as a sorted stream of keys of which it keeps none.
    """
    ensure_importable(ends.sparkSession)
    return (ends.select("node", "depth", "conv_id").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
            .mapInArrow(_stream_digests, "conv_id bigint, depth bigint, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id, turn, role, text`` (see ``ordered_turns``);
    ``conversations`` may name more ``conv_id`` that have no turns.  A node is known
    by its ``depth`` and ``conv_id``, its smallest member.  ``n_convs`` counts its
    members, ``n_children`` the nodes right below; over the node's subtree,
    itself included, ``n_leaves`` counts childless nodes and ``saved_tokens`` adds
    up the UTF-8 bytes of turns that members could share.  ``ends_sha256`` is a
    digest of the members that end here.  Equal turns are equal in role and
    text.  Without conversations there are no nodes.
    """
    numbered = materialize(ordered_turns(turns).select(
        "conv_id", "depth", _digest(F.octet_length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")).alias("name"),
        F.octet_length("text").cast("bigint").alias("bytes")))
    lengths = numbered.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    everyone = lengths if conversations is None else lengths.union(
        conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(0).cast("bigint"))).groupBy("conv_id").agg(
        F.max("depth").alias("depth"))
    everyone = materialize(everyone)
    n_convs, first, longest = everyone.agg(F.count("*"), F.min("conv_id"), F.max("depth")).first()
    levels = max(1, int(longest or 0).bit_length())

    names = _prefix_names(numbered, levels)
    groups = materialize(names.groupBy("depth", "name").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs")))
    places = materialize(names.join(groups, ["depth", "name"]).select("conv_id", "depth", "node"))
    above = places.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = (groups.select(F.col("node").alias("conv_id"), "depth", "n_convs")
             .join(above, ["conv_id", "depth"], "left").join(numbered.drop("name"), ["conv_id", "depth"])
             .select("conv_id", "depth", "n_convs", F.coalesce("parent", F.lit(first)).alias("parent"),
                     ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")))
    children = nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                        .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")))
    totals = _graft_totals(nodes, places, levels, ["n_leaves", "saved_tokens"])

    tops = totals.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n"), F.sum("saved_tokens").alias("s"))
    root = tops.where(F.lit(n_convs > 0)).select(
        F.lit(first).cast("bigint").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        F.lit(n_convs).alias("n_convs"), "n_children", F.coalesce("n", F.lit(1)).alias("n_leaves"), F.coalesce("s", F.lit(0)).alias("saved_tokens"))
    tree = root.unionByName(nodes.drop("n_leaves", "saved_tokens").withColumnRenamed("parent", "parent_conv_id").join(
        totals, ["conv_id", "depth"]))
    ends = everyone.join(places, ["conv_id", "depth"]).select("node", "depth", "conv_id").union(
        everyone.where("depth = 0").select(F.lit(first).cast("bigint"), "depth", "conv_id"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return tree.join(_end_digests(ends), ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))
