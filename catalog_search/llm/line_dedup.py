"""Removal of boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_search.llm.columns import let, versions
from catalog_search.sources.tables import new_output_dir

#: Buckets (as a power of two) of each line's distinct-site sketch, and its relative standard error.
SKETCH_LG_K = 10
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_LG_K / 2)


def _line_hash(line):
    return F.xxhash64(F.lower(F.trim(line)))


def _lines(texts: DataFrame) -> DataFrame:
    """One row per line that is not blank: its hash and position, and where it stands."""
    lines = F.transform(F.split("text", "\n"),
                        lambda line, i: F.struct(i.alias("pos"), _line_hash(line).alias("line"),
                                                 F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")).alias("filled")))
    return (texts.select("doc_id", "version", "site", F.explode(lines).alias("l"))
            .where("l.filled").select("doc_id", "version", "site", "l.pos", "l.line"))


def shared_lines(texts: DataFrame, min_sites: int) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites, with the document that keeps them.

    A HyperLogLog sketch of sites per line merges map-side, so a line on
    millions of pages sends one sketch per task.  Only lines whose estimate is
    too close to the threshold to call are counted exactly.
    """
    spark = texts.sparkSession
    near = max(1, round(5 * SKETCH_ERROR * min_sites))
    spread = (_lines(texts).groupBy("line")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG_K))).alias("sites"),
                   F.min("doc_id").alias("keeper"))
              .where(F.col("sites") >= min_sites - near))
    path = new_output_dir(spark, "line-spread")
    spread.write.parquet(path)
    spread = spark.read.parquet(path)
    close = spread.where(F.col("sites") < min_sites + near).select("line")
    exact = (_lines(texts).join(close, "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("*").alias("exact")))
    return (spread.join(exact, "line", "left")
            .where(F.coalesce("exact", "sites") >= min_sites).select("line", "keeper"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop lines that stand on ``min_sites`` or more distinct sites, but for one document's copy.

    ``docs`` has ``doc_id``, ``text`` and ``source`` (the site; a missing one
    counts as a site of its own).  Lines are compared without case and
    surrounding blanks; blank lines are never boilerplate.  The document with
    the smallest key keeps its copy, so that text copied across sites survives
    once.  Returns doc_id, version (hash of the input text), text (what is
    left), n_lines, n_removed and the columns named in ``carry``, one row per
    input row with a key.  A null text stays null with no lines.
    """
    spark = docs.sparkSession
    texts = versions(docs, F.xxhash64("source").alias("site"), *carry)
    path = new_output_dir(spark, "shared-lines")
    shared_lines(texts, min_sites).write.parquet(path)
    dropped = (_lines(texts).join(spark.read.parquet(path), "line")
               .where(F.col("doc_id") > F.col("keeper"))
               .groupBy("doc_id", "version").agg(F.collect_set("pos").alias("dropped")))
    lines = F.split("text", "\n")
    kept = let(F.struct(lines.alias("lines"), F.col("dropped").alias("dropped")),
               lambda x: F.array_join(F.transform(
                   F.array_except(F.sequence(F.lit(0), F.size(x["lines"]) - 1), x["dropped"]),
                   lambda i: F.get(x["lines"], i)), "\n"))
    return (texts.join(dropped, ["doc_id", "version"], "left")
            .select("doc_id", "version", *carry,
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).alias("n_removed")))
