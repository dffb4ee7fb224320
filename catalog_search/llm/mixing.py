"""Mixing sources to target weights by weighted random sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_search.llm.columns import uniform, words
from catalog_search.sources.tables import written

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Target words of each source, from one row per source with ``source_size``.

    Sources share ``total_share`` times all words in proportion to their
    weights.  No target exceeds ``max_epochs`` times its source; what is cut
    goes to the others by weight until none is above.  In order of how soon
    sources fill up, the filled ones are a prefix, so running sums find the
    final shares in one pass over the table of sources.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    n = F.row_number().over(by_name) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), n % len(weights))
    s = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))
    rest = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    share = left / rest * F.col("weight")
    s = s.withColumn("open_rate", F.when(share < F.col("cap"), left / rest))
    open_rate = F.first("open_rate", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return s.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(open_rate * F.col("weight"), F.col("cap"))).alias("target"))


def default_quality(text: Column, size: Column) -> Column:
    """Weight of a document in the draw: near 1 for prose, less with many symbols per word."""
    symbols = F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]", ""))
    return F.coalesce(F.lit(1.0) / (1 + symbols / F.greatest(size, F.lit(1))), F.lit(1.0))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5, max_epochs: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How often each document goes into the mix.

    Each document draws an exponential key, scaled by its quality, that depends
    on nothing but its key, text and ``seed``.  A source takes as many complete
    epochs as its target holds, then documents by ascending key until the rest
    of its budget is met (the last one where that comes nearer).  Sorting by
    source and key deals the documents into even slices, whatever their quality;
    slice totals locate the budget's end, and documents are summed only within
    their slice, so a source with most of the rows is spread over many tasks.

    Returns doc_id, version (hash of the text), source, size (words),
    source_size, target, copies and taken (words, repeats counted), one row per
    input row.  A null text has no words; a null source is a source of its own,
    last in order.
    """
    size = F.size(words(F.col("text"))).cast("long")
    draw = docs.select("doc_id", F.xxhash64("text").alias("version"), "source", size.alias("size"),
                       default_quality(F.col("text"), size).alias("quality"))
    key = -F.log(uniform(F.xxhash64("doc_id", "version", F.lit(seed)))) / F.col("quality")
    draw = written(draw.select("doc_id", "version", "source", "size", key.alias("key")), "draw")
    targets = written(source_targets(draw.groupBy("source").agg(F.sum("size").alias("source_size")),
                                     weights, total_share, max_epochs), "targets")
    draw = written(draw.repartitionByRange("source", "key", "doc_id", "version")
                   .withColumn("slice", F.spark_partition_id()), "sorted-draw")
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    draw = draw.alias("d").join(targets.alias("t"), same("d", "t")).select("d.*", "t.source_size", "t.target")
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (draw.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
              .select("source", "slice", F.coalesce(F.sum("slice_size").over(upto), F.lit(0)).alias("before")))
    draw = (draw.alias("d").join(slices.alias("s"), same("d", "s") & (F.col("d.slice") == F.col("s.slice")))
            .select("d.*", "s.before"))
    within = (Window.partitionBy("source", "slice").orderBy("key", "doc_id", "version")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - epochs * F.col("source_size")
    copies = (epochs + F.when(middle < budget, 1).otherwise(0)).cast("int")
    return draw.select("doc_id", "version", "source", "size", "source_size", "target",
                       F.least(copies, F.lit(int(max_epochs))).alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size"))
