"""Vectors kept by text, so that a model embeds each text once however often it is stored or asked.

Every run that meets new texts adds a folder of their vectors under
``<root>/<model>-<dims>``.  A run that stops midway leaves nothing visible.  Two
runs at once may both embed a text; either vector is then used.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_search.sources.tables import finished_folders, written

KEY = "_text_key"
VECTORS = f"{KEY} binary, embedding array<float>"


class CachedEmbedder:
    """An embedder that asks ``embedder`` only for texts whose vectors are not under ``root`` yet.

    It can stand wherever an embedder is expected.  A missing text counts as an empty one.
    """

    def __init__(self, embedder, root: str):
        self.embedder, self.model, self.dims = embedder, embedder.model, embedder.dims
        self.folder = os.path.join(root, f"{quote(embedder.model, safe='')}-{embedder.dims}")

    def vectors(self, spark: SparkSession) -> DataFrame:
        """The SHA-256 of each text seen so far, and its vector."""
        runs = finished_folders(spark, os.path.join(self.folder, "*"))
        rows = spark.read.schema(VECTORS)
        return rows.parquet(*runs) if runs else spark.createDataFrame([], VECTORS)

    def embed(self, df: DataFrame, text_col: str, out_col: str = "embedding", reused_col: str | None = None) -> DataFrame:
        """Add ``model``, ``dims`` and the vector of ``text_col``; new texts are embedded and kept at once.

        ``reused_col`` names a further column: whether the vector was there before this call.
        """
        spark = df.sparkSession
        text = F.coalesce(F.col(text_col), F.lit(""))
        keyed = df.withColumn(KEY, F.unhex(F.sha2(text, 256)))
        wanted = written(keyed.select(KEY, text.alias("text")).dropDuplicates([KEY]), "texts-to-embed")
        known = written(self.vectors(spark).join(wanted.select(KEY), KEY, "left_semi").dropDuplicates([KEY]), "known-vectors")
        run = os.path.join(self.folder, uuid.uuid4().hex)
        self.embedder.embed(wanted.join(known, KEY, "left_anti"), "text").select(KEY, "embedding").write.parquet(run)
        new = spark.read.schema(VECTORS).parquet(run)
        flag = lambda reused: [F.lit(reused).alias(reused_col)] if reused_col else []
        marked = lambda rows, reused: rows.select(KEY, F.col("embedding").alias(out_col), *flag(reused))
        # Both sides are plain scans, so Spark can split a text that very many rows share.
        return (keyed.drop(out_col, reused_col or out_col).join(marked(known, True).union(marked(new, False)), KEY, "left")
                .drop(KEY).withColumn("model", F.lit(self.model)).withColumn("dims", F.lit(self.dims).cast("int")))
