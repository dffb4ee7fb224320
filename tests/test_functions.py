"""Column expressions: trimming, names, context lines, keywords, prompts, the offline embedder."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from catalog_search.functions.text import utrim

ITEM = "obj_type string, catalog string, namespace string, table_name string, column_name string, data_type string, description string"


def test_utrim_removes_unicode_white_space(spark):
    rows = [("\t Amount \n",), (" x y　",), ("",), (None,), ("  ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(utrim(F.col("s"))).collect()]
    assert got == ["Amount", "x y", "", None, ""]


def test_shared_dir_is_the_checkpoint_folder(spark):
    from catalog_search.sources.tables import new_output_dir, shared_dir
    root = shared_dir(spark)
    assert root and new_output_dir(spark, "x").startswith(root)
