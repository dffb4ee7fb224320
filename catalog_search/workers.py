"""Making this package importable in Spark's Python workers.

Operators that run Python inside tasks (Arrow-batched kernels and UDFs)
pickle functions by reference to this package, so executors must be able to
import it.  When the package is not installed on the cluster, it is zipped
once per SparkContext on the driver and added with
``SparkContext.addPyFile``, which ships it to every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()
_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def ensure_importable(spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    # The archive is built on the driver and shipped by Spark itself, so a
    # driver-side file is enough; executors never read it from this path.
    folder = tempfile.mkdtemp(prefix="catalog-search-code-")
    path = os.path.join(folder, f"catalog_search-{uuid.uuid4().hex[:8]}.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(_PACKAGE_DIR):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(key)
