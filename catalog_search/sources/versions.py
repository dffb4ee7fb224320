"""An item store that only grows: every run adds files, and every version stays readable.

``runs/`` holds what each run wrote: new texts, new vectors, keys of deleted
texts.  ``versions/<n>`` is a small file that names the folders which make up
version n; writing it is the last step of a run, so a run that stops midway
leaves nothing visible, and of two runs that finish at once the later one fails.
Stored rows are never copied: the first version refers to existing tables.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from catalog_search.sources.store import Store, text_columns, vector_columns
from catalog_search.sources.tables import TEXTS_SCHEMA, VECTORS_SCHEMA, hadoop_path

PARTS = {"texts": (TEXTS_SCHEMA, text_columns), "vectors": (VECTORS_SCHEMA, vector_columns),
         "deleted": ("text_id bigint", lambda keys: keys.select("text_id").distinct())}


class VersionedStore:
    """The versions of one store under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def over(cls, spark: SparkSession, root: str, base: Store) -> VersionedStore:
        """A new store whose version 0 is the tables of ``base``, which stay where they are."""
        store = cls(spark, root)
        store._publish(0, {"texts": [base.texts_path], "vectors": [base.vectors_path], "deleted": []})
        return store

    def _file(self, version: int) -> str:
        return os.path.join(self.root, "versions", str(version))

    def _publish(self, version: int, folders: dict[str, list[str]]) -> None:
        fs, path = hadoop_path(self.spark, self._file(version))
        out = fs.create(path, False)  # fails if another run has made this version
        try:
            out.write(bytearray(json.dumps(folders).encode() + b"\n"))
        finally:
            out.close()

    def latest(self) -> int:
        fs, path = hadoop_path(self.spark, os.path.join(self.root, "versions"))
        return max(int(f.getPath().getName()) for f in fs.listStatus(path) if f.getLen() > 0)

    def folders(self, version: int | None = None) -> dict[str, list[str]]:
        """Where the parts of a version lie, the latest by default."""
        version = self.latest() if version is None else version
        return json.loads(self.spark.read.text(self._file(version)).first()[0])

    def commit(self, **parts: DataFrame) -> int:
        """Add ``texts``, ``vectors`` or keys of texts as ``deleted``; returns the new version.

        Only the given rows are written, texts before vectors.  A deleted text loses its
        vectors too.
        """
        version = self.latest()
        folders = self.folders(version)
        run = os.path.join(self.root, "runs", uuid.uuid4().hex)
        for part, (_, columns) in PARTS.items():
            if part in parts:
                path = os.path.join(run, part)
                columns(parts[part]).write.parquet(path)
                folders[part].append(path)
        self._publish(version + 1, folders)
        return version + 1

    def _read(self, part: str, version: int | None) -> DataFrame:
        # One scan for all folders of a part: Spark reads the small files of many runs together.
        folders = self.folders(version)
        read = lambda name: self.spark.read.schema(PARTS[name][0]).parquet(*folders[name])
        return read(part).join(read("deleted"), "text_id", "left_anti") if folders["deleted"] else read(part)

    def texts(self, version: int | None = None) -> DataFrame:
        return self._read("texts", version)

    def vectors(self, version: int | None = None) -> DataFrame:
        return self._read("vectors", version)
