"""A folder of Parquet tables that the ingest jobs append to and replace.

Plain Parquet has no ``MERGE`` or ``DELETE``, and a Spark job cannot overwrite a
folder it is reading.  So every write is a Spark job into a new numbered
segment folder ``<root>/<table>/seg-<n>-<mode>``:

* ``append`` segments add rows to what came before;
* a ``replace`` segment starts the table afresh (an empty one empties it).

A segment counts once Spark's job commit has written its ``_SUCCESS`` marker,
so a job that dies half-way leaves the table as it was.  A reader takes the
latest ``replace`` segment and every committed segment after it.  Until a
table has a ``replace`` segment, the read also includes the table of the same
name in the read-only ``base`` folder, so a store can sit on top of a folder of
published tables without copying them.  Old segments are kept; one writer per
table at a time is assumed (the daily jobs run in sequence).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from statloom.sources import tables

_SEGMENT = re.compile(r"^seg-(\d{6})-(append|replace)$")


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.fmt = fmt

    # -- file listing through the cluster's file system -------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _segments(self, name: str, committed: bool = True) -> list[tuple[int, str]]:
        """Segments of ``name`` in order; only committed ones unless ``committed`` is false."""
        folder = f"{self.root}/{name}"
        fs, hpath = self._fs(folder)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            match = _SEGMENT.match(status.getPath().getName())
            if match and (not committed or fs.exists(status.getPath().suffix("/_SUCCESS"))):
                found.append((int(match.group(1)), match.group(2)))
        return sorted(found)

    def _segment_path(self, name: str, number: int, mode: str) -> str:
        return f"{self.root}/{name}/seg-{number:06d}-{mode}"

    # -- public API -------------------------------------------------------
    def paths(self, name: str) -> list[str]:
        segments = self._segments(name)
        replaced = [i for i, (_, mode) in enumerate(segments) if mode == "replace"]
        start = replaced[-1] if replaced else 0
        paths = [self._segment_path(name, n, m) for n, m in segments[start:]]
        if not replaced and self.base:
            base_path = f"{self.base}/{name}.{self.fmt}"
            if self._exists(base_path):
                paths.insert(0, base_path)
        return paths

    def read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name} has no data under {self.root}")
        if self.fmt == "json":
            schema = tables.schema_of(name) if name in tables.SCHEMAS else None
            reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
            return reader.json(paths)
        df = self.spark.read.format(self.fmt).load(paths)
        return tables.conform(df, name) if name in tables.SCHEMAS else df

    def stored_columns(self, name: str) -> list[str]:
        """Column names of table ``name`` as written, in their stored order."""
        return self.spark.read.format(self.fmt).load(self.paths(name)[-1:]).columns

    def read_or_empty(self, name: str, schema) -> DataFrame:
        """Like ``read``, but an empty frame of ``schema`` for a table with no data yet."""
        if not self.paths(name):
            return self.spark.createDataFrame([], schema)
        return self.read(name)

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        # Numbered past every segment folder, committed or not, so a write that
        # died half-way never blocks the next one.
        segments = self._segments(name, committed=False)
        number = segments[-1][0] + 1 if segments else 1
        if name in tables.SCHEMAS:
            df = tables.conform(df, name)
        df.write.mode("error").format(self.fmt).save(self._segment_path(name, number, mode))

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to table ``name`` (one Spark job)."""
        self._write(name, df, "append")

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of table ``name`` (one Spark job).

        ``df`` may read the current content: it is written to a new folder.
        """
        self._write(name, df, "replace")

    def empty(self, name: str, like: DataFrame) -> None:
        """Empty table ``name`` keeping the columns of ``like``."""
        self._write(name, like.limit(0), "replace")
