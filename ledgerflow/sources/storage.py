"""Table store of the warehouse: plain Parquet folders under one root.

Parquet has no MERGE, so a job never rewrites its own input in place:

* ``write``      replaces a whole table (history loads, staging tables).
* ``write_version`` writes the state of a table after batch *b* to its own folder
                 ``<name>/v<b>``; ``read_version`` picks the newest complete one at or
                 before *b*.  A retried batch rebuilds its folder from batch *b-1*, so it
                 leaves the table as a single clean run would.
* ``write_partitions`` overwrites only the ``batchid`` partitions present in the frame
                 (dynamic partition overwrite), which makes appends retry-safe.

Writing a table and reading it back also cuts the lineage between job steps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_FILE = "_schema.json"
STANDING_FOLDER = "_written"


class TableStore:
    """Named Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def complete(self, path: str) -> bool:
        """A folder holds a committed write when its ``_SUCCESS`` marker exists."""
        return self.exists(f"{path}/_SUCCESS")

    def list_dir(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        fs, hpath = self._fs(path)
        return [status.getPath().getName() for status in fs.listStatus(hpath)]

    def largest_file(self, path: str) -> int:
        """The bytes of the largest file in a folder, or of the file itself."""
        fs, hpath = self._fs(path)
        return max((status.getLen() for status in fs.listStatus(hpath)), default=0)

    # -- schemas -----------------------------------------------------------------------
    def _write_line(self, path: str, text: str) -> None:
        fs, hpath = self._fs(path)
        out = fs.create(hpath, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def _read_line(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        fs, hpath = self._fs(path)
        java_io = self.spark.sparkContext._jvm.java.io
        reader = java_io.BufferedReader(java_io.InputStreamReader(fs.open(hpath), "UTF-8"))
        text = reader.readLine()
        reader.close()
        return text

    def _save_schema(self, path: str, schema: StructType) -> None:
        """Keep the written schema beside the data (``_`` files are skipped by readers), so
        partition columns read back with their own types rather than inferred ones."""
        self._write_line(f"{path}/{SCHEMA_FILE}", schema.json())

    def _load(self, path: str) -> DataFrame:
        schema = self._read_line(f"{path}/{SCHEMA_FILE}")
        if schema:
            return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(path)
        return self.spark.read.parquet(path)

    # -- what readers may see --------------------------------------------------------------
    def _standing_records(self, name: str) -> list[tuple[int, int]]:
        """The number and the batch of every record of a table."""
        names = self.list_dir(f"{self.root}/{STANDING_FOLDER}/{name}")
        return [(int(m[1]), int(m[2])) for m in map(re.compile(r"(\d+)-(\d+)").fullmatch, names) if m]

    def set_standing(self, name: str, batch: int) -> None:
        """Record that every part of a table is written up to ``batch``.

        Each record is a new file whose name says it all, so no reader finds one half written.
        """
        number = max(self._standing_records(name), default=(0, 0))[0] + 1
        self._write_line(f"{self.root}/{STANDING_FOLDER}/{name}/{number}-{int(batch)}", "")

    def standing(self, name: str) -> int:
        """The last batch whose part of the table is wholly written; 0 for an empty table."""
        return max(self._standing_records(name), default=(0, 0))[1]

    # -- whole tables ------------------------------------------------------------------
    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = self.path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        # A whole-table write replaces every partition, whatever the session's overwrite mode.
        writer.option("partitionOverwriteMode", "static").parquet(path)
        self._save_schema(path, df.schema)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self._load(self.path(name))

    def has(self, name: str) -> bool:
        return self.complete(self.path(name))

    # -- per-batch versions ------------------------------------------------------------
    def version_path(self, name: str, batch: int) -> str:
        return f"{self.path(name)}/v{int(batch)}"

    def write_version(self, name: str, df: DataFrame, batch: int,
                      partition_by: Sequence[str] = ()) -> DataFrame:
        path = self.version_path(name, batch)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._save_schema(path, df.schema)
        return self._load(path)

    def versions(self, name: str) -> list[int]:
        """The batches for which a whole version of the table is written."""
        path = self.path(name)
        return [int(entry[1:]) for entry in self.list_dir(path)
                if entry.startswith("v") and entry[1:].isdigit() and self.complete(f"{path}/{entry}")]

    def latest_version(self, name: str, batch: int) -> int | None:
        return max((v for v in self.versions(name) if v <= batch), default=None)

    def read_version(self, name: str, batch: int) -> DataFrame:
        version = self.latest_version(name, batch)
        if version is None:
            raise FileNotFoundError(f"no version of {name} at or before batch {batch}")
        return self._load(self.version_path(name, version))

    # -- batch partitions --------------------------------------------------------------
    def write_partitions(self, name: str, df: DataFrame, partition_col: str = "batchid") -> DataFrame:
        """Overwrite only the partitions present in ``df``; other batches stay untouched."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(self.path(name)))
        self._save_schema(self.path(name), df.schema)
        return self.read(name)

    # -- layout --------------------------------------------------------------------------
    def write_clustered(self, name: str, df: DataFrame, cols: Sequence[str], files: int) -> DataFrame:
        """Write about ``files`` files whose ranges of ``cols`` follow one another, so Parquet
        min/max statistics let readers skip files.  A value of ``cols`` with very many rows
        is spread over neighbouring files by a hash of the other columns."""
        spread = F.xxhash64(*[c for c in df.columns if c not in cols])
        clustered = df.repartitionByRange(files, *cols, spread).sortWithinPartitions(*cols)
        return self.write(name, clustered)
