"""Where the layered tables live.

The warehouse is a folder tree ``<root>/<layer>/<table>`` with three layers:
``raw`` (documents as fetched), ``norm`` (validated dimensions and facts) and
``business`` (reporting tables).  A table bears the name of the job that
builds it.  Every write of a table makes a new Parquet
folder inside the table's own; the latest finished one is the table.  A reader
keeps the version that was current when it started, so a job may replace what
it reads and what others are still reading.  Old versions stay until a
retention job outside this library removes them.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "skyway.warehouse.dir"
#: End of the name of a version that adds to the ones before it.
ADDED = "-added"


class Warehouse:
    """Paths and read/write helpers for one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Warehouse":
        """The warehouse of all jobs over the raw tables in ``source_dir``.

        The base folder is the ``skyway.warehouse.dir`` setting, else Spark's
        own ``spark.sql.warehouse.dir``; on a cluster it must be shared storage.
        """
        base = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
        norm = os.path.normpath(source_dir.rstrip("/"))
        label = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "source"
        digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{base.rstrip('/')}/skyway/{label}-{digest}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def new_version(self, layer: str, name: str) -> str:
        """A folder for the next version of a table; names sort by time."""
        return f"{self.path(layer, name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None,
              append: bool = False) -> str:
        """Replace a table, or with ``append`` add rows to it, once all rows are written; return the folder of these rows."""
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        folder = self.new_version(layer, name) + (ADDED if append else "")
        writer.parquet(folder)
        return folder

    def versions(self, layer: str, name: str) -> list[str]:
        """Folders that together hold the table now: the last replacement and what was added since."""
        found = sorted(os.path.dirname(p) for p in self.glob(f"{self.path(layer, name)}/v*/_SUCCESS"))
        whole = [i for i, folder in enumerate(found) if not folder.endswith(ADDED)]
        return found[whole[-1]:] if whole else found

    def read(self, layer: str, name: str) -> DataFrame:
        folders = self.versions(layer, name)
        if not folders:
            raise FileNotFoundError(f"no table {layer}/{name} in {self.root}")
        return self.spark.read.parquet(*folders)

    def publish(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace a table and return it as written, with the columns in the order of ``df``."""
        self.write(df, layer, name, partition_by)
        return self.read(layer, name).select(*df.columns)

    def exists(self, layer: str, name: str) -> bool:
        """Whether anything was ever written under the table's folder."""
        return bool(self.glob(self.path(layer, name)))

    def glob(self, pattern: str) -> list[str]:
        """Files and folders that match ``pattern``."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
        return [str(f.getPath().toString()) for f in found or []]
