"""Tables that an operator writes on shared storage while it works.

A table that several later steps read is written once, so that a lost
executor costs only the tasks it ran.  Folders lie under the cluster's
``spark.checkpoint.dir``.  Each run has a folder of its own, and only what
the run wrote there can be dropped again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ratelens.sources.storage import shared_dir


class Workspace:
    """A new folder on shared storage for the tables of one run."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table of this run and return the written table."""
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and needs no more."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all(self) -> None:
        self.drop(*list(self._written))
