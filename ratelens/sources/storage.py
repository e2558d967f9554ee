"""Writing result tables so that every replace is all-or-nothing.

Tables live under a warehouse folder on shared storage.  By default it is a
``ratelens-warehouse`` folder inside the cluster's ``spark.checkpoint.dir``,
with one sub-folder per source folder so that results of different inputs
never mix; ``ratelens.warehouse.dir`` overrides it.

A replace writes a complete new version ``<table>/v<stamp>`` next to the
old ones.  Spark's output committer marks a finished write with a
``_SUCCESS`` file, and readers take the newest version that has it.  A job
stopped midway therefore leaves an unmarked folder that nobody reads: each
table is either wholly old or wholly new.

Tables that grow by batches are plain Parquet tables partitioned by who wrote
a batch and its number.  A batch that is written again replaces itself.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "ratelens.warehouse.dir"
# Version of the table and checkpoint layout; a new layout starts in a new
# folder instead of meeting tables or stream progress it cannot read.
LAYOUT_VERSION = "layout-3"
CHECKPOINT_CONF = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its
    own, which also becomes its checkpoint folder.  On a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; result tables need a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratelens-"))
    return spark.sparkContext.getCheckpointDir()


def _source_key(source_dir: str) -> str:
    path = source_dir.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(path))
    return f"{base}-{digest}"


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the result tables derived from ``source_dir``."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = f"{shared_dir(spark).rstrip('/')}/ratelens-warehouse"
    return f"{root.rstrip('/')}/{LAYOUT_VERSION}/{_source_key(source_dir)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest finished version of table ``name``, or None."""
    jpath, fs = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(jpath):
        return None
    versions = sorted(
        (st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()),
        reverse=True,
    )
    jvm = spark.sparkContext._jvm
    for version in versions:
        if not version.startswith("v"):
            continue
        path = f"{root.rstrip('/')}/{name}/{version}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS_MARKER}")):
            return path
    return None


def table_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables under ``root``, whether finished or not."""
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current content of table ``name``, or None if it was never written."""
    path = committed_version(spark, root, name)
    return spark.read.parquet(path) if path else None


def replace_table(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as the new content of table ``name``; returns its row count.

    The count is gathered while writing through an observation, so the data
    is produced once.
    """
    stamp = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    observation = Observation(f"rows_{name}_{stamp[-8:]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/{stamp}")
    return int(observation.get["rows"])


def write_batch(df: DataFrame, path: str, writer: str, batch: int) -> None:
    """Write ``df`` as one batch of the table at ``path``, in place of what the same batch wrote before.

    A batch without rows writes nothing.
    """
    keyed = df.withColumns({"writer": F.lit(writer), "batch": F.lit(batch).cast("bigint")})
    keyed.write.partitionBy("writer", "batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batches of the table at ``path``, with ``writer`` and ``batch``; empty if never written."""
    schema = f"{schema}, writer string, batch bigint"
    jpath, fs = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(jpath) else spark.createDataFrame([], schema)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``; 0 if there is none."""
    jpath, fs = _fs(spark, path)
    return fs.getContentSummary(jpath).getLength() if fs.exists(jpath) else 0


def stream_writer(batch: DataFrame) -> str:
    """The id of the stream that a micro-batch belongs to; it lasts as long as the stream's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_tables(
    spark: SparkSession, root: str, tables: dict[str, DataFrame], parallel: int = 4
) -> DataFrame:
    """Replace several tables, then report ``(table_name, row_count)`` per table.

    The writes are independent Spark jobs submitted from up to ``parallel``
    threads, so small tables do not leave the cluster idle while each
    waits its turn.  Every table is committed on its own, all-or-nothing.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = {name: pool.submit(replace_table, df, root, name) for name, df in tables.items()}
        counts = [(name, future.result()) for name, future in futures.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def register_views(spark: SparkSession, root: str, names: list[str]) -> list[str]:
    """Expose the current version of each table as a temporary view of the same name.

    Returns the names registered; tables never written are skipped.
    """
    registered = []
    for name in names:
        table = read_table(spark, root, name)
        if table is not None:
            table.createOrReplaceTempView(name)
            registered.append(name)
    return registered


def database_name(source_dir: str) -> str:
    """Catalog database of the tables derived from ``source_dir``."""
    return "ratelens_" + "".join(ch if ch.isalnum() else "_" for ch in _source_key(source_dir)).lower()


def publish_tables(spark: SparkSession, source_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Replace several tables and point their catalog names at the new versions.

    Downstream users read ``spark.table("<database>.<table>")``, with the
    database of :func:`database_name`.  A name moves only after its table is
    wholly written, so a failed write leaves the old rows readable.  Names
    last as long as the session's catalog does.
    """
    root, database = warehouse_dir(spark, source_dir), database_name(source_dir)
    report = write_tables(spark, root, tables)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for name in tables:
        table, path = f"{database}.{name}", committed_version(spark, root, name)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    return report
