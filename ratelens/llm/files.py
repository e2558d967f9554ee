"""Binary files that tasks write on storage shared by all executors."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def new_file(folder: str, suffix: str) -> tuple[NativeFile, str]:
    """Open a new file under ``folder``, a path or URI; returns the stream and the file's path.

    Names hold the partition and a random part, so a task that runs again
    never touches the file of an earlier attempt.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    return store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}"


def open_file(path: str) -> NativeFile:
    """Open a file for reading at any place."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def spread(files: DataFrame) -> DataFrame:
    """A list of files dealt over all tasks; its rows are few and short, but reading what they name is not."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
