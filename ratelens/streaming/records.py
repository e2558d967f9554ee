"""Maintain the current-records table from a stream of record versions.

Each micro-batch writes the highest revision it holds of every record as a
batch of the table that the batch merge writes too
(:func:`ratelens.plans.records.merge_death_records`).  Readers take the
highest revision over all batches, a rule that is free of order and
idempotent: late versions are never dropped, replays change nothing, and a
lower revision that arrives after a higher one never replaces it.

The stream therefore keeps no state but its progress, and its work per batch
follows the batch, not the table.  A large backlog is read in several batches,
so the memory of a task does not follow the backlog either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.plans.records import CURRENT_TABLE, current_records, current_table_path, read_current
from ratelens.sources import storage
from ratelens.sources.tables import DEATH_RECORDS, stream_input

# Bytes of files that a micro-batch reads; a larger file is a batch of its own.
BATCH_BYTES = 256 << 20


def stream_death_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every record version that arrived since the last run; returns the current records."""
    root = storage.warehouse_dir(spark, source_dir)

    def commit(versions: DataFrame, batch_id: int) -> None:
        storage.write_batch(current_records(versions), current_table_path(root), storage.stream_writer(versions), batch_id)

    query = (
        stream_input(spark, source_dir, DEATH_RECORDS, max_bytes_per_trigger=BATCH_BYTES)
        .writeStream.foreachBatch(commit)
        .option("checkpointLocation", f"{root}/_checkpoints/{CURRENT_TABLE}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, root)
