"""The stream of monthly counts: moves, late and repeated versions, stops, replays and lost progress.

All records are made up for the test.
"""

from __future__ import annotations

import glob
import os
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratelens.sources import storage
from ratelens.sources.tables import DEATH_RECORDS, SCHEMAS
from ratelens.streaming import monthly_counts
from ratelens.streaming.monthly_counts import stream_monthly_counts


def arrive(spark, folder: str, name: str, *rows: tuple) -> None:
    """Add a file of ``(record_id, revision, area, month, cohort)`` versions."""
    values = []
    for record, revision, area, month, cohort in rows:
        when = datetime(2020, month, 28, tzinfo=timezone.utc)
        values.append({"record_id": record, "revision": revision, "residence_state": area, "event_date": when, "cohort": cohort})
    os.makedirs(folder, exist_ok=True)
    pq.write_table(spark.createDataFrame(values, SCHEMAS[DEATH_RECORDS]).toArrow(), os.path.join(folder, name))


def counts(df) -> dict[tuple, tuple]:
    return {(row["state_code"], row["month"].month): (row["events"], row["veteran_events"]) for row in df.collect()}


def test_counts_follow_revisions(spark, scratch):
    folder = os.path.join(scratch, "death_records.parquet")
    arrive(
        spark, folder, "a.parquet",
        (1, 1, " ca ", 1, "vha_user"), (1, 1, " ca ", 1, "vha_user"), (2, 1, "CA", 1, "non_veteran"), (3, 2, "TX", 2, None), (4, 1, None, 2, "vha_user"),
    )
    first = {("CA", 1): (2, 1), ("TX", 2): (1, 0)}
    found = stream_monthly_counts(spark, scratch)
    assert counts(found) == first and all(type(row["month"]) is date and row["month"].day == 1 for row in found.collect())
    # Repeats and a lower revision that arrives late change nothing.
    arrive(spark, folder, "b.parquet", (1, 1, "CA", 1, "vha_user"), (3, 1, "NY", 5, "vha_user"))
    assert counts(stream_monthly_counts(spark, scratch)) == first
    # Record 3 leaves TX, which empties that row; 2 changes its cohort, 4 gets an area, and 1 loses its own.
    arrive(spark, folder, "c.parquet", (3, 3, "CA", 1, "vha_user"), (2, 2, "CA", 1, "other_veteran"), (4, 2, "AK", 2, None), (1, 2, None, 1, None))
    moved = {("CA", 1): (2, 2), ("AK", 2): (1, 0)}
    assert counts(stream_monthly_counts(spark, scratch)) == moved
    assert counts(stream_monthly_counts(spark, scratch)) == moved
    # Two revisions in one batch count as the higher one, and a replayed file adds nothing.
    arrive(spark, folder, "d.parquet", (4, 4, "AK", 3, None), (4, 3, "AK", 9, None), (3, 3, "CA", 1, "vha_user"))
    last = {("CA", 1): (2, 2), ("AK", 3): (1, 0)}
    assert counts(stream_monthly_counts(spark, scratch)) == last
    # Without its progress the stream counts all records anew.
    root = storage.warehouse_dir(spark, scratch)
    os.rename(os.path.join(root, "_checkpoints"), os.path.join(root, "_lost"))
    assert counts(stream_monthly_counts(spark, scratch)) == last


def test_stop_after_the_counts_were_written(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "death_records.parquet")
    arrive(spark, folder, "a.parquet", (1, 1, "CA", 1, None), (2, 1, "CA", 1, None))
    assert counts(stream_monthly_counts(spark, scratch)) == {("CA", 1): (2, 0)}
    arrive(spark, folder, "b.parquet", (1, 2, "TX", 1, None), (3, 1, "CA", 1, None))
    write = storage.write_batch

    def written_then_stopped(*batch) -> None:
        write(*batch)
        raise RuntimeError("stopped before the batch was marked as done")

    monkeypatch.setattr(monthly_counts.storage, "write_batch", written_then_stopped)
    with pytest.raises(StreamingQueryException):
        stream_monthly_counts(spark, scratch)
    monkeypatch.undo()
    assert counts(stream_monthly_counts(spark, scratch)) == {("CA", 1): (2, 0), ("TX", 1): (1, 0)}


def test_stop_between_the_moves_and_the_counts(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "death_records.parquet")
    arrive(spark, folder, "a.parquet", (1, 1, "CA", 1, None), (2, 1, "CA", 1, None))
    assert counts(stream_monthly_counts(spark, scratch)) == {("CA", 1): (2, 0)}
    arrive(spark, folder, "b.parquet", (1, 2, "TX", 1, None), (3, 1, "CA", 1, None))
    write = storage.write_batch

    def stopped_before_the_counts(df, path, *batch) -> None:
        if path.endswith(monthly_counts.COUNTS_TABLE):
            raise RuntimeError("stopped before the counts were written")
        write(df, path, *batch)

    monkeypatch.setattr(monthly_counts.storage, "write_batch", stopped_before_the_counts)
    with pytest.raises(StreamingQueryException):
        stream_monthly_counts(spark, scratch)
    monkeypatch.undo()
    assert counts(stream_monthly_counts(spark, scratch)) == {("CA", 1): (2, 0), ("TX", 1): (1, 0)}


def test_no_record_is_held_in_memory_between_batches(spark, scratch):
    folder = os.path.join(scratch, "death_records.parquet")
    arrive(spark, folder, "a.parquet", (1, 1, "CA", 1, None))
    assert counts(stream_monthly_counts(spark, scratch)) == {("CA", 1): (1, 0)}
    progress = os.path.join(storage.warehouse_dir(spark, scratch), "_checkpoints")
    assert glob.glob(f"{progress}/*/commits/0") and not glob.glob(f"{progress}/*/state/*")
