"""All-or-nothing table replaces, idempotent merges and resumable streams."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ratelens.plans import records
from ratelens.plans.ingest import typed_area_panel
from ratelens.sources import storage
from ratelens.sources.tables import DEATH_RECORDS, SCHEMAS
from ratelens.streaming import records as record_stream
from ratelens.streaming import sheets as sheet_stream
from tests.frames import normalised


def test_unfinished_version_is_never_read(spark, scratch):
    root = os.path.join(scratch, "tables")
    storage.replace_table(spark.range(3), root, "t")
    # A newer version without the commit marker, as a stopped job leaves it.
    spark.range(10).write.parquet(os.path.join(root, "t", "v99999999999999999999-partial"))
    os.remove(os.path.join(root, "t", "v99999999999999999999-partial", "_SUCCESS"))
    assert storage.read_table(spark, root, "t").count() == 3
    assert storage.replace_table(spark.range(5), root, "t") == 5
    assert storage.read_table(spark, root, "t").count() == 5


def test_failed_write_keeps_the_old_table(spark, scratch):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    root = os.path.join(scratch, "tables")
    storage.replace_table(spark.range(3), root, "t")
    failing = spark.range(1000).repartition(4).withColumn(
        "x", F.when(F.col("id") == 777, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id"))
    )
    with pytest.raises(PySparkException):
        storage.replace_table(failing, root, "t")
    assert sorted(r.id for r in storage.read_table(spark, root, "t").collect()) == [0, 1, 2]


def _copy_table(data_root: str, name: str, target: str) -> None:
    shutil.copy(os.path.join(data_root, "odd", f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))


def test_merge_is_idempotent_and_revision_decides(spark, data_root, scratch):
    _copy_table(data_root, "death_records", scratch)
    first = normalised(records.merge_death_records(spark, scratch).collect())
    again = normalised(records.merge_death_records(spark, scratch).collect())
    assert first == again
    raw = spark.read.parquet(os.path.join(scratch, "death_records.parquet"))
    assert len(first) == raw.select("record_id").distinct().count()


def _split_into_files(table: pa.Table, folder: str, parts: int, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def test_record_stream_resumes_and_ignores_replays(spark, data_root, scratch):
    path = os.path.join(data_root, "odd", "death_records.parquet")
    raw = pq.read_table(path)
    # Rows arrive in no particular order.
    order = pa.array(sorted(range(raw.num_rows), key=lambda i: (i * 7919) % raw.num_rows))
    arrival = raw.take(order)
    folder = os.path.join(scratch, "death_records.parquet")
    half = arrival.num_rows // 2
    _split_into_files(arrival.slice(0, half), folder, 3)
    record_stream.stream_death_records(spark, scratch)
    # More versions arrive after a stop, including a replay of rows already applied.
    _split_into_files(arrival.slice(half), folder, 2, start=3)
    pq.write_table(arrival.slice(0, 100), os.path.join(folder, "part-replay.parquet"))
    result = record_stream.stream_death_records(spark, scratch)
    expected = normalised(records.current_records(spark.read.parquet(path)).collect())
    assert normalised(result.collect()) == expected
    # A later run with nothing new changes nothing, nor does one that lost its progress.
    assert normalised(record_stream.stream_death_records(spark, scratch).collect()) == expected
    root = storage.warehouse_dir(spark, scratch)
    os.rename(os.path.join(root, "_checkpoints"), os.path.join(root, "_lost"))
    assert normalised(record_stream.stream_death_records(spark, scratch).collect()) == expected


def _versions(spark, folder: str, name: str, *rows: tuple[int, int, int]) -> None:
    """Add a file of made-up ``(record_id, revision, age)`` versions."""
    values = [{"record_id": record, "revision": revision, "age": age} for record, revision, age in rows]
    table = spark.createDataFrame(values, SCHEMAS[DEATH_RECORDS]).toArrow()
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def test_stream_and_batch_merge_keep_one_table(spark, scratch):
    folder = os.path.join(scratch, "death_records.parquet")

    def ages(df):
        return {row["record_id"]: (row["revision"], row["age"]) for row in df.collect()}

    _versions(spark, folder, "a.parquet", (1, 2, 41), (2, 1, 50), (2, 1, 50))
    assert ages(record_stream.stream_death_records(spark, scratch)) == {1: (2, 41), 2: (1, 50)}
    # A lower revision of record 1 arrives late; record 2 is revised.
    _versions(spark, folder, "b.parquet", (1, 1, 40), (2, 2, 51))
    assert ages(record_stream.stream_death_records(spark, scratch)) == {1: (2, 41), 2: (2, 51)}
    # The batch merge sees streamed records after their file is gone, and adds a new one.
    os.remove(os.path.join(folder, "a.parquet"))
    _versions(spark, folder, "c.parquet", (3, 1, 60))
    merged = {1: (2, 41), 2: (2, 51), 3: (1, 60)}
    assert ages(records.merge_death_records(spark, scratch)) == merged
    # Merging the same files again writes no rows.
    table = records.current_table_path(storage.warehouse_dir(spark, scratch))
    written = spark.read.parquet(table).count()
    assert ages(records.merge_death_records(spark, scratch)) == merged
    assert spark.read.parquet(table).count() == written
    # What streams in later is read beside the batch's changes.
    _versions(spark, folder, "d.parquet", (3, 2, 61))
    assert ages(record_stream.stream_death_records(spark, scratch)) == merged | {3: (2, 61)}


def test_a_backlog_streams_in_batches_of_limited_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(record_stream, "BATCH_BYTES", 1)
    monkeypatch.setattr(records, "MERGED_BYTES", 100)
    folder = os.path.join(scratch, "death_records.parquet")
    for name, revision in (("a", 2), ("b", 3), ("c", 1)):
        _versions(spark, folder, f"{name}.parquet", *[(record, revision, 40 + revision) for record in range(5)] * 2)
    current = record_stream.stream_death_records(spark, scratch)
    assert {(row["record_id"], row["revision"], row["age"]) for row in current.collect()} == {(k, 3, 43) for k in range(5)}
    table = spark.read.parquet(records.current_table_path(storage.warehouse_dir(spark, scratch)))
    assert table.groupBy("batch").count().count() == 3
    assert table.count() == 15
    assert current.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_two_merges_at_once_lose_nothing(spark, scratch):
    folders = [os.path.join(scratch, name) for name in ("a", "b")]
    for first, folder in zip((0, 500), folders):
        _versions(spark, os.path.join(folder, "death_records.parquet"), "p.parquet", *[(first + k, 1, 30) for k in range(500)])
    root = os.path.join(scratch, "shared")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(2) as pool:
        patch.setattr(storage, "warehouse_dir", lambda spark, source_dir: root)
        list(pool.map(lambda folder: records.merge_death_records(spark, folder).count(), folders))
    assert records.read_current(spark, root).count() == 1000


def test_sheet_stream_appends_each_workbook_once(spark, data_root, scratch):
    rows = pq.read_table(os.path.join(data_root, "odd", "area_panel_rows.parquet"))
    folder = os.path.join(scratch, "area_panel_rows.parquet")
    os.makedirs(folder)
    books = sorted(set(rows.column("workbook").to_pylist()))

    def write_book(i: int, book: str) -> None:
        mask = pc.equal(rows.column("workbook"), book)
        pq.write_table(rows.filter(mask), os.path.join(folder, f"book-{i}.parquet"))

    write_book(0, books[0])
    sheet_stream.ingest_sheets_incremental(spark, scratch)
    for i, book in enumerate(books[1:], start=1):
        write_book(i, book)
    result = sheet_stream.ingest_sheets_incremental(spark, scratch)
    again = sheet_stream.ingest_sheets_incremental(spark, scratch)
    expected = typed_area_panel(spark.read.parquet(os.path.join(data_root, "odd", "area_panel_rows.parquet")))
    assert normalised(result.collect()) == normalised(expected.collect())
    assert again.count() == expected.count()


def test_empty_results_are_written_and_counted(spark, scratch):
    root = os.path.join(scratch, "tables")
    assert storage.replace_table(spark.createDataFrame([], "a int"), root, "empty") == 0
    assert storage.replace_table(spark.range(10).filter("id > 100"), root, "filtered") == 0
    assert storage.read_table(spark, root, "empty").count() == 0
