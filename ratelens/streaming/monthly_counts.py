"""Keep event counts by area and month up to date as record versions arrive.

A record counts where its highest revision says.  When a micro-batch brings a
higher one, the record is taken out of the cell where it counted before and
added to its new one.  These moves are written as a batch of a table, which
tells later batches where each record counts.  It has a few narrow columns, and
the stream keeps no state but its progress.

Every batch writes the whole table of counts, which has a row for each area
and month, from that of the batch before.  A batch that runs again after a
stop starts from the same tables and finds the same moves, so nothing is
counted twice.  A stream that starts without its old progress reads all
records anew and keeps counts of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.calendar import utc_date
from ratelens.plans.records import CURRENT_RECORDS_SQL, VETERAN_COHORTS, clean_code
from ratelens.sources import storage
from ratelens.sources.tables import DEATH_RECORDS, stream_input

COUNTS_TABLE = "monthly_counts"
COUNT_COLUMNS = "state_code string, month date, events bigint, veteran_events bigint"
MOVES_TABLE = "record_moves"
_CELL = "struct<revision: int, state_code: string, month: date, veteran: bigint>"
MOVE_COLUMNS = f"record_id bigint, cell {_CELL}, before {_CELL}"


def record_cells(versions: DataFrame) -> DataFrame:
    """The revision of each record version and the cell that it counts in."""
    cell = F.struct(
        # A version without a number is lower than any other.
        F.coalesce("revision", F.lit(-(2**31))).alias("revision"),
        clean_code(F.col("residence_state")).alias("state_code"),
        F.trunc(utc_date(F.col("event_date")), "month").alias("month"),
        F.coalesce(F.col("cohort").isin(*VETERAN_COHORTS), F.lit(False)).cast("bigint").alias("veteran"),
    )
    return versions.select("record_id", cell.alias("cell"))


def record_moves(arrived: DataFrame, counted: DataFrame) -> DataFrame:
    """Records with a higher revision in ``arrived`` than in ``counted``, with their new cell and the one before.

    Both have ``record_id`` and ``cell``, in any number of versions.
    """
    versions = arrived.withColumn("new", F.lit(True)).unionByName(counted.withColumn("new", F.lit(False)))
    latest = versions.groupBy("record_id").agg(
        F.max(F.when(F.col("new"), F.col("cell"))).alias("cell"), F.max(F.when(~F.col("new"), F.col("cell"))).alias("before")
    )
    higher = F.col("before").isNull() | (F.col("cell.revision") > F.col("before.revision"))
    return latest.filter(F.col("cell").isNotNull() & higher)


def count_changes(moves: DataFrame) -> DataFrame:
    """What moved records add to the counts of each area and month, and take from them."""
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(cell).alias("cell")) for sign, cell in ((1, "cell"), (-1, "before"))]
    changes = moves.select(F.explode(F.array(*signed)).alias("move")).select("move.sign", "move.cell.*")
    return (
        changes.filter(F.col("state_code").isNotNull())
        .groupBy("state_code", "month")
        .agg(F.sum("sign").alias("events"), F.sum(F.col("sign") * F.col("veteran")).alias("veteran_events"))
    )


def _counts_after(spark: SparkSession, path: str, writer: str, before: int | None = None) -> DataFrame:
    """The counts that a stream's last batch wrote, or its last one below ``before``."""
    written = storage.read_batches(spark, path, COUNT_COLUMNS).filter(F.col("writer") == writer)
    if before is not None:
        written = written.filter(F.col("batch") < before)
    last = written.agg(F.max("batch")).first()[0]
    return written.filter(F.col("batch") == F.lit(last)).drop("writer", "batch")


def read_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current counts by area and month, without running the stream; it must have run before."""
    root = storage.warehouse_dir(spark, source_dir)
    writer = spark.read.schema("id string").json(f"{root}/_checkpoints/{MOVES_TABLE}/metadata").first()["id"]
    # Cells that lost their last record stay in the table as zeros.
    return _counts_after(spark, f"{root}/{COUNTS_TABLE}", writer).filter(F.col("events") > 0)


def stream_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the counts by area and month up to date with every record version that arrived since the last run."""
    root = storage.warehouse_dir(spark, source_dir)
    path, moves_path = f"{root}/{COUNTS_TABLE}", f"{root}/{MOVES_TABLE}"

    def commit(versions: DataFrame, batch_id: int) -> None:
        spark, writer = versions.sparkSession, storage.stream_writer(versions)

        def moved() -> DataFrame:
            return storage.read_batches(spark, moves_path, MOVE_COLUMNS).filter(F.col("writer") == writer)

        counted = moved().filter(F.col("batch") < batch_id).select("record_id", "cell")
        storage.write_batch(record_moves(record_cells(versions), counted), moves_path, writer, batch_id)
        changes = count_changes(moved().filter(F.col("batch") == batch_id))
        counts = _counts_after(spark, path, writer, before=batch_id).unionByName(changes)
        totals = [F.sum(name).alias(name) for name in ("events", "veteran_events")]
        storage.write_batch(counts.groupBy("state_code", "month").agg(*totals), path, writer, batch_id)

    query = (
        stream_input(spark, source_dir, DEATH_RECORDS)
        .writeStream.foreachBatch(commit)
        .option("checkpointLocation", f"{root}/_checkpoints/{MOVES_TABLE}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_monthly_counts(spark, source_dir)


# DuckDB statement over the input table that states the counts once all rows have arrived.
MONTHLY_COUNTS_SQL = f"""
SELECT upper(trim(residence_state)) AS state_code, CAST(date_trunc('month', timezone('UTC', event_date)) AS DATE) AS month,
       count(*) AS events, count_if(coalesce(cohort IN ('vha_user', 'other_veteran'), false)) AS veteran_events
FROM ({CURRENT_RECORDS_SQL}) WHERE residence_state IS NOT NULL GROUP BY ALL
"""
