"""Ingest area-by-year sheets continuously as new workbooks arrive.

Typing a sheet row needs nothing but the row, so the stream is stateless:
rows are typed as in the batch job and appended to the panel through
Spark's file sink.  The sink's commit log and the query checkpoint record
which input files were processed, so after a stop the query resumes with
the first unprocessed file and a batch is never appended twice.  Readers
of the sink see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.plans.ingest import typed_area_panel
from ratelens.sources import storage
from ratelens.sources.tables import AREA_PANEL_ROWS, stream_input

TABLE = "area_panel_stream"


def run_sheet_stream(rows: DataFrame, output: str, checkpoint: str) -> None:
    """Type every available sheet row and append it to ``output``, then stop."""
    query = (
        typed_area_panel(rows)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_sheets_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly arrived area-by-year sheets to the panel exactly once."""
    root = storage.warehouse_dir(spark, source_dir)
    output = f"{root}/{TABLE}"
    run_sheet_stream(stream_input(spark, source_dir, AREA_PANEL_ROWS), output, f"{root}/_checkpoints/{TABLE}")
    return spark.read.parquet(output)
