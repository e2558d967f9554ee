"""Read query-tool CSV exports into one row per line, every cell as text.

An export file has a header line whose first cell names the key (``Year``,
``State`` or ``Race``), data lines, a ``Total`` line, a line of empty
strings and note lines with text in the first column only.  Files carry a
byte-order mark, quote every field and may lack a final newline.

Lines are read with Spark's text source, so a large file is split across
tasks like any other input, and every line is parsed by Spark's own CSV
parser (``from_csv``) under a declared all-text schema.  Exact line numbers
come from each split's start offset in its file: within a task the rows of
a split are consecutive, so a row's position in its split plus the line
counts of the file's earlier splits gives its number.  Those counts are one
small aggregate per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Cells of an export line after the key, by position.
EXPORT_CELLS = ["key_label", "deaths", "population", "crude_rate", "age_adjusted_rate", "ypll"]

_LINE_SCHEMA = ", ".join(f"{c} string" for c in EXPORT_CELLS)
# Quoted empty cells stay empty strings; only cells missing from a short
# line become NULL, and those are read as empty like the rest of the line.
_CSV_OPTIONS = {"nullValue": "\u0001", "emptyValue": "", "mode": "PERMISSIVE"}
_BOM = "\ufeff"


def numbered_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(file_path, file_name, line_no, line)`` for every line of the files, numbered from 1."""
    rows = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("file_path", "block_start").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("lines")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path",
        "block_start",
        "first_seq",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
    )
    numbered = rows.join(offsets, ["file_path", "block_start"], "inner")
    line_no = F.col("lines_before") + F.col("seq") - F.col("first_seq") + F.lit(1)
    return numbered.select("file_path", "file_name", line_no.cast("int").alias("line_no"), "line")


def read_export_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Export files as ``(file_name, line_no, key_name, key_label, deaths, ...)``.

    ``line_no`` counts from 1 at the header, which is not returned.
    """
    lines = numbered_lines(spark, paths).withColumn(
        "line", F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{_BOM}", "")).otherwise(F.col("line"))
    ).filter(F.col("line") != F.lit(""))
    parsed = lines.select(
        "file_path", "file_name", "line_no", F.from_csv(F.col("line"), _LINE_SCHEMA, _CSV_OPTIONS).alias("cells")
    )
    header = parsed.filter(F.col("line_no") == 1).select("file_path", F.col("cells.key_label").alias("key_name"))
    body = parsed.filter(F.col("line_no") > 1)
    return body.join(header, "file_path", "inner").select(
        "file_name",
        "line_no",
        "key_name",
        *[F.coalesce(F.col(f"cells.{c}"), F.lit("")).alias(c) for c in EXPORT_CELLS],
    )
