"""Reading the input tables of a source folder.

A source folder holds one Parquet table per input, named ``<table>.parquet``
(a file or a directory of part files).  Sheet and export tables keep every
cell as text, exactly as the publisher's file shows it; typing happens in the
ingestion jobs.  Reads are lazy, so Catalyst pushes filters and column
pruning into each scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Inputs that describe published workbooks and exports, one row per sheet row
# or CSV line, every cell as text.
COHORT_SHEET_ROWS = "cohort_sheet_rows"
AREA_PANEL_ROWS = "area_panel_rows"
AREA_SEX_ROWS = "area_sex_rows"
EXPORT_ROWS = "export_rows"
# Record-level inputs and dimensions.
DEATH_RECORDS = "death_records"
POPULATION_ESTIMATES = "population_estimates"
DISTRICTS = "districts"
AREA_CODES = "area_codes"
STANDARD_POPULATION = "standard_population"


_COHORT_CELLS = ", ".join(
    f"{group}_{measure} string"
    for group in ("total", "male", "female")
    for measure in ("deaths", "population", "crude_rate", "adj_rate")
)

# Declared schema of each input.  Reading under a declared schema skips
# footer inference and fails fast when a source changes its layout.
SCHEMAS = {
    COHORT_SHEET_ROWS: f"workbook string, sheet string, row_no int, year string, {_COHORT_CELLS}",
    AREA_PANEL_ROWS: (
        "workbook string, row_no int, year string, region string, state string, "
        "deaths string, population string, crude_rate string"
    ),
    AREA_SEX_ROWS: "workbook string, row_no int, year string, region string, state string, sex string, deaths string",
    EXPORT_ROWS: (
        "file_name string, line_no int, key_name string, key_label string, deaths string, "
        "population string, crude_rate string, age_adjusted_rate string, ypll string"
    ),
    DEATH_RECORDS: (
        "record_id bigint, district_id bigint, residence_state string, event_date timestamp, "
        "registered_at timestamp, sex string, age int, cohort string, revision int, remarks string"
    ),
    POPULATION_ESTIMATES: (
        "district_id bigint, year int, sex string, age_group string, cohort string, population bigint, vintage int"
    ),
    DISTRICTS: "district_id bigint, district_name string, state string, urban boolean",
    AREA_CODES: "state string, abbrev string",
    STANDARD_POPULATION: "age_group string, age_lo int, age_hi int, std_population bigint",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of ``source_dir`` as a lazy DataFrame, under its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(source_dir, name))


class Inputs:
    """Lazy accessors for the input tables of one source folder.

    Each table is resolved once per instance (file listing and footer
    schema), however often a job refers to it.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.source_dir, name)

    @cached_property
    def cohort_sheet_rows(self) -> DataFrame:
        return self._read(COHORT_SHEET_ROWS)

    @cached_property
    def area_panel_rows(self) -> DataFrame:
        return self._read(AREA_PANEL_ROWS)

    @cached_property
    def area_sex_rows(self) -> DataFrame:
        return self._read(AREA_SEX_ROWS)

    @cached_property
    def export_rows(self) -> DataFrame:
        return self._read(EXPORT_ROWS)

    @cached_property
    def death_records(self) -> DataFrame:
        return self._read(DEATH_RECORDS)

    @cached_property
    def population_estimates(self) -> DataFrame:
        return self._read(POPULATION_ESTIMATES)

    @cached_property
    def districts(self) -> DataFrame:
        return self._read(DISTRICTS)

    @cached_property
    def area_codes(self) -> DataFrame:
        return self._read(AREA_CODES)

    @cached_property
    def standard_population(self) -> DataFrame:
        return self._read(STANDARD_POPULATION)


def stream_input(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """One input table read as a stream of arriving files.

    A table stored as a directory streams its part files; a table stored
    as a single file streams from ``source_dir`` filtered to that file
    name.  The schema is taken from the table's footer, not inferred per
    batch.
    """
    path = table_path(source_dir, name)
    schema = SCHEMAS.get(name) or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())
