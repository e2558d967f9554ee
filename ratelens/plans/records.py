"""Event records: merging versions, standardising, validating and profiling.

Raw records arrive as versions: exact repeats, later revisions of the same
``record_id`` and registrations years after the event.  The current table
keeps the highest revision per record.  Everything downstream counts
records through :func:`event_cells`, which pre-aggregates standardised
records to the grain of the population estimates (district, year, sex, age
group, cohort).  That aggregate is tiny next to the records, so every later
join (districts, estimates, weights) runs on small data, and a hot area
costs one partial row per task instead of a skewed shuffle.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.calendar import SECONDS_PER_DAY, utc_month_index, utc_year
from ratelens.operators.joins import distinct_keys
from ratelens.operators.latest import latest_per_key
from ratelens.plans import sql_cells as _q
from ratelens.sources import storage
from ratelens.sources.tables import DEATH_RECORDS, SCHEMAS, Inputs

FIRST_YEAR = 2001
LAST_YEAR = 2023
MAX_AGE = 120
UNKNOWN_AGE = 999
SEXES = ["M", "F"]
COHORTS = ["vha_user", "other_veteran", "non_veteran"]
VETERAN_COHORTS = ["vha_user", "other_veteran"]
CELL_KEYS = ["district_id", "year", "sex", "age_group", "cohort"]
CURRENT_TABLE = "current_records"
QUARANTINE_TABLE = "quarantined_records"
# Stored bytes of the current-records table that one task merges at most.
MERGED_BYTES = 32 << 20
LATE_SECONDS = 365 * SECONDS_PER_DAY
RECORD_COLUMNS = [
    "record_id",
    "district_id",
    "residence_state",
    "event_date",
    "registered_at",
    "sex",
    "age",
    "cohort",
    "revision",
    "remarks",
]


# -------------------------------------------------------------- versions


def current_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``record_id``: the highest revision, columns unchanged.

    ``columns`` limits the carried columns (``record_id`` and ``revision``
    are always kept), so analyses do not shuffle long free-text remarks.
    """
    columns = RECORD_COLUMNS if columns is None else [c for c in RECORD_COLUMNS if c in columns or c in ("record_id", "revision")]
    return latest_per_key(records.select(*columns), ["record_id"], "revision").select(*columns)


# Columns of a record that standardisation reads.
STANDARDISE_COLUMNS = ["record_id", "district_id", "residence_state", "event_date", "sex", "age", "cohort", "revision"]


def record_timeline(records: DataFrame) -> DataFrame:
    """Per record: the current version's event date and the first registration."""
    return records.groupBy("record_id").agg(
        F.max_by("event_date", "revision").alias("event_date"),
        F.min("registered_at").alias("first_registered"),
    )


# ---------------------------------------------------------- standardising


def age_band_lookup(standard_population: DataFrame) -> DataFrame:
    """``(age_years, age_group)`` for every valid age 0..120 of each band.

    Expanding the bands to single ages turns the band lookup into an
    equi-join on a table of at most 121 rows per band.
    """
    lo = F.greatest(F.col("age_lo"), F.lit(0))
    hi = F.least(F.coalesce(F.col("age_hi"), F.lit(MAX_AGE)), F.lit(MAX_AGE))
    bands = standard_population.filter(F.col("age_lo").isNotNull() & (lo <= hi))
    return bands.select(F.explode(F.sequence(lo, hi)).alias("age_years"), "age_group")


def clean_age(age: Column) -> Column:
    """Age in years; NULL when missing, the unknown code, or outside 0..120."""
    return F.when(age.between(0, MAX_AGE) & (age != F.lit(UNKNOWN_AGE)), age)


def clean_code(text: Column) -> Column:
    return F.upper(F.trim(text))


def standardised_frame(current: DataFrame, standard_population: DataFrame) -> DataFrame:
    """Current records with coded sex, age group, state code and event year."""
    sex = clean_code(F.col("sex"))
    rows = current.select(
        "record_id",
        "district_id",
        clean_code(F.col("residence_state")).alias("state_code"),
        utc_year(F.col("event_date")).alias("year"),
        F.when(sex.isin(*SEXES), sex).alias("sex"),
        clean_age(F.col("age")).alias("age_years"),
        "cohort",
    )
    return rows.join(age_band_lookup(standard_population), "age_years", "left").select(
        "record_id", "district_id", "state_code", "year", "sex", "age_years", "age_group", "cohort"
    )


def standardised_records(inputs: Inputs) -> DataFrame:
    current = current_records(inputs.death_records, STANDARDISE_COLUMNS)
    return standardised_frame(current, inputs.standard_population)


def event_cells(standardised: DataFrame) -> DataFrame:
    """Record counts per district, year, sex, age group and cohort (NULLs kept as groups)."""
    return standardised.groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("events"))


def district_areas(districts: DataFrame) -> DataFrame:
    """``(district_id, state)`` of each district."""
    return districts.select("district_id", "state")


def latest_estimates_frame(estimates: DataFrame) -> DataFrame:
    """One estimate per cell: the latest vintage that has a population value."""
    return latest_per_key(
        estimates.select(*CELL_KEYS, "population", "vintage"),
        CELL_KEYS,
        "vintage",
        only_when=F.col("population").isNotNull(),
    )


# ------------------------------------------------------------ validation

# Reasons a standardised record fails validation, in reporting order.
INVALID_REASONS = ["no_district", "no_state", "state_mismatch", "bad_sex", "bad_age", "no_cohort", "bad_year"]


def validated_frame(standardised: DataFrame, districts: DataFrame, area_codes: DataFrame) -> DataFrame:
    """Standardised records with the array of reasons they fail validation."""
    d = district_areas(districts).withColumnRenamed("state", "_district_state")
    named = area_codes.select(F.col("abbrev").alias("state_code"), F.col("state").alias("_code_state"))
    codes = named.dropDuplicates(["state_code"])
    rows = standardised.join(d.withColumn("_known_district", F.lit(True)), "district_id", "left").join(
        codes.withColumn("_known_code", F.lit(True)), "state_code", "left"
    )
    known_district = F.coalesce(F.col("_known_district"), F.lit(False))
    known_code = F.coalesce(F.col("_known_code"), F.lit(False))
    checks = {
        "no_district": ~known_district,
        "no_state": ~known_code,
        "state_mismatch": known_district & known_code & (F.col("_district_state") != F.col("_code_state")),
        "bad_sex": F.col("sex").isNull(),
        "bad_age": F.col("age_group").isNull(),
        "no_cohort": F.coalesce(~F.col("cohort").isin(*COHORTS), F.lit(True)),
        "bad_year": ~F.col("year").between(FIRST_YEAR, LAST_YEAR),
    }
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in INVALID_REASONS]),
        lambda r: r.isNotNull(),
    )
    return rows.withColumn("reasons", reasons).drop("_district_state", "_code_state", "_known_district", "_known_code")


# -------------------------------------------------------------- profiles


def record_quality_frame(records: DataFrame, districts: DataFrame) -> DataFrame:
    """One count per data-quality check of the raw record rows.

    Rows equal in ``record_id`` and ``revision`` are copies, so distinct
    whole rows are counted as distinct (record_id, revision) pairs, from two
    aggregates that each combine on the map side.
    """
    # Copies collapse in each task before the first shuffle and revisions
    # before the second, so no record's copies gather in one task.
    pairs = records.groupBy("record_id", "revision").agg(F.count(F.lit(1)).alias("copies"))
    per_record = pairs.groupBy("record_id").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("versions"))
    version_checks = per_record.agg(
        F.sum(F.col("n") - F.col("versions")).alias("exact_repeat_rows"),
        F.sum(F.col("versions") - F.lit(1)).alias("superseded_rows"),
    )
    known = distinct_keys(districts, "district_id").withColumn("_known", F.lit(True))
    rows = records.join(known, "district_id", "left")
    lag = F.unix_seconds(F.col("registered_at")) - F.unix_seconds(F.col("event_date"))
    row_checks = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("district_id").isNull()).alias("null_district"),
        F.count_if(F.col("district_id").isNotNull() & F.col("_known").isNull()).alias("unknown_district"),
        F.count_if(F.col("residence_state").isNull()).alias("null_state"),
        F.count_if(F.col("residence_state").isNotNull() & ~F.col("residence_state").rlike(r"^[A-Z]{2}\z")).alias(
            "uncoded_state_text"
        ),
        F.count_if(F.coalesce(~F.col("sex").isin(*SEXES), F.lit(True))).alias("sex_not_m_f"),
        F.count_if(F.col("age").isNull() | (F.col("age") == F.lit(UNKNOWN_AGE))).alias("age_unknown"),
        F.count_if(F.col("cohort").isNull()).alias("null_cohort"),
        F.count_if(lag > F.lit(LATE_SECONDS)).alias("late_registrations"),
    )
    order = [
        "rows",
        "exact_repeat_rows",
        "superseded_rows",
        "null_district",
        "unknown_district",
        "null_state",
        "uncoded_state_text",
        "sex_not_m_f",
        "age_unknown",
        "null_cohort",
        "late_registrations",
    ]
    long_rows = row_checks.unpivot([], [c for c in order if c in row_checks.columns], "check_name", "value")
    long_versions = version_checks.unpivot([], version_checks.columns, "check_name", "value")
    return long_rows.select("check_name", F.col("value").cast("bigint")).unionByName(
        long_versions.select("check_name", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))
    )


def late_registration_frame(records: DataFrame) -> DataFrame:
    """Per event year, events first registered more than a year after the event."""
    t = record_timeline(records)
    lag = F.unix_seconds(F.col("first_registered")) - F.unix_seconds(F.col("event_date"))
    return (
        t.withColumn("year", utc_year(F.col("event_date")))
        .filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(lag > F.lit(LATE_SECONDS)).alias("late_events"),
            F.max(F.floor(lag / F.lit(SECONDS_PER_DAY))).cast("bigint").alias("max_lag_days"),
        )
        .withColumn("late_share", F.col("late_events") / F.col("events"))
        .select("year", "events", "late_events", "late_share", "max_lag_days")
    )


def registration_completeness_frame(records: DataFrame, months: int = 36) -> DataFrame:
    """Share of each event year's records registered by each month after year end.

    Each record is counted once, in the first cutoff (months after year end)
    that it is registered before; per year, the counts of the at most 38
    cutoff buckets are summed up to every cutoff.  Records are never
    repeated per cutoff, and the records are aggregated in one pass.
    """
    t = record_timeline(records).withColumn("year", utc_year(F.col("event_date")))
    t = t.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    # Month index of the registration, counted from January of the next year;
    # a record is in by cutoff k when that index is below k.
    month_index = utc_month_index(F.col("first_registered")) - (F.col("year") + F.lit(1)) * F.lit(12)
    # Registrations after the last cutoff share one bucket that is never counted.
    first_k = F.least(F.greatest(month_index + F.lit(1), F.lit(0)), F.lit(months + 1))
    per_month = t.groupBy("year", first_k.alias("k")).agg(F.count(F.lit(1)).alias("n"))
    # At most months + 2 entries per year, so the per-year list is bounded.
    per_year = per_month.groupBy("year").agg(
        F.sum("n").alias("records"), F.collect_list(F.struct("k", "n")).alias("by_k")
    )
    grid = per_year.select("year", "records", "by_k", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("months_after"))
    registered = F.aggregate(
        F.col("by_k"),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + F.when(e["k"] <= F.col("months_after"), e["n"]).otherwise(F.lit(0)),
    )
    return grid.select(
        "year",
        F.col("months_after").cast("int"),
        registered.alias("registered"),
        (registered / F.col("records")).alias("share"),
    )


def approx_distinct_frame(records: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Approximate distinct record ids per state code and event year.

    The sketch keeps small groups exactly, so the error stays within a few
    percent for groups of any size.
    """
    sketch = F.hll_sketch_agg("record_id", log_buckets)
    return (
        records.filter(F.col("residence_state").isNotNull())
        .groupBy(clean_code(F.col("residence_state")).alias("state_code"), utc_year(F.col("event_date")).alias("year"))
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimated_records"))
    )


# ----------------------------------------------------------------- jobs


def current_table_path(root: str) -> str:
    """The current-records table, written in batches by the batch merge and the record stream."""
    return f"{root.rstrip('/')}/{CURRENT_TABLE}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current-records table: the highest revision of each record over all batches.

    A batch holds a record once, so no record has many rows here.  They are
    shuffled as they are, without sorting each task's rows first, to more
    tasks where the table is large.
    """
    path = current_table_path(root)
    versions = storage.read_batches(spark, path, SCHEMAS[DEATH_RECORDS]).select(*RECORD_COLUMNS)
    tasks = storage.stored_bytes(spark, path) // MERGED_BYTES
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        tasks = None
    return latest_per_key(versions, ["record_id"], "revision", combine_before_shuffle=False, tasks=tasks).select(*RECORD_COLUMNS)


def merge_death_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the record versions into the current-records table and return it.

    Only records that are new or have a higher revision than the table are
    written, so rerunning with the same or older input adds no rows.  Each
    merge writes a batch of its own, so merges may run beside each other and
    beside the record stream.
    """
    root = storage.warehouse_dir(spark, source_dir)
    incoming = current_records(Inputs(spark, source_dir).death_records)
    known = read_current(spark, root).select("record_id", F.col("revision").alias("_known"))
    newer = F.col("_known").isNull() | (F.col("revision") > F.col("_known"))
    changed = incoming.join(known, "record_id", "left").filter(newer).select(*RECORD_COLUMNS)
    storage.write_batch(changed, current_table_path(root), f"merge-{uuid.uuid4().hex}", 0)
    return read_current(spark, root)


def standardise_death_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records as analysis-ready rows with coded fields."""
    return standardised_records(Inputs(spark, source_dir))


def write_quarantine(checked: DataFrame, root: str) -> None:
    """Replace the quarantine table by the records of a :func:`validated_frame` that fail, with their reasons."""
    storage.replace_table(checked.filter(F.size("reasons") > 0).select("record_id", "reasons"), root, QUARANTINE_TABLE)


def quarantine_invalid_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write failing records to a quarantine table and passing ones to a clean table."""
    inputs = Inputs(spark, source_dir)
    root = storage.warehouse_dir(spark, source_dir)
    checked = validated_frame(standardised_records(inputs), inputs.districts, inputs.area_codes)
    # Both tables come from one validation pass; the persisted rows are
    # recomputed from lineage if an executor holding them is lost.
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.replace_table(checked.filter(F.size("reasons") == 0).drop("reasons"), root, "clean_records")
        write_quarantine(checked, root)
    finally:
        checked.unpersist()
    return storage.read_table(spark, root, QUARANTINE_TABLE)


def record_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One figure per data-quality check of the raw event records."""
    inputs = Inputs(spark, source_dir)
    return record_quality_frame(inputs.death_records, inputs.districts)


def latest_population_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the estimates into the estimates table: latest vintage with a value per cell."""
    root = storage.warehouse_dir(spark, source_dir)
    incoming = Inputs(spark, source_dir).population_estimates.select(*CELL_KEYS, "population", "vintage")
    existing = storage.read_table(spark, root, "population_estimates")
    combined = incoming if existing is None else existing.select(*CELL_KEYS, "population", "vintage").unionByName(incoming)
    storage.replace_table(latest_estimates_frame(combined), root, "population_estimates")
    return storage.read_table(spark, root, "population_estimates")


def event_counts_by_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current events per district, year, sex, age group and cohort."""
    cells = event_cells(standardised_records(Inputs(spark, source_dir)))
    complete = F.lit(True)
    for key in CELL_KEYS:
        complete = complete & F.col(key).isNotNull()
    return cells.filter(complete & F.col("year").between(FIRST_YEAR, LAST_YEAR))


def late_registration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event year, how many events were first registered over a year late."""
    return late_registration_frame(Inputs(spark, source_dir).death_records)


def registration_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event year, the share registered by each month after the year ends."""
    return registration_completeness_frame(Inputs(spark, source_dir).death_records)


def approx_distinct_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct records per state code and event year over all versions."""
    return approx_distinct_frame(Inputs(spark, source_dir).death_records)


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

CURRENT_RECORDS_SQL = f"""
SELECT {', '.join(RECORD_COLUMNS)} FROM death_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) = 1
"""

STANDARDISED_RECORDS_SQL = f"""
SELECT r.record_id, r.district_id, r.state_code, r.year, r.sex, r.age_years, b.age_group, r.cohort
FROM (
  SELECT record_id, district_id, upper(trim(residence_state)) AS state_code, {_q.utc_year('event_date')} AS year,
         CASE WHEN upper(trim(sex)) IN ('M', 'F') THEN upper(trim(sex)) END AS sex,
         CASE WHEN age BETWEEN 0 AND {MAX_AGE} AND age <> {UNKNOWN_AGE} THEN age END AS age_years, cohort
  FROM ({CURRENT_RECORDS_SQL})
) r
LEFT JOIN standard_population b ON r.age_years >= b.age_lo AND (b.age_hi IS NULL OR r.age_years <= b.age_hi)
"""

LATEST_ESTIMATES_SQL = """
SELECT district_id, year, sex, age_group, cohort,
       arg_max(population, CASE WHEN population IS NOT NULL THEN vintage END) AS population,
       max(CASE WHEN population IS NOT NULL THEN vintage END) AS vintage
FROM population_estimates GROUP BY district_id, year, sex, age_group, cohort
"""

EVENT_COUNTS_BY_CELL_SQL = f"""
SELECT district_id, year, sex, age_group, cohort, count(*) AS events
FROM ({STANDARDISED_RECORDS_SQL})
WHERE district_id IS NOT NULL AND sex IS NOT NULL AND age_group IS NOT NULL AND cohort IS NOT NULL
  AND year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
GROUP BY ALL
"""

QUARANTINED_RECORDS_SQL = f"""
WITH s AS ({STANDARDISED_RECORDS_SQL}),
c AS (
  SELECT s.record_id,
    [CASE WHEN d.district_id IS NULL THEN 'no_district' END,
     CASE WHEN a.abbrev IS NULL THEN 'no_state' END,
     CASE WHEN d.district_id IS NOT NULL AND a.abbrev IS NOT NULL AND d.state <> a.state THEN 'state_mismatch' END,
     CASE WHEN s.sex IS NULL THEN 'bad_sex' END,
     CASE WHEN s.age_group IS NULL THEN 'bad_age' END,
     CASE WHEN s.cohort IS NULL OR s.cohort NOT IN ({', '.join(repr(c) for c in COHORTS)}) THEN 'no_cohort' END,
     CASE WHEN s.year NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR} THEN 'bad_year' END] AS checks
  FROM s
  LEFT JOIN districts d ON s.district_id = d.district_id
  LEFT JOIN (SELECT DISTINCT ON (abbrev) abbrev, state FROM area_codes) a ON s.state_code = a.abbrev
)
SELECT record_id, list_filter(checks, lambda x: x IS NOT NULL) AS reasons FROM c
WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0
"""

RECORD_QUALITY_PROFILE_SQL = f"""
WITH r AS (SELECT * FROM death_records),
v AS (SELECT record_id, count(*) AS n, count(DISTINCT revision) AS versions FROM r GROUP BY record_id)
SELECT 'rows' AS check_name, count(*) AS value FROM r
UNION ALL SELECT 'exact_repeat_rows', coalesce(sum(n - versions), 0) FROM v
UNION ALL SELECT 'superseded_rows', coalesce(sum(versions - 1), 0) FROM v
UNION ALL SELECT 'null_district', count_if(district_id IS NULL) FROM r
UNION ALL SELECT 'unknown_district', count_if(district_id IS NOT NULL AND district_id NOT IN (SELECT district_id FROM districts WHERE district_id IS NOT NULL)) FROM r
UNION ALL SELECT 'null_state', count_if(residence_state IS NULL) FROM r
UNION ALL SELECT 'uncoded_state_text', count_if(residence_state IS NOT NULL AND NOT regexp_full_match(residence_state, '[A-Z]{{2}}')) FROM r
UNION ALL SELECT 'sex_not_m_f', count_if(sex IS NULL OR sex NOT IN ('M', 'F')) FROM r
UNION ALL SELECT 'age_unknown', count_if(age IS NULL OR age = {UNKNOWN_AGE}) FROM r
UNION ALL SELECT 'null_cohort', count_if(cohort IS NULL) FROM r
UNION ALL SELECT 'late_registrations', count_if(epoch(registered_at) - epoch(event_date) > {LATE_SECONDS}) FROM r
"""

_TIMELINE_SQL = f"""
SELECT record_id, arg_max(event_date, revision) AS event_date, min(registered_at) AS first_registered,
       {_q.utc_year('arg_max(event_date, revision)')} AS year
FROM death_records GROUP BY record_id
"""

LATE_REGISTRATION_PROFILE_SQL = f"""
SELECT year, count(*) AS events, count_if(lag_s > {LATE_SECONDS}) AS late_events,
       count_if(lag_s > {LATE_SECONDS}) / count(*) AS late_share,
       CAST(max(floor(lag_s / {SECONDS_PER_DAY})) AS BIGINT) AS max_lag_days
FROM (SELECT year, epoch(first_registered) - epoch(event_date) AS lag_s FROM ({_TIMELINE_SQL}))
WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
GROUP BY year
"""

REGISTRATION_COMPLETENESS_SQL = f"""
WITH y AS (
  SELECT year, list(epoch(timezone('UTC', first_registered))) AS registrations, count(*) AS records
  FROM ({_TIMELINE_SQL}) WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} GROUP BY year
),
g AS (SELECT year, registrations, records, unnest(range(0, 37)) AS m FROM y),
c AS (
  SELECT year, CAST(m AS INTEGER) AS months_after, records,
         len(list_filter(registrations, lambda x: x < epoch(make_timestamp(year + 1, 1, 1, 0, 0, 0) + to_months(CAST(m AS INTEGER))))) AS registered
  FROM g
)
SELECT year, months_after, CAST(registered AS BIGINT) AS registered, registered / records AS share FROM c
"""
