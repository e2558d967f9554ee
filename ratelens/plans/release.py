"""A de-identified file of event records in which nobody stands out.

Records are released with all their values where enough others share them.
Those left over lose their area, then their age group too, and what still
stands out is withheld.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.plans.records import STANDARDISED_RECORDS_SQL, standardised_records
from ratelens.sources import storage
from ratelens.sources.tables import Inputs

SHOWN = ["year", "sex", "cohort", "age_group", "state_code"]
# How many of the last columns each step hides.
HIDDEN_BY_STEP = [0, 1, 2]
HIDDEN = "*"
UNKNOWN = "unknown"
LEAST_ALIKE = 10
RELEASED_TABLE = "released_records"


def released_frame(standardised: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """A row per released record, with the values that at least ``least`` released records share.

    What each combination of values may show is decided on counts; the
    records are then joined with it.
    """
    records = standardised.select("year", *[F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(name) for name in SHOWN[1:]])
    cells = records.groupBy(*SHOWN).agg(F.count(F.lit(1)).alias("records")).withColumn("hidden", F.lit(None).cast("int"))
    for hidden in HIDDEN_BY_STEP:
        alike = Window.partitionBy(*SHOWN[: len(SHOWN) - hidden])
        left = F.sum(F.when(F.col("hidden").isNull(), F.col("records"))).over(alike)
        cells = cells.withColumn("hidden", F.coalesce("hidden", F.when(left >= least, F.lit(hidden))))

    def shown(place: int, name: str) -> Column:
        visible = F.col("hidden") < len(SHOWN) - place
        return F.when(visible, F.col(name)).otherwise(HIDDEN).alias(name) if place else F.col(name)

    allowed = cells.filter("hidden IS NOT NULL").drop("records")
    return records.join(allowed, SHOWN).select(*[shown(place, name) for place, name in enumerate(SHOWN)])


def publish_record_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the de-identified records as a table, replacing the earlier one, and return it."""
    root = storage.warehouse_dir(spark, source_dir)
    storage.replace_table(released_frame(standardised_records(Inputs(spark, source_dir))), root, RELEASED_TABLE)
    return storage.read_table(spark, root, RELEASED_TABLE)


# ------------------------------------------------------------ SQL statement

PUBLISH_RECORD_FILE_SQL = f"""
WITH r AS (
  SELECT record_id, year, coalesce(sex, '{UNKNOWN}') AS sex, coalesce(cohort, '{UNKNOWN}') AS cohort,
         coalesce(age_group, '{UNKNOWN}') AS age_group, coalesce(state_code, '{UNKNOWN}') AS state_code
  FROM ({STANDARDISED_RECORDS_SQL})
),
a AS (SELECT *, count(*) OVER (PARTITION BY year, sex, cohort, age_group, state_code) AS alike FROM r),
b AS (SELECT * EXCLUDE alike, count(*) OVER (PARTITION BY year, sex, cohort, age_group) AS alike FROM a WHERE alike < {LEAST_ALIKE}),
c AS (SELECT * EXCLUDE alike, count(*) OVER (PARTITION BY year, sex, cohort) AS alike FROM b WHERE alike < {LEAST_ALIKE})
SELECT year, sex, cohort, age_group, state_code FROM a WHERE alike >= {LEAST_ALIKE}
UNION ALL SELECT year, sex, cohort, age_group, '{HIDDEN}' FROM b WHERE alike >= {LEAST_ALIKE}
UNION ALL SELECT year, sex, cohort, '{HIDDEN}', '{HIDDEN}' FROM c WHERE alike >= {LEAST_ALIKE}
"""
