"""Unit tests of the reusable operators on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from ratelens.operators import (
    carried_pct_change,
    duplicate_keys,
    first_by,
    last_by,
    null_counts,
    top_and_bottom_k,
)


def test_carried_pct_change_with_and_without_fill(spark):
    rows = [("a", 1, 10.0), ("a", 2, None), ("a", 3, 12.0), ("a", 4, 0.0), ("a", 5, 5.0), ("b", 1, None), ("b", 2, 4.0)]
    df = spark.createDataFrame(rows, "s string, t int, v double")
    filled = {(r.s, r.t): (r.yoy_pct, r.rising) for r in carried_pct_change(df, ["s"], ["t"], "v").collect()}
    assert filled[("a", 1)] == (None, False)
    assert filled[("a", 2)] == (0.0, False)
    assert filled[("a", 3)] == (20.0, True)
    assert filled[("a", 4)] == (-100.0, False)
    assert filled[("a", 5)] == (None, False)
    assert filled[("b", 2)] == (None, False)
    plain = {(r.s, r.t): r.yoy_pct for r in carried_pct_change(df, ["s"], ["t"], "v", carry_forward=False).collect()}
    assert plain[("a", 2)] is None and plain[("a", 3)] is None


def test_top_and_bottom_k_overlap_and_null_order(spark):
    rows = [("w", "x", 3.0), ("w", "y", None), ("w", "z", 3.0), ("v", "q", 1.0)]
    df = spark.createDataFrame(rows, "g string, name string, r double")
    out = top_and_bottom_k(
        df,
        ["g"],
        [F.desc_nulls_last("r"), F.asc("name")],
        [F.asc_nulls_first("r"), F.desc("name")],
        2,
    ).collect()
    got = {(r.g, r.side, r["rank"]): r.name for r in out}
    assert got == {
        ("w", "highest", 1): "x",
        ("w", "highest", 2): "z",
        ("w", "lowest", 1): "y",
        ("w", "lowest", 2): "z",
        ("v", "highest", 1): "q",
        ("v", "lowest", 1): "q",
    }


def test_endpoints_keep_null_values(spark):
    rows = [("a", 1, None), ("a", 2, 5.0), ("a", 3, None)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    row = df.groupBy("k").agg(
        first_by(F.col("v"), F.col("t")).alias("first"), last_by(F.col("v"), F.col("t")).alias("last")
    ).collect()[0]
    assert row["first"] is None and row["last"] is None


def test_quality_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 2)], "k string, n int")
    assert [(r.key_text, r.occurrences) for r in duplicate_keys(df, ["k", "n"]).collect()] == [("a | 1", 2)]
    assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {"k": 1, "n": 1}


def test_strict_decimal_fails_on_bad_text(spark):
    import pytest
    from pyspark.errors import PySparkException

    from ratelens.functions import strict_decimal

    good = spark.createDataFrame([(" 1.5 ",), (None,)], "t string").select(strict_decimal("t").alias("x")).collect()
    assert [r.x for r in good] == [1.5, None]
    bad = spark.createDataFrame([("<10",)], "t string").select(strict_decimal("t", "deaths").alias("x"))
    with pytest.raises(PySparkException):
        bad.collect()


def test_registered_views_read_current_versions(spark, scratch):
    from ratelens.sources import storage

    storage.replace_table(spark.range(4), scratch, "numbers")
    assert storage.register_views(spark, scratch, ["numbers", "never_written"]) == ["numbers"]
    assert spark.sql("SELECT count(*) AS n FROM numbers").collect()[0].n == 4


def test_record_rates_from_a_merged_table_match(spark, data_root):
    import os

    from ratelens.plans import record_rates, records
    from ratelens.sources.tables import Inputs
    from tests.frames import normalised

    source = os.path.join(data_root, "odd")
    inputs = Inputs(spark, source)
    merged = records.current_records(inputs.death_records)
    direct = record_rates.national_rate_records_frame(record_rates.RecordRates(inputs))
    reused = record_rates.national_rate_records_frame(record_rates.RecordRates(inputs, current=merged))
    assert normalised(direct.collect()) == normalised(reused.collect())


def test_command_line_lists_and_runs_jobs(spark, data_root, scratch, capsys):
    import os

    from ratelens import cli

    names = cli.jobs()
    assert {"rate_gap", "pooled_area_rate", "stream_death_records", "load_all_sources"} <= set(names)
    cli.main(["--list"])
    assert "rate_gap:" in capsys.readouterr().out
    out = os.path.join(scratch, "result")
    cli.main(["national_rate", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["workbook", "year", "national_rate"]
