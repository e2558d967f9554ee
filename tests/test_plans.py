"""Plan shape: jobs stay in the JVM, scans are pruned, windows are partitioned."""

from __future__ import annotations

import os

import pytest

from ratelens.plans import areas, record_rates, records
from tests.test_against_sql import CASES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {name: job for name, (job, _) in CASES.items()}
JOBS["approx_distinct_records"] = records.approx_distinct_records
JOBS["approx_rate_quantiles"] = record_rates.approx_rate_quantiles


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation_and_partitioned_windows(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    for line in plan.splitlines():
        for spec in line.split("windowspecdefinition(")[1:]:
            first = _first_argument(spec)
            # A partitioned window lists its keys first; an unpartitioned one
            # starts with its ordering or directly with its frame.
            assert not first.startswith("specifiedwindowframe"), line
            assert " ASC" not in first and " DESC" not in first, line


def _first_argument(text: str) -> str:
    depth = 0
    for i, ch in enumerate(text):
        if ch == "(":
            depth += 1
        elif ch == ")":
            if depth == 0:
                return text[:i]
            depth -= 1
        elif ch == "," and depth == 0:
            return text[:i]
    return text


def test_area_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(areas.national_rate(spark, os.path.join(data_root, "sf0.01")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "region" not in scan.split("ReadSchema:")[1]


def test_record_merge_does_not_carry_remarks(spark, data_root):
    plan = _plan(record_rates.national_rate_from_records(spark, os.path.join(data_root, "sf0.01")))
    scans = [line for line in plan.splitlines() if "death_records" in line and "FileScan" in line]
    assert scans and all("remarks" not in line for line in scans)


def test_record_merge_combines_copies_before_the_shuffle(spark, data_root):
    plan = _plan(records.current_records(spark.read.parquet(os.path.join(data_root, "sf0.01", "death_records.parquet"))))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(record_id" in line)
    assert any("partial_max_by" in line for line in lines[exchange + 1 :])
