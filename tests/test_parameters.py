"""Job parameters reach the jobs, from Python and from the command line."""

from __future__ import annotations

import os

from ratelens import cli
from ratelens.plans import areas


def test_year_ranges_select_rows(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    pooled = {(r.workbook, r.state, r.region): r.crude_rate for r in areas.pooled_area_rate(spark, source, (2005, 2007)).collect()}
    highlighted = areas.region_highlight(spark, source, years=(2005, 2007)).collect()
    assert {(r.workbook, r.state, r.region): r.crude_rate for r in highlighted} == pooled
    assert all(pooled[r.workbook, r.state, r.region] == r.crude_rate for r in areas.area_extremes(spark, source, 2, (2005, 2007)).collect())


def test_command_line_passes_parameters(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)
    source, output = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "result")
    cli.main(["area_extremes", source, "--output", output, "--param", "k=1", "--param", "years=[2005, 2007]"])
    wanted = areas.area_extremes(spark, source, 1, (2005, 2007)).collect()
    assert sorted(map(str, spark.read.parquet(output).collect())) == sorted(map(str, wanted))
    assert cli.parameters(["name=plain text", "flag=true"]) == {"name": "plain text", "flag": True}
