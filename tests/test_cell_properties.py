"""The cell parsers agree with a plain-Python model and with their DuckDB SQL
text on arbitrary short strings built from number-like characters."""

from __future__ import annotations

import math
import re

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelens.functions import cells
from ratelens.plans import sql_cells

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")
WHOLE = re.compile(r"[+-]?[0-9]+")

texts = st.lists(
    st.one_of(st.none(), st.text(alphabet="0123456789.,+- <>*e\n", max_size=8)), min_size=1, max_size=25
)


def model(t):
    if t is None:
        return (None, None, None, None)
    trimmed = t.strip(" ")
    bare = trimmed.replace(",", "")
    rate = float(trimmed) if DECIMAL.fullmatch(trimmed) else None
    whole = int(bare) if WHOLE.fullmatch(bare) else None
    if WHOLE.fullmatch(bare):
        count = int(bare)
    elif DECIMAL.fullmatch(bare):
        x = float(bare)
        count = int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)
    else:
        count = None
    year = int(float(trimmed)) if DECIMAL.fullmatch(trimmed) else None
    return (rate, whole, count, year)


@settings(max_examples=10, deadline=None)
@given(values=texts)
def test_parsers_match_model_and_sql(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, t string")
    got = {
        r["i"]: (r["rate"], r["whole"], r["count"], r["year"])
        for r in df.select(
            "i",
            cells.decimal_value("t").alias("rate"),
            cells.whole_value("t").alias("whole"),
            cells.count_value("t").alias("count"),
            cells.year_value("t").alias("year"),
        ).collect()
    }
    con = duckdb.connect()
    con.execute("CREATE TABLE v (i INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO v VALUES (?, ?)", rows)
    sql = (
        f"SELECT i, {sql_cells.dec('t')}, {sql_cells.whole('t')}, {sql_cells.count('t')}, {sql_cells.year('t')} FROM v"
    )
    duck = {r[0]: tuple(r[1:]) for r in con.sql(sql).fetchall()}
    for i, v in rows:
        expected = model(v)
        assert got[i] == expected, (v, got[i], expected)
        assert duck[i] == expected, (v, duck[i], expected)
