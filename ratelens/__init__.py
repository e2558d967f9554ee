"""ratelens: clean published mortality exports and compare event rates on Spark.

Subpackages:

* ``functions`` -- Column expressions for parsing cells, safe division,
  rounding and labels.
* ``sources`` -- reading the input tables, CSV exports and Excel workbooks,
  and writing result tables so that each replace is all-or-nothing.
* ``operators`` -- reusable DataFrame transformations (pooled rates,
  endpoints, carried-forward percent change, top/bottom k, checks).
* ``plans`` -- the jobs: ingestion, comparisons, trends, area analyses,
  record-level rates and audits.  Each job is a function of
  ``(spark, source_dir)`` that returns a DataFrame.
* ``streaming`` -- incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
