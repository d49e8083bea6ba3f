"""cpikit: a consumer price index toolkit built on Spark DataFrames.

The package turns raw daily price feeds into a category-weighted price
index.  Every step is a lazy DataFrame transformation, so Catalyst can push
filters into the scans, prune columns and plan the shuffles:

* ``cpikit.functions`` - column expressions (missing-value tokens, strict
  number and date parsing, period keys).
* ``cpikit.sources`` - reading the stored tables, decoding and parsing the
  delivered CSV files, and writing results.
* ``cpikit.operators`` - reusable DataFrame -> DataFrame building blocks
  (aggregates, weights, as-of joins, index arithmetic, hierarchy walks,
  data-quality reports).
* ``cpikit.plans`` - the named jobs; each takes ``(spark, data_dir)`` and
  returns a DataFrame.
* ``cpikit.streaming`` - incremental versions of the ingest and index jobs
  on Structured Streaming.
"""

__version__ = "0.1.0"
