"""retail_lens: Spark-native analytics for retail sales lines.

The package turns a flat table of point-of-sale and online sales lines into
the numbers a sales dashboard shows: KPIs, rankings, shares, Pareto curves,
time profiles, cohort breakdowns, pivot matrices, order distributions, price
and discount response and new-versus-repeat customer trends, plus the data
engineering around them (CSV ingestion, de-duplication, corrections, customer
profile history, streaming aggregates).

Layout:

* ``functions``  -- reusable Column expressions (NaN handling, calendar keys,
  age bands, CSV field splitting, timestamp parsing).
* ``sources``    -- readers and writers: parquet tables, raw CSV extracts,
  headed CSV export.
* ``operators``  -- DataFrame -> DataFrame operators; every one is built from
  Spark's own expressions so Catalyst plans and distributes it.
* ``plans``      -- named jobs ``job(spark, tables_dir) -> DataFrame`` that read
  the input tables and run one analysis end to end.
* ``streaming``  -- Structured Streaming jobs and the exactly-once batch loader.
"""

__version__ = "0.1.0"
