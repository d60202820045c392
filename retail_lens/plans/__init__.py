"""Named jobs: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the input tables from ``tables_dir`` and runs one analysis end
to end.  Where a job's result can be stated in SQL, the module keeps that SQL
beside it as a constant (written for DuckDB over views named after the
tables); the tests compare the job with it.
"""
