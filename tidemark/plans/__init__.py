"""Jobs: each reads the app's tables from a data folder and returns (and where
the job calls for it, writes) its result table.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.  Where a
job's result can be stated in plain SQL, the SQL sits beside it as a
module-level constant; the test suite runs it on DuckDB and compares.
"""
