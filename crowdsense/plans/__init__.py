"""The named jobs. Each is a function of ``(spark, tables_dir)`` that reads
the tables it needs from ``tables_dir`` and returns its result DataFrame.

Where a job's result can be stated in SQL, the module beside it holds that
SQL as a constant, written for DuckDB over the same tables; the tests compare
the two.
"""
