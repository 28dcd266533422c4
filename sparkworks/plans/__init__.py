"""Ready-to-run jobs over the raw tables.

Each job is a function ``(spark, base_dir)`` that reads the tables stored
as ``<base_dir>/<table>.parquet``, performs the job (including any output
it must write) and returns the result as a DataFrame.  Where the result
can be stated in SQL, a constant beside the job holds that statement over
views named after the tables; the tests compare the two.
"""
