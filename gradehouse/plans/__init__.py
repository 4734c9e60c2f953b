"""Ready-to-run jobs. Each takes a SparkSession and a directory of ``NAME.parquet`` tables.

Jobs that write output take a ``target`` directory, which defaults to a new scratch directory. Each
module has a companion ``MODULE_sql`` with DuckDB reference queries that the tests compare against.
"""
