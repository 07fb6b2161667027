"""Entry points for all jobs and reports, each a function of ``(spark, data_dir)`` over a folder of input tables.

Jobs that write output use a fresh work folder and return the data read back from it. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
