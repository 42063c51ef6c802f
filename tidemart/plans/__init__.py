"""Queries over a folder of input tables.

Each query is a function ``(spark, data_dir, **params) -> DataFrame`` that
reads the tables it needs and composes operators; nothing runs until the
caller acts on the result. Where a query's result can be stated in SQL, the
module also holds that statement as a ``*_SQL`` constant, written for DuckDB
over views named after the input tables, as an independent check.
"""
