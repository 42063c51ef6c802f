"""Columns of tables whose names the library does not choose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def quoted(name: str) -> str:
    """A column name as Spark reads it whole, whatever it holds."""
    return "`" + name.replace("`", "``") + "`"


def all_columns(table: DataFrame) -> list[Column]:
    return [F.col(quoted(name)) for name in table.columns]


def free_name(table: DataFrame, name: str) -> str:
    """``name``, or with underscores added if the table has such a column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
