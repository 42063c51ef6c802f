"""Compare a Spark result with a DuckDB statement row by row, as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import math


def _norm(value, json_text=False):
    if value is None:
        return None
    if json_text and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else "nan"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(tuple(value))
    return value


def normalise(rows, json_cols=()):
    out = []
    for row in rows:
        out.append(tuple(_norm(v, i in json_cols) for i, v in enumerate(row)))
    return out


def spark_rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def assert_same(df, con, sql, json_columns=(), expect_rows=None):
    """The Spark frame and the DuckDB statement return the same multiset of rows.

    Columns are matched by the statement's column names, in its order.
    """
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    duck = result.fetchall()
    assert set(names) == set(df.columns), (names, df.columns)
    json_idx = {names.index(c) for c in json_columns if c in names}
    left = collections.Counter(normalise(spark_rows(df, names), json_idx))
    right = collections.Counter(normalise(duck, json_idx))
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(
            f"{sum(left.values())} vs {sum(right.values())} rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
    if expect_rows is not None:
        assert sum(left.values()) == expect_rows
    return sum(left.values())
