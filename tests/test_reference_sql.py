"""Every query with reference SQL returns what the SQL states, on the small
scale and on the dirty copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemart.plans import (
    activity, alerts, changes, devices, ingest, orders, payments, products, sales, topics,
)

MODULES = [ingest, activity, changes, orders, sales, alerts, topics, devices, payments, products]


def _pairs():
    for module in MODULES:
        for name, sql in vars(module).items():
            if not name.endswith("_SQL"):
                continue
            query = getattr(module, name[:-4].lower(), None)
            if inspect.isfunction(query) and query.__module__ == module.__name__:
                yield pytest.param(query, sql, id=f"{module.__name__.rsplit('.', 1)[-1]}.{query.__name__}")


PAIRS = list(_pairs())


def test_every_query_has_reference_sql():
    assert len(PAIRS) == 57


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_reference_sql(spark, duck_views, folder, query, sql):
    path = data_dir(folder)
    con = duck_views(path)
    assert_same(query(spark, path), con, sql, json_columns=("value",))
