"""Each job with an SQL statement of its result must return what DuckDB computes from the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from cpikit.plans import cpi, feeds, price_store, store
from cpikit.plans.oracles import oracle_queries
from tests.conftest import assert_same_rows, data_dir, duck

ORACLES = oracle_queries()
MODULES = (cpi, feeds, price_store, store)


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def _py(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, folder, name):
    d = data_dir(folder)
    df = job(name)(spark, d)
    got = [tuple(_py(v) for v in r) for r in df.collect()]
    con = duck(d)
    rel = con.sql(ORACLES[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], name
    want = [tuple(_py(v) for v in r) for r in rel.fetchall()]
    assert_same_rows(got, want, f"{name}@{folder}")
