"""Every query with reference SQL returns the same rows as the SQL run in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from reference_rows import as_multiset, duck
from viewlens.plans import reference_sql

PLAN_MODULES = ("dashboard", "analytics", "sketches", "models", "storage")


def job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"viewlens.plans.{module}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql.available())
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    result = job(name)(spark, tables_dir)
    expected_rows = duck(tables_dir).sql(reference_sql.load(name)).fetchall()
    got = result.collect()
    assert len(got) == len(expected_rows)
    assert as_multiset(got) == as_multiset(expected_rows)
