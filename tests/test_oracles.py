"""Every job that has a DuckDB SQL constant (``<NAME>_SQL`` beside the function
``<name>``) must return the same rows as that SQL run by DuckDB, on the sf0.01
tables and on the small tables with nulls, repeats and repeated keys."""

import importlib
import pkgutil

import pytest

import adlens.plans
from tests.oracle import assert_matches


def _cases():
    cases = []
    for info in pkgutil.iter_modules(adlens.plans.__path__):
        module = importlib.import_module(f"adlens.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                fn = getattr(module, attr[:-4].lower(), None)
                if callable(fn):
                    cases.append((attr[:-4].lower(), fn, getattr(module, attr)))
    return sorted(cases, key=lambda c: c[0])


CASES = _cases()


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, which, name, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(query(spark, data_dir), data_dir, sql)
