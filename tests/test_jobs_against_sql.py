"""Every job that has a DuckDB statement returns the same rows as it, at
scale 0.01 and on the small table copy with nulls, repeats and repeated keys."""

import importlib

import pytest

from dimflow.plans import sql

from .support import diff, duck, duck_rows, spark_rows

MODULES = ["dimflow.plans.accounts", "dimflow.plans.prices", "dimflow.plans.events"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(name)(spark, data_dir))
    want = duck_rows(duck(data_dir), sql.load(name))
    assert got == want, diff(got, want)
