"""Every job with reference SQL returns exactly what the SQL states, on two table sets.

The SQL runs in DuckDB over views named after the raw tables; rows compare as
multisets.
"""

import os

import duckdb
import pytest

from eventide.plans import access_log, behavior, enrich, feeds, history, messages, roster, shoppers, words

from .conftest import data_root

MODULES = [access_log, behavior, enrich, feeds, history, messages, roster, shoppers, words]
TABLE_SETS = ["sf0.01", "odd"]


def _pairs():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[:-4].lower() + "_job", None)
                if job is not None:
                    yield pytest.param(mod, name, job, id=name[:-4].lower())


def _duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{base}/{f}'")
    return con


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def get(table_set):
        if table_set not in cons:
            cons[table_set] = _duck(os.path.join(data_root(), table_set))
        return cons[table_set]
    return get


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("mod,sql_name,job", list(_pairs()))
def test_job_matches_reference_sql(spark, duck, table_set, mod, sql_name, job):
    base = os.path.join(data_root(), table_set)
    got = sorted((tuple(r) for r in job(spark, base).collect()), key=repr)
    expected = sorted((tuple(r) for r in duck(table_set).execute(getattr(mod, sql_name)).fetchall()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
