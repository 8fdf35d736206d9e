"""Each fixed-output job equals its reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from wardlight.plans import jobs

RAW_TABLES = ["patients", "admissions", "icustays", "labevents", "chartevents", "noteevents", "d_items"]
CHECKED = sorted(n[:-4].lower() for n in dir(jobs) if n.endswith("_SQL") and not n.startswith("_"))
EXTRACTS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=EXTRACTS)
def extract(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


def test_every_reference_has_a_job():
    assert len(CHECKED) >= 40
    for name in CHECKED:
        assert callable(getattr(jobs, name))


@pytest.mark.parametrize("name", CHECKED)
def test_job_equals_reference_sql(spark, extract, name):
    folder, con = extract
    df = getattr(jobs, name)(spark, folder)
    got = _sorted(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    res = con.execute(getattr(jobs, name.upper() + "_SQL"))
    assert df.columns == [d[0] for d in res.description]
    want = _sorted(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want
