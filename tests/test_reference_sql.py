"""Every job with an exact result equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from disputelens.plans import jobs
from disputelens.plans.reference_sql import reference_jobs, reference_sql

from compare import assert_same_rows

RAW_TABLES = [
    "state_codes",
    "iso_mapping",
    "iso_overrides",
    "military_spending",
    "dispute_dyads",
    "trade_flows",
    "alliance_years",
]


def _folders(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck_by_folder(data_root):
    cons = {}
    for folder in _folders(data_root):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("job", reference_jobs())
def test_job_matches_reference_sql(spark, duck_by_folder, job):
    for folder, con in duck_by_folder.items():
        df = getattr(jobs, job)(spark, folder)
        cur = con.execute(reference_sql(job))
        assert list(df.columns) == [c[0] for c in cur.description]
        assert_same_rows(df.collect(), cur.fetchall())
