"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

import math
from collections import Counter
from datetime import datetime, timezone
from importlib import resources

import duckdb
import pytest

from firmograph.plans import jobs
from firmograph.sources.registry import ALL_TABLES, table_path

SQL_JOBS = sorted(p.name[:-4] for p in resources.files("firmograph.operators").iterdir()
                  if p.name.endswith(".sql"))


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def duck_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    sql = resources.files("firmograph.operators").joinpath(f"{name}.sql").read_text("utf-8")
    cols, expected = duck_rows(tables, sql)
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    missing, extra = Counter(expected) - Counter(got), Counter(got) - Counter(expected)
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
