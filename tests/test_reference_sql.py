"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from orderlake import entrypoints as q
from orderlake.reference_sql import reference_sql
from orderlake.sources.tables import INPUT_TABLES

SQL = reference_sql()


def _norm(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


# The mid-size tables, and the small copy with NULLs, repeated rows and repeated keys when present.
FOLDERS = ["sf0.01", "odd"]


def _folder(data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    return path


def _duck(path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = _folder(data_root, folder)
    duck = _duck(path)
    got = getattr(q, name)(spark, path)
    expected = duck.execute(SQL[name]).fetchall()
    columns = [d[0] for d in duck.description]
    assert columns == got.columns
    assert _rows(got.collect()) == _rows(expected)
