"""Each job with a SQL statement of its result gives the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest

from leadtime import jobs

SQL = Path(jobs.__file__).resolve().parent / "plans" / "sql"
TABLES = ("receipt_history", "feed_responses", "history_csv_lines", "refresh_runs", "route_watchlist",
          "publish_routes")
NAMES = sorted(p.stem for p in SQL.glob("*.sql"))
ORDERED = {"head_rows"}


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6) + 0.0 if not math.isnan(v) else "nan"
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    expected, columns = _duck(folder, (SQL / f"{name}.sql").read_text(encoding="utf-8"))
    assert df.columns == columns
    if name in ORDERED:
        assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    assert _norm(got) == _norm(expected)


def test_sort_order(spark, data_root):
    rows = jobs.sort_by_receipt(spark, os.path.join(data_root, "sf0.01")).select("date_receipt").collect()
    dates = [r[0] for r in rows]
    present = [d for d in dates if d is not None]
    assert present == sorted(present)
    assert all(d is None for d in dates[len(present):])
