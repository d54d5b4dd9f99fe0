"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from hirelens.plans import quality, reports, stages

CASES = [
    (stages.search_keys, stages.SEARCH_KEYS_SQL),
    (quality.run_schedule_gaps, quality.RUN_SCHEDULE_GAPS_SQL),
    (quality.page_size_stats, quality.PAGE_SIZE_STATS_SQL),
    (quality.capture_duplicates, quality.CAPTURE_DUPLICATES_SQL),
    (quality.late_captures, quality.LATE_CAPTURES_SQL),
    (reports.search_config_conflicts, reports.SEARCH_CONFIG_CONFLICTS_SQL),
]
TABLES = ["runs", "searches", "captures", "export_files"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    return v


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, sf, query, sql):
    tables_dir = str(data_root / sf)
    got = sorted((tuple(norm(v) for v in r) for r in query(spark, tables_dir).collect()), key=repr)
    want = sorted((tuple(norm(v) for v in r) for r in duck(tables_dir, sql)), key=repr)
    assert got == want
