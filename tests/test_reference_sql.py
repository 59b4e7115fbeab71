"""Every query with reference SQL returns the same rows in Spark and in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from compare import same_rows
from urbanflux.plans import air, air_sql, bikes, bikes_sql, cross, cross_sql, weather, weather_sql
from urbanflux.sources.tables import LANDED_TABLES

PAIRS = [(plans, sql) for plans, sql in ((weather, weather_sql), (bikes, bikes_sql), (air, air_sql), (cross, cross_sql))]


def _cases():
    for plans, sql in PAIRS:
        for name in dir(sql):
            if name.isupper() and not name.endswith("_CTE") and hasattr(plans, name.lower()):
                yield pytest.param(getattr(plans, name.lower()), getattr(sql, name), id=name.lower())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("query,sql", list(_cases()))
def test_query_matches_reference_sql(spark, folder, duck, query, sql):
    df = query(spark, folder)
    expected = duck.execute(sql).fetchall()
    columns = [d[0] for d in duck.description]
    assert df.columns == columns
    ok, why = same_rows(df.collect(), expected)
    assert ok, why
