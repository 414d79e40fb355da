"""Shared fixtures: one local Spark session, the table folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest

from roadledger.session import build_session

TABLES = ("shifts", "hourly_rates", "piece_rates", "pay_methods", "freight_rates", "productivity_bands",
          "delivery_rates", "monthly_rates", "company_params", "manifests", "vehicle_feed", "fleet_docs", "registry", "dimensions", "office_forms", "api_pages",
          "orders", "customer", "lineitem", "nation", "region", "part", "supplier")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def unambiguous_odd_copy() -> str:
    """The odd tables with shift rows removed where one load of a shift has
    conflicting rows (same id, load time and close); every other table as is.

    The feed promises that rows tied on load time are repeats, so either row
    may win; removing the conflicting groups lets two engines be compared
    row for row without over-specifying that choice.
    """
    import duckdb
    import tempfile
    src = os.path.join(data_root(), "odd")
    dst = tempfile.mkdtemp(prefix="odd-unambiguous-")
    for name in os.listdir(src):
        if name != "shifts.parquet":
            os.symlink(os.path.join(src, name), os.path.join(dst, name))
    con = duckdb.connect()
    con.execute(f"""COPY (
        SELECT s.* FROM read_parquet('{src}/shifts.parquet') s
        WHERE (operacion_id, cargado_en) NOT IN (
          SELECT (operacion_id, cargado_en) FROM read_parquet('{src}/shifts.parquet') t
          GROUP BY operacion_id, cargado_en, hora_final HAVING COUNT(DISTINCT t) > 1)
      ) TO '{dst}/shifts.parquet' (FORMAT PARQUET)""")
    return dst


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return unambiguous_odd_copy()


def duck(tables_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.000001")))
    if isinstance(v, int) and not isinstance(v, bool):
        return str(decimal.Decimal(v).quantize(decimal.Decimal("0.000001")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


def assert_same(df, con, sql: str):
    cols, expected = rows_of_sql(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum((expected - got).values())} missing, "
                             f"{sum((got - expected).values())} extra\nmissing: {missing}\nextra: {extra}")
