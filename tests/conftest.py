"""Shared fixtures: one local Spark session, the data folders, and a DuckDB comparison helper."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pytest

from pharmaflow.session import local_session
from pharmaflow.sources.schemas import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session("pharmaflow-tests", shuffle_partitions=8, driver_memory="6g")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pharmaflow-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x, places) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _rows(records, cols, places):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], places) for c in cols))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches_sql(df, sql: str, base_dir: str, places: int = 6, rel: float = 1e-9):
    """The Spark result equals the DuckDB result of ``sql`` as a multiset, floats within tolerance."""
    cols = df.columns
    got = [r.asDict() for r in df.collect()]
    cur = duck(base_dir).execute(sql)
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == cols, (ref_cols, cols)
    ref = [dict(zip(ref_cols, r)) for r in cur.fetchall()]
    a, b = _rows(got, cols, places), _rows(ref, cols, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    mism = []
    for x, y in zip(a, b):
        if x != y:
            for xi, yi in zip(x, y):
                if isinstance(xi, float) and isinstance(yi, float):
                    if not math.isclose(xi, yi, rel_tol=rel, abs_tol=10 ** -places):
                        mism.append((x, y))
                        break
                elif xi != yi:
                    mism.append((x, y))
                    break
    assert not mism, f"{len(mism)} rows differ, e.g. {mism[:3]}"
