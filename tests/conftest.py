import datetime
import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from viewpulse.session import build_session
from viewpulse.sources.tables import SCHEMAS

TABLES = ["heartbeats", "subscription_cycles", "profiles", "title_catalog", "offering_windows", "geo_map",
          "live_schedule", "title_tiers", "tier_overrides", "legacy_streams", "credit_records", "spend_sheets", "theatrical_releases",
          "documents", "embeddings", "benchmark"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", shuffle_partitions=4)
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("ckpt")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    root = os.environ["TEST_DATA_DIR"]
    inside = os.path.join(root, "odd")
    return inside if os.path.isdir(inside) else os.path.join(root, "..", "odd")


@pytest.fixture
def empty_dir(spark, tmp_path):
    """Tables without rows, for tests of what a job reads and shuffles."""
    for t in ("heartbeats", "subscription_cycles", "title_catalog", "profiles"):
        spark.createDataFrame([], SCHEMAS[t]).write.parquet(f"{tmp_path}/{t}.parquet")
    return str(tmp_path)


def duck(base_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
    except ImportError:
        pass
    if isinstance(v, int):
        return float(v)
    return v


def _sort_key(t):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
                 for x in t)


def rows_of(records, cols):
    out = [tuple(_norm(r[c]) for c in cols) for r in records]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, con, sql, cols=None, rel=1e-6):
    cols = cols or spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    rel_ = con.sql(sql)
    names = rel_.columns
    exp = [dict(zip(names, r)) for r in rel_.fetchall()]
    g, e = rows_of(got, cols), rows_of(exp, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
