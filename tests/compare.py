"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["parcel_properties", "parcel_predictions", "airconditioningtype", "architecturalstyletype",
          "buildingclasstype", "heatingorsystemtype", "storytype", "typeconstructiontype",
          "propertylandusetype", "shoppers", "geo_points"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(data_dir(), name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "__float__") and not isinstance(v, int):
        return _norm(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalized(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_rows, duck_rows, columns=None, digits: int = 9):
    """Multiset equality after rounding floats to ``digits`` significant digits."""
    a, b = normalized(spark_rows, digits), normalized(duck_rows, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ; first: spark {bad[0][0]} vs duckdb {bad[0][1]}"


def _close(x, y):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if math.isinf(u) or math.isinf(v):
                if u != v:
                    return False
            elif not math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
            if not math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
