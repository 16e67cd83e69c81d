"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import math

import duckdb

FEED_TABLES = [
    "agency", "calendar_dates", "feed_info", "frequencies", "routes", "shapes", "stop_times",
    "stops", "trips", "street_lines",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if v is None:
        return ("n", 0)
    return ("v", str(v) if not isinstance(v, (int, bool)) else int(v))


def _key(row):
    return tuple(("f", round(v, 3)) if isinstance(v, float) else _norm(v) for v in row)


def assert_same_rows(spark_rows, duck_rows, columns, tol=1e-6):
    """Same multiset of rows; floats compared within ``tol`` (absolute, or relative if larger)."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (c, ra, rb)
                    continue
                assert math.isclose(float(va), float(vb), rel_tol=tol, abs_tol=tol), (c, ra, rb)
            elif isinstance(va, bool) or isinstance(vb, bool):
                assert bool(va) == bool(vb), (c, ra, rb)
            elif isinstance(va, int) and isinstance(vb, int):
                assert va == vb, (c, ra, rb)
            else:
                assert (None if va is None else str(va)) == (None if vb is None else str(vb)), (c, ra, rb)
