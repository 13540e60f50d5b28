"""Helpers shared by the tests: table folders and comparison with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

# Table folders the reports are compared on: a generated scale, and a small
# copy of the same tables with nulls, repeated rows and repeated keys.
COMPARED_FOLDERS = ("sf0.01", "odd")


def data_dir(sf: str) -> str:
    return folder(f"sf{sf}")


def folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records, places: int):
    return [tuple(_norm(v, places) for v in r) for r in records]


def duck_rows(folder: str, sql: str):
    import duckdb

    from castlytics.sources.schema import SCHEMAS

    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, folder: str, sql: str, places: int = 6, ordered: bool = False):
    """The Spark result equals the DuckDB statement's, as a multiset of rows (or in order)."""
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of([tuple(r) for r in df.collect()], places)
    exp = rows_of(expected, places)
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)


def approx_rows(rows, digits: int = 9):
    """Rows with doubles rounded to ``digits`` significant digits, as a sorted list.

    Double sums and means depend on the order partial results are combined
    in, so equal figures from differently partitioned runs can differ in the
    last bits.
    """
    def norm(v):
        if isinstance(v, float) and v == v and v not in (float("inf"), float("-inf")) and v != 0:
            return float(f"{v:.{digits}g}")
        return v

    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
