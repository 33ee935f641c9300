"""Compare query results with reference SQL run over the same tables."""

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_for(folder: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def same_as_sql(df, folder: str, sql: str):
    expected = sorted((tuple(norm(v) for v in r) for r in duck_for(folder).execute(sql).fetchall()), key=_key)
    got = rows_of(df)
    assert got == expected, f"{len(got)} rows vs {len(expected)} expected; first differences: " \
        f"{sorted(set(got) - set(expected), key=_key)[:3]} / {sorted(set(expected) - set(got), key=_key)[:3]}"
