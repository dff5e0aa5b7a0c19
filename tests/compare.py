"""Row comparison of a Spark result with a DuckDB result, order-insensitive, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [
        "match_results", "team_profiles", "draw_slots", "playoff_outcomes", "pair_forecasts",
        "tournament_runs", "team_aliases", "zone_members", "zone_strengths",
    ]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> None:
    cols, duck = duck_rows(folder, sql)
    assert list(spark_df.columns) == cols, (list(spark_df.columns), cols)
    mine = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    theirs = [tuple(_norm(v) for v in r) for r in duck]
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    mine.sort(key=_key)
    theirs.sort(key=_key)
    for a, b in zip(mine, theirs):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
