"""Helpers shared by the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

FEED_TABLES = (
    "schedules", "plays", "betting_lines", "odds_snapshots", "injury_reports", "injury_pages", "stadiums",
    "game_conditions", "team_metrics", "referee_stats", "matchup_trends", "model_predictions",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``) or of the small odd-rows copy (``odd``)."""
    return os.path.join(data_root(), scale)


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in FEED_TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 4) if isinstance(x, float) else x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> list[tuple]:
    return rows_of(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, columns: list[str] | None = None) -> None:
    got = spark_rows(df.select(*columns) if columns else df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _close(a, b), f"row {i}: {a} != {b}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif abs(float(x) - float(y)) > 1e-6 * max(1.0, abs(float(y))):
                return False
        elif x != y:
            return False
    return True
