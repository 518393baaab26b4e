"""Declared schemas of the landed feed tables and a typed reader.

Reading with a declared ``StructType`` skips schema inference and fixes the
types every operator relies on; Parquet column pruning and filter pushdown
still apply to whatever the plan selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coverline.session import table_path

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OUTCOME = _schema(("name", S), ("point", D), ("point_open", D), ("public_bet_pct", D))
MARKET = _schema(("key", S), ("outcomes", T.ArrayType(OUTCOME, True)))

SCHEMAS: dict[str, T.StructType] = {
    "schedules": _schema(
        ("game_id", S), ("season", I), ("game_type", S), ("week", I), ("gameday", S), ("weekday", S),
        ("gametime", S), ("away_team", S), ("home_team", S), ("away_score", I), ("home_score", I),
        ("result", I), ("total", I), ("overtime", I), ("spread_line", D), ("total_line", D),
        ("away_moneyline", D), ("home_moneyline", D), ("roof", S), ("surface", S), ("temp", D),
        ("wind", D), ("location", S), ("referee", S), ("stadium_id", S), ("stadium", S), ("loaded_at", TS),
    ),
    "plays": _schema(
        ("game_id", S), ("play_id", L), ("season", I), ("week", I), ("posteam", S), ("defteam", S),
        ("qb_dropback", I), ("pass", I), ("pass_attempt", I), ("complete_pass", I), ("interception", I),
        ("sack", I), ("qb_scramble", I), ("passer_id", S), ("passer", S), ("yards_gained", D),
        ("passing_yards", D), ("epa", D), ("qb_epa", D), ("cpoe", D), ("ingested_at", TS),
    ),
    "betting_lines": _schema(
        ("line_id", L), ("game_id", S), ("season", I), ("week", I), ("home", S), ("away", S),
        ("closing_spread", D), ("home_ml", D), ("away_ml", D), ("total_close", D), ("book", S),
        ("recorded_at", TS),
    ),
    "odds_snapshots": _schema(
        ("snapshot_seq", L), ("id", S), ("game_id", S), ("season", I), ("year_tag", I), ("week", I),
        ("home_team", S), ("away_team", S), ("commence_time", TS), ("markets", T.ArrayType(MARKET, True)),
        ("captured_at", TS),
    ),
    "injury_reports": _schema(
        ("row_id", L), ("season", I), ("week", I), ("tm", S), ("team", S), ("player", S), ("pos", S),
        ("status", S), ("reported_at", TS),
    ),
    "injury_pages": _schema(
        ("page_id", L), ("season", I), ("week", I), ("team", S), ("url", S), ("fetched_at", TS), ("html", S),
    ),
    "stadiums": _schema(
        ("team", S), ("stadium_id", S), ("stadium", S), ("latitude", D), ("longitude", D), ("roof_type", S),
        ("turf", S), ("altitude", D), ("turf_type", S), ("home_field_advantage", D),
    ),
    "game_conditions": _schema(
        ("game_id", S), ("lat", D), ("lng", D), ("roof", S), ("temp_f", D), ("wind_mph", D), ("precip_in", D),
    ),
    "team_metrics": _schema(
        ("team", S), ("season", I), ("week", I), ("dvoa", D), ("epa_per_play", D), ("success_rate", D),
        ("drive_points", D),
    ),
    "referee_stats": _schema(
        ("referee", S), ("season", I), ("games", I), ("penalties", I), ("penalty_yards", I),
        ("home_bias", D), ("ats_impact", D),
    ),
    "matchup_trends": _schema(
        ("season", I), ("team", S), ("opponent", S), ("games_played", I), ("wins", I), ("losses", I),
        ("ats_wins", I), ("ats_losses", I), ("is_divisional", I), ("avg_margin", D), ("avg_ats_margin", D),
    ),
    "model_predictions": _schema(("game_id", S), ("source", S), ("pred", S), ("confidence", D)),
    "sentiment": _schema(("team", S), ("season", I), ("week", I), ("sentiment", D), ("pressers", L)),
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed feed table (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Like :func:`read_feed`, but ``None`` when the table was not supplied."""
    from coverline.session import path_exists

    path = table_path(data_dir, name)
    if not path_exists(spark, path):
        return None
    return spark.read.schema(SCHEMAS[name]).parquet(path)
