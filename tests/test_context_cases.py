"""Venue, travel, rest and spread cases on small hand-built games."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coverline.operators import context as C
from coverline.operators import games as G

GAME_SCHEMA = "game_id string, home_team string, away_team string, game_date date, spread_line double, temp double, wind double"


def _games(spark, rows):
    return spark.createDataFrame(rows, GAME_SCHEMA)


def _stadiums(spark, rows):
    return C.conform_stadiums(spark.createDataFrame(rows, "team string, latitude double, longitude double, roof_type string, turf string"))


def test_duplicate_stadiums_keep_one_row_per_team_and_are_reported(spark):
    st = _stadiums(spark, [("A", 34.0, -118.25, None, None), ("A", 34.1, -118.20, None, None), ("H", 40.0, -75.0, None, None)])
    rows = {r["team"]: r for r in st.collect()}
    assert set(rows) == {"A", "H"}
    assert rows["A"]["duplicate"] == 1 and rows["H"]["duplicate"] == 0
    assert rows["A"]["lat"] == 34.0


def test_team_codes_padded_with_tabs_are_normalised(spark):
    st = _stadiums(spark, [(" rvn\t", 1.0, 2.0, None, None)])
    assert [r["team"] for r in st.collect()] == ["RVN"]


def test_missing_required_stadium_column_is_an_error(spark):
    with pytest.raises(ValueError):
        C.conform_stadiums(spark.createDataFrame([("A", 1.0)], "team string, latitude double"))


def test_unknown_home_team_has_no_venue_and_is_counted(spark):
    g = _games(spark, [("G1", "X", "A", dt.date(2024, 9, 8), -3.0, None, None)])
    st = _stadiums(spark, [("A", 34.0, -118.25, None, None)])
    venue = C.resolve_venue(g, st, None).collect()[0]
    assert venue["venue_lat"] is None
    report = {r["column"]: r for r in C.coverage_report(C.stadium_coverage(g, st)).collect()}
    assert report["home_team"]["observed"] == 1.0 and not report["home_team"]["passed"]
    assert report["away_team"]["observed"] == 0.0


def test_unknown_away_team_has_no_travel(spark):
    g = _games(spark, [("G1", "H", "Z", dt.date(2024, 9, 8), -3.0, None, None)])
    st = _stadiums(spark, [("H", 40.0, -75.0, None, None)])
    row = C.travel_miles(C.resolve_venue(g, st, None), st).collect()[0]
    assert row["away_travel_miles"] is None
    assert row["home_travel_miles"] == 0.0


def test_spread_flags(spark):
    df = spark.createDataFrame([("a", -3.0), ("b", 0.0), ("c", None)], "game_id string, home_spread_close double")
    rows = {r["game_id"]: (r["home_favorite"], r["away_favorite"], r["spread_tie"]) for r in G.spread_flags(df).collect()}
    assert rows == {"a": (1, 0, 0), "b": (0, 0, 1), "c": (None, None, None)}


def test_three_game_context(spark):
    g = _games(
        spark,
        [
            ("G1", "H", "A", dt.date(2024, 9, 8), 3.0, None, None),
            ("G2", "A", "H", dt.date(2024, 9, 15), -7.0, None, None),
            ("G3", "H", "A", dt.date(2024, 9, 22), 0.0, None, None),
        ],
    )
    st = _stadiums(spark, [("H", 40.0, -75.0, None, None), ("A", 34.0, -118.25, None, None)])
    cond = spark.createDataFrame([("G2", 51.556021, -0.279519, None)], "game_id string, lat double, lng double, roof string")
    venues = C.resolve_venue(g, st, C.conform_conditions(cond))
    miles = {r["game_id"]: r for r in C.travel_miles(venues, st).collect()}
    assert miles["G2"]["home_travel_miles"] > 3000
    assert miles["G1"]["home_travel_miles"] == 0.0
    assert abs(miles["G1"]["away_travel_miles"] - 2398.433) < 0.01
    assert abs(miles["G2"]["home_travel_miles"] - 5436.575) < 0.01
    assert abs(miles["G2"]["away_travel_miles"] - 3525.615) < 0.01
    flags = {r["game_id"]: r for r in G.spread_flags(g.withColumn("home_spread_close", -F.col("spread_line"))).collect()}
    assert flags["G1"]["home_favorite"] == 1
    rest = {r["game_id"]: (r["home_rest_days"], r["away_rest_days"]) for r in C.rest_days(g).collect()}
    assert rest == {"G1": (None, None), "G2": (7, 7), "G3": (7, 7)}
    same = {r["game_id"]: (r["home_rest_same"], r["away_rest_same"]) for r in C.rest_days_same_side(g).collect()}
    assert same == {"G1": (None, None), "G2": (None, None), "G3": (14, 14)}
    flags = {r["game_id"]: r for r in C.rest_flags(C.rest_days(g)).collect()}
    assert flags["G2"]["home_short_week"] == 0 and flags["G2"]["home_long_rest"] == 0
    assert flags["G1"]["home_short_week"] == 0 and flags["G1"]["home_after_bye"] == 0
