"""Ratings, records, settled bets, correlations and the game id audit on made-up rows, against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coverline.operators import audit, correlations, ratings, slate

GAMES = "game_id string, season int, week int, home_team string, away_team string, home_score int, away_score int, spread_line double, location string"


def made_up_games(n: int, teams: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        home, away = rng.sample(range(teams), 2)
        scores = (rng.randrange(50), rng.randrange(50)) if rng.random() < 0.9 else (None, rng.choice([None, 3]))
        rows.append((f"g{k}", 2020 + k % 3, rng.randrange(1, 9), f"T{home}", f"T{away}", *scores, rng.choice([None, float("nan"), 2.5, -3.0]), rng.choice(["Home", "Neutral"])))
    return rows


def dense_ratings(rows, season: int, penalty: float) -> dict[str, float]:
    played = [r for r in rows if r[1] == season and r[5] is not None and r[6] is not None]
    teams = sorted({t for r in played for t in r[3:5]})
    x = np.zeros((len(played), len(teams) + 1))
    for k, r in enumerate(played):
        x[k, teams.index(r[3])] += 1
        x[k, teams.index(r[4])] -= 1
        x[k, -1] = r[8] != "Neutral"
    solved = np.linalg.solve(x.T @ x + penalty * np.eye(len(teams) + 1), x.T @ np.array([r[5] - r[6] for r in played]))
    return dict(zip([*teams, "home"], solved))


@pytest.mark.parametrize("penalty", [1.0, 0.01])
def test_power_ratings_equal_a_dense_solution(spark, penalty):
    rows = made_up_games(400, 25, 1) + [("lone", 2020, 1, "X", "Y", 9, 0, 0.0, "Neutral")]
    got = ratings.power_ratings(spark.createDataFrame(rows, GAMES).repartition(7), penalty=penalty).collect()
    for season in (2020, 2021, 2022):
        want, mine = dense_ratings(rows, season, penalty), [r for r in got if r.season == season]
        assert {r.team for r in mine} == set(want) - {"home"} and abs(sum(r.rating for r in mine)) < 1e-6
        assert all(abs(r.rating - want[r.team]) < 1e-6 and abs(r.home_advantage - want["home"]) < 1e-6 for r in mine)
        played = [r for r in rows if r[1] == season and r[5] is not None and r[6] is not None]
        assert all(r.games == sum(r.team in g[3:5] for g in played) for r in mine)


def test_ratings_before_a_week_ignore_it(spark):
    rows = made_up_games(200, 9, 2)
    early = [r for r in rows if r[2] < 5]
    got = {(r.season, r.team): r.rating for r in ratings.power_ratings(spark.createDataFrame(rows, GAMES), before_week=5).collect()}
    want = {(r.season, r.team): r.rating for r in ratings.power_ratings(spark.createDataFrame(early, GAMES)).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-7 for k in want)


def test_correlations_equal_pandas_on_a_table_with_gaps(spark):
    rng = np.random.default_rng(7)
    data = pd.DataFrame(rng.normal(size=(600, 6)), columns=list("abcdef"))
    data["b"] = data["a"] * 3 + 1e9
    data["c"] -= data["a"]
    data["d"] = np.where(data["e"] > 0, 5.0, data["d"])
    for c in "acde":
        data.loc[rng.random(600) < 0.4, c] = None
    data.loc[data["e"] < 0.1, "d"] = None  # only fives are left beside e
    data["empty"], data["once"] = np.nan, np.where(np.arange(600) == 3, 1.0, np.nan)
    df = spark.createDataFrame(data.astype(object).where(data.notna(), None).values.tolist(), ", ".join(f"{c} double" for c in data.columns)).repartition(5)
    got = correlations.correlate_columns(df, data.columns).collect()
    assert len(got) == 28
    want = data.corr()
    for r in got:
        pair = data[[r.column_a, r.column_b]].dropna()
        assert r.column_a < r.column_b and r.n == len(pair)
        if len(pair) < 2 or (pair.nunique() < 2).any():
            assert r.correlation is None
        else:
            assert abs(r.correlation - want.loc[r.column_a, r.column_b]) < 1e-6


def test_game_id_audit_counts_and_keeps_orphans(spark):
    known = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "game_id string")
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("A", 3), ("A", 4), ("x", 5), ("", 6), (None, 7)], "game_id string, n int")
    assert tuple(audit.audit_game_ids(rows, known, "t").first()) == ("t", 7, 2, 3, 2, 2)
    assert tuple(audit.audit_game_ids(rows.limit(0), known, "t").first()) == ("t", 0, 0, 0, 0, 3)
    assert sorted(map(tuple, audit.orphan_rows(rows, known).collect())) == [("A", 3), ("A", 4), ("x", 5)]


def test_starters_take_the_profile_from_before_their_week(spark):
    games = spark.createDataFrame([("a", 2020, 1, "P", "Q"), ("b", 2020, 3, "P", "New"), ("c", 2021, 1, "Q", None)], "game_id string, season int, week int, home_starter string, away_starter string")
    profiles = spark.createDataFrame([("1", 2020, 1, "P", 1, 0.5), ("1", 2020, 3, "P", 2, 0.9), ("2", 2020, 3, "Q", 1, -1.0)], "passer_id string, season int, week int, passer string, games long, epa double")
    everyone = profiles.groupBy("season", "week").agg(F.sum("games").alias("games"), F.avg("epa").alias("epa"))
    got = {r.game_id: (r.home_games, r.home_epa, r.away_games, r.away_epa) for r in slate.attach_profiles(games, profiles, everyone).collect()}
    assert got["a"] == (0, 0.0, 0, 0.0) and got["b"] == (1, 0.5, 0, 0.5) and got["c"][:3] == (1, -1.0, 0) and abs(got["c"][3] + 0.05) < 1e-9
