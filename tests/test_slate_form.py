"""Form of games not yet played, on games made up for the test whose dates do not follow the weeks."""

from __future__ import annotations

import datetime as dt

from coverline.operators import slate as SL


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _tables(spark):
    games = [
        ("w1", "AAA", "BBB", _day("2024-09-08")),
        ("w2", "AAA", "CCC", _day("2024-12-01")),  # week 2, postponed to December
        ("w3", "AAA", "DDD", _day("2024-09-22")),
        ("w4", "EEE", "AAA", _day("2024-09-29")),
        ("w5", "AAA", "BBB", _day("2024-10-06")),
        ("next", "AAA", "FFF", _day("2024-10-13")),
        ("late", "CCC", "AAA", _day("2024-12-08")),
        ("undated", "AAA", "BBB", None),
    ]
    # Game, season, week, team, passer id, passer, mean EPA, success rate of AAA's passer.
    passers = [
        ("w1", 2024, 1, "AAA", "p1", "One", 1.0, 0.1),
        ("w2", 2024, 2, "AAA", "p2", "Two", 9.0, 0.9),
        ("w3", 2024, 3, "AAA", "p1", "One", 2.0, 0.2),
        ("w4", 2024, 4, "AAA", "p1", "One", 3.0, None),
        ("w5", 2024, 5, "AAA", "p3", "Three", 4.0, 0.4),
    ]
    return (
        spark.createDataFrame(games, "game_id string, home_team string, away_team string, game_date date"),
        spark.createDataFrame(
            passers, "game_id string, season int, week int, posteam string, passer_id string, passer string, qb_epa_per_play double, success_rate double"
        ),
    )


def test_postponed_games_count_by_date_and_rank_by_week(spark):
    games, primary = _tables(spark)
    slate = games.where("game_id IN ('next', 'late', 'undated')")
    form = {r["game_id"]: r for r in SL.slate_form(games, primary, slate).collect()}
    assert set(form) == {"next", "late", "undated"}
    upcoming, late = form["next"], form["late"]
    # The postponed game has not been played by October.
    assert (upcoming["home_last_passer"], upcoming["home_l3_epa"]) == ("Three", 3.0)
    assert abs(upcoming["home_l3_success"] - 0.3) < 1e-12
    assert upcoming["away_last_passer"] is None and upcoming["away_l3_epa"] is None
    # By December it has, yet it stays a week 2 game: weeks 3 to 5 are the latest three.
    assert (late["away_last_passer"], late["away_l3_epa"]) == ("Three", 3.0)
    assert form["undated"]["home_last_passer"] is None and form["undated"]["home_l3_epa"] is None
