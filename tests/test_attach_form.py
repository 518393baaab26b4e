"""Form rows attach to the right side of each game, one game row each, whatever teams the plays name."""

from __future__ import annotations

from coverline.operators.enrich import attach_form


def test_sides_match_by_team_and_rows_do_not_multiply(spark):
    games = spark.createDataFrame(
        [("g1", "AAA", "BBB"), ("g2", "CCC", None), ("g3", "DDD", "EEE")],
        "game_id string, home_team string, away_team string",
    )
    form = spark.createDataFrame(
        [
            ("g1", "AAA", "qa", 0.5),
            ("g1", "BBB", "qb", -0.25),
            ("g1", "XXX", "qx", 9.0),  # a team in the plays that is neither side
            ("g2", "CCC", "qc", 0.125),
            ("g2", None, "qn", 7.0),  # a non-play row without a team
        ],
        "game_id string, posteam string, passer_id string, qb_epa_per_play double",
    )
    out = {r["game_id"]: r.asDict() for r in attach_form(games, form, ["passer_id", "qb_epa_per_play"]).collect()}
    assert set(out) == {"g1", "g2", "g3"}
    assert (out["g1"]["home_passer_id"], out["g1"]["home_qb_epa_per_play"]) == ("qa", 0.5)
    assert (out["g1"]["away_passer_id"], out["g1"]["away_qb_epa_per_play"]) == ("qb", -0.25)
    assert (out["g2"]["home_passer_id"], out["g2"]["away_passer_id"]) == ("qc", None)
    assert all(out["g3"][c] is None for c in ("home_passer_id", "away_passer_id", "home_qb_epa_per_play"))
    assert attach_form(games, form, ["passer_id"]).count() == 3
