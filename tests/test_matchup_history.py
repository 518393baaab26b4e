"""Head-to-head records from played games, on hand-built games with ties, pushes and gaps."""

from __future__ import annotations

from coverline.operators.games import matchup_history

SCHEMA = "season int, home_team string, away_team string, home_score int, away_score int, spread_line double"


def test_records_from_both_sides(spark):
    games = spark.createDataFrame(
        [
            (2024, "AAA", "BBB", 24, 17, 3.0),  # home wins by 7 and covers a 3-point line
            (2024, "BBB", "AAA", 20, 20, 0.0),  # tie and push
            (2024, "AAA", "BBB", 10, 13, None),  # no line: counts for wins, not against the spread
            (2024, "AAA", "BBB", None, None, 2.5),  # not played yet
            (2024, "AAA", None, 30, 0, 1.0),  # no opponent code
            (2025, "AAA", "BBB", 21, 20, 3.0),  # home wins by 1 but fails to cover
        ],
        SCHEMA,
    )
    rows = {(r["season"], r["team"], r["opponent"]): r.asDict() for r in matchup_history(games).collect()}
    assert set(rows) == {(2024, "AAA", "BBB"), (2024, "BBB", "AAA"), (2025, "AAA", "BBB"), (2025, "BBB", "AAA")}

    a = rows[(2024, "AAA", "BBB")]
    assert (a["games_played"], a["wins"], a["losses"]) == (3, 1, 1)
    assert (a["ats_wins"], a["ats_losses"]) == (1, 0)
    assert abs(a["avg_margin"] - (7 + 0 - 3) / 3) < 1e-12
    assert abs(a["avg_ats_margin"] - (4 + 0) / 2) < 1e-12

    b = rows[(2024, "BBB", "AAA")]
    assert (b["games_played"], b["wins"], b["losses"], b["ats_wins"], b["ats_losses"]) == (3, 1, 1, 0, 1)
    assert abs(b["avg_margin"] + a["avg_margin"]) < 1e-12 and abs(b["avg_ats_margin"] + a["avg_ats_margin"]) < 1e-12

    c = rows[(2025, "AAA", "BBB")]
    assert (c["wins"], c["ats_wins"], c["ats_losses"], c["avg_ats_margin"]) == (1, 0, 1, -2.0)
