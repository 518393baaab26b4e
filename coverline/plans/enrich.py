"""Enrichment queries: lookups, outside predictions, injuries, market and form attached to games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.operators import enrich as E
from coverline.operators import injuries as INJ
from coverline.operators import market as M
from coverline.operators import plays as P
from coverline.plans.common import GAMES_CTE, PLAYS_CTE, feed, games
from coverline.session import materialize
from coverline.sources.tables import read_feed_if_present


def attach_stadium_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Altitude, turf type and home-field advantage of each game's stadium."""
    g = games(spark, data_dir, ["stadium_id"])
    return E.attach_stadium_traits(g, feed(spark, data_dir, "stadiums")).select(
        "game_id", "altitude", "turf_type", "home_field_advantage"
    )


ATTACH_STADIUM_TRAITS_SQL = f"""WITH {GAMES_CTE},
t AS (SELECT DISTINCT stadium_id, altitude, turf_type, home_field_advantage FROM stadiums)
SELECT g.game_id, t.altitude, t.turf_type, t.home_field_advantage FROM games g LEFT JOIN t ON g.stadium_id = t.stadium_id"""


def attach_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's weekly team ratings."""
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team"])
    cols = [f"{s}_{c}" for s in ("home", "away") for c in ("dvoa", "epa_per_play", "success_rate", "drive_points")]
    return E.attach_team_metrics(g, feed(spark, data_dir, "team_metrics")).select("game_id", *cols)


ATTACH_TEAM_METRICS_SQL = rf"""WITH {GAMES_CTE},
m AS (SELECT upper(regexp_replace(team, '^\s+|\s+$', '', 'g')) AS team, season, week, dvoa, epa_per_play, success_rate, drive_points
      FROM team_metrics)
SELECT g.game_id, h.dvoa AS home_dvoa, h.epa_per_play AS home_epa_per_play, h.success_rate AS home_success_rate,
       h.drive_points AS home_drive_points, a.dvoa AS away_dvoa, a.epa_per_play AS away_epa_per_play,
       a.success_rate AS away_success_rate, a.drive_points AS away_drive_points
FROM games g LEFT JOIN m h ON g.home_team = h.team AND g.season = h.season AND g.week = h.week
             LEFT JOIN m a ON g.away_team = a.team AND g.season = a.season AND g.week = a.week"""


def attach_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The referee's season statistics per game."""
    g = games(spark, data_dir, ["season", "referee"])
    return E.attach_referee(g, feed(spark, data_dir, "referee_stats")).select(
        "game_id", "referee", "ref_games", "ref_penalties", "ref_penalty_yards", "ref_home_bias", "ref_ats_impact"
    )


ATTACH_REFEREE_SQL = f"""WITH {GAMES_CTE}
SELECT g.game_id, g.referee, r.games AS ref_games, r.penalties AS ref_penalties, r.penalty_yards AS ref_penalty_yards,
       r.home_bias AS ref_home_bias, r.ats_impact AS ref_ats_impact
FROM games g LEFT JOIN referee_stats r ON g.referee = r.referee AND g.season = r.season"""


def attach_matchup_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season head-to-head trends of each game's pair, direct or mirrored."""
    g = games(spark, data_dir, ["season", "home_team", "away_team", "location"])
    out = E.attach_matchup_trends(g, feed(spark, data_dir, "matchup_trends"))
    return out.select("game_id", *E.MATCHUP_COLUMNS)


ATTACH_MATCHUP_TRENDS_SQL = rf"""WITH {GAMES_CTE},
o AS (SELECT game_id, season, CASE WHEN location = 'Home' THEN home_team ELSE away_team END AS team,
             CASE WHEN location = 'Home' THEN away_team ELSE home_team END AS opponent FROM games),
t AS (SELECT season, upper(regexp_replace(team, '^\s+|\s+$', '', 'g')) AS team,
             upper(regexp_replace(opponent, '^\s+|\s+$', '', 'g')) AS opponent, games_played, wins, losses, ats_wins,
             ats_losses, is_divisional, avg_margin, avg_ats_margin FROM matchup_trends)
SELECT o.game_id, coalesce(d.games_played, r.games_played) AS games_played, coalesce(d.wins, r.losses) AS wins,
       coalesce(d.losses, r.wins) AS losses, coalesce(d.ats_wins, r.ats_losses) AS ats_wins,
       coalesce(d.ats_losses, r.ats_wins) AS ats_losses, coalesce(d.is_divisional, r.is_divisional) AS is_divisional,
       coalesce(d.avg_margin, -r.avg_margin) AS avg_margin, coalesce(d.avg_ats_margin, -r.avg_ats_margin) AS avg_ats_margin
FROM o LEFT JOIN t d ON o.season = d.season AND o.team = d.team AND o.opponent = d.opponent
       LEFT JOIN t r ON o.season = r.season AND o.team = r.opponent AND o.opponent = r.team"""


def attach_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outside source's label and confidence per game."""
    g = games(spark, data_dir, ["season"]).select("game_id")
    out = E.attach_model_predictions(g, feed(spark, data_dir, "model_predictions"))
    return out.select("game_id", *[f"{s}_{m}" for s in E.PREDICTION_SOURCES for m in ("pred", "confidence")])


ATTACH_MODEL_PREDICTIONS_SQL = f"""WITH {GAMES_CTE}
SELECT g.game_id,
  {", ".join(f"max(CASE WHEN p.source = '{s}' THEN p.pred END) AS {s}_pred, max(CASE WHEN p.source = '{s}' THEN p.confidence END) AS {s}_confidence" for s in E.PREDICTION_SOURCES)}
FROM games g LEFT JOIN model_predictions p ON g.game_id = p.game_id GROUP BY g.game_id"""


def blend_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean confidence of the outside sources that scored each game."""
    return E.blend_confidence(feed(spark, data_dir, "model_predictions"))


BLEND_CONFIDENCE_SQL = """SELECT game_id, avg(confidence) AS model_confidence, count(confidence) AS n_sources
FROM model_predictions GROUP BY game_id"""


def map_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury report nicknames mapped to team codes."""
    return INJ.map_team_names(feed(spark, data_dir, "injury_reports")).select("row_id", "tm", "team_code")


MAP_TEAM_NAMES_SQL = """WITH m AS (SELECT tm, min(team) AS code FROM injury_reports WHERE team IS NOT NULL AND tm IS NOT NULL GROUP BY tm)
SELECT r.row_id, r.tm, coalesce(r.team, m.code) AS team_code FROM injury_reports r LEFT JOIN m ON r.tm = m.tm"""


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return INJ.summarize_injuries(INJ.map_team_names(feed(spark, data_dir, "injury_reports")))


def injury_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team, season and week: injury counts and the quarterback's status."""
    return _summary(spark, data_dir).select(
        "team", "season", "week", "total_injuries", "out_count", "questionable_count", "ir_count", "ol_injured", "qb_status"
    )


INJURY_SUMMARY_CTE = """m AS (SELECT tm, min(team) AS code FROM injury_reports WHERE team IS NOT NULL AND tm IS NOT NULL GROUP BY tm),
r AS (SELECT coalesce(i.team, m.code) AS team, season, week, status, pos FROM injury_reports i LEFT JOIN m ON i.tm = m.tm),
inj AS (
  SELECT team, season, week, count(*) AS total_injuries,
         count(*) FILTER (WHERE status = 'Out') AS out_count,
         count(*) FILTER (WHERE status = 'Questionable') AS questionable_count,
         count(*) FILTER (WHERE status = 'Injured Reserve') AS ir_count,
         count(*) FILTER (WHERE pos IN ('C', 'G', 'OT')) AS ol_injured,
         CASE WHEN bool_or(pos = 'QB' AND status = 'Out') THEN 'out'
              WHEN bool_or(pos = 'QB' AND status = 'Questionable') THEN 'questionable'
              WHEN bool_or(pos = 'QB' AND status = 'Injured Reserve') THEN 'ir' ELSE 'healthy' END AS qb_status
  FROM r GROUP BY team, season, week
)"""

INJURY_SUMMARY_SQL = f"""WITH {INJURY_SUMMARY_CTE}
SELECT team, season, week, total_injuries, out_count, questionable_count, ir_count, ol_injured, qb_status FROM inj"""


def attach_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's injury summary attached to games."""
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team"])
    out = E.attach_injuries(g, _summary(spark, data_dir))
    cols = [f"{s}_{c}" for s in ("home", "away") for c in ("total_injuries", "out_count", "ol_injured", "qb_status")]
    return out.select("game_id", *cols)


ATTACH_INJURIES_SQL = f"""WITH {GAMES_CTE}, {INJURY_SUMMARY_CTE}
SELECT g.game_id, h.total_injuries AS home_total_injuries, h.out_count AS home_out_count, h.ol_injured AS home_ol_injured,
       h.qb_status AS home_qb_status, a.total_injuries AS away_total_injuries, a.out_count AS away_out_count,
       a.ol_injured AS away_ol_injured, a.qb_status AS away_qb_status
FROM games g LEFT JOIN inj h ON g.home_team = h.team AND g.season = h.season AND g.week = h.week
             LEFT JOIN inj a ON g.away_team = a.team AND g.season = a.season AND g.week = a.week"""


def market_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game key, the latest snapshot's home spread, movement and public share."""
    return M.market_consensus(feed(spark, data_dir, "odds_snapshots"))


MARKET_CTE = """k AS (
  SELECT CASE WHEN game_id IS NULL OR trim(game_id) = '' THEN id ELSE game_id END AS key_game,
         CASE WHEN season IS NULL OR season = 0 THEN year_tag ELSE season END AS key_season,
         week, snapshot_seq, home_team, markets
  FROM odds_snapshots
  QUALIFY row_number() OVER (PARTITION BY key_game, key_season, week ORDER BY snapshot_seq DESC) = 1
),
mc AS (
  SELECT key_game, key_season, week,
         list_filter(flatten(list_transform(list_filter(markets, lambda m: m.key = 'spreads'), lambda m: coalesce(m.outcomes, []))),
                     lambda o: o.name = home_team) AS outs
  FROM k
),
cons AS (
  SELECT key_game, key_season, week, outs[-1].point AS home_consensus_spread,
         outs[-1].point - outs[-1].point_open AS line_movement, outs[-1].public_bet_pct AS public_bet_pct
  FROM mc
)"""

MARKET_CONSENSUS_SQL = f"WITH {MARKET_CTE} SELECT key_game, key_season, week, home_consensus_spread, line_movement, public_bet_pct FROM cons"


def attach_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market consensus spread, movement and public share per game."""
    g = games(spark, data_dir, ["season", "week"])
    return E.attach_market(g, M.market_consensus(feed(spark, data_dir, "odds_snapshots"))).select(
        "game_id", "home_consensus_spread", "line_movement", "public_bet_pct"
    )


ATTACH_MARKET_SQL = f"""WITH {GAMES_CTE}, {MARKET_CTE}
SELECT g.game_id, c.home_consensus_spread, c.line_movement, c.public_bet_pct
FROM games g LEFT JOIN cons c ON g.game_id = c.key_game AND g.season = c.key_season AND g.week = c.week"""


FORM_COLUMNS = ("passer_id", "qb_epa_per_play", "TEAM_qb_epa_per_play_L3", "QB_qb_epa_per_play_L3")


def primary_with_form(plays: DataFrame, windows: tuple[int, ...] = (3, 5)) -> DataFrame:
    """Primary-passer rows with team form and passer form side by side (one row per game and team)."""
    primary = materialize(P.primary_passer(P.passer_game_stats(P.prepare_plays(plays))))
    team = P.team_form(primary, windows)
    qb_cols = [f"QB_{s}_L{w}" for w in windows for s in P.FORM_STATS]
    passer = P.passer_form(primary, windows).select("game_id", "posteam", *qb_cols)
    return team.join(passer, ["game_id", "posteam"], "left")


def attach_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' pre-game team and passer form and same-game primary-passer statistics."""
    g = games(spark, data_dir, ["home_team", "away_team"])
    out = E.attach_form(g, primary_with_form(feed(spark, data_dir, "plays")), FORM_COLUMNS)
    return out.select("game_id", *[f"{s}_{c}" for s in ("home", "away") for c in FORM_COLUMNS])


ATTACH_FORM_SQL = f"""WITH {GAMES_CTE}, {PLAYS_CTE},
f AS (SELECT game_id, posteam, passer_id, qb_epa_per_play,
             avg(qb_epa_per_play) OVER (PARTITION BY posteam ORDER BY season, week, game_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
               AS team_l3,
             CASE WHEN passer_id IS NOT NULL THEN avg(qb_epa_per_play) OVER (PARTITION BY passer_id ORDER BY season, week, game_id, posteam
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS qb_l3
      FROM primary_rows)
SELECT g.game_id, h.passer_id AS home_passer_id, h.qb_epa_per_play AS home_qb_epa_per_play,
       h.team_l3 AS home_TEAM_qb_epa_per_play_L3, h.qb_l3 AS home_QB_qb_epa_per_play_L3,
       a.passer_id AS away_passer_id, a.qb_epa_per_play AS away_qb_epa_per_play,
       a.team_l3 AS away_TEAM_qb_epa_per_play_L3, a.qb_l3 AS away_QB_qb_epa_per_play_L3
FROM games g LEFT JOIN f h ON g.game_id = h.game_id AND g.home_team = h.posteam
             LEFT JOIN f a ON g.game_id = a.game_id AND g.away_team = a.posteam"""


def join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing lines attached to games by id, else by season, week and teams."""
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team"])
    return E.join_lines(g, feed(spark, data_dir, "betting_lines")).select(
        "game_id", "line_id", "line_spread", "home_ml", "away_ml", "total_close", "book"
    )


JOIN_LINES_SQL = rf"""WITH {GAMES_CTE},
l AS (SELECT *, upper(regexp_replace(home, '^\s+|\s+$', '', 'g')) AS h, upper(regexp_replace(away, '^\s+|\s+$', '', 'g')) AS a
      FROM betting_lines)
SELECT g.game_id, l.line_id, l.closing_spread AS line_spread, l.home_ml, l.away_ml, l.total_close, l.book
FROM games g LEFT JOIN l ON (l.game_id IS NOT NULL AND l.game_id = g.game_id)
                         OR (l.game_id IS NULL AND l.season = g.season AND l.week = g.week AND l.h = g.home_team AND l.a = g.away_team)"""


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest recorded line per game, with how many lines the game had."""
    lines = feed(spark, data_dir, "betting_lines").select("game_id", "line_id", "closing_spread", "recorded_at")
    return E.keep_first(lines, "game_id", ["recorded_at", "line_id"], count_as="n_lines").select(
        "game_id", "line_id", "closing_spread", "recorded_at", "n_lines"
    )


KEEP_FIRST_SQL = """SELECT game_id, line_id, closing_spread, recorded_at, count(*) OVER (PARTITION BY game_id) AS n_lines
FROM betting_lines WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY recorded_at, line_id) = 1"""


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games and lines paired by position (games by id, lines by line id), the shorter side padded."""
    from coverline.operators.splits import zip_by_position as zip_rows

    g = games(spark, data_dir, ["season"]).select("game_id")
    lines = feed(spark, data_dir, "betting_lines").select("line_id")
    return zip_rows(g, "game_id", lines, "line_id")


ZIP_BY_POSITION_SQL = f"""WITH {GAMES_CTE},
a AS (SELECT row_number() OVER (ORDER BY game_id) AS pos, game_id FROM games),
b AS (SELECT row_number() OVER (ORDER BY line_id) AS pos, line_id FROM betting_lines)
SELECT coalesce(a.pos, b.pos) AS pos, a.game_id, b.line_id FROM a FULL JOIN b ON a.pos = b.pos"""


def extract_injury_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows of the first table on each saved injury page; pages without one reported as rows."""
    return INJ.extract_injury_rows(feed(spark, data_dir, "injury_pages"))


def attach_sentiment(spark: SparkSession, data_dir: str, sentiment: DataFrame | None = None) -> DataFrame:
    """Each side's news sentiment and the home side's press-conference count.

    A team-week table (``team, season, week, sentiment, pressers``) is used
    when given or landed beside the feeds as ``sentiment``; without one all
    three columns are NULL.
    """
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team"])
    if sentiment is None:
        sentiment = read_feed_if_present(spark, data_dir, "sentiment")
    if sentiment is not None:
        out = attach_sentiment_table(g, sentiment)
    else:
        none = F.lit(None)
        out = g.withColumns({"home_sentiment": none.cast("double"), "away_sentiment": none.cast("double"), "coach_pressers": none.cast("long")})
    return out.select("game_id", "season", "week", "home_team", "away_team", "home_sentiment", "away_sentiment", "coach_pressers")


def attach_sentiment_table(games_df: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Each side's news sentiment (-1 to 1, two decimals) and the home side's press-conference count."""
    s = sentiment.select(
        F.col("team"), "season", "week", F.bround(F.col("sentiment"), 2).alias("sentiment"), F.col("pressers").cast("long").alias("coach_pressers")
    )
    out = E.attach_both_sides(games_df, s, "team", {"season": "season", "week": "week"}, ["sentiment"], name="{side}_{col}")
    home = s.select(F.col("team").alias("_t"), F.col("season").alias("_s"), F.col("week").alias("_w"), "coach_pressers")
    cond = (out["home_team"] == home["_t"]) & (out["season"] == home["_s"]) & (out["week"] == home["_w"])
    return out.join(home, cond, "left").drop("_t", "_s", "_w")
