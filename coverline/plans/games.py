"""Queries over the game feed: conforming, labels, flags, slates and season bookkeeping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.operators import games as G
from coverline.plans.common import GAMES_CTE, feed, games


def normalize_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team join keys of the game feed in trimmed upper case, one row per game."""
    return games(spark, data_dir, ["home_team", "away_team"])


NORMALIZE_TEAM_CODES_SQL = f"WITH {GAMES_CTE} SELECT game_id, home_team, away_team FROM games"


def label_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's result against the spread: home_cover, push or away_cover (NULL if unplayed)."""
    g = games(spark, data_dir, ["season", "week", "home_score", "away_score", "spread_line"])
    return G.label_cover(g).select("game_id", "season", "week", "ats_result")


LABEL_COVER_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, season, week,
       CASE WHEN home_score - away_score > spread_line THEN 'home_cover'
            WHEN home_score - away_score = spread_line THEN 'push'
            WHEN home_score - away_score < spread_line THEN 'away_cover' END AS ats_result
FROM games"""


def label_cover_default_line(spark: SparkSession, data_dir: str, line: str = "spread_line") -> DataFrame:
    """The comparison label: a missing line reads as 0, which labels the outright winner."""
    g = games(spark, data_dir, ["home_score", "away_score", line])
    return G.label_cover(g, line=line, default_line=0.0).select("game_id", "ats_result")


LABEL_COVER_DEFAULT_LINE_SQL = f"""WITH {GAMES_CTE}
SELECT game_id,
       CASE WHEN home_score - away_score > coalesce(spread_line, 0) THEN 'home_cover'
            WHEN home_score - away_score = coalesce(spread_line, 0) THEN 'push'
            WHEN home_score - away_score < coalesce(spread_line, 0) THEN 'away_cover' END AS ats_result
FROM games"""


def spread_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side the closing spread favours; all flags NULL without a spread."""
    g = games(spark, data_dir, ["home_spread_close"])
    return G.spread_flags(g).select("game_id", "home_spread_close", "home_favorite", "away_favorite", "spread_tie")


SPREAD_FLAGS_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, home_spread_close,
       CAST(home_spread_close < 0 AS INTEGER) AS home_favorite,
       CAST(home_spread_close > 0 AS INTEGER) AS away_favorite,
       CAST(home_spread_close = 0 AS INTEGER) AS spread_tie
FROM games"""


def stack_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of games: one row per game and side."""
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team", "game_date"])
    return G.stack_sides(g).select("game_id", "side", "team", "opponent", "season", "week", "game_date")


STACK_SIDES_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, 'home' AS side, home_team AS team, away_team AS opponent, season, week, game_date FROM games
UNION ALL
SELECT game_id, 'away', away_team, home_team, season, week, game_date FROM games"""


def matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season head-to-head records of every ordered team pair, derived from the played games of the feed."""
    g = games(spark, data_dir, ["season", "home_team", "away_team", "home_score", "away_score", "spread_line"])
    return G.matchup_history(g).select(
        "season", "team", "opponent", "games_played", "wins", "losses", "ats_wins", "ats_losses", "avg_margin",
        "avg_ats_margin",
    )


MATCHUP_HISTORY_SQL = f"""WITH {GAMES_CTE},
sides AS (
  SELECT season, home_team AS team, away_team AS opponent, CAST(home_score - away_score AS DOUBLE) AS margin,
         home_score - away_score - spread_line AS ats_margin
  FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT season, away_team, home_team, CAST(away_score - home_score AS DOUBLE), -(home_score - away_score - spread_line)
  FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT season, team, opponent, CAST(count(*) AS INTEGER) AS games_played,
       CAST(count(*) FILTER (WHERE margin > 0) AS INTEGER) AS wins,
       CAST(count(*) FILTER (WHERE margin < 0) AS INTEGER) AS losses,
       CAST(count(*) FILTER (WHERE ats_margin > 0) AS INTEGER) AS ats_wins,
       CAST(count(*) FILTER (WHERE ats_margin < 0) AS INTEGER) AS ats_losses,
       avg(margin) AS avg_margin, avg(ats_margin) AS avg_ats_margin
FROM sides WHERE team IS NOT NULL AND opponent IS NOT NULL
GROUP BY season, team, opponent"""


def teams_from_game_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Away and home codes recovered from the ids of outside predictions."""
    ids = feed(spark, data_dir, "model_predictions").select("game_id").distinct()
    return G.teams_from_game_id(ids)


TEAMS_FROM_GAME_ID_SQL = """SELECT game_id,
  CASE WHEN len(string_split(game_id, '_')) = 4 THEN string_split(game_id, '_')[3] END AS away_team,
  CASE WHEN len(string_split(game_id, '_')) = 4 THEN string_split(game_id, '_')[4] END AS home_team
FROM (SELECT DISTINCT game_id FROM model_predictions)"""


def orient_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team and opponent per game for matchup lookups."""
    g = games(spark, data_dir, ["season", "home_team", "away_team", "location"])
    return G.orient_matchup(g).select("game_id", "season", "team", "opponent")


ORIENT_MATCHUP_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, season,
       CASE WHEN location = 'Home' THEN home_team ELSE away_team END AS team,
       CASE WHEN location = 'Home' THEN away_team ELSE home_team END AS opponent
FROM games"""


def read_seasons(spark: SparkSession, data_dir: str, seasons: str | Sequence[int] = "from plays") -> DataFrame:
    """Games of chosen seasons: ``2019-2021``, a list, or ``'from plays'`` (seasons present in plays)."""
    g = G.latest_delivery(feed(spark, data_dir, "schedules"), ["season", "week", "home_team", "away_team"])
    if isinstance(seasons, str) and seasons.strip().lower() == "from plays":
        chosen = G.read_seasons(g, feed(spark, data_dir, "plays"))
    else:
        chosen = G.read_seasons(g, seasons)
    return chosen.select("game_id", "season", "week", "home_team", "away_team")


READ_SEASONS_SQL = """SELECT game_id, season, week, home_team, away_team FROM schedules
WHERE season IN (SELECT DISTINCT season FROM plays WHERE season IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1"""


def season_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons present with their last week; ``is_latest`` marks the greatest season."""
    return G.season_extent(games(spark, data_dir, ["season", "week"]))


SEASON_EXTENT_SQL = f"""WITH {GAMES_CTE}
SELECT season, max(week) AS max_week,
       CAST(season = (SELECT max(season) FROM games) AS INTEGER) AS is_latest
FROM games WHERE season IS NOT NULL GROUP BY season"""


def next_week(spark: SparkSession, data_dir: str, as_of: str = "2025-12-24") -> DataFrame:
    """Per season, the week to predict next as of a date."""
    return G.next_week(games(spark, data_dir, ["season", "week", "game_date"]), as_of)


NEXT_WEEK_SQL = f"""WITH {GAMES_CTE}
SELECT season, coalesce(min(CASE WHEN game_date >= DATE '2025-12-24' THEN week END), max(week)) AS next_week
FROM games WHERE season IS NOT NULL GROUP BY season"""


def week_slate(
    spark: SparkSession, data_dir: str, season: int | None = None, week: int | None = None, as_of: str = "2025-12-24"
) -> DataFrame:
    """One season and week of games cut to ids, teams, spread, total and date."""
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team", "home_spread_close", "total_line", "game_date"])
    return G.week_slate(g, season, week, as_of)


WEEK_SLATE_SQL = f"""WITH {GAMES_CTE},
latest AS (SELECT max(season) AS season FROM games),
nw AS (SELECT season, coalesce(min(CASE WHEN game_date >= DATE '2025-12-24' THEN week END), max(week)) AS week
       FROM games WHERE season = (SELECT season FROM latest) GROUP BY season)
SELECT g.season, g.week, game_id, home_team, away_team, home_spread_close, total_line AS over_under_line, game_date
FROM games g JOIN nw ON g.season = nw.season AND g.week = nw.week"""


def conform_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed columns under canonical slate names with the game date parsed."""
    g = games(
        spark,
        data_dir,
        ["season", "week", "home_team", "away_team", "home_spread_close", "total_line", "roof", "surface", "game_date", "gametime"],
    )
    return G.conform_schedule(g)


CONFORM_SCHEDULE_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, season, week, home_team, away_team, home_spread_close, total_line AS over_under_line,
       roof AS stadium_roof_effective, surface AS stadium_surface, game_date,
       nullif(regexp_extract(gametime, '(\\d{{1,2}}:\\d{{2}})', 1), '') AS game_time_et
FROM games"""


def select_game_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betting lines projected onto canonical game columns by alias."""
    return G.select_game_columns(feed(spark, data_dir, "betting_lines"))


SELECT_GAME_COLUMNS_SQL = """SELECT line_id, game_id, season, week, closing_spread AS spread, home AS home_team,
       away AS away_team, home_ml AS home_moneyline, away_ml AS away_moneyline, book
FROM betting_lines"""


def coalesce_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games merged with their lines the way imported tables arrive (``_x``/``_y`` suffixes), folded back.

    Season and week exist on both sides; the folded columns take the game
    value first and the line's value where the game has none.
    """
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team"])
    lines = feed(spark, data_dir, "betting_lines").select("game_id", "line_id", "season", "week", "closing_spread")
    merged = G.merge_with_suffixes(g, lines.where(F.col("game_id").isNotNull()), ["game_id"])
    return G.coalesce_variants(merged)


def ingest_schedules(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land the game feed as one clean typed row per game, written by season, and read it back.

    Dynamic partition overwrite replaces only the seasons present in this
    load.  Feed rows whose date does not parse are written beside the table
    under ``_unparsed_dates``.
    """
    from coverline.session import scratch_path
    from coverline.sources.io import write_partitioned

    raw = feed(spark, data_dir, "schedules")
    clean = G.conform_games(raw)
    out = target or scratch_path(spark, "games")
    write_partitioned(clean, out, ["season"])
    G.unparsed_dates(raw).write.mode("overwrite").parquet(out + "_unparsed_dates")
    back = spark.read.parquet(out)
    return back.select(*[c for c in G.GAME_COLUMNS])


INGEST_SCHEDULES_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, season, week, game_type, game_date, weekday, gametime, home_team, away_team, home_score,
       away_score, result, total, overtime, spread_line, home_spread_close, total_line, home_moneyline,
       away_moneyline, roof, surface, temp, wind, location, referee, stadium_id, stadium, loaded_at
FROM games"""


def team_ats_record(spark: SparkSession, data_dir: str, before_week: int | None = None) -> DataFrame:
    """Each team's season record, straight up and against the spread."""
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team", "home_score", "away_score", "spread_line"])
    return G.team_ats_record(g, before_week)


TEAM_ATS_RECORD_SQL = f"""WITH {GAMES_CTE},
played AS (SELECT *, home_score - away_score AS m, CASE WHEN NOT isnan(spread_line) THEN spread_line END AS line
           FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
sides AS (SELECT home_team AS team, season, m, m - line AS ats FROM played
          UNION ALL SELECT away_team, season, -m, line - m FROM played)
SELECT team, season, count(*) AS games, count(*) FILTER (m > 0) AS wins, count(*) FILTER (m < 0) AS losses,
       count(*) FILTER (ats > 0) AS covers, count(*) FILTER (ats = 0) AS pushes, count(*) FILTER (ats < 0) AS failures, avg(ats) AS mean_ats_margin
FROM sides GROUP BY team, season"""
