"""Loading helpers shared by the plans, plus the SQL building blocks of their statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coverline.operators.games import conform_games
from coverline.sources.tables import read_feed


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(spark, data_dir, name)


def games(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The conformed game table (latest delivery per game, teams normalised)."""
    return conform_games(read_feed(spark, data_dir, "schedules"), columns)


# SQL (DuckDB) building blocks: the latest delivery per game with normalised
# teams, parsed date and canonical spread, as every game-level statement uses it.
NORM_HOME = r"upper(regexp_replace(home_team, '^\s+|\s+$', '', 'g'))"
NORM_AWAY = r"upper(regexp_replace(away_team, '^\s+|\s+$', '', 'g'))"
GAME_DATE = (
    "CAST(coalesce(try_strptime(trim(gameday), '%Y-%m-%d'), try_strptime(trim(gameday), '%m/%d/%Y')) AS DATE)"
)
GAMES_CTE = f"""games AS (
  SELECT * EXCLUDE (home_team, away_team, gameday),
         {NORM_HOME} AS home_team, {NORM_AWAY} AS away_team,
         {GAME_DATE} AS game_date, -spread_line AS home_spread_close
  FROM schedules
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1
)"""
PLAYS_CTE = r"""plays1 AS (
  SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at) = 1
),
prepared AS (
  SELECT game_id, play_id, season, week,
         upper(regexp_replace(posteam, '^\s+|\s+$', '', 'g')) AS posteam, passer_id, passer,
         coalesce(qb_dropback > 0, false) AS is_dropback,
         coalesce(CASE WHEN isfinite(qb_epa) OR isinf(qb_epa) THEN qb_epa END,
                  CASE WHEN isfinite(epa) OR isinf(epa) THEN epa END, 0.0) AS epa_used,
         coalesce(CASE WHEN isfinite(passing_yards) OR isinf(passing_yards) THEN passing_yards END,
                  CASE WHEN pass_attempt = 1 THEN CASE WHEN isfinite(yards_gained) OR isinf(yards_gained) THEN yards_gained END END,
                  0.0) AS yards_used,
         pass_attempt, complete_pass, interception, sack, qb_scramble, cpoe
  FROM plays1 WHERE posteam IS NOT NULL
),
pstats AS (
  SELECT game_id, season, week, posteam, passer_id, min(passer) AS passer,
         count(*) AS dropbacks,
         sum(coalesce(pass_attempt, 0))::BIGINT AS attempts,
         sum(coalesce(complete_pass, 0))::BIGINT AS completions,
         sum(coalesce(interception, 0))::BIGINT AS interceptions,
         sum(coalesce(sack, 0))::BIGINT AS sacks,
         sum(coalesce(qb_scramble, 0))::BIGINT AS scrambles,
         sum(yards_used) AS pass_yards, sum(epa_used) AS qb_epa_total,
         avg(epa_used) AS qb_epa_per_play, avg(CASE WHEN epa_used > 0 THEN 1 ELSE 0 END) AS success_rate,
         avg(coalesce(CASE WHEN isfinite(cpoe) OR isinf(cpoe) THEN cpoe END, 0.0)) AS cpoe_mean
  FROM prepared WHERE is_dropback
  GROUP BY game_id, season, week, posteam, passer_id
),
primary_rows AS (
  SELECT *, CASE WHEN dropbacks < 10 THEN 1 ELSE 0 END AS low_sample,
         coalesce(completions::DOUBLE / nullif(attempts, 0), 0.0) AS comp_pct,
         coalesce(interceptions::DOUBLE / nullif(attempts, 0), 0.0) AS int_rate,
         coalesce(pass_yards / nullif(attempts, 0), 0.0) AS ypa,
         coalesce(sacks::DOUBLE / nullif(dropbacks, 0), 0.0) AS sack_rate
  FROM pstats
  QUALIFY row_number() OVER (PARTITION BY game_id, posteam
                             ORDER BY dropbacks DESC, passer_id ASC NULLS LAST, passer ASC NULLS LAST) = 1
)"""
