"""Slate queries: features of games not yet played, built from the games before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.operators import games as G
from coverline.operators import plays as P
from coverline.operators import slate as SL
from coverline.plans.common import GAMES_CTE, PLAYS_CTE, feed, games
from coverline.session import materialize, scratch_path

SLATE_GAME_COLUMNS = [
    "season", "week", "home_team", "away_team", "game_date", "home_score", "spread_line", "home_spread_close",
    "total_line", "roof", "surface", "temp", "wind",
]


def _primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-passer rows, checkpointed: slate queries read them from several branches."""
    return materialize(P.primary_passer(P.passer_game_stats(P.prepare_plays(feed(spark, data_dir, "plays")))))


def attach_slate_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form of both sides of every unplayed game as of its date: last passer and three-game means."""
    g = games(spark, data_dir, ["home_team", "away_team", "game_date"])
    slate = SL.unplayed_games(g, feed(spark, data_dir, "plays"))
    return SL.slate_form(g, _primary(spark, data_dir), slate).select(
        "game_id", "home_last_passer", "home_l3_epa", "home_l3_success", "away_last_passer", "away_l3_epa", "away_l3_success"
    )


ATTACH_SLATE_FORM_SQL = f"""WITH {GAMES_CTE}, {PLAYS_CTE},
slate AS (SELECT * FROM games WHERE game_id NOT IN (SELECT DISTINCT game_id FROM plays WHERE game_id IS NOT NULL)),
pr AS (SELECT p.*, g.game_date FROM primary_rows p JOIN games g ON p.game_id = g.game_id WHERE g.game_date IS NOT NULL),
sides AS (SELECT game_id, 'home' AS side, home_team AS team, game_date FROM slate
          UNION ALL SELECT game_id, 'away', away_team, game_date FROM slate),
cand AS (SELECT s.game_id, s.side, pr.passer, pr.qb_epa_per_play, pr.success_rate,
                row_number() OVER (PARTITION BY s.game_id, s.side ORDER BY pr.season DESC, pr.week DESC, pr.game_id DESC) AS rn
         FROM sides s JOIN pr ON pr.posteam = s.team AND pr.game_date < s.game_date),
agg AS (SELECT game_id, side, max(CASE WHEN rn = 1 THEN passer END) AS last_passer,
               avg(qb_epa_per_play) AS l3_epa, avg(success_rate) AS l3_success
        FROM cand WHERE rn <= 3 GROUP BY game_id, side)
SELECT s.game_id, h.last_passer AS home_last_passer, h.l3_epa AS home_l3_epa, h.l3_success AS home_l3_success,
       a.last_passer AS away_last_passer, a.l3_epa AS away_l3_epa, a.l3_success AS away_l3_success
FROM slate s LEFT JOIN agg h ON s.game_id = h.game_id AND h.side = 'home'
             LEFT JOIN agg a ON s.game_id = a.game_id AND a.side = 'away'"""


def fill_from_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's slate with roof, surface, spread and total filled from the schedule."""
    g = games(spark, data_dir, SLATE_GAME_COLUMNS)
    slate = G.week_slate(g)
    return SL.fill_from_schedule(slate, g).select(
        "game_id", "home_spread_close", "over_under_line", "stadium_roof_effective", "stadium_surface"
    )


FILL_FROM_SCHEDULE_SQL = f"""WITH {GAMES_CTE},
nw AS (SELECT season, coalesce(min(CASE WHEN game_date >= DATE '2025-12-24' THEN week END), max(week)) AS week
       FROM games WHERE season = (SELECT max(season) FROM games) GROUP BY season)
SELECT g.game_id, coalesce(g.home_spread_close, -g.spread_line) AS home_spread_close,
       g.total_line AS over_under_line, g.roof AS stadium_roof_effective, g.surface AS stadium_surface
FROM games g JOIN nw ON g.season = nw.season AND g.week = nw.week"""


IMPUTED_NUMERIC = ("spread_line", "total_line", "temp", "wind")


def impute_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unplayed games with numeric gaps filled from played-game means and unknown roof and surface."""
    g = games(spark, data_dir, ["home_score", "spread_line", "total_line", "temp", "wind", "roof", "surface"])
    target = g.where(F.col("home_score").isNull())
    donor = g.where(F.col("home_score").isNotNull())
    out = SL.impute_defaults(target, donor, IMPUTED_NUMERIC, ("roof", "surface"))
    return out.withColumn("home_favorite", (F.col("spread_line") > 0).cast("int")).select(
        "game_id", *IMPUTED_NUMERIC, "roof", "surface", "home_favorite"
    )


IMPUTE_DEFAULTS_SQL = f"""WITH {GAMES_CTE},
d AS (SELECT avg(spread_line) AS s, avg(total_line) AS t, avg(temp) AS tp, avg(wind) AS w FROM games WHERE home_score IS NOT NULL)
SELECT game_id, coalesce(spread_line, d.s, 0.0) AS spread_line, coalesce(total_line, d.t, 0.0) AS total_line,
       coalesce(temp, d.tp, 0.0) AS temp, coalesce(wind, d.w, 0.0) AS wind, coalesce(roof, 'unknown') AS roof,
       coalesce(surface, 'unknown') AS surface, CAST(coalesce(spread_line, d.s, 0.0) > 0 AS INTEGER) AS home_favorite
FROM games, d WHERE home_score IS NULL"""


def resolve_starters(spark: SparkSession, data_dir: str, overrides: DataFrame | None = None) -> DataFrame:
    """Each side's passer name per game: actual primary, else override, else modal starter, else unknown."""
    g = games(spark, data_dir, ["home_team", "away_team"])
    primary = _primary(spark, data_dir)
    return SL.resolve_starters(g, primary, P.modal_starter(primary), overrides).select("game_id", "home_starter", "away_starter")


RESOLVE_STARTERS_SQL = f"""WITH {GAMES_CTE}, {PLAYS_CTE},
modal AS (SELECT posteam, passer AS starter FROM (
            SELECT posteam, passer, count(*) AS n FROM primary_rows
            WHERE season = (SELECT max(season) FROM primary_rows) AND passer IS NOT NULL GROUP BY posteam, passer)
          QUALIFY row_number() OVER (PARTITION BY posteam ORDER BY n DESC, passer) = 1),
actual AS (SELECT game_id, posteam, passer FROM primary_rows WHERE passer IS NOT NULL)
SELECT g.game_id, coalesce(ha.passer, hm.starter, 'unknown') AS home_starter, coalesce(aa.passer, am.starter, 'unknown') AS away_starter
FROM games g LEFT JOIN actual ha ON g.game_id = ha.game_id AND g.home_team = ha.posteam
             LEFT JOIN actual aa ON g.game_id = aa.game_id AND g.away_team = aa.posteam
             LEFT JOIN modal hm ON g.home_team = hm.posteam LEFT JOIN modal am ON g.away_team = am.posteam"""


def build_passer_profiles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each passer's career figures as they stood after every week with a dropback, written as a table."""
    out = target or scratch_path(spark, "passer-profiles")
    P.career_profiles(P.prepare_plays(feed(spark, data_dir, "plays"))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


BUILD_PASSER_PROFILES_SQL = f"""WITH {PLAYS_CTE},
d AS (SELECT * FROM prepared WHERE is_dropback AND passer_id IS NOT NULL),
w AS (SELECT DISTINCT passer_id, season, week FROM d),
t AS (SELECT w.passer_id, w.season, w.week, min(d.passer) AS passer, count(DISTINCT d.game_id) AS games, count(*) AS n, avg(d.epa_used) AS epa,
             avg((d.epa_used > 0)::INT) AS good, sum(coalesce(pass_attempt, 0)) AS att, sum(coalesce(complete_pass, 0)) AS cmp,
             sum(coalesce(interception, 0)) AS ints, sum(coalesce(sack, 0)) AS sk, sum(yards_used) AS yds
      FROM w JOIN d ON d.passer_id = w.passer_id AND (d.season, d.week) <= (w.season, w.week) GROUP BY w.passer_id, w.season, w.week)
SELECT passer_id, season, week, passer, games, n, epa, good, coalesce(cmp::DOUBLE / nullif(att, 0), 0.0), coalesce(ints::DOUBLE / nullif(att, 0), 0.0),
       coalesce(yds / nullif(att, 0), 0.0), coalesce(sk::DOUBLE / nullif(n, 0), 0.0)
FROM t"""


def attach_passer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's starter with their career figures from before the game's week; newcomers take the means of all passers so far."""
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team"])
    prepared = materialize(P.prepare_plays(feed(spark, data_dir, "plays")))
    primary = materialize(P.primary_passer(P.passer_game_stats(prepared)))
    starters = SL.resolve_starters(g, primary, P.modal_starter(primary))
    profiles = materialize(P.career_profiles(prepared))
    everyone = P.career_profiles(prepared, group=()).drop("passer")
    found = SL.attach_profiles(starters, profiles, everyone).drop("season", "week", "home_team", "away_team")
    return found.select("game_id", "home_starter", "away_starter", *[c for c in found.columns if c not in ("game_id", "home_starter", "away_starter")])


# The eleven slate fields filled from the feature table, each with the names it may carry there.
BACKFILL_FIELDS = {
    "home_qb_epa_per_play": ("home_qb_epa_per_play", "home_qb_epa_per_play_x", "home_qb_epa_per_play_y"),
    "away_qb_epa_per_play": ("away_qb_epa_per_play", "away_qb_epa_per_play_x", "away_qb_epa_per_play_y"),
    "home_TEAM_qb_epa_per_play_L3": ("home_TEAM_qb_epa_per_play_L3", "home_TEAM_qb_epa_per_play_L3_x"),
    "away_TEAM_qb_epa_per_play_L3": ("away_TEAM_qb_epa_per_play_L3", "away_TEAM_qb_epa_per_play_L3_x"),
    "home_TEAM_success_rate_L3": ("home_TEAM_success_rate_L3", "home_TEAM_success_rate_L3_x"),
    "away_TEAM_success_rate_L3": ("away_TEAM_success_rate_L3", "away_TEAM_success_rate_L3_x"),
    "stadium_roof_effective": ("stadium_roof_effective", "roof"),
    "stadium_surface": ("stadium_surface", "surface"),
    "home_favorite": ("home_favorite",),
    "home_spread_close": ("home_spread_close",),
    "over_under_line": ("over_under_line", "total_line"),
}


def backfill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The week's slate with eleven fields filled from the feature history, else played-game means.

    The history is the per-game form table built from plays (team form and
    same-game statistics per side) with the schedule's venue columns and
    spread flags.  Text fields default to 'unknown', the favourite flag to
    the spread's sign, numbers to the means over played games.
    """
    from coverline.operators import enrich as E

    g = games(spark, data_dir, SLATE_GAME_COLUMNS)
    form_cols = ("qb_epa_per_play", "TEAM_qb_epa_per_play_L3", "TEAM_success_rate_L3")
    primary = _primary(spark, data_dir)
    team = P.team_form(primary, (3,), ("qb_epa_per_play", "success_rate"))
    history = E.attach_form(
        G.spread_flags(g).withColumns({"stadium_roof_effective": F.col("roof"), "stadium_surface": F.col("surface"), "over_under_line": F.col("total_line")}),
        team,
        form_cols,
    )
    played = history.where(F.col("home_score").isNotNull())
    defaults = {}
    for field in BACKFILL_FIELDS:
        if field in ("stadium_roof_effective", "stadium_surface"):
            defaults[field] = F.lit(SL.UNKNOWN)
        elif field == "home_favorite":
            defaults[field] = F.lit(None).cast("int")  # settled below by the filled spread
        else:
            defaults[field] = F.coalesce(played.select(F.avg(field)).scalar(), F.lit(0.0))
    slate = G.week_slate(g)
    out = SL.backfill_from_history(slate, history.drop("season", "week", "home_team", "away_team", "game_date"), BACKFILL_FIELDS, defaults)
    return out.withColumn("home_favorite", F.coalesce(F.col("home_favorite"), (F.col("home_spread_close") < 0).cast("int"), F.lit(0)))
