"""Enrichment joins: lookups attached to games, once per side where they are team-keyed.

All joins are left equi-joins that keep one row per game when the lookup key
is unique.  NULL keys never match (SQL semantics).  Lookups with several
entries per game are reshaped first (a pivot for outside predictions) so the
game table is joined once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.functions import clean_double, norm_team
from coverline.operators.games import orient_matchup

# Sources of outside predictions, in output order.
PREDICTION_SOURCES = ("xgb", "rf", "lgbm", "market_consensus")

# Matchup measures that describe the pair, and how a reversed row is mirrored.
MATCHUP_SWAPS = (("wins", "losses"), ("ats_wins", "ats_losses"))
MATCHUP_NEGATE = ("avg_margin", "avg_ats_margin")
MATCHUP_COLUMNS = ("games_played", "wins", "losses", "ats_wins", "ats_losses", "is_divisional", "avg_margin", "avg_ats_margin")


def attach_both_sides(
    games: DataFrame,
    lookup: DataFrame,
    team_key: str,
    other_keys: Mapping[str, str],
    columns: Sequence[str],
    name: str = "{side}_{col}",
) -> DataFrame:
    """Join a team-keyed lookup once for the home team and once for the away team.

    ``other_keys`` maps game columns to lookup columns that must also match
    (season, week, ...).  Output columns are named by ``name``.
    """
    out = games
    for side in ("home", "away"):
        renamed = lookup.select(
            F.col(team_key).alias(f"_{side}_team_key"),
            *[F.col(lk).alias(f"_{side}_{lk}_key") for lk in other_keys.values()],
            *[F.col(c).alias(name.format(side=side, col=c)) for c in columns],
        )
        cond = out[f"{side}_team"] == renamed[f"_{side}_team_key"]
        for gk, lk in other_keys.items():
            cond = cond & (out[gk] == renamed[f"_{side}_{lk}_key"])
        out = out.join(renamed, cond, "left").drop(f"_{side}_team_key", *[f"_{side}_{lk}_key" for lk in other_keys.values()])
    return out


def attach_weather(games: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per-game weather readings by game id."""
    w = conditions.select("game_id", "weather_temp_f", "weather_wind_mph", "weather_precip_in")
    return games.join(w, "game_id", "left")


def attach_stadium_traits(games: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Altitude, turf type and home-field advantage of the game's stadium.

    Distinct trait rows are joined on ``stadium_id`` when both tables have it,
    else on ``stadium``; repeated keys multiply rows, as a join does.
    """
    key = "stadium_id" if "stadium_id" in games.columns and "stadium_id" in stadiums.columns else "stadium"
    traits = stadiums.select(key, "altitude", "turf_type", "home_field_advantage").distinct()
    return games.join(traits, key, "left")


def attach_team_metrics(games: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each side's weekly ratings on team, season and week (repeated keys multiply rows)."""
    m = metrics.withColumn("team", norm_team("team"))
    return attach_both_sides(
        games, m, "team", {"season": "season", "week": "week"}, ["dvoa", "epa_per_play", "success_rate", "drive_points"]
    )


def attach_referee(games: DataFrame, referee_stats: DataFrame) -> DataFrame:
    """The referee's season statistics as ``ref_*`` columns."""
    r = referee_stats.select(
        F.col("referee").alias("_ref"),
        F.col("season").alias("_ref_season"),
        *[F.col(c).alias(f"ref_{c}") for c in ("games", "penalties", "penalty_yards", "home_bias", "ats_impact")],
    )
    cond = (games["referee"] == r["_ref"]) & (games["season"] == r["_ref_season"])
    return games.join(r, cond, "left").drop("_ref", "_ref_season")


def attach_matchup_trends(games: DataFrame, trends: DataFrame, mirror: bool = True) -> DataFrame:
    """Season head-to-head trends for the game's pair, direct row first, else the reversed row.

    A reversed row describes the opponent, so with ``mirror`` its wins and
    losses (and ATS wins and losses) are swapped and its margins negated.
    Each measure takes the direct value when present, else the mirrored one.
    """
    t = trends.withColumns({"team": norm_team("team"), "opponent": norm_team("opponent")})
    oriented = orient_matchup(games)
    direct = t.select(
        F.col("season").alias("_d_season"), F.col("team").alias("_d_team"), F.col("opponent").alias("_d_opp"),
        *[F.col(c).alias(f"_d_{c}") for c in MATCHUP_COLUMNS],
    )
    mirrored_cols = {c: F.col(c) for c in MATCHUP_COLUMNS}
    if mirror:
        for a, b in MATCHUP_SWAPS:
            mirrored_cols[a], mirrored_cols[b] = F.col(b), F.col(a)
        for c in MATCHUP_NEGATE:
            mirrored_cols[c] = -F.col(c)
    reverse = t.select(
        F.col("season").alias("_r_season"), F.col("opponent").alias("_r_team"), F.col("team").alias("_r_opp"),
        *[mirrored_cols[c].alias(f"_r_{c}") for c in MATCHUP_COLUMNS],
    )
    out = oriented.join(
        direct,
        (oriented["season"] == direct["_d_season"]) & (oriented["team"] == direct["_d_team"]) & (oriented["opponent"] == direct["_d_opp"]),
        "left",
    ).join(
        reverse,
        (oriented["season"] == reverse["_r_season"]) & (oriented["team"] == reverse["_r_team"]) & (oriented["opponent"] == reverse["_r_opp"]),
        "left",
    )
    picked = {c: F.coalesce(F.col(f"_d_{c}"), F.col(f"_r_{c}")) for c in MATCHUP_COLUMNS}
    return out.withColumns(picked).drop(*[c for c in out.columns if c.startswith("_d_") or c.startswith("_r_")])


def predictions_wide(predictions: DataFrame, sources: Sequence[str] = PREDICTION_SOURCES) -> DataFrame:
    """One row per game with ``<source>_pred`` and ``<source>_confidence`` (a single pivot aggregate)."""
    wide = (
        predictions.where(F.col("source").isin(list(sources)))
        .groupBy("game_id")
        .pivot("source", list(sources))
        .agg(F.max("pred").alias("pred"), F.max("confidence").alias("confidence"))
    )
    return wide.select(
        "game_id",
        *[F.col(f"{s}_{m}").alias(f"{s}_{m}") for s in sources for m in ("pred", "confidence")],
    )


def attach_model_predictions(games: DataFrame, predictions: DataFrame, sources: Sequence[str] = PREDICTION_SOURCES) -> DataFrame:
    """Each outside source's predicted label and confidence, NULL when the source has no row."""
    return games.join(predictions_wide(predictions, sources), "game_id", "left")


def blend_confidence(predictions: DataFrame) -> DataFrame:
    """Per game: mean of the non-null source confidences (NULL if none) and how many there were."""
    return predictions.groupBy("game_id").agg(
        F.avg("confidence").alias("model_confidence"), F.count("confidence").alias("n_sources")
    )


def attach_injuries(games: DataFrame, summary: DataFrame) -> DataFrame:
    """Each side's injury summary on team code, season and week; NULL team groups never match."""
    cols = ["total_injuries", "out_count", "questionable_count", "ir_count", "ol_injured", "qb_status"]
    return attach_both_sides(games, summary, "team", {"season": "season", "week": "week"}, cols)


def attach_market(games: DataFrame, consensus: DataFrame) -> DataFrame:
    """Market consensus spread, movement and public share on game id, season and week."""
    c = consensus.select(
        F.col("key_game").alias("_kg"), F.col("key_season").alias("_ks"), F.col("week").alias("_kw"),
        "home_consensus_spread", "line_movement", "public_bet_pct",
    )
    cond = (games["game_id"] == c["_kg"]) & (games["season"] == c["_ks"]) & (games["week"] == c["_kw"])
    return games.join(c, cond, "left").drop("_kg", "_ks", "_kw")


def attach_form(games: DataFrame, primary_with_form: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Both sides' primary-passer game statistics and pre-game form on game id and team.

    ``primary_with_form`` has one row per game and team (``posteam``).
    Same-game statistics are post-game values; form columns are pre-game.
    The rows of a game (one per team that had plays) are first folded into a
    map from team to values, so the games are joined once on ``game_id``
    alone, with one shuffle per side (none for games already partitioned by
    game), instead of twice on game and team.
    """
    values = F.struct(*[F.col(c) for c in columns])
    per_game = (
        primary_with_form.where(F.col("posteam").isNotNull())
        .groupBy(F.col("game_id").alias("_fg"))
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("posteam"), values))).alias("_form"))
    )
    out = games.join(per_game, games["game_id"] == per_game["_fg"], "left")
    picks = {
        f"{side}_{c}": F.try_element_at(F.col("_form"), F.col(f"{side}_team"))[c]
        for side in ("home", "away")
        for c in columns
    }
    return out.withColumns(picks).drop("_fg", "_form")


def join_lines(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Closing lines attached by game id, else (for lines without one) by season, week and teams.

    The two kinds of line are joined separately and unioned, so the fifth of
    lines without a game id never forms one hot NULL join key.  A game keeps
    one row per matching line, or one row with NULL line columns.
    """
    cols = ["line_id", F.col("closing_spread").alias("line_spread"), "home_ml", "away_ml", "total_close", "book"]
    by_id = lines.where(F.col("game_id").isNotNull()).select(F.col("game_id").alias("_lg"), *cols)
    by_teams = lines.where(F.col("game_id").isNull()).select(
        F.col("season").alias("_ls"), F.col("week").alias("_lw"),
        norm_team("home").alias("_lh"), norm_team("away").alias("_la"), *cols,
    )
    g = games.select("game_id", "season", "week", "home_team", "away_team")
    matched_id = g.join(by_id, g["game_id"] == by_id["_lg"], "inner").drop("_lg")
    matched_teams = g.join(
        by_teams,
        (g["season"] == by_teams["_ls"]) & (g["week"] == by_teams["_lw"]) & (g["home_team"] == by_teams["_lh"]) & (g["away_team"] == by_teams["_la"]),
        "inner",
    ).drop("_ls", "_lw", "_lh", "_la")
    matched = matched_id.unionByName(matched_teams)
    line_cols = ["line_id", "line_spread", "home_ml", "away_ml", "total_close", "book"]
    unmatched = g.join(matched.select("game_id").distinct(), "game_id", "left_anti").select(
        *g.columns, *[F.lit(None).cast(matched.schema[c].dataType).alias(c) for c in line_cols]
    )
    return matched.unionByName(unmatched)


def _recorded_lines(games: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of each game, with ``newest`` to order them by (ties: the greatest line id)."""
    matched = join_lines(games, lines).where(F.col("line_id").isNotNull()).withColumnRenamed("line_spread", "closing_spread")
    return matched.join(lines.select("line_id", "recorded_at"), "line_id").withColumn("newest", F.struct("recorded_at", "line_id"))


def latest_line_values(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Per game with lines: each value from the latest line that has it; NaN counts as missing."""
    values = ("closing_spread", "home_ml", "away_ml", "total_close")
    latest = [F.max_by(clean_double(c), F.when(clean_double(c).isNotNull(), F.col("newest"))).alias(c) for c in values]
    return _recorded_lines(games, lines).groupBy("game_id").agg(*latest)


def latest_book_lines(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Per game and bookmaker: the closing spread of the latest line that has one."""
    spread = _recorded_lines(games, lines).withColumn("closing_spread", clean_double("closing_spread")).where("closing_spread IS NOT NULL")
    return spread.groupBy("game_id", "book").agg(F.max_by("closing_spread", "newest").alias("closing_spread"))


def keep_first(df: DataFrame, key: str, order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """The first row per key under an explicit order (a ``min_by`` aggregate, no global sort).

    NULL keys are dropped.  ``count_as`` adds how many rows the key had.
    """
    payload = F.struct(*[F.col(c) for c in df.columns if c != key])
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(payload, ordering).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return out.select(key, "_first.*", *([count_as] if count_as else []))
