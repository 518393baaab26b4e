"""Operators over the game feed: latest delivery, conforming, labels and flags.

A game feed row is one delivery of one game.  ``latest_delivery`` keeps the
newest delivery per game with a single ``max_by`` aggregate, which Spark runs
as a partial (map-side) plus final hash aggregate, so a game delivered many
times never lands in one task as a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.functions import clean_double, game_date_from_text, norm_team

# Cover labels in their fixed class order.
COVER_LABELS = ("away_cover", "push", "home_cover")

# Column order of the conformed game table.
GAME_COLUMNS = (
    "game_id", "season", "week", "game_type", "game_date", "weekday", "gametime", "home_team", "away_team",
    "home_score", "away_score", "result", "total", "overtime", "spread_line", "home_spread_close",
    "total_line", "home_moneyline", "away_moneyline", "roof", "surface", "temp", "wind", "location",
    "referee", "stadium_id", "stadium", "loaded_at",
)


def latest_delivery(
    feed: DataFrame,
    columns: Sequence[str] | None = None,
    key: str = "game_id",
    order: str = "loaded_at",
) -> DataFrame:
    """One row per ``key``: the delivery with the greatest ``order`` (ties: any).

    ``columns`` limits the carried columns, so the scan reads only what the
    caller needs.
    """
    carried = [c for c in (columns or feed.columns) if c != key]
    if order not in carried:
        carried.append(order)
    latest = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_latest")
    return feed.groupBy(key).agg(latest).select(key, *[F.col("_latest")[c].alias(c) for c in carried])


def normalize_team_codes(games: DataFrame, columns: Iterable[str] = ("home_team", "away_team")) -> DataFrame:
    """Trim (tabs included) and upper-case the team join keys; NULL stays NULL."""
    return games.withColumns({c: norm_team(c) for c in columns if c in games.columns})


def conform_games(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean game table: latest delivery, normalised teams, parsed date, canonical spread.

    ``home_spread_close`` carries the canonical sign (negative: home favoured)
    and is the negation of the feed's ``spread_line``.
    """
    wanted = list(columns) if columns else [c for c in GAME_COLUMNS if c != "game_id"]
    raw_needed = set()
    for c in wanted:
        if c == "game_date":
            raw_needed.add("gameday")
        elif c == "home_spread_close":
            raw_needed.add("spread_line")
        else:
            raw_needed.add(c)
    raw = [c for c in feed.columns if c in raw_needed]
    games = latest_delivery(feed, raw)
    derived: dict[str, Column] = {}
    if "game_date" in wanted:
        derived["game_date"] = game_date_from_text("gameday")
    if "home_spread_close" in wanted:
        derived["home_spread_close"] = -F.col("spread_line")
    games = normalize_team_codes(games.withColumns(derived))
    return games.select("game_id", *[c for c in wanted if c != "game_id"])


def unparsed_dates(feed: DataFrame) -> DataFrame:
    """Feed rows whose ``gameday`` does not parse as a date (reported, not dropped)."""
    return feed.where(game_date_from_text("gameday").isNull()).select("game_id", "gameday", "loaded_at")


def label_cover(games: DataFrame, line: str = "spread_line", default_line: float | None = None) -> DataFrame:
    """Append ``ats_result``: the home margin against the spread.

    ``spread_line`` is positive when the home side is favoured, so the home
    side covers when its margin exceeds the line.  With ``default_line`` a
    missing line reads as that value (0 labels the outright winner).
    """
    margin = F.col("home_score") - F.col("away_score")
    spread = F.col(line) if default_line is None else F.coalesce(F.col(line), F.lit(float(default_line)))
    label = (
        F.when(margin > spread, F.lit("home_cover"))
        .when(margin == spread, F.lit("push"))
        .when(margin < spread, F.lit("away_cover"))
    )
    return games.withColumn("ats_result", label)


def base_games(games: DataFrame, line_values: DataFrame, stadiums: DataFrame) -> DataFrame:
    """One row per game: its line, with gaps filled from ``line_values`` (one row per game), cover label and stadium traits.

    Where a stadium's rows differ, each trait takes its smallest value.
    """
    traits = stadiums.where(F.col("stadium_id").isNotNull()).groupBy("stadium_id").agg(
        F.min(clean_double("altitude")).alias("altitude"), F.min("turf_type").alias("turf_type"), F.min(clean_double("home_field_advantage")).alias("home_field_advantage"))
    filled = games.join(line_values, "game_id", "left").withColumns({
        "home_spread_close": F.coalesce(-clean_double("spread_line"), F.col("closing_spread")),
        "over_under_line": F.coalesce(clean_double("total_line"), F.col("total_close")),
        "home_moneyline": F.coalesce(clean_double("home_moneyline"), F.col("home_ml")),
        "away_moneyline": F.coalesce(clean_double("away_moneyline"), F.col("away_ml")),
    })
    labelled = label_cover(filled.withColumn("line", -F.col("home_spread_close")), line="line")
    return labelled.join(traits, "stadium_id", "left").select(
        "game_id", "season", "week", "home_team", "away_team", "home_spread_close", "over_under_line", "home_moneyline", "away_moneyline", "ats_result",
        "altitude", "turf_type", "home_field_advantage")


def spread_flags(games: DataFrame) -> DataFrame:
    """``home_favorite``, ``away_favorite`` and ``spread_tie`` from the canonical spread.

    A missing spread leaves all three flags NULL.
    """
    if "home_spread_close" not in games.columns:
        games = games.withColumn("home_spread_close", -F.col("spread_line"))
    spread = F.col("home_spread_close")
    return games.withColumns(
        {
            "home_favorite": (spread < 0).cast("int"),
            "away_favorite": (spread > 0).cast("int"),
            "spread_tie": (spread == 0).cast("int"),
        }
    )


def stack_sides(games: DataFrame, carry: Sequence[str] = ("season", "week", "game_date")) -> DataFrame:
    """Long form: one row per game and side with ``team`` and ``opponent`` (a single scan)."""
    carried = [c for c in carry if c in games.columns]

    def side(name: str, team: str, opponent: str) -> Column:
        return F.struct(
            F.lit(name).alias("side"), F.col(team).alias("team"), F.col(opponent).alias("opponent")
        )

    sides = F.array(side("home", "home_team", "away_team"), side("away", "away_team", "home_team"))
    return games.select("game_id", F.inline(sides), *carried)


def team_ats_record(games: DataFrame, before_week: int | None = None) -> DataFrame:
    """Season record of every team from played games, straight up and against the spread.

    Ties count as neither win nor loss; games without a line count in neither cover,
    push nor failure.  With ``before_week`` only earlier weeks count, so that a game of that
    week can use the record without knowing its own result.
    """
    played = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    if before_week is not None:
        played = played.where(F.col("week") < before_week)
    margin, line = F.col("home_score") - F.col("away_score"), F.nanvl("spread_line", F.lit(None).cast("double"))
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), margin.alias("margin"), (margin - line).alias("ats")),
        F.struct(F.col("away_team").alias("team"), (-margin).alias("margin"), (line - margin).alias("ats")),
    )
    return played.select("season", F.inline(sides)).groupBy("team", "season").agg(
        F.count("*").alias("games"), F.count_if(F.col("margin") > 0).alias("wins"), F.count_if(F.col("margin") < 0).alias("losses"),
        F.count_if(F.col("ats") > 0).alias("covers"), F.count_if(F.col("ats") == 0).alias("pushes"), F.count_if(F.col("ats") < 0).alias("failures"),
        F.avg("ats").alias("mean_ats_margin"),
    )


def matchup_history(games: DataFrame) -> DataFrame:
    """Season head-to-head record of every ordered team pair, from played games.

    Each played game (both scores present) is seen once from each side:
    ``margin`` is the team's points minus the opponent's and ``ats_margin``
    the margin against the spread (the home side's margin minus
    ``spread_line``, negated for the away side).  Per season, team and
    opponent: games, wins, losses (ties count as neither), wins and losses
    against the spread over games with a line (pushes count as neither), and
    the mean margins.  The unpivot is a single scan and the aggregate combines
    map-side, so a pair that played very often is no hot spot.
    """
    played = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    home_margin = (F.col("home_score") - F.col("away_score")).cast("double")
    home_ats = home_margin - F.col("spread_line")

    def side(team: str, opponent: str, sign: int) -> Column:
        return F.struct(
            F.col(team).alias("team"),
            F.col(opponent).alias("opponent"),
            (home_margin * sign).alias("margin"),
            (home_ats * sign).alias("ats_margin"),
        )

    sides = played.select("season", F.inline(F.array(side("home_team", "away_team", 1), side("away_team", "home_team", -1))))
    return (
        sides.where(F.col("team").isNotNull() & F.col("opponent").isNotNull())
        .groupBy("season", "team", "opponent")
        .agg(
            F.count(F.lit(1)).cast("int").alias("games_played"),
            F.count_if(F.col("margin") > 0).cast("int").alias("wins"),
            F.count_if(F.col("margin") < 0).cast("int").alias("losses"),
            F.count_if(F.col("ats_margin") > 0).cast("int").alias("ats_wins"),
            F.count_if(F.col("ats_margin") < 0).cast("int").alias("ats_losses"),
            F.avg("margin").alias("avg_margin"),
            F.avg("ats_margin").alias("avg_ats_margin"),
        )
    )


def teams_from_game_id(ids: DataFrame) -> DataFrame:
    """Away and home codes from ``SEASON_WW_AWAY_HOME`` ids; other shapes give NULLs."""
    parts = F.split(F.col("game_id"), "_")
    four = F.size(parts) == 4
    return ids.select(
        "game_id",
        F.when(four, F.get(parts, 2)).alias("away_team"),
        F.when(four, F.get(parts, 3)).alias("home_team"),
    )


def orient_matchup(games: DataFrame) -> DataFrame:
    """``team``/``opponent``: home/away when ``location`` is exactly 'Home', else away/home."""
    home = F.coalesce(F.col("location") == "Home", F.lit(False))
    return games.withColumns(
        {
            "team": F.when(home, F.col("home_team")).otherwise(F.col("away_team")),
            "opponent": F.when(home, F.col("away_team")).otherwise(F.col("home_team")),
        }
    )


def read_seasons(games: DataFrame, seasons: str | Sequence[int] | DataFrame) -> DataFrame:
    """Games of the chosen seasons: a text range such as ``2019-2021`` (inclusive), a list, or the seasons of another table.

    A table of seasons is applied as a ``left_semi`` join on its distinct
    non-null seasons, so it never has to pass through the driver.
    """
    if isinstance(seasons, DataFrame):
        present = seasons.select("season").where(F.col("season").isNotNull()).distinct()
        return games.join(present, "season", "left_semi")
    if isinstance(seasons, str):
        first, _, last = seasons.partition("-")
        return games.where(F.col("season").between(int(first), int(last or first)))
    return games.where(F.col("season").isin(list(seasons)))


def season_extent(games: DataFrame) -> DataFrame:
    """Per non-null season its last week, with ``is_latest`` on the greatest season."""
    per_season = games.where(F.col("season").isNotNull()).groupBy("season").agg(F.max("week").alias("max_week"))
    latest = games.select(F.max("season")).scalar()
    return per_season.select("season", "max_week", (F.col("season") == latest).cast("int").alias("is_latest"))


def next_week(games: DataFrame, as_of: str = "2025-12-24") -> DataFrame:
    """Per season: the lowest week with a game on or after ``as_of``, else its highest week."""
    on_or_after = F.col("game_date") >= F.to_date(F.lit(as_of))
    return (
        games.where(F.col("season").isNotNull())
        .groupBy("season")
        .agg(F.coalesce(F.min(F.when(on_or_after, F.col("week"))), F.max("week")).alias("next_week"))
    )


def week_slate(games: DataFrame, season: int | None = None, week: int | None = None, as_of: str = "2025-12-24") -> DataFrame:
    """One season and week of games cut to ids, teams, spread, total and date.

    Without ``season`` the latest season is used, and without ``week`` that
    season's next week as of ``as_of``; both are found inside the plan (a
    scalar subquery and a semi join), not by collecting to the driver.
    """
    slate = games
    if season is None:
        slate = slate.where(F.col("season") == games.select(F.max("season")).scalar())
    else:
        slate = slate.where(F.col("season") == season)
    if week is None:
        chosen = next_week(games, as_of).withColumnRenamed("next_week", "week")
        slate = slate.join(chosen, ["season", "week"], "left_semi")
    else:
        slate = slate.where(F.col("week") == week)
    return slate.select(
        "season",
        "week",
        "game_id",
        "home_team",
        "away_team",
        F.col("home_spread_close"),
        F.col("total_line").alias("over_under_line"),
        "game_date",
    )


def conform_schedule(games: DataFrame) -> DataFrame:
    """Feed columns under the canonical slate names; the date parsed, the spread negated."""
    return games.select(
        "game_id",
        "season",
        "week",
        "home_team",
        "away_team",
        "home_spread_close",
        F.col("total_line").alias("over_under_line"),
        F.col("roof").alias("stadium_roof_effective"),
        F.col("surface").alias("stadium_surface"),
        "game_date",
        F.nullif(F.regexp_extract(F.col("gametime"), r"(\d{1,2}:\d{2})", 1), F.lit("")).alias("game_time_et"),
    )


# Canonical betting-line columns and the names each may arrive under, first present wins.
LINE_ALIASES = {
    "game_id": ("game_id",),
    "season": ("season",),
    "week": ("week",),
    "spread": ("spread", "line", "closing_spread"),
    "home_team": ("home_team", "home", "home_tm", "home_team_abbr"),
    "away_team": ("away_team", "away", "away_tm", "away_team_abbr"),
    "home_moneyline": ("home_moneyline", "home_ml"),
    "away_moneyline": ("away_moneyline", "away_ml"),
}
LINE_TYPES = {"season": "int", "week": "int", "spread": "double", "home_moneyline": "double", "away_moneyline": "double"}


def select_game_columns(lines: DataFrame, keep: Sequence[str] = ("line_id", "book")) -> DataFrame:
    """Project a lines table onto canonical game columns, each from its first alias present.

    Absent canonical columns are NULL; a table with none of them is an error.
    """
    present = {c.lower(): c for c in lines.columns}
    exprs = []
    found = 0
    for canonical, aliases in LINE_ALIASES.items():
        source = next((present[a] for a in aliases if a in present), None)
        dtype = LINE_TYPES.get(canonical, "string")
        if source is None:
            exprs.append(F.lit(None).cast(dtype).alias(canonical))
        else:
            found += 1
            exprs.append(F.col(source).cast(dtype).alias(canonical))
    if not found:
        raise ValueError("no canonical game column found in the lines table")
    extra = [F.col(c) for c in keep if c in lines.columns]
    return lines.select(*extra[:1], *exprs, *extra[1:])


def coalesce_variants(df: DataFrame, suffixes: Sequence[str] = ("", "_x", "_y", "_x.1", "_y.1", ".1")) -> DataFrame:
    """Fold ``c``, ``c_x``, ``c_y``, ``c_x.1``, ``c_y.1``, ``c.1`` into ``c`` (first non-null, that order).

    Imported tables that went through suffixing joins carry such variants;
    this is one ``select`` regardless of how many columns fold.
    """
    names = df.columns
    bases: dict[str, list[str]] = {}
    order: list[str] = []
    for name in names:
        base = name
        for suffix in sorted((s for s in suffixes if s), key=len, reverse=True):
            if name.endswith(suffix) and len(name) > len(suffix):
                base = name[: -len(suffix)]
                break
        if base not in bases:
            bases[base] = []
            order.append(base)
        bases[base].append(name)
    exprs = []
    for base in order:
        variants = [base + s for s in suffixes if base + s in bases[base]]
        cols = [F.col(f"`{v}`") for v in variants]
        exprs.append((F.coalesce(*cols) if len(cols) > 1 else cols[0]).alias(base))
    return df.select(*exprs)


def merge_with_suffixes(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join two tables the way dataframe libraries merge them: shared non-key columns get ``_x``/``_y``."""
    shared = [c for c in left.columns if c in right.columns and c not in on]
    lhs = left.select(*[F.col(c).alias(f"{c}_x") if c in shared else F.col(c) for c in left.columns])
    rhs = right.select(*[F.col(c).alias(f"{c}_y") if c in shared else F.col(c) for c in right.columns])
    return lhs.join(rhs, list(on), how)
