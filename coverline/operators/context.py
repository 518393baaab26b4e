"""Game context: stadium and venue lookups, travel distance, rest between games.

Stadium tables are one row per team, so their joins are small; Spark's
adaptive execution broadcasts them when their measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.  Rest windows
run over the distinct dates a team played on, which the calendar bounds no
matter how large the feed grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverline.functions import haversine_miles, norm_team
from coverline.operators.games import stack_sides

# Canonical stadium columns and the names they may arrive under.
STADIUM_ALIASES = {
    "team": ("team", "team_abbr", "team_code", "posteam"),
    "lat": ("lat", "latitude"),
    "lon": ("lon", "longitude", "lng"),
    "roof": ("roof", "roof_type"),
    "surface": ("surface", "turf"),
    "stadium": ("stadium", "stadium_name", "venue"),
}
STADIUM_REQUIRED = ("team", "lat", "lon")

# Canonical per-game venue and weather columns and their accepted names.
VENUE_ALIASES = {
    "venue_lat": ("venue_lat", "lat", "latitude"),
    "venue_lon": ("venue_lon", "lon", "lng", "longitude"),
    "venue_roof": ("venue_roof", "roof", "roof_type"),
}
WEATHER_ALIASES = {
    "weather_temp_f": ("weather_temp_f", "temp_f", "temperature_f", "temperature"),
    "weather_wind_mph": ("weather_wind_mph", "wind_mph", "wind_speed_mph"),
    "weather_precip_in": ("weather_precip_in", "precip_in", "precipitation_in", "precip"),
}
CONDITION_TYPES = {"venue_roof": "string"}


def resolve_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> dict[str, str]:
    """Canonical name -> actual column, matching names ignoring case and outer padding."""
    present = {c.strip().lower(): c for c in df.columns}
    found = {}
    for canonical, names in aliases.items():
        for name in names:
            if name.lower() in present:
                found[canonical] = present[name.lower()]
                break
    return found


def conform_stadiums(stadiums: DataFrame) -> DataFrame:
    """Stadium lookup under canonical names, one row per normalised team.

    Among repeated teams the first by ``stadium_id``, ``lat``, ``lon``,
    ``roof``, ``surface`` (ascending, NULLs last) wins, and ``duplicate``
    marks teams that had more than one row.  A missing team, latitude or
    longitude column is an error.  The pick is a ``min_by`` aggregate, so it
    combines map-side.
    """
    found = resolve_aliases(stadiums, STADIUM_ALIASES)
    missing = [c for c in STADIUM_REQUIRED if c not in found]
    if missing:
        raise ValueError(f"stadium table lacks required columns {missing}")
    typed = {"lat": "double", "lon": "double"}
    cols = {
        c: (F.col(f"`{found[c]}`").cast(typed.get(c, "string")) if c in found else F.lit(None).cast("string"))
        for c in STADIUM_ALIASES
    }
    cols["team"] = norm_team(F.col(f"`{found['team']}`"))
    sid = stadiums.columns and next((c for c in stadiums.columns if c.strip().lower() == "stadium_id"), None)
    cols["stadium_id"] = F.col(f"`{sid}`").cast("string") if sid else F.lit(None).cast("string")
    conformed = stadiums.select(*[v.alias(k) for k, v in cols.items()])
    order_keys = ("stadium_id", "lat", "lon", "roof", "surface")
    order = F.struct(*[e for c in order_keys for e in (F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(c))])
    payload = F.struct("lat", "lon", "roof", "surface", "stadium", "stadium_id")
    return (
        conformed.groupBy("team")
        .agg(F.min_by(payload, order).alias("_p"), F.count(F.lit(1)).alias("_n"))
        .select(
            "team",
            *[F.col(f"_p.{c}").alias(c) for c in ("lat", "lon", "roof", "surface", "stadium", "stadium_id")],
            (F.col("_n") > 1).cast("int").alias("duplicate"),
        )
    )


def conform_conditions(conditions: DataFrame) -> DataFrame:
    """Per-game venue overrides and weather under canonical names; unknown columns dropped."""
    if not any(c.strip().lower() == "game_id" for c in conditions.columns):
        raise ValueError("the per-game conditions table has no game_id column")
    gid = next(c for c in conditions.columns if c.strip().lower() == "game_id")
    exprs = [F.col(f"`{gid}`").alias("game_id")]
    for aliases in (VENUE_ALIASES, WEATHER_ALIASES):
        found = resolve_aliases(conditions, aliases)
        for canonical in aliases:
            dtype = CONDITION_TYPES.get(canonical, "double")
            src = F.col(f"`{found[canonical]}`").cast(dtype) if canonical in found else F.lit(None).cast(dtype)
            exprs.append(src.alias(canonical))
    return conditions.select(*exprs)


def resolve_venue(games: DataFrame, stadiums: DataFrame, conditions: DataFrame | None) -> DataFrame:
    """Home stadium coordinates, roof and surface, and the venue: per-game override field by field, else home."""
    home = stadiums.select(
        F.col("team").alias("_home_key"),
        F.col("lat").alias("home_lat"),
        F.col("lon").alias("home_lon"),
        F.col("roof").alias("home_roof"),
        F.col("surface").alias("home_surface"),
    )
    out = games.join(home, games["home_team"] == home["_home_key"], "left").drop("_home_key")
    if conditions is not None:
        venue = conditions.select(
            "game_id", F.col("venue_lat").alias("_vlat"), F.col("venue_lon").alias("_vlon"), F.col("venue_roof").alias("_vroof")
        )
        out = out.join(venue, "game_id", "left")
    else:
        out = out.withColumns({"_vlat": F.lit(None).cast("double"), "_vlon": F.lit(None).cast("double"), "_vroof": F.lit(None).cast("string")})
    return out.withColumns(
        {
            "venue_lat": F.coalesce("_vlat", "home_lat"),
            "venue_lon": F.coalesce("_vlon", "home_lon"),
            "venue_roof": F.coalesce("_vroof", "home_roof"),
        }
    ).drop("_vlat", "_vlon", "_vroof")


def travel_miles(venues: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Great-circle miles from each side's home stadium to the venue (NULL when unknown)."""
    out = venues
    for side in ("home", "away"):
        st = stadiums.select(F.col("team").alias(f"_{side}_key"), F.col("lat").alias(f"_{side}_lat"), F.col("lon").alias(f"_{side}_lon"))
        out = out.join(st, out[f"{side}_team"] == st[f"_{side}_key"], "left").drop(f"_{side}_key")
        out = out.withColumn(
            f"{side}_travel_miles",
            haversine_miles(F.col(f"_{side}_lat"), F.col(f"_{side}_lon"), F.col("venue_lat"), F.col("venue_lon")),
        )
    return out.drop("_home_lat", "_home_lon", "_away_lat", "_away_lon")


def coverage_report(miles: DataFrame) -> DataFrame:
    """Per side, games whose team has no stadium coordinates (a warning, reported as rows)."""
    counts = miles.agg(
        *[F.count_if(F.col(f"_{s}_missing")).cast("double").alias(s) for s in ("home", "away")]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit("coverage").alias("check"),
                        F.lit(f"{s}_team").alias("column"),
                        F.col(s).alias("observed"),
                        F.lit(0.0).alias("threshold"),
                        F.lit("warning").alias("severity"),
                        (F.col(s) == 0).alias("passed"),
                    )
                    for s in ("home", "away")
                ]
            )
        )
    )


def stadium_coverage(games: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Flag, per game and side, a team without stadium coordinates after the lookup join."""
    out = games
    for side in ("home", "away"):
        st = stadiums.select(F.col("team").alias(f"_{side}_key"), F.col("lat").alias(f"_{side}_lat"), F.col("lon").alias(f"_{side}_lon"))
        out = out.join(st, out[f"{side}_team"] == st[f"_{side}_key"], "left")
        out = out.withColumn(f"_{side}_missing", F.col(f"_{side}_lat").isNull() | F.col(f"_{side}_lon").isNull())
    return out


def venue_conditions(venues: DataFrame) -> DataFrame:
    """Effective roof and surface and the delivered weather per game."""
    return venues.withColumns(
        {
            "stadium_roof_effective": F.col("venue_roof"),
            "stadium_surface": F.col("home_surface"),
            "weather_temp": F.col("temp"),
            "weather_wind": F.col("wind"),
            "weather_precip": F.lit(None).cast("double"),
        }
    )


def _previous_date(dated: DataFrame, key: str) -> DataFrame:
    """Per key and distinct date, the key's latest earlier date (NULL for the first)."""
    days = dated.where(F.col(key).isNotNull() & F.col("game_date").isNotNull()).select(key, "game_date").distinct()
    w = Window.partitionBy(key).orderBy("game_date")
    return days.withColumn("_prev_date", F.lag("game_date").over(w))


def rest_days(games: DataFrame) -> DataFrame:
    """Days since each side's previous game in any role and season (NULL when unknown).

    Games sharing a date with another game of the team do not count as earlier.
    """
    sides = stack_sides(games, carry=("game_date",))
    prev = _previous_date(sides, "team")
    out = games
    for side in ("home", "away"):
        p = prev.select(F.col("team").alias(f"_{side}_t"), F.col("game_date").alias(f"_{side}_d"), F.col("_prev_date").alias(f"_{side}_prev"))
        out = out.join(p, (out[f"{side}_team"] == p[f"_{side}_t"]) & (out["game_date"] == p[f"_{side}_d"]), "left")
        out = out.withColumn(f"{side}_rest_days", F.datediff("game_date", f"_{side}_prev")).drop(f"_{side}_t", f"_{side}_d", f"_{side}_prev")
    return out


def rest_days_same_side(games: DataFrame) -> DataFrame:
    """Days since the home team's last home game and the away team's last away game."""
    out = games
    for side in ("home", "away"):
        prev = _previous_date(games.select(F.col(f"{side}_team").alias("_t"), "game_date"), "_t")
        p = prev.select(F.col("_t").alias(f"_{side}_t"), F.col("game_date").alias(f"_{side}_d"), F.col("_prev_date").alias(f"_{side}_prev"))
        out = out.join(p, (out[f"{side}_team"] == p[f"_{side}_t"]) & (out["game_date"] == p[f"_{side}_d"]), "left")
        out = out.withColumn(f"{side}_rest_same", F.datediff("game_date", f"_{side}_prev")).drop(f"_{side}_t", f"_{side}_d", f"_{side}_prev")
    return out


def rest_flags(rested: DataFrame, short: int = 6, long: int = 8, bye: int = 13) -> DataFrame:
    """Short-week, long-rest and after-bye flags per side; unknown rest gives 0."""

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("int")

    out = {}
    for side in ("home", "away"):
        rest = F.col(f"{side}_rest_days")
        out[f"{side}_short_week"] = flag(rest <= short)
        out[f"{side}_long_rest"] = flag(rest >= long)
        out[f"{side}_after_bye"] = flag(rest >= bye)
    return rested.withColumns(out)
