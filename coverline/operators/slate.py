"""Weekly slate preparation: as-of form, starters, schedule fills and default imputation.

Unplayed games have no plays of their own, so their features come from
earlier games: form over the latest games dated before each one, modal
starters, and means of the played games.
Scalar defaults are scalar subqueries, which Spark merges into one aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverline.functions import mean_of_field
from coverline.operators.games import stack_sides
from coverline.operators.plays import FORM_STATS
from coverline.operators.windows import latest_before

UNKNOWN = "unknown"


def unplayed_games(games: DataFrame, plays: DataFrame) -> DataFrame:
    """Games without any play rows."""
    return games.join(plays.select("game_id").distinct(), "game_id", "left_anti")


def _played(games: DataFrame, primary: DataFrame) -> DataFrame:
    """Primary-passer rows with the date of their game."""
    return primary.join(games.select("game_id", "game_date"), "game_id").withColumnRenamed("posteam", "team")


def _sides(slate: DataFrame) -> DataFrame:
    return stack_sides(slate, carry=("game_date",)).drop("opponent")


def _per_game(sides: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per game from its two side rows, the columns named after their side."""
    picks = [F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}") for side in ("home", "away") for c in columns]
    return sides.groupBy("game_id").agg(*picks)


def form_before(played: DataFrame, sides: DataFrame, key: str, stats: Sequence[str], windows: Sequence[int], name: str) -> DataFrame:
    """Add to each side row the means over its key's last ``w`` games dated before its own game, and the last of them.

    ``last_game`` holds that game's passer and passer id.  Games are ranked by
    season, week and game id; without an earlier game everything added is NULL.
    """
    values = dict.fromkeys([*stats, "passer", "passer_id"])
    latest = latest_before(played, sides, key, "game_date", ["season", "week", "game_id"], list(values), max(windows), "_latest")
    lasts = {f"_last{w}": F.slice("_latest", 1, int(w)) for w in windows}
    means = {name.format(value=s, w=w): mean_of_field(f"_last{w}", s) for w in windows for s in stats}
    last_game = F.get("_latest", F.lit(0))
    joined = sides.join(latest, [key, "game_date"], "left").withColumns(lasts)
    return joined.withColumns({**means, "last_game": F.struct(last_game["passer"].alias("passer"), last_game["passer_id"].alias("passer_id"))}).drop("_latest", *lasts)


def slate_form(games: DataFrame, primary: DataFrame, slate: DataFrame, window: int = 3) -> DataFrame:
    """Per slate game and side: the team's last passer and means over its last ``window`` games dated before the slate game."""
    form = form_before(_played(games, primary), _sides(slate), "team", ("qb_epa_per_play", "success_rate"), [window], "{value}")
    named = form.select(
        "game_id", "side", F.col("last_game.passer").alias("last_passer"),
        F.col("qb_epa_per_play").alias("l3_epa"), F.col("success_rate").alias("l3_success"),
    )
    return slate.select("game_id").join(_per_game(named, ("last_passer", "l3_epa", "l3_success")), "game_id", "left")


def pregame_form(games: DataFrame, primary: DataFrame, slate: DataFrame, windows: Sequence[int]) -> DataFrame:
    """The feature table's form columns for games without plays: each side's team, and the passer of its last game."""
    played = _played(games, primary)
    team = form_before(played, _sides(slate), "team", FORM_STATS, windows, "TEAM_{value}_L{w}")
    team = team.withColumn("passer_id", F.col("last_game.passer_id")).drop("last_game")
    both = form_before(played, team, "passer_id", FORM_STATS, windows, "QB_{value}_L{w}")
    return _per_game(both, [f"{kind}_{s}_L{w}" for kind in ("TEAM", "QB") for w in windows for s in FORM_STATS])


def fill_from_schedule(slate: DataFrame, games: DataFrame) -> DataFrame:
    """Fill missing spread and total and add roof and surface from the schedule; never overwrite."""
    sched = games.select(
        "game_id", (-F.col("spread_line")).alias("_spread"), F.col("total_line").alias("_total"),
        F.col("roof").alias("_roof"), F.col("surface").alias("_surface"),
    )
    out = slate.join(sched, "game_id", "left")
    fills = {
        "home_spread_close": F.coalesce(F.col("home_spread_close"), F.col("_spread")),
        "over_under_line": F.coalesce(F.col("over_under_line"), F.col("_total")),
        "stadium_roof_effective": F.coalesce(
            F.col("stadium_roof_effective") if "stadium_roof_effective" in slate.columns else F.lit(None).cast("string"), F.col("_roof")
        ),
        "stadium_surface": F.coalesce(
            F.col("stadium_surface") if "stadium_surface" in slate.columns else F.lit(None).cast("string"), F.col("_surface")
        ),
    }
    return out.withColumns(fills).drop("_spread", "_total", "_roof", "_surface")


def impute_defaults(
    target: DataFrame,
    donor: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str] = (),
    text_default: str = UNKNOWN,
) -> DataFrame:
    """Fill numeric gaps with the donor table's column means (0.0 when it has none), text with a default.

    The means are scalar subqueries over the donor table; Spark folds them
    into a single aggregate, so the donor is scanned once.
    """
    fills: dict[str, Column] = {}
    for c in numeric:
        if c not in target.columns:
            continue
        if c in donor.columns:
            mean = donor.select(F.avg(F.col(c).cast("double"))).scalar()
            fills[c] = F.coalesce(F.col(c).cast("double"), mean, F.lit(0.0))
        else:
            fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    for c in text:
        if c in target.columns:
            fills[c] = F.coalesce(F.col(c), F.lit(text_default))
    return target.withColumns(fills)


def resolve_starters(
    slate: DataFrame,
    primary: DataFrame,
    modal: DataFrame,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Passer name per side: the game's primary passer, else a manual override, else the modal starter, else unknown.

    Override rows with a NULL team or starter are ignored.
    """
    out = slate
    actual = primary.where(F.col("passer").isNotNull()).select("game_id", "posteam", "passer")
    ov = None
    if overrides is not None:
        ov = overrides.where(F.col("team").isNotNull() & F.col("starter").isNotNull()).groupBy("team").agg(F.min("starter").alias("starter"))
    for side in ("home", "away"):
        a = actual.select(F.col("game_id").alias(f"_{side}_g"), F.col("posteam").alias(f"_{side}_t"), F.col("passer").alias(f"_{side}_actual"))
        out = out.join(a, (out["game_id"] == a[f"_{side}_g"]) & (out[f"{side}_team"] == a[f"_{side}_t"]), "left")
        choices = [F.col(f"_{side}_actual")]
        if ov is not None:
            o = ov.select(F.col("team").alias(f"_{side}_ot"), F.col("starter").alias(f"_{side}_override"))
            out = out.join(o, out[f"{side}_team"] == o[f"_{side}_ot"], "left")
            choices.append(F.col(f"_{side}_override"))
        m = modal.select(F.col("posteam").alias(f"_{side}_mt"), F.col("starter").alias(f"_{side}_modal"))
        out = out.join(m, out[f"{side}_team"] == m[f"_{side}_mt"], "left")
        choices.append(F.col(f"_{side}_modal"))
        out = out.withColumn(f"{side}_starter", F.coalesce(*choices, F.lit(UNKNOWN)))
        out = out.drop(*[c for c in out.columns if c.startswith(f"_{side}_")])
    return out


def first_alias(df: DataFrame, names: Sequence[str]) -> str | None:
    """The first of ``names`` that is a column of ``df``."""
    return next((n for n in names if n in df.columns), None)


def backfill_from_history(
    slate: DataFrame,
    history: DataFrame,
    fields: Mapping[str, Sequence[str]],
    defaults: Mapping[str, Column],
    key: str = "game_id",
) -> DataFrame:
    """For each field: the slate's own value, else the history table's value under its first alias present, else the default.

    A field whose history has none of its aliases is left as it is.
    """
    picks = {}
    lookup_cols = []
    for field, aliases in fields.items():
        source = first_alias(history, aliases)
        if source is None:
            continue
        lookup_cols.append(F.col(source).alias(f"_h_{field}"))
        picks[field] = source
    if not picks:
        return slate
    lookup = history.select(F.col(key).alias("_h_key"), *lookup_cols)
    out = slate.join(lookup, slate[key] == lookup["_h_key"], "left").drop("_h_key")
    fills = {}
    for field in picks:
        own = F.col(field) if field in slate.columns else F.lit(None)
        default = defaults.get(field, F.lit(None))
        fills[field] = F.coalesce(own, F.col(f"_h_{field}"), default)
    return out.withColumns(fills).drop(*[f"_h_{f}" for f in picks])


def latest_before_week(rows: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """For each distinct ``key``, season and week of ``asked``: the key's latest row of an earlier week, as the struct ``found``.

    ``rows`` has one row per key, season and week (of several, any counts), so a key's window is as long as the calendar.
    """
    place = [key, "season", "week"]
    values = F.struct(*[F.col(c) for c in rows.columns if c not in place])
    known = rows.select(*place, values.alias("value"))
    questions = asked.select(*place).where(F.col(key).isNotNull()).distinct().withColumn("value", F.lit(None).cast(known.schema["value"].dataType))
    # Questions come before the rows of their own week.
    earlier = Window.partitionBy(key).orderBy("season", "week", F.col("value").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    answered = known.unionByName(questions).withColumn("found", F.last("value", ignorenulls=True).over(earlier))
    return answered.where(F.col("value").isNull()).drop("value")


def attach_profiles(slate: DataFrame, profiles: DataFrame, everyone: DataFrame, name: str = "passer") -> DataFrame:
    """Every column of a per-passer profile table added to both sides by starter name, as it stood before the game's week.

    ``profiles`` and ``everyone`` have a row per season and week that covers all play up to that week, of one passer and of all.
    A starter without earlier play has counts of 0 and the means of everyone so far, 0 if there are none.
    """
    values = [f for f in profiles.schema.fields if f.name not in (name, "passer_id", "season", "week")]
    anyone = latest_before_week(everyone.withColumn("whose", F.lit("all")), slate.withColumn("whose", F.lit("all")), "whose")
    out = slate.join(anyone.select("season", "week", F.col("found").alias("_all")), ["season", "week"], "left")
    for side in ("home", "away"):
        starter = f"{side}_starter"
        found = latest_before_week(profiles.drop("passer_id").withColumnRenamed(name, starter), slate, starter).withColumnRenamed("found", f"_{side}")
        out = out.join(found, [starter, "season", "week"], "left")
        for f in values:
            own = F.col(f"_{side}")[f.name]
            gap = [F.lit(0)] if f.dataType.typeName() == "long" else [F.col("_all")[f.name], F.lit(0.0)]
            out = out.withColumn(f"{side}_{f.name}", F.coalesce(own, *gap))
    return out.drop("_all", "_home", "_away")
