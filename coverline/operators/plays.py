"""Play-by-play operators: cleaning, per-passer game statistics, primary passers and form.

Plays are the fact table.  Everything here is a narrow projection, a hash
aggregate with partial (map-side) combining, or a window over keys that are
small per game; rolling form over passers goes through
:func:`coverline.operators.windows.previous_rows_mean`, which splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.functions import clean_double, norm_team, safe_ratio
from coverline.operators.windows import previous_rows_mean

# 0/1 play flags and the measures that default to zero when missing.
PLAY_FLAGS = ("qb_dropback", "pass", "pass_attempt", "complete_pass", "interception", "sack", "qb_scramble", "scramble")
PLAY_MEASURES = ("yards_gained", "passing_yards", "epa", "qb_epa", "cpoe")
PASSER_IDS = ("qb_id", "qb")

# Signals of a dropback when the feed has no explicit dropback flag.
DROPBACK_SIGNALS = ("pass", "pass_attempt", "sack", "qb_scramble", "scramble")

# Per-game passer statistics that feed the rolling form windows.
FORM_STATS = ("qb_epa_per_play", "success_rate", "comp_pct", "int_rate", "sack_rate", "ypa", "dropbacks")

# Key of a play: rows equal on it are re-sent copies of one play.
PLAY_KEY = ("game_id", "play_id")
# Play ids that travel together; a game has some four to five thousand.
PLAY_STRETCH = 1024
# Tasks for each part of a scan, at least, and plays for each task, at most; a play takes some 700 bytes of memory there.
TASKS_PER_SCAN = 4
PLAYS_PER_TASK = 250_000


def coerce_columns(plays: DataFrame) -> DataFrame:
    """Every expected play column present, leniently typed, gaps filled.

    Flags become 0 when NULL or absent; measures become 0.0 when NULL, NaN or
    absent; absent passer identifiers are added as NULL.  Identifiers, season
    and week stay as stored.
    """
    cols = set(plays.columns)
    exprs = {}
    for flag in PLAY_FLAGS:
        value = F.col(flag).cast("string").try_cast("double").cast("int") if flag in cols else F.lit(None)
        exprs[flag] = F.coalesce(value, F.lit(0)).cast("int")
    for measure in PLAY_MEASURES:
        value = clean_double(measure) if measure in cols else F.lit(None).cast("double")
        exprs[measure] = F.coalesce(value, F.lit(0.0))
    for ident in PASSER_IDS:
        if ident not in cols:
            exprs[ident] = F.lit(None).cast("string")
    return plays.withColumns(exprs)


def dropback_flag(plays: DataFrame) -> F.Column:
    """True for a quarterback dropback; a missing flag counts as false, never NULL."""
    if "qb_dropback" in plays.columns:
        return F.coalesce(F.col("qb_dropback") > 0, F.lit(False))
    signals = [F.coalesce(F.col(c) > 0, F.lit(False)) for c in DROPBACK_SIGNALS if c in plays.columns]
    if not signals:
        return F.lit(False)
    flag = signals[0]
    for s in signals[1:]:
        flag = flag | s
    return flag


def flag_dropbacks(plays: DataFrame) -> DataFrame:
    """Append ``is_dropback``."""
    return plays.withColumn("is_dropback", dropback_flag(plays))


def dedupe_plays(plays: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep re-sent copies once.

    Copies are exact, so a ``distinct`` over the columns a query needs (the
    play key always among them) removes exactly the copies.  Plays travel by
    game and stretch of play ids: the plays of a game meet in a few tasks, so
    later sums combine there before they shuffle, while a game id holding a
    large share of all plays spreads over as many tasks as its play ids need.
    The number of tasks grows with the plays, so the memory of each does not.
    Plays are counted for it, as their size in files or shuffles says little about
    their size in memory.
    """
    if columns is None:
        return plays.distinct()
    keep = list(dict.fromkeys([*PLAY_KEY, *columns]))
    stretch = F.floor(F.col("play_id") / PLAY_STRETCH).alias("_stretch")
    kept = plays.select(*keep, stretch)
    tasks = max(TASKS_PER_SCAN * kept.rdd.getNumPartitions(), plays.count() // PLAYS_PER_TASK + 1)
    # With a number given, adaptive execution does not join small parts into large ones.
    return kept.repartition(tasks, "game_id", "_stretch").distinct().drop("_stretch")


# Columns the passer statistics read from a play.
STAT_COLUMNS = (
    "season", "week", "posteam", "passer_id", "passer", "qb_id", "qb", *PLAY_FLAGS, *PLAY_MEASURES,
)


def prepare_plays(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean plays for passer statistics, with the columns in ``keep`` as well.

    Drops non-plays (NULL ``posteam``), keeps re-sent copies once, fills
    ``passer_id``/``passer`` from ``qb_id``/``qb`` when present, and adds
    ``epa_used`` (``qb_epa``, else ``epa``, else 0; NaN is missing),
    ``yards_used`` (``passing_yards``, else ``yards_gained`` on attempts,
    else 0), ``success`` and ``is_dropback``.
    """
    cols = set(plays.columns)
    base = dedupe_plays(plays.where(F.col("posteam").isNotNull()), [c for c in (*STAT_COLUMNS, *keep) if c in cols])
    epa_sources = [clean_double(c) for c in ("qb_epa", "epa") if c in cols]
    epa_used = F.coalesce(*epa_sources, F.lit(0.0))
    attempt = F.col("pass_attempt") == 1 if "pass_attempt" in cols else F.lit(False)
    yards = [clean_double("passing_yards")] if "passing_yards" in cols else []
    if "yards_gained" in cols:
        yards.append(F.when(attempt, clean_double("yards_gained")))
    derived = {
        "posteam": norm_team("posteam"),
        "epa_used": epa_used,
        "yards_used": F.coalesce(*yards, F.lit(0.0)),
        "is_dropback": dropback_flag(plays),
    }
    if "qb_id" in cols:
        derived["passer_id"] = F.coalesce(F.col("passer_id"), F.col("qb_id"))
    if "qb" in cols:
        derived["passer"] = F.coalesce(F.col("passer"), F.col("qb"))
    prepared = base.withColumns(derived)
    return prepared.withColumn("success", (F.col("epa_used") > 0).cast("int"))


def _count_sum(c: str) -> F.Column:
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long")


def passer_game_stats(prepared: DataFrame) -> DataFrame:
    """Per game, team and passer (NULL passer id is one group): dropback statistics and rates.

    Sums are of the 0/1 flags over dropbacks; means are of ``epa_used``,
    ``success`` and CPOE with a missing CPOE counted as 0.  Rates per attempt
    and per dropback are 0.0 on a zero denominator.

    The play-level pass groups by the passer name too, so every buffer is a
    number and Spark runs a hash aggregate with map-side combining; only the
    few rows per game and passer that result are folded again to pick the
    smallest name.
    """
    keys = ["game_id", "season", "week", "posteam", "passer_id"]
    sums = {
        "dropbacks": F.lit(1),
        "attempts": F.coalesce(F.col("pass_attempt"), F.lit(0)),
        "completions": F.coalesce(F.col("complete_pass"), F.lit(0)),
        "interceptions": F.coalesce(F.col("interception"), F.lit(0)),
        "sacks": F.coalesce(F.col("sack"), F.lit(0)),
        "scrambles": F.coalesce(F.col("qb_scramble"), F.lit(0)),
        "pass_yards": F.col("yards_used"),
        "qb_epa_total": F.col("epa_used"),
        "_success": F.col("success"),
        "_cpoe": F.coalesce(clean_double("cpoe"), F.lit(0.0)),
    }
    per_name = (
        prepared.where(F.col("is_dropback"))
        .groupBy(*keys, "passer")
        .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()])
    )
    counts = ("dropbacks", "attempts", "completions", "interceptions", "sacks", "scrambles")
    stats = per_name.groupBy(*keys).agg(
        F.min("passer").alias("passer"),
        *[(F.sum(c).cast("long") if c in counts else F.sum(c)).alias(c) for c in sums],
    )
    stats = stats.withColumns(
        {
            "qb_epa_per_play": F.col("qb_epa_total") / F.col("dropbacks"),
            "success_rate": F.col("_success") / F.col("dropbacks"),
            "cpoe_mean": F.col("_cpoe") / F.col("dropbacks"),
        }
    ).drop("_success", "_cpoe")
    return with_rates(stats)


def with_rates(stats: DataFrame) -> DataFrame:
    """Completion, interception and sack rates, yards per attempt and the small-sample flag."""
    return stats.withColumns(
        {
            "comp_pct": safe_ratio("completions", "attempts"),
            "int_rate": safe_ratio("interceptions", "attempts"),
            "ypa": safe_ratio("pass_yards", "attempts"),
            "sack_rate": safe_ratio("sacks", "dropbacks"),
            "low_sample": (F.col("dropbacks") < 10).cast("int"),
        }
    )


def passer_rates(prepared: DataFrame, min_dropbacks: int = 10) -> DataFrame:
    """Per game, team and passer: rates over dropbacks; small samples are flagged, not filtered."""
    rates = (
        prepared.where(F.col("is_dropback"))
        .groupBy("game_id", "posteam", "passer_id")
        .agg(
            F.count(F.lit(1)).alias("dropbacks"),
            _count_sum("pass_attempt").alias("attempts"),
            _count_sum("complete_pass").alias("completions"),
            _count_sum("interception").alias("interceptions"),
            _count_sum("sack").alias("sacks"),
            F.sum("yards_used").alias("pass_yards"),
        )
    )
    return with_rates(rates).withColumn("low_sample", (F.col("dropbacks") < min_dropbacks).cast("int"))


def primary_passer(stats: DataFrame) -> DataFrame:
    """The passer with most dropbacks per game and team.

    Ties go to the smallest ``passer_id`` then ``passer``, NULLs last; the
    NULL-passer group can win.  The window is per game and team, so its
    partitions are tiny, and Spark plans the top-1 as a group limit.
    """
    order = Window.partitionBy("game_id", "posteam").orderBy(
        F.col("dropbacks").desc(), F.col("passer_id").asc_nulls_last(), F.col("passer").asc_nulls_last()
    )
    return stats.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def team_form(primary: DataFrame, windows: Sequence[int] = (3, 5), stats: Sequence[str] = FORM_STATS) -> DataFrame:
    """``TEAM_<stat>_L<w>``: mean over the team's previous ``w`` primary-passer games.

    Games are ordered by season, week and game id; seasons do not reset the
    window, and a team's first game has NULL form.  The window is the
    two-level one of :func:`previous_rows_mean`, so even a team code that
    carries a large share of all rows is windowed in many tasks rather than
    in one.
    """
    return previous_rows_mean(
        primary, "posteam", ["season", "week", "game_id"], stats, windows, name="TEAM_{value}_L{w}"
    )


def passer_form(primary: DataFrame, windows: Sequence[int] = (3, 5), stats: Sequence[str] = FORM_STATS) -> DataFrame:
    """``QB_<stat>_L<w>``: the same form per passer id, across teams.

    A NULL passer id has no form and sits in no window.  The placeholder id
    is an ordinary id, and a hot one, which the two-level window absorbs.
    """
    return previous_rows_mean(
        primary, "passer_id", ["season", "week", "game_id", "posteam"], stats, windows, name="QB_{value}_L{w}"
    )


def career_profiles(prepared: DataFrame, group: Sequence[str] = ("passer_id",)) -> DataFrame:
    """Per passer, season and week with a dropback: career figures over all dropbacks up to and including that week.

    Dropbacks are summed per week first, so the running sums see one row per passer and
    week, also for an id that most plays carry.  An empty ``group`` gives the figures of all passers together.
    """
    dropbacks = prepared.where(F.col("is_dropback")).where(" AND ".join(f"{c} IS NOT NULL" for c in group) or "true")
    flags = {"attempts": "pass_attempt", "completions": "complete_pass", "interceptions": "interception", "sacks": "sack"}
    sums = {"dropbacks": F.lit(1), "_epa": F.col("epa_used"), "_success": F.col("success"), "pass_yards": F.col("yards_used"),
            **{name: F.coalesce(F.col(c), F.lit(0)) for name, c in flags.items()}}
    # Least names and weeks make Spark sort, so the plays are first summed to a few rows per game with plain numbers.
    per_game = dropbacks.groupBy(*group, "game_id", "season", "week", "passer").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    weekly = per_game.groupBy(*group, "season", "week").agg(F.min("passer").alias("passer"), *[F.sum(name).alias(name) for name in sums])
    # A game counts in the week of the passer's first dropback in it.
    first = per_game.groupBy(*group, "game_id").agg(F.min(F.struct("season", "week")).alias("at"))
    games = first.groupBy(*group, "at.season", "at.week").agg(F.count("*").alias("games"))
    so_far = Window.partitionBy(*group).orderBy("season", "week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = weekly.join(games, [*group, "season", "week"], "left")
    total = counted.withColumns({"passer": F.min("passer").over(so_far), **{c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("games", *sums)}})
    means = {"epa_per_play": F.col("_epa") / F.col("dropbacks"), "success_rate": F.col("_success") / F.col("dropbacks")}
    return with_rates(total.withColumns(means)).select(
        *group, "season", "week", "passer", "games", "dropbacks", "epa_per_play", "success_rate", "comp_pct", "int_rate", "ypa", "sack_rate")


def modal_starter(primary: DataFrame) -> DataFrame:
    """Each team's most frequent primary passer name in the latest season (ties: smallest name)."""
    latest = primary.select(F.max("season")).scalar()
    counts = (
        primary.where((F.col("season") == latest) & F.col("passer").isNotNull())
        .groupBy("posteam", "passer")
        .agg(F.count(F.lit(1)).alias("starts"))
    )
    best = F.min_by(F.struct("passer", "starts"), F.struct((-F.col("starts")).alias("n"), F.col("passer")))
    return counts.groupBy("posteam").agg(best.alias("_b")).select(
        "posteam", F.col("_b.passer").alias("starter"), F.col("_b.starts").alias("starts")
    )


def profile_plays(plays: DataFrame, accuracy: int = 1000, rsd: float = 0.02) -> DataFrame:
    """Per season: play count, EPA gaps, mean and approximate deciles, distinct passers, top-passer share.

    Quantiles use ``percentile_approx`` (rank error about 1/accuracy) and the
    passer count HyperLogLog++, so memory per season stays fixed however many
    plays there are; the top-passer share comes from one grouped count.
    """
    base = dedupe_plays(plays, ["season", "passer_id", "epa"]).select("season", "passer_id", clean_double("epa").alias("epa"))
    summary = base.groupBy("season").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("epa").isNull()).alias("epa_nulls"),
        F.avg("epa").alias("epa_mean"),
        F.percentile_approx("epa", [0.1, 0.5, 0.9], accuracy).alias("_q"),
        F.approx_count_distinct("passer_id", rsd).alias("passers"),
    )
    hottest = (
        base.where(F.col("passer_id").isNotNull())
        .groupBy("season", "passer_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("season")
        .agg(F.max("n").alias("_hot"))
    )
    return summary.join(hottest, "season", "left").select(
        "season",
        "plays",
        "epa_nulls",
        "epa_mean",
        F.col("_q")[0].alias("epa_p10"),
        F.col("_q")[1].alias("epa_p50"),
        F.col("_q")[2].alias("epa_p90"),
        "passers",
        (F.coalesce(F.col("_hot"), F.lit(0)) / F.col("plays")).alias("hot_share"),
    )
