"""The feature job: one wide row per game from the feed and every supplied lookup, written by season."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.operators import context as C
from coverline.operators import enrich as E
from coverline.operators import games as G
from coverline.operators import injuries as INJ
from coverline.operators import market as M
from coverline.operators import plays as P
from coverline.session import materialize, scratch_path
from coverline.sources.io import write_partitioned
from coverline.sources.tables import SCHEMAS, read_feed_if_present

LINE_COLUMNS = ("line_spread", "home_ml", "away_ml", "total_close", "book")
TRAIT_COLUMNS = ("altitude", "turf_type", "home_field_advantage")
FORM_WINDOWS = (3, 5)


def form_columns(windows: Sequence[int]) -> list[str]:
    """The columns each side takes from its primary passer's row: same-game facts, then form per window."""
    return ["passer_id", "qb_epa_per_play", "low_sample", *[f"{kind}_{s}_L{w}" for kind in ("TEAM", "QB") for w in windows for s in P.FORM_STATS]]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A supplied input, or an empty table of its declared schema so its enrichment adds NULL columns."""
    df = read_feed_if_present(spark, data_dir, name)
    return df if df is not None else spark.createDataFrame([], SCHEMAS[name])


def build_features(
    spark: SparkSession,
    data_dir: str,
    windows: Sequence[int] = FORM_WINDOWS,
    min_dropbacks: int = 10,
    merged: Mapping[str, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The wide game table (lazy) and the stadium coverage report.

    Tables in ``merged`` (by name) take the place of those in ``data_dir``.

    ``windows`` are the form windows in games; a primary passer with fewer
    than ``min_dropbacks`` dropbacks is flagged as a low sample.

    Each enrichment is a left join on keys of the game table; lookups that
    are one row per team are small and broadcast by adaptive execution,
    while play-derived form is reduced to one row per game and team before
    it meets the games.
    """
    if not windows or any(int(w) <= 0 for w in windows):
        raise ValueError(f"window sizes must be positive, got {list(windows)!r}")
    given = merged or {}

    def table(name: str) -> DataFrame:
        return given[name] if name in given else _table(spark, data_dir, name)

    # The game table is read by every enrichment branch, so it is checkpointed once.
    g = materialize(G.conform_games(table("schedules")))
    landed_stadiums = table("stadiums")
    stadiums = C.conform_stadiums(landed_stadiums)
    # Teams that share a stadium repeat its traits; a game takes one row of them, and one of its betting lines.
    traits = E.keep_first(landed_stadiums.select("stadium_id", *TRAIT_COLUMNS), "stadium_id", TRAIT_COLUMNS)
    matched = E.join_lines(g, table("betting_lines")).where(F.col("line_id").isNotNull())
    lines = E.keep_first(matched.select("game_id", "line_id", *LINE_COLUMNS), "game_id", ("line_id", *LINE_COLUMNS)).select("game_id", *LINE_COLUMNS)
    conditions = C.conform_conditions(table("game_conditions"))
    plays = table("plays")
    predictions = table("model_predictions")

    primary = P.primary_passer(P.passer_game_stats(P.prepare_plays(plays)))
    primary = materialize(primary.withColumn("low_sample", (F.col("dropbacks") < min_dropbacks).cast("int")))
    team = P.team_form(primary, windows)
    qb = P.passer_form(primary, windows).select("game_id", "posteam", *[f"QB_{s}_L{w}" for w in windows for s in P.FORM_STATS])
    form = team.join(qb, ["game_id", "posteam"], "left")
    trends = E.attach_matchup_trends(g.select("game_id", "season", "home_team", "away_team", "location"), table("matchup_trends"))
    summary = INJ.summarize_injuries(INJ.map_team_names(table("injury_reports")))

    # Enrichments keyed by game id come first, while the games are still
    # partitioned by game, so consecutive joins on it share one partitioning;
    # joins keyed by team, referee or market key follow.  Lookups of one row
    # per team are broadcast by adaptive execution when small.
    steps: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
        ("label", lambda df: G.spread_flags(G.label_cover(df))),
        ("venue", lambda df: C.venue_conditions(C.travel_miles(C.resolve_venue(df, stadiums, conditions), stadiums))),
        ("weather", lambda df: E.attach_weather(df, conditions)),
        ("lines", lambda df: df.join(lines, "game_id", "left")),
        ("trends", lambda df: df.join(trends.select("game_id", *E.MATCHUP_COLUMNS), "game_id", "left")),
        ("predictions", lambda df: E.attach_model_predictions(df, predictions)),
        ("blend", lambda df: df.join(E.blend_confidence(predictions), "game_id", "left")),
        ("form", lambda df: E.attach_form(df, form, form_columns(windows))),
        ("rest", lambda df: C.rest_flags(C.rest_days(df))),
        ("traits", lambda df: E.attach_stadium_traits(df, traits)),
        ("metrics", lambda df: E.attach_team_metrics(df, table("team_metrics"))),
        ("injuries", lambda df: E.attach_injuries(df, summary)),
        ("referee", lambda df: E.attach_referee(df, table("referee_stats"))),
        ("market", lambda df: E.attach_market(df, M.market_consensus(table("odds_snapshots")))),
    ]
    out = g
    added: dict[str, list[str]] = {}
    for name, step in steps:
        before = set(out.columns)
        out = step(out)
        added[name] = [c for c in out.columns if c not in before]
    # Columns keep the table's documented order: games, then each enrichment in turn.
    order = ("label", "lines", "rest", "venue", "traits", "weather", "metrics", "injuries", "referee", "trends", "market", "predictions", "blend", "form")
    out = out.select(*g.columns, *[c for name in order for c in added[name]])

    coverage = C.coverage_report(C.stadium_coverage(g.select("game_id", "home_team", "away_team"), stadiums))
    return out, coverage


def build_game_features(
    spark: SparkSession, data_dir: str, target: str | None = None, windows: Sequence[int] = FORM_WINDOWS, min_dropbacks: int = 10
) -> DataFrame:
    """Build the wide feature table, write it partitioned by season with its coverage report, read it back."""
    out = target or scratch_path(spark, "features")
    features, coverage = build_features(spark, data_dir, windows, min_dropbacks)
    write_partitioned(features, out, ["season"])
    coverage.write.mode("overwrite").parquet(out + "_coverage")
    back = spark.read.parquet(out)
    return back.select(*features.columns)
