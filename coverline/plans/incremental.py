"""Incremental queries: streamed plays, streamed consensus, schedule upserts and the weekly jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.ml import bundle as B
from coverline.ml import models as MD
from coverline.operators import betting as bets
from coverline.operators import games as G
from coverline.operators import plays as P
from coverline.operators import slate as SL
from coverline.operators.enrich import attach_both_sides, latest_book_lines
from coverline.operators.records import prior_records
from coverline.plans.common import feed
from coverline.plans.features_job import build_features
from coverline.plans.models import feature_table, fit_cover_model
from coverline.session import list_children, mark, materialize, path_exists, scratch_path
from coverline.sources.io import write_partitioned
from coverline.streaming import jobs as S


def landed_files(data_dir: str, name: str) -> str:
    """The landing pattern of one feed: its files (``<name>*.parquet``) as they arrive in the folder."""
    return f"{data_dir}/{name}*.parquet"


def stream_plays_to_table(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Stream the landed play files into the deduplicated play table and return its final state."""
    out = workspace or scratch_path(spark, "plays-stream")
    S.stream_plays(spark, landed_files(data_dir, "plays"), f"{out}/table", f"{out}/checkpoint")
    return S.read_streamed_plays(spark, f"{out}/table")


STREAM_PLAYS_TO_TABLE_SQL = r"""SELECT game_id, play_id, season, week, upper(regexp_replace(posteam, '^\s+|\s+$', '', 'g')) AS posteam,
  passer_id, CASE WHEN isfinite(epa) OR isinf(epa) THEN epa END AS epa, ingested_at
FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY ingested_at) = 1"""


def stream_odds_consensus(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Stream the landed odds snapshots into the per-key market consensus and return its final state."""
    out = workspace or scratch_path(spark, "odds-stream")
    S.stream_consensus(spark, landed_files(data_dir, "odds_snapshots"), f"{out}/table", f"{out}/checkpoint")
    return S.read_consensus(spark, f"{out}/table")


def upsert_schedules(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Merge the game feed's deliveries into the incremental game table and return it."""
    out = workspace or scratch_path(spark, "games-upsert")
    S.upsert_deliveries(spark, feed(spark, data_dir, "schedules"), out)
    return S.read_games(spark, out)


UPSERT_SCHEDULES_SQL = """SELECT game_id, season, week, home_team, away_team, home_score, away_score, spread_line, loaded_at
FROM schedules QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1"""

SUMMARY_COLUMNS = (
    "game_id", "home_team", "away_team", "home_spread_close", "over_under_line", "game_date", "p_away_cover", "p_push",
    "p_home_cover", "pred_label",
)


def slate_features(table: DataFrame, g: DataFrame, plays: DataFrame, slate: DataFrame) -> DataFrame:
    """Model inputs for a slate: its rows of the feature table, with gaps filled from the schedule and earlier games.

    The slate has every column the model was trained on.
    """
    filled = SL.fill_from_schedule(slate, g).select(
        "game_id", "over_under_line", F.col("stadium_roof_effective").alias("_roof"), F.col("stadium_surface").alias("_surface")
    )
    rows = table.join(filled, "game_id").withColumns(
        {
            "stadium_roof_effective": F.coalesce("stadium_roof_effective", "_roof"),
            "stadium_surface": F.coalesce("stadium_surface", "_surface"),
        }
    ).drop("_roof", "_surface")
    donor = g.where(F.col("home_score").isNotNull())
    rows = SL.impute_defaults(rows, donor, ("spread_line", "total_line", "temp", "wind"), ("roof", "surface", "stadium_roof_effective", "stadium_surface"))
    rows = rows.withColumns(
        {
            "home_spread_close": F.coalesce(F.col("home_spread_close"), -F.col("spread_line")),
            "over_under_line": F.coalesce(F.col("over_under_line"), F.col("total_line")),
        }
    )
    rows = G.spread_flags(rows)
    primary = materialize(P.primary_passer(P.passer_game_stats(P.prepare_plays(plays))))
    return SL.resolve_starters(rows, primary, P.modal_starter(primary))


def predict_week(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-12-24",
    season: int | None = None,
    week: int | None = None,
    bundle: str | None = None,
    workspace: str | None = None,
    merged: Mapping[str, DataFrame] | None = None,
    built: DataFrame | None = None,
    settings: MD.BoostSettings = MD.BoostSettings(),
) -> DataFrame:
    """The weekly job: pick the week, fill its slate, score it with the saved model, write slate, predictions and summary.

    Without a saved ``bundle`` the training job runs first, with ``settings``, and its
    bundle is used.  ``merged`` holds game feed and plays that take the place of those
    in ``data_dir``, and ``built`` a stored table of the feature job.
    """
    out, given = workspace or scratch_path(spark, "weekly"), merged or {}
    schedules, plays = (given[name] if name in given else feed(spark, data_dir, name) for name in ("schedules", "plays"))
    if built is None:
        build_features(spark, data_dir, merged=given)[0].write.mode("overwrite").parquet(f"{out}/features")
        built = spark.read.parquet(f"{out}/features")
    if bundle is None:
        bundle = f"{out}/model/bundle"
        if not path_exists(spark, f"{bundle}/meta"):
            fit_cover_model(spark, data_dir, f"{out}/model", settings, built=built, merged=given)
    model, _, _, _ = B.load_bundle(spark, bundle)
    g = G.conform_games(schedules)
    slate = G.week_slate(g, season, week, as_of)
    slate_features(feature_table(spark, data_dir, built, given), g, plays, slate).write.mode("overwrite").parquet(f"{out}/filled_slate")
    MD.score(model, spark.read.parquet(f"{out}/filled_slate")).write.mode("overwrite").parquet(f"{out}/predictions")
    spark.read.parquet(f"{out}/predictions").select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def _slate_games(spark: SparkSession, data_dir: str, as_of: str, season: int | None, week: int | None) -> tuple[DataFrame, DataFrame]:
    """All conformed games, and those of the week that is predicted."""
    g = materialize(G.conform_games(feed(spark, data_dir, "schedules")))
    return g, G.week_slate(g, season, week, as_of)


def weekly_report(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-12-24",
    season: int | None = None,
    week: int | None = None,
    bundle: str | None = None,
    workspace: str | None = None,
    settings: MD.BoostSettings = MD.BoostSettings(),
) -> DataFrame:
    """The report for the coming week: game facts, predicted cover, and both sides' record against the spread before that week."""
    out = workspace or scratch_path(spark, "weekly-report")
    predicted = predict_week(spark, data_dir, as_of, season, week, bundle, out, settings=settings)
    g, slate = _slate_games(spark, data_dir, as_of, season, week)
    counts = ("covers", "pushes", "failures")
    records = attach_both_sides(slate, prior_records(g), "team", {"season": "season", "week": "week"}, counts)
    sides = [F.coalesce(f"{side}_{c}", F.lit(0)).alias(f"{side}_{c}") for side in ("home", "away") for c in counts]
    facts = ["home_team", "away_team", "home_spread_close", "over_under_line", "game_date"]
    report = records.join(predicted.select("game_id", *MD.PROB_COLUMNS, "pred_label"), "game_id").select("game_id", *facts, *MD.PROB_COLUMNS, "pred_label", *sides)
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def weekly_bets(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-12-24",
    season: int | None = None,
    week: int | None = None,
    bundle: str | None = None,
    stake: int = 110,
    gain: int = 100,
    workspace: str | None = None,
    settings: MD.BoostSettings = MD.BoostSettings(),
) -> DataFrame:
    """The betting card for the coming week: games worth a bet, the side to take and the bookmaker with the best line for it."""
    out = workspace or scratch_path(spark, "weekly-bets")
    predicted = predict_week(spark, data_dir, as_of, season, week, bundle, out, settings=settings)
    _, slate = _slate_games(spark, data_dir, as_of, season, week)
    bets.betting_card(predicted, latest_book_lines(slate, feed(spark, data_dir, "betting_lines")), stake, gain).write.mode("overwrite").parquet(f"{out}/card")
    return spark.read.parquet(f"{out}/card")


def prediction_summary(
    spark: SparkSession, data_dir: str, workspace: str | None = None, settings: MD.BoostSettings = MD.BoostSettings()
) -> DataFrame:
    """Game facts, class probabilities and predicted label of the coming week's games and of the hold-out season's."""
    out = workspace or scratch_path(spark, "summary")
    week = predict_week(spark, data_dir, workspace=out, settings=settings)
    facts = spark.read.parquet(f"{out}/model/feature_table").select("game_id", "home_spread_close", F.col("total_line").alias("over_under_line"), "game_date")
    held_out = spark.read.parquet(f"{out}/model/predictions").join(facts, "game_id").join(week, "game_id", "left_anti")
    return week.unionByName(held_out.select(*SUMMARY_COLUMNS))


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-12-24",
    workspace: str | None = None,
    settings: MD.BoostSettings = MD.BoostSettings(),
) -> DataFrame:
    """The weekly rerun: merge new deliveries, land new plays, rebuild changed seasons' features, predict the week.

    Features and slate come from the merged tables, so what an earlier run merged
    counts even when the feed no longer holds it.  Batches are marked once the feature table
    holds their seasons: a rerun with no new input changes no table, and a rerun after a stop
    finishes the same tables.
    """
    out = workspace or scratch_path(spark, "weekly-refresh")
    built = list_children(spark, f"{out}/_built")  # batches whose seasons the feature table holds
    S.upsert_deliveries(spark, feed(spark, data_dir, "schedules"), f"{out}/games")
    S.stream_plays(spark, landed_files(data_dir, "plays"), f"{out}/plays/table", f"{out}/plays/checkpoint")
    schedules = S.read_deliveries(spark, f"{out}/games").withColumn("batch", F.col("batch").cast("string"))
    merged = {"schedules": schedules.drop("batch")}
    batches = schedules.select("season", "batch")
    if path_exists(spark, f"{out}/plays/table"):
        plays = spark.read.parquet(f"{out}/plays/table")
        merged["plays"] = plays.drop("batch_id")
        batches = batches.union(plays.select("season", F.concat(F.lit("plays-"), "batch_id")))
    # One row per season and new batch.
    fresh = batches.where(~F.col("batch").isin(built)).distinct().collect()
    features_path = f"{out}/features"
    if fresh:
        features, _ = build_features(spark, data_dir, merged=merged)
        if path_exists(spark, features_path):
            features = features.where(F.col("season").isin([r["season"] for r in fresh if r["season"] is not None]))
        write_partitioned(features, features_path, ["season"])
        for batch in sorted({r["batch"] for r in fresh}):
            mark(spark, f"{out}/_built/{batch}")
    features = spark.read.parquet(features_path)
    return predict_week(spark, data_dir, as_of=as_of, workspace=f"{out}/weekly", merged=merged, built=features, settings=settings)
