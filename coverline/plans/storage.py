"""Storage queries: landing, writing and reading tables, splits with manifests, odds JSON, catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.operators import games as G
from coverline.operators import injuries as INJ
from coverline.operators import splits as SP
from coverline.operators.market import resolve_odds_keys
from coverline.plans.common import GAMES_CTE, feed, games
from coverline.session import scratch_path, table_path
from coverline.sources import io
from coverline.sources import splits_store as store
from coverline.sources.tables import SCHEMAS


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw game feed read with declared types, NA-like text cells as missing."""
    df = io.read_table(spark, table_path(data_dir, "schedules"), SCHEMAS["schedules"])
    return df.select("game_id", "loaded_at", "gameday", "referee", "spread_line")


READ_TABLE_SQL = """SELECT game_id, loaded_at,
  CASE WHEN lower(trim(gameday)) IN ('', 'na', 'n/a', 'nan', 'null', 'none') THEN NULL ELSE gameday END AS gameday,
  CASE WHEN lower(trim(referee)) IN ('', 'na', 'n/a', 'nan', 'null', 'none') THEN NULL ELSE referee END AS referee,
  CASE WHEN isfinite(spread_line) OR isinf(spread_line) THEN spread_line END AS spread_line
FROM schedules"""


def write_table(spark: SparkSession, data_dir: str, fmt: str = "parquet", target: str | None = None) -> DataFrame:
    """Overwrite a copy of the game table in Parquet or CSV and read it back."""
    from pyspark.sql import types as T

    out = target or scratch_path(spark, "games-copy")
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team", "spread_line"])
    io.write_table(g, out, fmt)
    schema = T.StructType([g.schema[c] for c in g.columns])
    return io.read_written(spark, out, fmt, schema)


WRITE_TABLE_SQL = f"WITH {GAMES_CTE} SELECT game_id, season, week, home_team, away_team, spread_line FROM games"


def write_by_season(spark: SparkSession, data_dir: str, skip_existing: bool = False, target: str | None = None) -> DataFrame:
    """Write the game table with one folder per season and report what was written."""
    out = target or scratch_path(spark, "games-by-season")
    return io.write_by_season(spark, G.conform_games(feed(spark, data_dir, "schedules")), out, skip_existing)


WRITE_BY_SEASON_SQL = f"WITH {GAMES_CTE} SELECT season, count(*) AS rows FROM games WHERE season IS NOT NULL GROUP BY season"


def catalog_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the landed datasets: per dataset and season, stored files and rows."""
    tables = {
        "schedules": (feed(spark, data_dir, "schedules"), "season"),
        "plays": (feed(spark, data_dir, "plays"), "season"),
        "odds_snapshots": (feed(spark, data_dir, "odds_snapshots"), "year_tag"),
        "injury_reports": (feed(spark, data_dir, "injury_reports"), "season"),
    }
    return io.catalog_datasets(tables)


# Timestamps in JSON with all six decimals.
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def ingest_odds(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land odds snapshots with resolved game keys as line-delimited JSON tagged by year, and read them back."""
    out = target or scratch_path(spark, "odds")
    landed = resolve_odds_keys(feed(spark, data_dir, "odds_snapshots"))
    landed.write.mode("overwrite").option("partitionOverwriteMode", "static").option("timestampNTZFormat", JSON_TIME).partitionBy("year_tag").json(out)
    from pyspark.sql import types as T

    extra = [T.StructField("key_game", T.StringType()), T.StructField("key_season", T.IntegerType()), T.StructField("n_markets", T.IntegerType())]
    schema = T.StructType(list(SCHEMAS["odds_snapshots"].fields) + extra)
    back = spark.read.schema(schema).option("timestampNTZFormat", JSON_TIME).json(out)
    return back.select("snapshot_seq", "key_game", "key_season", "week", "home_team", "away_team", "n_markets", "captured_at")


INGEST_ODDS_SQL = """SELECT snapshot_seq, CASE WHEN game_id IS NULL OR trim(game_id) = '' THEN id ELSE game_id END AS key_game,
       CASE WHEN season IS NULL OR season = 0 THEN year_tag ELSE season END AS key_season, week, home_team, away_team,
       coalesce(len(markets), 0) AS n_markets, captured_at
FROM odds_snapshots"""


def write_odds(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write all snapshots as one JSON-lines dataset tagged by year; lines written per year."""
    out = target or scratch_path(spark, "odds-json")
    feed(spark, data_dir, "odds_snapshots").write.mode("overwrite").option("timestampNTZFormat", JSON_TIME).json(out)
    written = spark.read.text(out)
    return (
        written.select(F.get_json_object("value", "$.year_tag").cast("int").alias("year_tag"))
        .groupBy("year_tag")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


WRITE_ODDS_SQL = "SELECT year_tag, count(*) AS lines FROM odds_snapshots GROUP BY year_tag"


def preview_table(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The game feed's shape and its first rows in key order."""
    raw = feed(spark, data_dir, "schedules")
    return SP.preview(raw, ["game_id", "loaded_at"], n).select("game_id", "loaded_at", "total_rows", "total_columns")


PREVIEW_TABLE_SQL = """SELECT game_id, loaded_at, (SELECT count(*) FROM schedules) AS total_rows, 27 AS total_columns
FROM schedules ORDER BY game_id, loaded_at LIMIT 3"""


def split_temporal(spark: SparkSession, data_dir: str, test_seasons: Sequence[int] | None = None) -> DataFrame:
    """Games split into test (default the latest season) and train (every other game)."""
    return SP.split_temporal(games(spark, data_dir, ["season"]), test_seasons).select("game_id", "season", "split")


SPLIT_TEMPORAL_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, season, CASE WHEN season = (SELECT max(season) FROM games) THEN 'test' ELSE 'train' END AS split FROM games"""


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    g = games(spark, data_dir, ["season", "week", "home_score", "away_score", "spread_line"])
    return G.label_cover(g).where(F.col("ats_result").isNotNull())


def split_by_seasons(
    spark: SparkSession, data_dir: str, train_seasons: Sequence[int] | None = None, test_seasons: Sequence[int] | None = None
) -> DataFrame:
    """Labelled games split by two season lists, or the latest season against the rest."""
    return SP.split_by_seasons(_labelled(spark, data_dir), train_seasons, test_seasons).select("game_id", "season", "split")


SPLIT_BY_SEASONS_SQL = f"""WITH {GAMES_CTE},
l AS (SELECT * FROM games WHERE home_score - away_score IS NOT NULL AND spread_line IS NOT NULL)
SELECT game_id, season, CASE WHEN season = (SELECT max(season) FROM l) THEN 'test' ELSE 'train' END AS split
FROM l WHERE season IS NOT NULL"""


def split_at_cutoff(spark: SparkSession, data_dir: str, cutoff: int = 2024, seed: int = 42) -> DataFrame:
    """Train before the cutoff season and test on it (a seeded 15% test set if it is absent)."""
    g = games(spark, data_dir, ["season"])
    return SP.split_at_cutoff(g, ["game_id"], cutoff, seed).select("game_id", "season", "split")


SPLIT_AT_CUTOFF_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, season, CASE WHEN season = 2024 THEN 'test' ELSE 'train' END AS split FROM games WHERE season <= 2024"""


def split_random(spark: SparkSession, data_dir: str, frac: float = 0.2, seed: int = 42) -> DataFrame:
    """A seeded test set of exactly round(frac * n) games; the rest train."""
    g = games(spark, data_dir, ["season"]).select("game_id")
    return SP.split_random(g, ["game_id"], frac, seed).select("game_id", "split")


def write_split(spark: SparkSession, data_dir: str, mode: str = "temporal", seed: int = 42, target: str | None = None) -> DataFrame:
    """Write the temporal (or seeded random) split with its manifest; returns the manifest counts."""
    out = target or scratch_path(spark, "split")
    g = games(spark, data_dir, ["season", "week", "home_team", "away_team", "home_score", "away_score", "spread_line", "game_date"])
    if mode == "temporal":
        split = SP.split_temporal(g)
        params = {"test_seasons": "latest"}
    elif mode == "random":
        split = SP.split_random(g, ["game_id"], 0.2, seed)
        params = {"test_frac": 0.2, "seed": seed}
    else:
        raise ValueError(f"unknown split mode {mode!r}")
    return store.write_split(spark, split, out, mode, params, data_dir)


def verify_split(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the temporal split, then check the stored split against its manifest."""
    out = target or scratch_path(spark, "split")
    write_split(spark, data_dir, "temporal", target=out)
    return store.verify_split(spark, out)


def build_injury_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The injury job: extract rows from saved report pages, summarise per team, season and week, write both."""
    out = target or scratch_path(spark, "injuries")
    pages = feed(spark, data_dir, "injury_pages")
    extracted = INJ.extract_injury_rows(pages)
    extracted.write.mode("overwrite").parquet(f"{out}/extracted")
    stored = spark.read.parquet(f"{out}/extracted")
    stored.where(F.col("row_no") == 0).select("page_id", "error").write.mode("overwrite").parquet(f"{out}/pages_without_table")
    summary = INJ.summarize_extracted(stored, pages)
    summary.write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").select(
        "team", "season", "week", "total_injuries", "out_count", "questionable_count", "ir_count", "ol_injured", "qb_status"
    )
