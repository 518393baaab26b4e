"""Whether the feeds agree on which games exist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("table", "rows", "no_id", "orphans", "orphan_ids", "games_missing")


def audit_game_ids(rows: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """One row: the table's rows without a game id, those whose id ``known`` lacks, and the known games it has no row for.

    Ids are compared exactly; NULL and empty ones are no ids.  Rows are counted per id
    before the tables meet, so an id that holds most rows is one row of the join.
    """
    per_id = rows.groupBy(F.coalesce("game_id", F.lit("")).alias("game_id")).agg(F.count("*").alias("rows"))
    games = known.select("game_id").where("game_id IS NOT NULL AND game_id != ''").distinct().withColumn("is_game", F.lit(True))
    orphan = (F.col("game_id") != "") & F.col("is_game").isNull()
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    return per_id.join(games, "game_id", "full").agg(
        total(F.lit(True)).alias("n"), total(F.col("game_id") == "").alias("no_id"), total(orphan).alias("orphans"),
        F.count_if(orphan).alias("orphan_ids"), F.count_if(F.col("rows").isNull()).alias("games_missing"),
    ).select(F.lit(name).alias("table"), F.col("n").alias("rows"), "no_id", "orphans", "orphan_ids", "games_missing")


def orphan_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The table's rows, all columns, whose game id ``known`` lacks."""
    with_id = rows.where("game_id IS NOT NULL AND game_id != ''")
    return with_id.join(known.select("game_id").distinct(), "game_id", "left_anti").select(*rows.columns)
