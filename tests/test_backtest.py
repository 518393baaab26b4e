"""No model input knows a game's result, and every season is predicted from earlier ones only."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from support import data_dir

from coverline.ml import features as FE
from coverline.plans import models
from coverline.sources.tables import read_feed


def test_no_input_of_a_game_depends_on_its_score_or_plays(spark):
    data = data_dir("sf0.001")
    schedules, plays = (read_feed(spark, data, name) for name in ("schedules", "plays"))
    game = schedules.where("home_score IS NOT NULL AND week > 5 AND season = 2022").orderBy("game_id").first()["game_id"]
    own = F.col("game_id") == game
    scores = {c: F.when(own, F.lit(v)).otherwise(F.col(c)).cast("int").alias(c) for c, v in (("home_score", 70), ("away_score", 3), ("result", 67), ("total", 73), ("overtime", 1))}
    measures = {c: F.when(own, -F.col(c) - 5).otherwise(F.col(c)).alias(c) for c in ("epa", "qb_epa", "yards_gained")}
    other = {
        "schedules": schedules.withColumns(scores),
        "plays": plays.withColumns(measures).withColumn("passer_id", F.when(own, F.lit("made-up")).otherwise(F.col("passer_id"))).where(~own | (F.col("play_id") % 3 == 0)),
    }
    roles, tables = None, []
    for merged in ({}, other):
        table = models.feature_table(spark, data, merged=merged)
        roles = roles or FE.select_features(table)
        tables.append({r["game_id"]: tuple(r)[1:] for r in table.select("game_id", *roles.numeric, *roles.categorical).collect()})
    before, after = tables
    differing = [i for i in before if str(before[i]) != str(after[i])]
    assert len(roles.numeric) > 80 and game not in differing and differing, "later games must know of the changed one"


SCHEMA = "game_id string, season int, week int, home_team string, away_team string, strength double, ats_result string"


def _labelled(spark, last: int):
    rng, rows = random.Random(1), []
    for k in range(240):
        strength, season = rng.gauss(0, 1), 2018 + k % 4
        label = "push" if season == 2021 and k % 5 == 0 else "home_cover" if strength > 0 else "away_cover"
        rows.append((f"g{k}", season, k % 17, f"T{k % 5}", f"T{k % 7}", strength, label))
    return FE.encode_labels(spark.createDataFrame([r for r in rows if r[1] <= last], SCHEMA))
