"""News sentiment attached to both sides of each game."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import types as T

from coverline.plans import enrich


def _data(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_no_table_gives_no_sentiment(spark, tmp_path):
    spark.read.parquet(f"{_data('odd')}/schedules.parquet").write.parquet(f"{tmp_path}/schedules.parquet")
    out = enrich.attach_sentiment(spark, str(tmp_path)).toPandas()
    assert len(out) and out[["home_sentiment", "away_sentiment", "coach_pressers"]].isna().all(axis=None)


def test_supplied_table_matches_plain_lookup(spark):
    games = enrich.games(spark, _data("odd"), ["season", "week", "home_team", "away_team"]).toPandas()
    first = games.iloc[0]
    schema = T.StructType(
        [
            T.StructField("team", T.StringType()),
            T.StructField("season", T.IntegerType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("sentiment", T.DoubleType()),
            T.StructField("pressers", T.LongType()),
        ]
    )
    table = spark.createDataFrame(
        [
            (first["home_team"], int(first["season"]), int(first["week"]), 0.456, 3),
            (first["away_team"], int(first["season"]), int(first["week"]), -0.333, None),
            ("NOPE", 1999, 1, 0.9, 2),
            (None, int(first["season"]), int(first["week"]), 0.1, 1),
        ],
        schema,
    )
    out = enrich.attach_sentiment(spark, _data("odd"), sentiment=table).toPandas()
    assert len(out) == len(games)
    lookup = table.toPandas()
    lookup["sentiment"] = lookup["sentiment"].round(2)
    for _, row in out.iterrows():
        for side in ("home", "away"):
            hit = lookup[(lookup.team == row[f"{side}_team"]) & (lookup.season == row.season) & (lookup.week == row.week)]
            want = hit["sentiment"].iloc[0] if len(hit) else None
            got = row[f"{side}_sentiment"]
            assert (pd.isna(got) and want is None) or abs(got - want) < 1e-9
        hit = lookup[(lookup.team == row.home_team) & (lookup.season == row.season) & (lookup.week == row.week)]
        want = hit["pressers"].iloc[0] if len(hit) else None
        assert (pd.isna(row.coach_pressers) and (want is None or pd.isna(want))) or row.coach_pressers == want
