"""Odds timestamps keep their microseconds, and an empty game table is judged by that alone."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from coverline.plans import storage
from support import data_dir


def test_odds_keep_microseconds(spark, tmp_path):
    stamp = dt.datetime(2024, 9, 8, 17, 0, 1, 234567)
    odds = spark.read.parquet(os.path.join(data_dir("odd"), "odds_snapshots.parquet"))
    odds.withColumn("captured_at", F.lit(stamp).cast("timestamp_ntz")).write.parquet(f"{tmp_path}/odds_snapshots.parquet")
    assert {r.captured_at for r in storage.ingest_odds(spark, str(tmp_path), f"{tmp_path}/out").collect()} == {stamp}
