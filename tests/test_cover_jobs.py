"""Training, reloading, scoring and the weekly prediction work on the same inputs; few rounds keep the fits short."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir
from coverline.operators.games import conform_games
from coverline.plans import games, incremental
from coverline.sources.tables import read_feed


def test_weekly_refresh_uses_what_it_merged_and_survives_a_stop(spark, tmp_path, monkeypatch):
    schedules, plays = (read_feed(spark, data_dir("odd"), name) for name in ("schedules", "plays"))
    landed, workspace = str(tmp_path / "landed"), str(tmp_path / "run")
    late = F.coalesce(F.col("season") == schedules.select(F.max("season")).first()[0], F.lit(False))

    def deliver(part, name):
        """The game feed holds only the newest deliveries; play files pile up."""
        schedules.where(part).write.mode("overwrite").parquet(f"{landed}/schedules.parquet")
        plays.where(part).coalesce(1).write.parquet(f"{landed}/plays-{name}.parquet")

    def features(spark, data_dir, merged):
        """Stands in for the feature job: each game with its number of plays."""
        table = conform_games(merged["schedules"], ["season", "home_team", "home_score"])
        return table.join(merged["plays"].groupBy("game_id").agg(F.countDistinct("play_id").alias("n_plays")), "game_id", "left"), None

    monkeypatch.setattr(incremental, "build_features", features)
    monkeypatch.setattr(incremental, "predict_week", lambda *_, **__: None)
    deliver(~late, "early")
    incremental.weekly_refresh(spark, landed, workspace=workspace)
    deliver(late, "late")
    with monkeypatch.context() as stop:
        stop.setattr(incremental, "write_partitioned", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.weekly_refresh(spark, landed, workspace=workspace)
    incremental.weekly_refresh(spark, landed, workspace=workspace)

    whole, _ = features(spark, landed, {"schedules": schedules, "plays": plays})
    got, want = (sorted(map(str, df.select(whole.columns).collect())) for df in (spark.read.parquet(f"{workspace}/features"), whole))
    assert got == want and len(got) > 0
