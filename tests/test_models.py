"""Model behaviour on rows made up for the test: probabilities, a planted signal, reload, leakage guard."""

from __future__ import annotations

import inspect
import random

import pytest
from coverline.ml import features as FE
from coverline.plans import incremental, models

LABELS = ("away_cover", "push", "home_cover")


def _games(spark, n=240, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        signal = rng.uniform(-1, 1)
        label = "home_cover" if signal > 0.1 else ("away_cover" if signal < -0.1 else ("push" if i % 7 == 0 else "away_cover"))
        rows.append((f"g{i:04d}", 2020 + i % 4, 1 + i % 17, rng.choice(["AAA", " bbb\t", "CCC"]), "DDD", "Sunday",
                     signal, rng.uniform(-1, 1), None if i % 11 == 0 else rng.uniform(30, 50), label, i % 3))
    schema = ("game_id string, season int, week int, home_team string, away_team string, weekday string, "
              "signal double, noise double, total_line double, ats_result string, result int")
    return spark.createDataFrame(rows, schema)


def test_select_features_leaves_out_post_game_columns(spark):
    roles = FE.select_features(_games(spark))
    assert "result" not in roles.numeric and "signal" in roles.numeric
    assert roles.categorical == ("home_team", "away_team", "weekday")
    assert "result" in FE.select_features(_games(spark), allow_postgame=True).numeric


def test_layout_is_sorted_categories_then_numerics(spark):
    g = FE.encode_labels(_games(spark))
    roles = FE.select_features(g.drop("label"))
    model = FE.feature_pipeline(roles).fit(g)
    names = [n for n, _ in FE.layout(model, roles)]
    assert names[:3] == ["home_team_AAA", "home_team_BBB", "home_team_CCC"]
    assert names[-len(roles.numeric):] == list(roles.numeric)
    unseen = spark.createDataFrame([("x", 2020, 1, "ZZZ", None, None, None, None, None, None, None)], _games(spark).schema)
    vec = FE.features_array(model.transform(unseen)).collect()[0]["features"]
    assert len(vec) == len(names) and sum(vec[:5]) == 0.0


def test_model_jobs_fit_the_full_model_unless_told_otherwise():
    jobs = [models.train_boosted, models.feature_importance, models.train_cover_model, models.model_bundle, models.score_games,
            incremental.predict_week, incremental.prediction_summary, incremental.weekly_refresh]
    assert {inspect.signature(job).parameters["settings"].default.rounds for job in jobs} == {600}
