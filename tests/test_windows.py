"""The two-level rolling mean equals a plain window, whatever the partitioning and however hot a key is."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverline.operators import plays as plays_operators
from coverline.operators.plays import dedupe_plays
from coverline.operators.windows import latest_before, previous_rows_mean


def _rows(seed: int, weeks: int = 4):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        # One key holds about a third of the rows; a few rows have no key.
        key = "hot" if rng.random() < 0.33 else (None if rng.random() < 0.05 else f"k{rng.randrange(12)}")
        rows.append((key, 2020 + rng.randrange(3) * (weeks > 1), 1 + rng.randrange(weeks), f"g{i:04d}", rng.uniform(-2, 2)))
    return rows


@pytest.mark.parametrize("seed,parts,weeks", [(1, 1, 4), (2, 7, 4), (3, 3, 1)])
def test_matches_plain_window(spark, seed, parts, weeks):
    df = spark.createDataFrame(_rows(seed, weeks), "k string, season int, week int, gid string, v double").repartition(parts)
    got = previous_rows_mean(df, "k", ["season", "week", "gid"], ["v"], [3, 5])
    plain = Window.partitionBy("k").orderBy("season", "week", "gid")
    want = df.withColumns(
        {
            f"v_L{w}": F.when(F.col("k").isNotNull(), F.avg("v").over(plain.rowsBetween(-w, -1)))
            for w in (3, 5)
        }
    )
    a = {r["gid"]: (r["v_L3"], r["v_L5"]) for r in got.collect()}
    b = {r["gid"]: (r["v_L3"], r["v_L5"]) for r in want.collect()}
    assert a.keys() == b.keys()
    for gid in a:
        for x, y in zip(a[gid], b[gid]):
            assert (x is None and y is None) or abs(x - y) < 1e-9, gid


def test_rejects_non_positive_windows(spark):
    df = spark.createDataFrame([("a", 1, 1, "g", 1.0)], "k string, season int, week int, gid string, v double")
    with pytest.raises(ValueError):
        previous_rows_mean(df, "k", ["season", "week", "gid"], ["v"], [0, 3])


@pytest.mark.parametrize("seed,parts,n", [(4, 1, 3), (5, 6, 1), (6, 3, 2)])
def test_latest_before_matches_a_search_of_all_rows(spark, seed, parts, n):
    rng = random.Random(seed)
    # Days do not follow season and week, some rows have no day, and some rows are repeated.
    rows = [(k, None if rng.random() < 0.05 else rng.randrange(25), s, w, g, v) for (k, s, w, g, v) in _rows(seed)]
    rows += rows[:20]
    asked = [(k, d) for k in ("hot", "k1", "k2", "absent", None) for d in (None, 0, 1, 7, 12, 24, 40)] * 2
    df = spark.createDataFrame(rows, "k string, day int, season int, week int, gid string, v double").repartition(parts)
    questions = spark.createDataFrame(asked, "k string, day int")
    got = latest_before(df, questions, "k", "day", ["season", "week", "gid"], ["v"], n, "found").collect()
    assert {(r["k"], r["day"]) for r in got} == {(k, d) for k, d in asked if k is not None and d is not None}
    assert len(got) == 4 * 6
    for r in got:
        earlier = [(s, w, g, v) for (k, d, s, w, g, v) in rows if k == r["k"] and d is not None and d < r["day"]]
        assert [tuple(x) for x in r["found"]] == sorted(earlier, reverse=True)[:n]


def test_null_values_are_skipped_like_avg(spark):
    rng = random.Random(9)
    rows = [(k, s, w, g, None if rng.random() < 0.4 else v) for (k, s, w, g, v) in _rows(9)]
    df = spark.createDataFrame(rows, "k string, season int, week int, gid string, v double").repartition(4)
    got = previous_rows_mean(df, "k", ["season", "week", "gid"], ["v"], [3])
    plain = Window.partitionBy("k").orderBy("season", "week", "gid")
    want = df.withColumn("v_L3", F.when(F.col("k").isNotNull(), F.avg("v").over(plain.rowsBetween(-3, -1))))
    a = {r["gid"]: r["v_L3"] for r in got.collect()}
    b = {r["gid"]: r["v_L3"] for r in want.collect()}
    assert a.keys() == b.keys()
    assert any(v is None for v in b.values()) and any(v is not None for v in b.values())
    for gid in a:
        assert (a[gid] is None and b[gid] is None) or abs(a[gid] - b[gid]) < 1e-9, gid


def test_more_plays_are_shared_by_more_tasks(spark):
    plays = spark.range(900).selectExpr("concat('g', id % 9) AS game_id", "id % 50 AS play_id", "id % 2 AS epa")
    few, many = (dedupe_plays(plays.repartition(n), ["epa"]) for n in (1, 12))
    assert many.rdd.getNumPartitions() > 12 >= few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect()) and many.count() == plays.distinct().count()


def test_no_task_gets_more_plays_than_it_can_hold(spark, monkeypatch):
    monkeypatch.setattr(plays_operators, "PLAYS_PER_TASK", 100, raising=False)
    plays = spark.range(0, 6000, 1, 1).selectExpr("concat('g', id % 1500) AS game_id", "id % 4 AS play_id", "id % 2 AS epa")
    kept = dedupe_plays(plays, ["epa"])
    assert max(kept.rdd.glom().map(len).collect()) <= 200
    assert sorted(kept.collect()) == sorted(plays.distinct().collect())
