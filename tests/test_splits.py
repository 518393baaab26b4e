"""Splits and sampling: exact sizes, disjoint and complete sides, independence of partitioning, manifests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coverline.operators import splits as SP


def _ids(spark, n, parts):
    return spark.range(n).select(F.format_string("g%05d", "id").alias("game_id"), (2018 + F.col("id") % 5).cast("int").alias("season")).repartition(parts)


@pytest.mark.parametrize("n,frac", [(1000, 0.2), (7, 0.5), (101, 0.15)])
def test_split_random_is_exact_and_stable(spark, n, frac):
    a = SP.split_random(_ids(spark, n, 3), ["game_id"], frac, seed=7)
    b = SP.split_random(_ids(spark, n, 11), ["game_id"], frac, seed=7)
    test_a = {r["game_id"] for r in a.where("split = 'test'").collect()}
    test_b = {r["game_id"] for r in b.where("split = 'test'").collect()}
    assert len(test_a) == round(frac * n)
    assert test_a == test_b
    assert a.count() == n and a.select("game_id").distinct().count() == n


def test_split_random_rejects_bad_fraction(spark):
    with pytest.raises(ValueError):
        SP.split_random(_ids(spark, 10, 1), ["game_id"], 1.0)


def test_ordinal_is_dense(spark):
    df = SP.ordinal(_ids(spark, 500, 6), ["game_id"], name="pos")
    rows = df.orderBy("game_id").collect()
    assert [r["pos"] for r in rows] == list(range(1, 501))


def test_cap_rows_exact_and_keeps_repeats_separate(spark):
    df = spark.createDataFrame([("a", 1)] * 30 + [("b", 2)] * 30, "game_id string, play_id long")
    assert SP.cap_rows(df, 40, seed=3).count() == 40
    assert SP.cap_rows(df, 100, seed=3).count() == 60


def test_cap_is_exact_and_repeatable_with_a_hot_group_of_copies(spark):
    # A third of the rows are copies of one row, so they share every sort key but the row id.
    rows = [("hot", 7)] * 200 + [(f"g{i}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "game_id string, play_id long").repartition(5)
    want = sorted(tuple(r) for r in SP.cap_rows(df, 300, seed=3).collect())
    got = sorted(tuple(r) for r in SP.cap_rows(df.repartition(3), 300, seed=3).collect())
    assert len(got) == 300 and got == want


def test_split_temporal_keeps_null_seasons_in_train(spark):
    df = spark.createDataFrame([("a", 2020), ("b", 2021), ("c", None)], "game_id string, season int")
    rows = {r["game_id"]: r["split"] for r in SP.split_temporal(df).collect()}
    assert rows == {"a": "train", "b": "test", "c": "train"}


def test_split_by_seasons_needs_both_lists(spark):
    df = spark.createDataFrame([("a", 2020), ("b", 2021)], "game_id string, season int")
    with pytest.raises(ValueError):
        SP.split_by_seasons(df, [2020], None)
    both = SP.split_by_seasons(df, [2020, 2021], [2021])
    assert both.count() == 3
