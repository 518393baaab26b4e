"""Train/test splits, seeded sampling and positional pairing.

Exact-size random splits and positional pairing need a global row number.
``ordinal`` computes one without moving the table into a single task: rows
are range-partitioned on the sort key, numbered within each range, and
shifted by the sizes of the earlier ranges (a table with one row per range).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows are counted in this many ranges of a 64-bit hash, as a power of two, before a sample is cut.
PART_BITS = 14


def ordinal(df: DataFrame, order: Sequence[str | Column], name: str = "pos", ranges: int | None = None) -> DataFrame:
    """Append a 1-based position in ``order`` (which should be total) without a single-task sort.

    The range-partitioned table is checkpointed to the shared checkpoint
    folder, so recomputing a lost partition cannot move rows between ranges
    and shift the numbering.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).withColumn("_range", F.spark_partition_id())
    from coverline.session import shared_dir

    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*cols))
    numbered = ranged.withColumn("_local", local)
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )


def seeded_key(seed: int, cols: Sequence[str]) -> Column:
    """A seeded, partition-independent hash of the row's key columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def split_random(df: DataFrame, key: Sequence[str], frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly ``round(frac * n)`` rows get ``split = 'test'``, chosen by seed; the rest ``'train'``."""
    if not 0 < frac < 1:
        raise ValueError(f"frac must lie strictly between 0 and 1, got {frac}")
    total = df.select(F.count(F.lit(1))).scalar()
    k = F.round(total * F.lit(float(frac)))
    ranked = ordinal(df.withColumn("_h", seeded_key(seed, key)), ["_h", *key], name="_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") <= k, "test").otherwise("train")).drop("_h", "_pos")


def split_temporal(games: DataFrame, test_seasons: Sequence[int] | None = None) -> DataFrame:
    """``split = 'test'`` for the given seasons (default the greatest), else ``'train'`` (NULL seasons too)."""
    if test_seasons is None:
        is_test = F.col("season") == games.select(F.max("season")).scalar()
    else:
        is_test = F.col("season").isin([int(s) for s in test_seasons])
    return games.withColumn("split", F.when(F.coalesce(is_test, F.lit(False)), "test").otherwise("train"))


def split_by_seasons(
    games: DataFrame, train_seasons: Sequence[int] | None = None, test_seasons: Sequence[int] | None = None
) -> DataFrame:
    """Rows of listed seasons tagged train or test (a season in both lists appears twice).

    Give both lists or neither; neither means the greatest season against
    all others.  Unlisted seasons are dropped; an empty side is an error.
    """
    if (train_seasons is None) != (test_seasons is None):
        raise ValueError("give both train_seasons and test_seasons, or neither")
    if train_seasons is None:
        latest = games.select(F.max("season")).scalar()
        train = games.where(F.col("season") != latest)
        test = games.where(F.col("season") == latest)
    else:
        train = games.where(F.col("season").isin([int(s) for s in train_seasons]))
        test = games.where(F.col("season").isin([int(s) for s in test_seasons]))
    train, test = train.withColumn("split", F.lit("train")), test.withColumn("split", F.lit("test"))
    for side, part in (("train", train), ("test", test)):
        if part.isEmpty():
            raise ValueError(f"the {side} side of the split is empty")
    return train.unionByName(test)


def split_at_cutoff(games: DataFrame, key: Sequence[str], cutoff: int = 2024, seed: int = 42, test_frac: float = 0.15) -> DataFrame:
    """Train before the cutoff season, test on it; a seeded random split when the cutoff season is absent."""
    dated = games.where(F.col("season").isNotNull())
    if not dated.where(F.col("season") == cutoff).isEmpty():
        return dated.where(F.col("season") <= cutoff).withColumn(
            "split", F.when(F.col("season") == cutoff, "test").otherwise("train")
        )
    return split_random(dated, key, test_frac, seed)


def cap_rows(df: DataFrame, max_rows: int, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly ``max_rows`` rows when there are more; all rows otherwise.

    Rows are ranked by a seeded hash of their content; exact repeats stay
    separate rows.  Rows are first counted per range of the hash.  The ranges
    that fit as a whole are kept as they are, and only the range that crosses
    the limit is put in order, with a row id as the last sort key so that a group
    of exact repeats spreads over tasks.  Repeats are identical, so which of them
    are kept does not change the result.
    """
    if max_rows < 0:
        raise ValueError("max_rows must not be negative")
    hashed = df.withColumn("_h", seeded_key(seed, df.columns)).withColumn("_part", F.shiftright("_h", 64 - PART_BITS))
    # At most 2 ** PART_BITS rows, whatever the size of the table.
    counts = hashed.groupBy("_part").agg(F.count("*").alias("_n"))
    running = counts.withColumn("_before", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
    crossing = running.where((F.col("_before") <= max_rows) & (F.col("_before") + F.col("_n") > max_rows)).first()
    if crossing is None:
        return df
    whole = hashed.where(F.col("_part") < crossing["_part"]).select(*df.columns)
    cut = hashed.where(F.col("_part") == crossing["_part"]).withColumn("_row", F.monotonically_increasing_id())
    ranked = ordinal(cut, ["_h", *df.columns, "_row"], name="_pos")
    return whole.unionByName(ranked.where(F.col("_pos") <= max_rows - crossing["_before"]).select(*df.columns))


def zip_by_position(left: DataFrame, left_order: str, right: DataFrame, right_order: str) -> DataFrame:
    """Pair the i-th row of each side; the shorter side is padded with NULLs."""
    a = ordinal(left, [left_order], name="_pa")
    b = ordinal(right, [right_order], name="_pb")
    joined = a.join(b, a["_pa"] == b["_pb"], "full")
    return joined.select(F.coalesce("_pa", "_pb").alias("pos"), *[c for c in joined.columns if c not in ("_pa", "_pb")])


def preview(df: DataFrame, order: Sequence[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in key order with the table's row and column counts on every row."""
    rows = df.select(F.count(F.lit(1))).scalar()
    return df.orderBy(*order).limit(n).withColumns({"total_rows": rows, "total_columns": F.lit(len(df.columns))})
