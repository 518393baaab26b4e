"""Shuffle a document table into shards of equal row counts with a two-pass external shuffle.

The first pass numbers the rows and writes them out.  The second scatters them by
a seeded hash of that number into buckets small enough for a task's memory; each
bucket is put in random order by ``shuffle``, Spark's Fisher-Yates permutation.
The buckets in a row form one random sequence, which is cut into the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverline.llm.common import free_name, stored

#: Text held by one bucket on average; a task keeps a few copies of one bucket at a time.
BUCKET_BYTES = 16 * 2**20


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 17, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add to every row its shard (0 to ``n_shards`` - 1) and its place there (``slot``, gapless from 0).

    Shard sizes differ by one row at most.  Every row counts, repeated ones and those
    with NULLs too.  The same stored table and seed give the same order.  Columns of
    the documents that are named like the new ones give way to them.
    """
    docs = docs.drop(shard, slot)
    number, size = free_name(docs, "row_number"), free_name(docs, "row_bytes")
    rows = stored(docs.withColumns({number: F.monotonically_increasing_id(), size: F.octet_length(F.coalesce("text", F.lit(""))) + 1}), "rows")
    total, count = rows.agg(F.coalesce(F.sum(size), F.lit(0)), F.count("*")).first()
    n_buckets = max(n_shards, total // BUCKET_BYTES + 1)

    bucket = F.pmod(F.xxhash64(F.lit(seed), number), F.lit(n_buckets)).alias("bucket")
    counts = rows.select(bucket).groupBy("bucket").count()
    # One row per bucket: their running total runs in one task.
    before = counts.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("before"))
    gathered = rows.select(bucket, F.struct(number, *docs.columns).alias("row")).groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    # Sorted buckets of sorted rows: a repeated task draws the same permutations.
    ordered = gathered.join(before, "bucket").sortWithinPartitions("bucket")
    dealt = ordered.select("before", F.posexplode(F.shuffle("rows", seed)).alias("at", "row"))

    place = F.col("before") + F.col("at")
    home = F.expr(f"cast(((before + at) * {n_shards} + {n_shards - 1}) div {max(count, 1)} as int)")
    placed = dealt.select("row", place.alias("place"), home.alias("home"))
    start = F.expr(f"(home * {count}L) div {n_shards}")
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns], F.col("home").alias(shard), (F.col("place") - start).alias(slot))


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 17) -> None:
    """Write the shuffled documents as Parquet, one folder per shard."""
    shuffle_into_shards(docs, n_shards, seed).write.partitionBy("shard").parquet(path)
