"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several plans read to the shared folder, and read it back.

    The files cut the lineage: a lost executor costs a re-read, not a
    recomputation, and row numbers given out before the write stay as they are.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_of_id(column: str = "doc_id") -> Column:
    """CRC-32 of an id written as text, the value that hold-out folds are cut by."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def training_rows(labels: DataFrame, label: str, in_training: Column, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled ids (``doc_id``, ``y``), chosen by a hash of the id.

    Ids that are NULL or carry no 0/1 label are left out; an id labelled twice counts once.
    """
    return (
        labels.where(in_training & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def matches_in(text: Column, pattern: str, around: int = 24) -> Column:
    """Left-to-right matches as (start, end, value, before, after), from the matches and the gaps between them.

    Offsets count code points; ``before`` and ``after`` hold up to ``around`` characters, not reaching past a neighbouring match.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    kind = "array<struct<start:int,end:int,value:string,before:string,after:string>>"

    def add(state: Column, i: Column) -> Column:
        gap, value = state["gaps"][i], state["found"][i]
        start = state["at"] + F.char_length(gap)
        end = start + F.char_length(value)
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), F.right(gap, F.lit(around)).alias("before"),
                        F.left(state["gaps"][i + 1], F.lit(around)).alias("after"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"), state["found"].alias("found"), state["gaps"].alias("gaps"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"), found.alias("found"), gaps.alias("gaps"))
    steps = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, add, lambda state: state["spans"])


#: Groups with at least one row in this many are crowded; there can be no more crowded groups than this.
CROWDED = 1000


def attach_to_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left-join what ``groups`` knows of each ``key`` to all rows of that key; NULL is a key like any other.

    ``groups`` has one row per key with its number of rows in ``size``, out of ``total``.
    Keys that hold a thousandth of all rows or more, a thousand at most, are
    broadcast, so that no task gets a crowded group; all others are shuffled.
    """
    own = free_name(rows, f"{key}_of_group")
    known = groups.withColumnRenamed(key, own)
    is_crowded = F.col(size) * CROWDED >= total
    crowded, others = F.broadcast(known.where(is_crowded)), known.where(~is_crowded)
    same = F.col(key).eqNullSafe(F.col(own))
    return rows.join(crowded, same).unionByName(rows.join(crowded, same, "left_anti").join(others, same, "left")).drop(own)
