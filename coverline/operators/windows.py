"""Window building blocks that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task.
Play-level keys such as a placeholder passer id can hold a large share of all
rows, so the rolling means here are computed in two levels: all rows are cut into
ranges of about equal size along key and order, rows are windowed within their
range, each range contributes only its last ``W`` rows to a per-key window over
ranges, and the two are joined back.  Results equal a single window over ``key``.
The as-of lookup keeps only the newest rows of each day, so its
window over a key's days is bounded by the calendar as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverline.functions import mean_of_field
from coverline.session import materialize


def _last(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them when shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def previous_rows_mean(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    windows: Sequence[int],
    name: str = "{value}_L{w}",
) -> DataFrame:
    """Append, per row, the mean of each value over the previous ``w`` rows of its key.

    ``order`` must be a total order within a key.  The first row of a key gets NULL; fewer than
    ``w`` earlier rows give the mean of those that exist.  Rows with a NULL
    key are kept with NULL means and belong to no window.
    """
    if not windows or any(int(w) <= 0 for w in windows):
        raise ValueError(f"window sizes must be positive, got {list(windows)!r}")
    depth = max(windows)
    part = [key, "_range"]
    event = F.struct(*[F.col(v).cast("double").alias(v) for v in values])

    # Written once: the ranges are drawn from a sample, so a repeated task could cut them elsewhere.
    keyed = materialize(rows.where(F.col(key).isNotNull()).repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()))
    in_range = Window.partitionBy(*part).orderBy(*order)
    staged = keyed.withColumns(
        {
            "_prev_in_range": F.collect_list(event).over(in_range.rowsBetween(-depth, -1)),
            "_rn": F.row_number().over(in_range),
            "_n": F.count(F.lit(1)).over(Window.partitionBy(*part)),
        }
    )

    # Each range hands on only its last `depth` rows of a key, in order.
    tails = (
        staged.where(F.col("_rn") > F.col("_n") - depth)
        .groupBy(*part)
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_rn"), event.alias("e")))).alias("_tail"))
        .select(*part, F.transform("_tail", lambda x: x["e"]).alias("_tail"))
    )
    across = Window.partitionBy(key).orderBy("_range").rowsBetween(-depth, -1)
    history = tails.select(
        *part, _last(F.flatten(F.collect_list("_tail").over(across)), depth).alias("_history")
    )

    joined = staged.join(history, part, "left")
    empty = F.filter(F.col("_prev_in_range"), lambda x: F.lit(False))
    prev = F.concat(F.coalesce(F.col("_history"), empty), F.col("_prev_in_range"))
    lasts = {f"_prev_w{w}": _last(F.col("_prev"), int(w)) for w in windows}
    means = {name.format(value=v, w=w): mean_of_field(f"_prev_w{w}", v) for w in windows for v in values}
    result = (
        joined.withColumn("_prev", prev)
        .withColumns(lasts)
        .withColumns(means)
        .drop("_range", "_prev", "_prev_in_range", "_rn", "_n", "_history", *lasts)
    )
    unkeyed = rows.where(F.col(key).isNull()).withColumns({c: F.lit(None).cast("double") for c in means})
    return result.unionByName(unkeyed)


def latest_before(
    rows: DataFrame,
    asked: DataFrame,
    key: str,
    day: str,
    order: Sequence[str],
    values: Sequence[str],
    n: int,
    out: str,
) -> DataFrame:
    """For each distinct ``key`` and ``day`` of ``asked``: the key's top ``n`` rows by ``order`` among those of earlier days.

    ``out`` is an array of structs of the order and value columns, greatest
    first, empty when there is no earlier row.  ``order`` need not follow the
    days: a postponed game counts from the day it is played, at its place in
    the season.  Rows without a key or day count for nothing and get no answer.

    Only the top ``n`` rows of each key and day are windowed over the key.
    The running top ``n`` is a chain of running maxima: whatever loses against the
    first place competes for the second, and so on.
    """
    known = F.col(key).isNotNull() & F.col(day).isNotNull()
    item = F.struct(*[F.col(c) for c in (*order, *values)])
    newest = Window.partitionBy(key, day).orderBy(*[F.col(c).desc() for c in order])
    best = rows.where(known).withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= n).select(key, day, item.alias("_in0"))
    questions = asked.where(known).select(key, day).distinct().withColumn("_in0", F.lit(None).cast(best.schema["_in0"].dataType))
    # A question sorts before the rows of its own day, so those do not count.
    earlier = Window.partitionBy(key).orderBy(F.col(day), F.col("_in0").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    events = best.unionByName(questions)
    for i in range(n):
        coming, place = F.col(f"_in{i}"), F.col(f"_place{i}")
        events = events.withColumn(f"_place{i}", F.max(coming).over(earlier))
        events = events.withColumn(f"_in{i + 1}", F.when(coming.isNotNull() & place.isNotNull(), F.least(coming, place)))
    places = F.array_compact(F.array(*[F.col(f"_place{i}") for i in range(n)]))
    return events.where(F.col("_in0").isNull()).select(key, day, places.alias(out))
