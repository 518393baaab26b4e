"""Connected components of a link table, kept in Spark from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` (the smallest id reachable) for every id in ``links(a, b)``.

    Every round each id takes the smallest label among its neighbours and then
    that label's own label, so labels travel twice as far each round.  Rounds
    end when the labels stop falling; only their sum reaches the driver.
    """
    ends = F.array("a", "b")
    pairs = materialize(links.select(F.explode(ends).alias("a"), ends.alias("ends")).select("a", F.explode("ends").alias("b")).distinct())
    labels = materialize(pairs.groupBy("a").agg(F.min("b").alias("label")))

    def total(df: DataFrame):
        return df.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]

    before = total(labels)
    while True:
        near = pairs.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("hop"))
        far = labels.select(F.col("a").alias("hop"), F.col("label").alias("beyond"))
        labels = materialize(near.join(far, "hop").select("a", F.least("hop", "beyond").alias("label")))
        after = total(labels)
        if after == before:
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))
        before = after
