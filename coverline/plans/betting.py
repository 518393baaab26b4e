"""Queries on the returns of betting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverline.operators import betting as B
from coverline.plans.common import feed
from coverline.plans.games import label_cover
from coverline.plans.models import LABELS_CTE


def settle_predictions(spark: SparkSession, data_dir: str, stake: int = 110, gain: int = 100) -> DataFrame:
    """What betting on each outside source would have returned per season, with its worst losing run."""
    return B.settle_predictions(feed(spark, data_dir, "model_predictions"), label_cover(spark, data_dir), stake, gain)


SETTLE_PREDICTIONS_SQL = f"""WITH {LABELS_CTE},
b AS (SELECT p.source, g.season, g.week, g.game_id, CASE WHEN l.actual = 'push' THEN 0 WHEN l.actual = p.pred THEN 100 ELSE -110 END AS r
      FROM model_predictions p JOIN lab l ON p.game_id = l.game_id JOIN games g ON g.game_id = l.game_id
      WHERE l.actual IS NOT NULL AND p.pred IN ('home_cover', 'away_cover')),
t AS (SELECT *, sum(r) OVER (PARTITION BY source, season ORDER BY week, game_id) AS total FROM b),
f AS (SELECT *, greatest(0, max(total) OVER (PARTITION BY source, season ORDER BY week, game_id)) - total AS fall FROM t)
SELECT source, season, count(*), count(*) FILTER (r > 0), count(*) FILTER (r = 0), count(*) FILTER (r < 0), sum(r)::BIGINT,
       sum(r)::DOUBLE / (110 * count(*)), max(fall)::BIGINT
FROM f GROUP BY source, season"""
