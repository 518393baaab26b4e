"""Model queries and the training job: features, labels, fits, scores, metrics and bundles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.ml import bundle as B
from coverline.ml import features as FE
from coverline.ml import metrics as MT
from coverline.ml import models as MD
from coverline.operators import games as G
from coverline.operators import plays as P
from coverline.operators import slate as SL
from coverline.operators import splits as SP
from coverline.operators.enrich import keep_first
from coverline.plans.common import GAMES_CTE, feed, games
from coverline.plans.features_job import FORM_WINDOWS, build_features
from coverline.session import materialize, scratch_path


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games as landed (every feed column but the raw date), labelled."""
    cols = [c for c in G.GAME_COLUMNS if c != "game_id"]
    return G.label_cover(games(spark, data_dir, cols))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input columns and their roles for the game table."""
    roles = FE.select_features(_games(spark, data_dir))
    return FE.roles_frame(spark, roles)


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison feature set: numeric game columns other than ids, scores, season and week, gaps as 0."""
    g = games(spark, data_dir, ["spread_line", "home_spread_close", "total_line", "home_moneyline", "away_moneyline", "temp", "wind"])
    cols = ["spread_line", "home_spread_close", "total_line", "home_moneyline", "away_moneyline", "temp", "wind"]
    return g.select("game_id", *[F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)).alias(c) for c in cols])


NUMERIC_FEATURES_SQL = f"""WITH {GAMES_CTE}
SELECT game_id, {", ".join(f"coalesce({c}, 0.0) AS {c}" for c in ("spread_line", "home_spread_close", "total_line", "home_moneyline", "away_moneyline", "temp", "wind"))}
FROM games"""

COMPARISON_NUMERIC = ("spread_line", "home_spread_close", "total_line", "home_moneyline", "away_moneyline", "temp", "wind")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover labels numbered away 0, push 1, home 2; unlabelled games dropped."""
    return FE.encode_labels(_games(spark, data_dir)).select("game_id", "ats_result", "label")


ENCODE_LABELS_SQL = f"""WITH {GAMES_CTE},
l AS (SELECT game_id, CASE WHEN home_score - away_score > spread_line THEN 'home_cover'
                            WHEN home_score - away_score = spread_line THEN 'push'
                            WHEN home_score - away_score < spread_line THEN 'away_cover' END AS ats_result FROM games)
SELECT game_id, ats_result, CASE ats_result WHEN 'away_cover' THEN 0 WHEN 'push' THEN 1 ELSE 2 END AS label
FROM l WHERE ats_result IS NOT NULL"""


def _train_rows(g: DataFrame) -> DataFrame:
    """Labelled games on the training side of the default temporal split (not the greatest season)."""
    return FE.encode_labels(SP.split_temporal(g).where(F.col("split") == "train"))


def _fitted_encoder(spark: SparkSession, data_dir: str):
    g = _games(spark, data_dir)
    roles = FE.select_features(g)
    encoder = FE.feature_pipeline(roles).fit(_train_rows(g))
    return g, roles, encoder


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded feature layout learned from training rows: one-hot slots in sorted order, then numerics."""
    _, roles, encoder = _fitted_encoder(spark, data_dir)
    return FE.layout_frame(spark, FE.layout(encoder, roles)).select("position", "feature")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training layout's feature vector for every game, played or not."""
    g, _, encoder = _fitted_encoder(spark, data_dir)
    return FE.features_array(encoder.transform(g)).select("game_id", "features")


@dataclass
class Fitted:
    model: MD.CoverModel
    roles: FE.FeatureRoles
    order: list[tuple[str, str]]
    test: DataFrame


def fit_boosted_on_games(spark: SparkSession, data_dir: str, settings: MD.BoostSettings) -> Fitted:
    """Boosted trees on the game table: train side of the temporal split, labelled test side held out."""
    g = _games(spark, data_dir)
    roles = FE.select_features(g)
    split = SP.split_temporal(g)
    train = FE.encode_labels(split.where(F.col("split") == "train"))
    test = split.where((F.col("split") == "test") & F.col("ats_result").isNotNull())
    model = MD.fit_boosted(train, FE.feature_pipeline(roles), settings)
    return Fitted(model, roles, FE.layout(model.pipeline, roles), test)


def train_boosted(spark: SparkSession, data_dir: str, settings: MD.BoostSettings = MD.BoostSettings()) -> DataFrame:
    """Three-class boosted trees; class probabilities and predicted label for held-out labelled games."""
    fitted = fit_boosted_on_games(spark, data_dir, settings)
    return MD.score(fitted.model, fitted.test).select("game_id", *MD.PROB_COLUMNS, "pred_label")


def _comparison_split(spark: SparkSession, data_dir: str, cutoff: int = 2024, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    g = G.label_cover(games(spark, data_dir, ["season", "home_score", "away_score", *COMPARISON_NUMERIC]))
    split = SP.split_at_cutoff(g, ["game_id"], cutoff, seed)
    train = FE.encode_labels(split.where(F.col("split") == "train"))
    test = FE.encode_labels(split.where(F.col("split") == "test"))
    return train, test


COMPARISON_ROLES = FE.FeatureRoles(COMPARISON_NUMERIC, ())


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, seed 42) on the comparison features; held-out probabilities."""
    train, test = _comparison_split(spark, data_dir)
    model = MD.fit_forest(train, FE.feature_pipeline(COMPARISON_ROLES))
    return MD.score(model, test).select("game_id", *MD.PROB_COLUMNS, "pred_label")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression (L2 strength 1) on the comparison features; held-out probabilities."""
    train, test = _comparison_split(spark, data_dir)
    model = MD.fit_logistic(train, FE.feature_pipeline(COMPARISON_ROLES))
    return MD.score(model, test).select("game_id", *MD.PROB_COLUMNS, "pred_label")


# The two boosted settings compared: many shallow-rate trees, and fewer-leaf trees at a lower rate.
COMPARED_BOOSTING = {
    "boosted_depth6": MD.BoostSettings(rounds=100, learning_rate=0.3, max_depth=6, row_sample=1.0, column_sample=1.0),
    "boosted_leaves31": MD.BoostSettings(rounds=100, learning_rate=0.1, max_depth=4, row_sample=1.0, column_sample=1.0),
}


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of two boosted settings, the forest and the logistic model on one split."""
    train, test = _comparison_split(spark, data_dir)
    encoder = FE.feature_pipeline(COMPARISON_ROLES)
    fits = {name: (lambda s=s: MD.fit_boosted(train, encoder, s)) for name, s in COMPARED_BOOSTING.items()}
    fits["forest"] = lambda: MD.fit_forest(train, encoder)
    fits["logistic"] = lambda: MD.fit_logistic(train, encoder)
    # The four models are independent; fitting them side by side overlaps their job scheduling.
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        models = {name: f.result() for name, f in futures.items()}
    parts = [
        MT.accuracy_and_log_loss(MD.score(m, test).withColumn("model", F.lit(name)), ["model"]) for name, m in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", F.col("n_test").cast("long"), "accuracy", "log_loss")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.label_cover(games(spark, data_dir, ["season", "home_score", "away_score", "spread_line"]))


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each outside prediction source against the actual cover label."""
    pairs = MT.source_pairs(feed(spark, data_dir, "model_predictions"), _labels(spark, data_dir))
    return MT.source_accuracy(pairs)


LABELS_CTE = f"""{GAMES_CTE},
lab AS (SELECT game_id, season, CASE WHEN home_score - away_score > spread_line THEN 'home_cover'
                                    WHEN home_score - away_score = spread_line THEN 'push'
                                    WHEN home_score - away_score < spread_line THEN 'away_cover' END AS actual FROM games),
pairs AS (SELECT p.source, p.game_id, l.season, l.actual, p.pred AS predicted FROM model_predictions p JOIN lab l ON p.game_id = l.game_id
          WHERE l.actual IS NOT NULL AND p.pred IS NOT NULL)"""

EVALUATE_PREDICTIONS_SQL = f"""WITH {LABELS_CTE}
SELECT source, count(*) AS n, count(*) FILTER (WHERE predicted = actual) AS correct,
       (count(*) FILTER (WHERE predicted = actual))::DOUBLE / count(*) AS accuracy, count(DISTINCT season) AS seasons
FROM pairs GROUP BY source"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outside source, counts of actual by predicted cover label, zeros included."""
    pairs = MT.source_pairs(feed(spark, data_dir, "model_predictions"), _labels(spark, data_dir))
    return MT.confusion_matrix(pairs).select("source", "actual", "predicted", "count")


CONFUSION_MATRIX_SQL = f"""WITH {LABELS_CTE},
labels AS (SELECT DISTINCT source, actual AS label FROM pairs UNION SELECT DISTINCT source, predicted FROM pairs),
c AS (SELECT source, actual, predicted, count(*) AS n FROM pairs GROUP BY ALL)
SELECT a.source, a.label AS actual, b.label AS predicted, coalesce(c.n, 0) AS count
FROM labels a JOIN labels b ON a.source = b.source
LEFT JOIN c ON c.source = a.source AND c.actual = a.label AND c.predicted = b.label"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outside source: precision, recall, F1 and support per label, with macro and weighted means."""
    pairs = MT.source_pairs(feed(spark, data_dir, "model_predictions"), _labels(spark, data_dir))
    return MT.class_report(MT.confusion_matrix(pairs)).select("source", "label", "precision", "recall", "f1", "support")


CLASS_REPORT_SQL = f"""WITH {LABELS_CTE},
sup AS (SELECT source, actual AS label, count(*) AS support FROM pairs GROUP BY ALL),
prd AS (SELECT source, predicted AS label, count(*) AS pn FROM pairs GROUP BY ALL),
hit AS (SELECT source, actual AS label, count(*) AS h FROM pairs WHERE actual = predicted GROUP BY ALL),
per AS (SELECT s.source, s.label, coalesce(h.h::DOUBLE / nullif(p.pn, 0), 0.0) AS precision,
               coalesce(h.h::DOUBLE / nullif(s.support, 0), 0.0) AS recall, s.support
        FROM sup s LEFT JOIN prd p ON s.source = p.source AND s.label = p.label
                   LEFT JOIN hit h ON s.source = h.source AND s.label = h.label),
per2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM per)
SELECT source, label, precision, recall, f1, support FROM per2
UNION ALL SELECT source, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per2 GROUP BY source
UNION ALL SELECT source, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM per2 GROUP BY source"""


def feature_importance(spark: SparkSession, data_dir: str, settings: MD.BoostSettings = MD.BoostSettings()) -> DataFrame:
    """Importance of each encoded feature in the fitted boosted model, largest first (ties by position)."""
    fitted = fit_boosted_on_games(spark, data_dir, settings)
    return importance_frame(spark, fitted.model, fitted.order)


def importance_frame(spark: SparkSession, model: MD.CoverModel, order: Sequence[tuple[str, str]]) -> DataFrame:
    gains = MD.feature_gains(model)
    rows = [(i, name, float(gains[i]) if i < len(gains) else 0.0) for i, (name, _) in enumerate(order)]
    df = spark.createDataFrame(rows, "position int, feature string, gain double")
    return df.orderBy(F.col("gain").desc(), "position").select("feature", "gain")


def feature_table(spark: SparkSession, data_dir: str, built: DataFrame | None = None, merged: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The feature job's table, or one it has ``built`` before, as models see it: one row per game, played or not.

    The job's form is that of the passer who played most of the game itself.  Models get
    the form known before the game instead, of the passer of the team's last one, so that no input
    depends on the game's own plays and played games look like those to come.  ``merged``
    holds game feed and plays that take the place of those in ``data_dir``.
    """
    given = merged or {}
    table = build_features(spark, data_dir, merged=given)[0] if built is None else built
    # Repeated rating keys can repeat a game; models see one row per game (a fixed pick of the repeats).
    order = ["home_dvoa", "home_epa_per_play", "away_dvoa", "away_epa_per_play"]
    rows = materialize(keep_first(table, "game_id", order).select(*table.columns))
    schedules, plays = (given[name] if name in given else feed(spark, data_dir, name) for name in ("schedules", "plays"))
    primary = materialize(P.primary_passer(P.passer_game_stats(P.prepare_plays(plays))))
    form = SL.pregame_form(G.conform_games(schedules, ["game_date"]), primary, rows, FORM_WINDOWS)
    return rows.drop(*[c for c in form.columns if c != "game_id"]).join(form, "game_id", "left").select(*table.columns)


def train_cover_model(
    spark: SparkSession,
    data_dir: str,
    train_seasons: Sequence[int] | None = None,
    test_seasons: Sequence[int] | None = None,
    max_rows: int | None = None,
    seed: int = 42,
    settings: MD.BoostSettings = MD.BoostSettings(),
    target: str | None = None,
) -> DataFrame:
    """The training job: label, split by season, encode the feature table, fit boosted trees, score the hold-out,
    write metrics, feature importance, the model bundle and hold-out predictions, and return the hold-out rows."""
    out = target or scratch_path(spark, "cover-model")
    return fit_cover_model(spark, data_dir, out, settings, train_seasons, test_seasons, max_rows, seed).test


def fit_cover_model(
    spark: SparkSession,
    data_dir: str,
    out: str,
    settings: MD.BoostSettings = MD.BoostSettings(),
    train_seasons: Sequence[int] | None = None,
    test_seasons: Sequence[int] | None = None,
    max_rows: int | None = None,
    seed: int = 42,
    built: DataFrame | None = None,
    merged: Mapping[str, DataFrame] | None = None,
) -> Fitted:
    """The work of :func:`train_cover_model`, returning the fitted model as well; everything written is under ``out``.

    ``built`` is a stored table of the feature job, used instead of building it anew, and
    ``merged`` holds game feed and plays that take the place of those in ``data_dir``.
    """
    # The feature table is read many times (split checks, vocabularies, fits, scoring), so it is written once.
    feature_table(spark, data_dir, built, merged).write.mode("overwrite").parquet(f"{out}/feature_table")
    table = FE.encode_labels(spark.read.parquet(f"{out}/feature_table"))
    split = SP.split_by_seasons(table, train_seasons, test_seasons)
    train = split.where(F.col("split") == "train")
    if max_rows is not None:
        train = SP.cap_rows(train, max_rows, seed)
    test = split.where(F.col("split") == "test")
    roles = FE.select_features(table.drop("label", "split"))
    model = MD.fit_boosted(train, FE.feature_pipeline(roles), settings)
    order = FE.layout(model.pipeline, roles)
    holdout = MD.score(model, test).select(
        "game_id", "season", "week", "home_team", "away_team", "ats_result", "pred_label", *MD.PROB_COLUMNS
    )
    holdout.write.mode("overwrite").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    quality = MT.accuracy_and_log_loss(stored).collect()[0].asDict()
    pairs = stored.select(F.lit("boosted").alias("source"), F.col("ats_result").alias("actual"), F.col("pred_label").alias("predicted"))
    confusion = MT.confusion_matrix(pairs).select("source", "actual", "predicted", "count")
    confusion.write.mode("overwrite").parquet(f"{out}/confusion_matrix")
    MT.class_report(spark.read.parquet(f"{out}/confusion_matrix")).write.mode("overwrite").parquet(f"{out}/class_report")
    importance_frame(spark, model, order).write.mode("overwrite").parquet(f"{out}/feature_importance")
    metrics = {
        "accuracy": quality["accuracy"], "log_loss": quality["log_loss"], "n_test": quality["n_test"],
        "n_features": len(order), "rounds": settings.rounds,
    }
    B.save_bundle(spark, model, roles, order, metrics, f"{out}/bundle")
    return Fitted(model, roles, order, stored)


def model_bundle(
    spark: SparkSession, data_dir: str, target: str | None = None, settings: MD.BoostSettings = MD.BoostSettings()
) -> DataFrame:
    """Train, save the bundle, reload it, check it scores every game identically, and return its feature table."""
    out = target or scratch_path(spark, "cover-model")
    fitted = fit_cover_model(spark, data_dir, out, settings)
    model, _, order, _ = B.load_bundle(spark, f"{out}/bundle")
    every_game = spark.read.parquet(f"{out}/feature_table")
    before, again = MD.score(fitted.model, every_game), MD.score(model, every_game)
    diff = before.join(again.select("game_id", *[F.col(c).alias(f"_r_{c}") for c in MD.PROB_COLUMNS]), "game_id", "left")
    mismatched = diff.where(" OR ".join(f"NOT ({c} <=> _r_{c})" for c in MD.PROB_COLUMNS))
    if not mismatched.isEmpty():
        raise AssertionError("the reloaded model does not reproduce the fitted model's scores")
    return FE.layout_frame(spark, order)


def score_games(
    spark: SparkSession, data_dir: str, target: str | None = None, settings: MD.BoostSettings = MD.BoostSettings()
) -> DataFrame:
    """Apply the trained cover model to every game, played or not: class probabilities and predicted label."""
    out = target or scratch_path(spark, "cover-model")
    fitted = fit_cover_model(spark, data_dir, out, settings)
    return MD.score(fitted.model, spark.read.parquet(f"{out}/feature_table")).select("game_id", *MD.PROB_COLUMNS, "pred_label")
