"""Model inputs: column selection, labels and the encoded feature layout.

One fitted ``PipelineModel`` holds the whole encoding (gap filling, one-hot
categories, assembly), so training and scoring always build the same vector.
Category vocabularies come from the training rows; an unseen or missing
category encodes as all zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverline.operators.games import COVER_LABELS

# Columns never used as numeric inputs: identifiers, scores and label-derived names.
EXCLUDED_NAMES = (
    "ats_result", "home_cover_binary", "home_cover_push_half", "home_margin_vs_spread", "home_score", "away_score",
)
EXCLUDED_PREFIXES = ("game_id", "gameday", "gametime", "provider_used", "fav_team_close")
# Columns known only after the game: the final margin and total, overtime, same-game passer
# statistics, and the season's head-to-head and referee totals, which include the game itself.
POSTGAME_COLUMNS = (
    "result", "total", "overtime", "home_qb_epa_per_play", "away_qb_epa_per_play", "home_dropbacks", "away_dropbacks",
    "home_low_sample", "away_low_sample",
    "games_played", "wins", "losses", "ats_wins", "ats_losses", "avg_margin", "avg_ats_margin",
    "ref_games", "ref_penalties", "ref_penalty_yards", "ref_home_bias", "ref_ats_impact",
)
# Text columns used as one-hot categories when present, in layout order.
CATEGORICAL_COLUMNS = ("home_team", "away_team", "weekday", "stadium_roof_effective", "stadium_surface")
# Categories compared after trimming and upper-casing.
CODE_CATEGORIES = ("home_team", "away_team")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

LABEL_INDEX = {label: i for i, label in enumerate(COVER_LABELS)}


@dataclass(frozen=True)
class FeatureRoles:
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def select_features(df: DataFrame, allow_postgame: bool = False) -> FeatureRoles:
    """Numeric inputs by type and name, and the categorical columns that exist."""
    numeric = []
    for field in df.schema.fields:
        name = field.name
        if not isinstance(field.dataType, NUMERIC_TYPES):
            continue
        if name in EXCLUDED_NAMES or any(name.startswith(p) for p in EXCLUDED_PREFIXES):
            continue
        if not allow_postgame and name in POSTGAME_COLUMNS:
            continue
        if name == "label":
            continue
        numeric.append(name)
    categorical = [c for c in CATEGORICAL_COLUMNS if c in df.columns]
    return FeatureRoles(tuple(numeric), tuple(categorical))


def roles_frame(spark, roles: FeatureRoles) -> DataFrame:
    rows = [(c, "numeric") for c in roles.numeric] + [(c, "categorical") for c in roles.categorical]
    return spark.createDataFrame(rows, "feature string, role string")


def encode_labels(df: DataFrame, column: str = "ats_result") -> DataFrame:
    """``label``: away_cover 0, push 1, home_cover 2; rows with any other label are dropped."""
    mapping = F.create_map(*[x for k, v in LABEL_INDEX.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("label", mapping[F.col(column)]).where(F.col("label").isNotNull())


def _prep_sql(roles: FeatureRoles) -> str:
    fills = [f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), 0D), 0D) AS `_n_{c}`" for c in roles.numeric]
    cats = []
    for c in roles.categorical:
        expr = f"upper(regexp_replace(`{c}`, '^\\\\s+|\\\\s+$', ''))" if c in CODE_CATEGORIES else f"`{c}`"
        cats.append(f"{expr} AS `_c_{c}`")
    return "SELECT *, " + ", ".join(fills + cats) + " FROM __THIS__"


def feature_pipeline(roles: FeatureRoles, output: str = "features") -> Pipeline:
    """Fill numeric gaps with 0, index and one-hot the categories (sorted vocabulary), assemble."""
    stages = [SQLTransformer(statement=_prep_sql(roles))]
    encoded = []
    for c in roles.categorical:
        stages.append(
            StringIndexer(inputCol=f"_c_{c}", outputCol=f"_i_{c}", stringOrderType="alphabetAsc", handleInvalid="keep")
        )
        # The indexer puts unseen and missing values in one extra last slot, which dropLast removes.
        stages.append(OneHotEncoder(inputCol=f"_i_{c}", outputCol=f"_o_{c}", dropLast=True))
        encoded.append(f"_o_{c}")
    stages.append(VectorAssembler(inputCols=encoded + [f"_n_{c}" for c in roles.numeric], outputCol=output, handleInvalid="keep"))
    return Pipeline(stages=stages)


def layout(model: PipelineModel, roles: FeatureRoles) -> list[tuple[str, str]]:
    """Encoded feature names and roles in vector order: one-hot slots, then numerics."""
    vocab = {}
    for stage in model.stages:
        if hasattr(stage, "labelsArray") and stage.getInputCol().startswith("_c_"):
            vocab[stage.getInputCol()[3:]] = list(stage.labelsArray[0])
    out = []
    for c in roles.categorical:
        out += [(f"{c}_{v}", "categorical") for v in vocab.get(c, [])]
    out += [(c, "numeric") for c in roles.numeric]
    return out


def layout_frame(spark, names: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame([(i, n, r) for i, (n, r) in enumerate(names)], "position int, feature string, role string")


def features_array(df: DataFrame, column: str = "features") -> DataFrame:
    """The assembled vector as an array of doubles."""
    return df.withColumn(column, vector_to_array(F.col(column)))
