"""Prepares the landed documents for language-model training, stage by stage.

Every stage reads the documents its predecessor kept from a stored table, so a
lost executor costs one stage at most.  A new run starts from the documents.  All stages but the last return
the columns of ``documents``; the last returns the encoded documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.llm import decontamination, near_duplicates, personal_data, pieces, quality_model
from coverline.llm.common import free_name, read_table, stored
from coverline.llm.queries import LABEL_AT, piece_model


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality_model.train(docs, read_table(spark, data_dir, "labels"), F.lit(True))
    score = free_name(docs, "score")
    return quality_model.score(docs, model, score).where(F.col(score) >= LABEL_AT).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with at least 80% of its five-word shingles in common."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    ids, decoded = free_name(docs, "ids"), free_name(docs, "decoded")
    return pieces.encode_texts(docs, piece_model(), ids, decoded).drop(decoded)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
