"""The text operators applied to whole landed tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.llm import (decontamination, filter_audit, fingerprints, near_duplicates, personal_data, pieces, quality_model, repeated_text, secret_scan,
                           shards, toxicity, vector_codes, warc)
from coverline.llm.common import attach_to_groups, crc_of_id, read_table, stored
from coverline.session import scratch_path

#: A score from here on predicts label 1.
LABEL_AT = 0.3


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names, read once on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _with_label(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LABEL_AT).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copied or edited benchmark item: document, item, alignment score and word span."""
    return decontamination.contaminated_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in the documents: place, score and a digest of each value, so the report spreads none of them."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "start", "end", "score", F.sha2("value", 256).alias("value_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    coded = pieces.encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training."""
    docs, held_out = read_table(spark, data_dir, "documents"), crc_of_id() % 4 == 2
    weights = toxicity.train(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return _with_label(toxicity.score(docs.select("doc_id", "text"), weights), held_out)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen randomly ordered shards whose row counts differ by one at most."""
    placed = shards.shuffle_into_shards(read_table(spark, data_dir, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness to each other and to the next document."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles are at least 80% the same."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    docs, held_out = read_table(spark, data_dir, "documents"), crc_of_id() % 5 == 0
    model = quality_model.train(docs, read_table(spark, data_dir, "labels"), ~held_out)
    return _with_label(quality_model.score(docs.select("doc_id", "text"), model), held_out)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data per document; offsets count code points."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in personal_data.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("strict_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five cleaning filters remove from each source of the documents, in all 120 orders, step by step."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of the embeddings, with the error of each code and of all vectors with its label."""
    vectors = vector_codes.whole_vectors(read_table(spark, data_dir, "embeddings"), "embedding", 8, ["label"])
    codes, books = vector_codes.compress_vectors(vectors)
    codes = stored(codes, "codes")
    per_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("members"))
    code = F.lower(F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0"))))
    return attach_to_groups(codes, per_label, "label", "members", codes.count()).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size and digest, and the page that equal ones refer to."""
    folder = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
