"""Jobs over a stored ``documents`` table: each applies one operator to every row."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import (fill_in_middle, fingerprints, language_model, license_scan, near_duplicates, packing, personal_data,
                          quality_model, quality_rules, repeated_passages, secret_scan, spans, token_alignment, word_table_bpe)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")


def quality_ledger_job(spark: SparkSession, location: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = quality_rules.ledger(read_documents(spark, location))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.PROSE_POLICY).alias("kept"), "failures")


def token_round_trip_job(spark: SparkSession, location: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = word_table_bpe.decode(word_table_bpe.encode(read_documents(spark, location), path), path)
    return tokens.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences_job(spark: SparkSession, location: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of every document, packed into sequences of 2048 tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_documents(spark, location), path)


def secrets_job(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: counts and digest of known patterns, and all spans."""
    return spans.digest(secret_scan.find_secrets(read_documents(spark, location)), secret_scan.BASE_KINDS)


def personal_data_job(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts and digest of plain forms, and all spans."""
    return spans.digest(personal_data.find_personal_data(read_documents(spark, location)), personal_data.KINDS)


def licenses_job(spark: SparkSession, location: str) -> DataFrame:
    """Licenses that every document states, with their spans."""
    found = license_scan.find_licenses(read_documents(spark, location))
    return found.select("doc_id", F.size("spans").cast("long").alias("n_licenses"),
                        F.array_distinct("spans.kind").alias("licenses"), spans.listed(False).alias("spans"))


def edited_fingerprints_job(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's second half is replaced by as much of the next document.
    """
    def compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following, strict=True)]
        own, changed, after = map(fingerprints.fingerprints, (texts, edited, following))
        return pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": pa.array(hashlib.sha256(t.encode()).hexdigest() for t in edited),
            "fingerprint": pa.array(map(fingerprints.as_text, own)),
            "edited_fingerprint": pa.array(map(fingerprints.as_text, changed)),
            "near_edited": pa.array(map(fingerprints.likeness, own, changed), pa.float64()),
            "near_next": pa.array(map(fingerprints.likeness, own, after), pa.float64())})

    return fingerprints.with_next(read_documents(spark, location), compare,
                                  "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")


def quality_scores_job(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, location)
    labels = spark.read.parquet(f"{location}/labels.parquet").where(~held_out)
    model = quality_model.train(documents, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    return quality_model.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates_job(spark: SparkSession, location: str) -> DataFrame:
    """Group of near-duplicates of every document, by two-word shingles; the smallest id of a group is kept."""
    groups = near_duplicates.near_duplicates(read_documents(spark, location), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages_job(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every document without the 35-word windows that occur more than once."""
    return repeated_passages.remove_repeats(read_documents(spark, location)).select(
        "document.doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def fill_in_middle_job(spark: SparkSession, location: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the output and of the text restored from it."""
    examples = fill_in_middle.transform(read_documents(spark, location))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                           fill_in_middle.restored()["sha256"].alias("restored_sha256"))


def aligned_tokens_job(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary meet in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_documents(spark, location), os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model"))


def language_model_job(spark: SparkSession, location: str) -> DataFrame:
    """Probability of every document under a language model learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = language_model.score_texts(read_documents(spark, location), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
