"""From raw documents to packed training sequences.

Five stages, each stored as a table before the next one reads it: quality rules
drop bad documents, near-duplicates are reduced to one each, passages that occur
more than once are cut out, secrets are blanked, and what is left is tokenized
and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm import near_duplicates, packing, quality_rules, repeated_passages, secret_scan
from carestar.llm.text import stored


def with_text(documents: DataFrame, document: str, text: str) -> DataFrame:
    """Rows of a struct column with a new text, and ``n_chars``, where there is one, counted anew."""
    fields = documents.select(f"{document}.*").columns
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return documents.select(*[new.get(c, F.col(document)[c]).alias(c) for c in fields])


def reject_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by five-word shingles and a similarity of 0.8."""
    return near_duplicates.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their repeated passages of 35 words or more; those with nothing left go."""
    left = repeated_passages.remove_repeats(docs)
    changed = F.when(F.col("kept.n_removed") > 0, F.col("kept.text")).otherwise(F.col("document.text"))
    return with_text(left.where("kept.n_removed = 0 or kept.text <> ''").select("document", changed.alias("text")), "document", "text")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a marker."""
    return with_text(docs.select(F.struct("*").alias("document"), secret_scan.redacted("text").alias("text")), "document", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", reject_bad),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
