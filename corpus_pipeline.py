"""Prepare a document table for training, stage by stage.

Texts without a recognisable language go, one document of each near-duplicate
group stays, credentials are blacked out, sources are mixed to their target
weights, and the result is packed into fixed-length token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.llm.language_id import keep_identified
from flowlens.llm.mixing import repeat_to_mix
from flowlens.llm.near_dedup import keep_one_per_group
from flowlens.llm.packing import pack, tokenize_pieces
from flowlens.llm.secret_scan import redact
from flowlens.llm.storage import written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be named."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group at most three fingerprint bits apart."""
    return keep_one_per_group(docs, shingle=3, max_bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Black out credentials; every document stays."""
    return redact(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that the sources reach their shares."""
    return repeat_to_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in the training sequences."""
    return pack(tokenize_pieces(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir``; each writes its table for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
