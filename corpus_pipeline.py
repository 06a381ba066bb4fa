"""Prepare a corpus for training: identify languages, drop near-duplicates, mask secrets, mix sources, encode.

Each stage takes the session, the documents its predecessor kept and the folder of the project's
tables. `run` writes every stage's result to the shared folder before the next one starts, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import language, mixing, near_texts, pieces, secret_scan
from flowlens.llm.common import saved
from flowlens.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold no language: those without text or without a letter."""
    return language.keep_identified(docs, language.fit_on(docs, F.lit(True)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_texts.keep_one(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask live-looking secrets; every document stays."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources meet their target weights; a document may be taken up to three times."""
    return mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document: packed piece ids and their number."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = docs.select("doc_id", "source", pieces.encode(F.col("text"), model).alias("ids"))
    return coded.withColumn("n_pieces", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
