"""Corpus jobs over the project's tables: each takes the session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import fingerprints, hard_negatives, language, lexical_search, mixing, near_texts, near_vectors, pieces, repeats, secret_scan, text_probability, token_shards
from flowlens.llm.common import saved
from flowlens.session import fresh_dir
from flowlens.sources.tables import read_table

END_ID = 2


def corpus_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token shards and list, from the files, where each document's ids start."""
    path = fresh_dir(spark, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_shards.write_shards(read_table(spark, folder, "documents"), path, tokenizer, END_ID)
    stored = token_shards.read_documents(spark, path)
    return stored.select(F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")


def corpus_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and how many look live."""
    docs = secret_scan.scan(read_table(spark, folder, "documents"), "found", keep=["doc_id"])
    return docs.select(
        "doc_id", "found.n_assign", "found.n_access", "found.n_hex", "found.base_sha256",
        secret_scan.span_list("found.secrets").alias("spans"),
        F.coalesce(F.size(F.filter("found.secrets", lambda s: s["live"])), F.lit(0)).cast("long").alias("n_live"),
    )


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents, by id, is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_on(docs, ~held_out)
    named = language.identify(docs.select("doc_id", "text"), model, "found")
    return named.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources at fixed weights takes."""
    docs = read_table(spark, folder, "documents")
    sized = saved(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    sizes, wanted = mixing.source_targets(sized)
    mixed = mixing.mix(sized.withColumn("member_of", F.array("source")), "size", "member_of", wanted)
    rows = [(s, sizes[s], float(wanted[s])) for s in sizes]
    totals = spark.createDataFrame(rows, "of_source string, source_size long, target double")
    joined = mixed.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("of_source")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version, whose second half comes from the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprints.with_next(fingerprints.add_fingerprint(docs, "text", "print"), "doc_id", ["text", "print"])
    n = F.length("text")
    cut = F.floor(n / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.col("next_text"), F.lit(1), cut))
    rows = own.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = fingerprints.add_fingerprint(rows, "edited", "edited_print")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.packed(F.col("print")).alias("fingerprint"), fingerprints.packed(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings at a cosine of 0.9 or more and name the one to keep of each component."""
    return near_vectors.link_vectors(read_table(spark, folder, "embeddings"))


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document the class of its near-duplicates and say which one stays."""
    docs = near_texts.classify(read_table(spark, folder, "documents"), "near", keep=["doc_id"])
    return docs.select("doc_id", "near.class_id", F.col("near.first").alias("kept"))


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 100-byte string that stood earlier in the corpus and describe what is left."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into vocabulary pieces, decode them, and check that the text came back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", pieces.encode_checked(F.col("text"), model).alias("coded"))
    return coded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_pieces"), F.crc32("coded.ids").alias("ids_crc32"),
        F.col("coded.exact").alias("round_trip"),
    )


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for every fiftieth embedding; some labels are first moved on by one, as wrong labels would be."""
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.select("vec_id", "embedding", moved.alias("label")), F.col("vec_id") % 50 == 0)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see which items leaked into the corpus."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def corpus_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under models learnt from six sevenths of the documents, chosen by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = text_probability.score(read_table(spark, folder, "documents"), ~held_out, "found", keep=["doc_id"])
    return docs.select("doc_id", held_out.alias("held_out"), "found.*")
