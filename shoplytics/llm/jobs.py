"""Jobs that apply the training-text operators to the tables of a folder and report one row per record."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplytics.llm.decontaminate import find_contamination
from shoplytics.llm.language import language_prototypes, predict_language
from shoplytics.llm.language_model import score_documents
from shoplytics.llm.line_dedup import dedup_lines
from shoplytics.llm.near_duplicates import near_duplicate_groups
from shoplytics.llm.packing import pack_documents
from shoplytics.llm.quality import fit_quality, score_quality
from shoplytics.llm.repeated_text import remove_repeated_text
from shoplytics.llm.token_files import token_file_round_trip
from shoplytics.llm.tokens import tokenizer_file
from shoplytics.llm.vector_codes import compress_vectors
from shoplytics.llm.vector_search import top_k, whole_vectors
from shoplytics.llm.warc import archive_round_trip
from shoplytics.session import run_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def held_out() -> Column:
    """A fifth of the documents, by the CRC-32 of their id as text, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def vector_search_job(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return top_k(whole_vectors(table(spark, base, "embeddings")), F.col("id") % 50 == 0)


def packing_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return pack_documents(table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def repeated_text_job(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without strings of 400 bytes that occur again."""
    return remove_repeated_text(table(spark, base, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def contamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in each document."""
    found = find_contamination(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def language_job(spark: SparkSession, base: str) -> DataFrame:
    """Each document's language, learned from the labels of the documents not held out."""
    docs = table(spark, base, "documents")
    languages, prototypes = language_prototypes(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", "text"), languages, prototypes) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_groups(table(spark, base, "documents"))


def archive_job(spark: SparkSession, base: str) -> DataFrame:
    """The pages as web archives, read back in the order of their capture histories."""
    return archive_round_trip(table(spark, base, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality, learned from the labels of the documents not held out."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    labels = table(spark, base, "labels").where(~held_out()).select("doc_id", "quality")
    return score_quality(docs, fit_quality(docs, labels)) \
        .select("doc_id", held_out().alias("held_out"), "score", "predicted")


def line_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """The documents without repeated and nearly repeated lines."""
    return dedup_lines(table(spark, base, "documents"))


def token_file_job(spark: SparkSession, base: str) -> DataFrame:
    """The documents' token ids, written as compressed files and read back."""
    return token_file_round_trip(table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def vector_codes_job(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's code and error, the errors of its label together, and a digest of the codebooks."""
    vectors = table(spark, base, "embeddings")
    coded, codebooks = compress_vectors(vectors)
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label").join(coded, "id")
    folder = f"{run_dir(spark, 'vector-codes')}/coded"
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))) \
        .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def language_model_job(spark: SparkSession, base: str) -> DataFrame:
    """Each document's log-probability under a language model that learns from six sevenths of the documents."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs, docs.where(~held)).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
