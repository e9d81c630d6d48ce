"""Queries that run each corpus operator on a full Parquet table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, substring_index

from riskloom.llm import credentials, personal_kinds
from riskloom.llm.language import fit_language_model
from riskloom.llm.likelihood import fit_masked_model
from riskloom.llm.minhash import MinHashScheme
from riskloom.llm.mixing import mixing_decisions
from riskloom.llm.near_copies import find_near_copies
from riskloom.llm.near_vectors import find_near_vectors
from riskloom.llm.packing import cut_pieces, pack_pieces, compute_shard_count
from riskloom.llm.personal_data import find_personal_data
from riskloom.llm.quality import evaluate_quality
from riskloom.llm.spans import build_span_report
from riskloom.llm.tokens import TextEncoder
from riskloom.llm.warc import read_warc, write_warc
from riskloom.runtime import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def load(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling probabilities and decisions for a balanced 50% token sample."""
    return mixing_decisions(load(spark, data_dir))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    documents = load(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = fit_language_model(documents.filter(~is_held_out)).predict(documents)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on 4-word shingles."""
    return find_near_copies(load(spark, data_dir), MinHashScheme(shingle_words=4))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back and verify each record and return its metadata."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "error",
    )


def near_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's degree and connected component at a cosine threshold of 0.9."""
    return find_near_vectors(load(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token windows; return positions and token ID checksums."""
    documents = load(spark, data_dir)
    chunks = cut_pieces(
        documents, TextEncoder.from_file(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(chunk_metadata, compute_shard_count(documents))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets and their associated identifiers and endpoints."""
    documents = load(spark, data_dir)
    return build_span_report(
        documents, credentials.find_secrets(documents), credentials.BASE_KINDS
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    documents = load(spark, data_dir)
    return fit_masked_model(documents).score(documents)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the addresses, numbers, names and other personal data in each document."""
    documents = load(spark, data_dir)
    return build_span_report(
        documents, find_personal_data(documents), personal_kinds.BASE_KINDS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, quality filter result and Mahalanobis distance."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(load(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")
