"""Five-stage pipeline that converts raw documents into packed training tokens.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous stage and is materialized as Parquet before the
next one starts. The first four preserve the document schema, including any extra columns. Every
stage returns an empty DataFrame for empty input and processes text without truncating it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from riskloom.llm.credentials import redact_secrets
from riskloom.llm.mixing import mix_documents
from riskloom.llm.near_copies import drop_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE, load
from riskloom.llm.tokens import TextEncoder
from riskloom.runtime import stage
from riskloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within each language and source.

    Rows with NULL or empty text are dropped. Duplicate rows and NULLs in other columns get no
    special handling. A value exactly at a threshold passes.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (5-word shingle similarity >= 0.8).

    Identical rows are reduced to one. Rows with no words or no doc_id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and their associated parts, and recompute n_chars.

    All rows are kept, including duplicates and NULL text. Overlapping spans merge into one marker.
    """
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented sources, languages and topics.

    A NULL source or language forms its own group. Rows with no words are dropped, and duplicate
    rows are kept or dropped together.
    """
    return mix_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, checksum and position in a 2,048-token window.

    Every row is packed; NULL or empty text yields only the end-of-document id. Ties are broken by
    doc_id.
    """
    chunks = pack_documents(
        docs, TextEncoder.from_file(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks to a new folder."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training tokens."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
