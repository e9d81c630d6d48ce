"""Near-duplicate text detection with MinHash LSH, Bayesian pruning and exact verification.

1. Sketch every text once and deduplicate texts with identical shingle sets.
2. Treat texts that share an LSH bucket as candidates. Compare their signatures batch by batch and
   prune a pair as soon as its posterior probability of reaching the threshold is negligible. The
   remaining pairs connect the texts into candidate groups. No text has been shuffled so far.
3. Fetch the candidate groups' texts with a single join. Verify the unpruned pairs on the full
   shingle sets and compute connected components from the verified edges.

Pairs are only materialised within a task. Each task skips pairs that are already connected and
emits a spanning forest, so it never outputs more rows than it reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    min_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from riskloom.llm.minhash import MinHashScheme, build_shingle_sets
from riskloom.llm.support.batches import (
    limit_arrow_batch_size,
    concat_ranges,
    runs,
    segment_sums,
    segment_offsets,
    text_slices,
    to_binary,
    to_list_array,
    to_matrix,
)
from riskloom.llm.support.components import connected_components
from riskloom.llm.support.linking import PairTest, link_within_groups
from riskloom.llm.support.rows import unique_column_name, exclude_keys
from riskloom.llm.support.tiles import BLOCK_ROWS
from riskloom.runtime import broadcast_if_small, stage


def find_near_copies(
    documents: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group ``documents`` (doc_id, text) into connected components of near-duplicates.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the
    component) and kept (whether doc_id equals component_id). Sets are compared by 64-bit shingle
    hashes.

    NULL, empty or blank texts have no shingles and never match. Texts are never truncated. The
    threshold is inclusive. Rows that share a doc_id are treated as one document, which matches if
    any of its texts does. Rows with a NULL doc_id never match, have no component and are kept.
    Empty input returns an empty result. ``block_rows`` limits how much of a large group one task
    processes and does not affect the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), "text")
    sketches = stage(
        texts.mapInArrow(
            partial(_compute_sketches, scheme),
            "doc_id long, n_shingles long, fingerprint binary, signature binary, "
            "buckets array<long>",
        )
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    duplicates = _find_identical_shingle_sets(valid_sketches)
    deduped = valid_sketches.join(
        broadcast_if_small(duplicates), ["doc_id", "fingerprint"], "anti"
    )

    bucketed = valid_sketches.join(
        broadcast_if_small(_get_bucket_members(deduped)), "doc_id"
    )
    candidates = bucketed.select("bucket", "doc_id", "signature")
    candidate_edges = link_within_groups(
        candidates, partial(_make_signature_test, scheme), block_rows
    )
    groups = _build_candidate_groups(connected_components(candidate_edges), texts)
    verified_edges = link_within_groups(
        groups, partial(_make_jaccard_test, scheme), block_rows
    )
    components = connected_components(
        verified_edges.union(duplicates.select("doc_id", "original"))
    )

    component_id = coalesce("root", "doc_id")
    return sketches.join(
        broadcast_if_small(components), expr("doc_id = node"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each component, with all input columns.

    Rows sharing that doc_id are deduplicated deterministically. All rows with a NULL doc_id are
    kept. See ``find_near_copies`` for other edge cases.
    """
    duplicate_ids = stage(
        find_near_copies(documents, scheme)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_rows = exclude_keys(documents, col("doc_id"), duplicate_ids.select("doc_id"))
    repeated_kept_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_kept_ids.isEmpty():
        return unique_rows
    row_col = unique_column_name(documents, "row")
    deduped_rows = (
        documents.join(broadcast_if_small(repeated_kept_ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(min_by(struct("*"), xxhash64(to_json(struct("*")))).alias(row_col))
    )
    return unique_rows.unionByName(deduped_rows.select(f"{row_col}.*"))


def _compute_sketches(
    scheme: MinHashScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = build_shingle_sets(batch["text"], scheme.shingle_words)
        signatures, buckets = scheme.sketch(sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "fingerprint": to_binary(sets.fingerprints()),
                "signature": to_binary(signatures),
                "buckets": to_list_array(buckets),
            }
        )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate to ``original``, the smallest doc_id with the same shingle set."""
    shared_fingerprints = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter("last > original")
        .drop("last")
    )
    duplicates = sketches.join(
        broadcast_if_small(stage(shared_fingerprints)), "fingerprint"
    )
    return stage(
        duplicates.filter("doc_id > original").select(
            "doc_id", "fingerprint", "original"
        )
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the doc_ids in each bucket that has more than one member.

    Near-duplicates collide in many bands, so buckets with identical members are deduplicated.
    Signatures are excluded because, replicated per band, they would be larger than the texts.
    """
    entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
    checksum = F.sum(shiftright(xxhash64("doc_id"), 32))
    buckets = stage(
        entries.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("doc_id").alias("first"),
            checksum.alias("checksum"),
        )
        .filter("size > 1")
        .groupBy("size", "first", "checksum")
        .agg(F.min("bucket").alias("bucket"))
    )
    return stage(entries.join(broadcast_if_small(buckets), "bucket", "semi"))


def _build_candidate_groups(components: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each component's members, including the root, to their texts for verification."""
    roots = components.select(col("root").alias("node"), "root").distinct()
    members = stage(components.union(roots).toDF("doc_id", "root"))
    return texts.join(broadcast_if_small(members), "doc_id").select(
        "root", "doc_id", "text"
    )


def _make_signature_test(scheme: MinHashScheme, signatures: pa.Array) -> PairTest:
    return partial(scheme.survivors, to_matrix(signatures, np.uint8))


def _make_jaccard_test(scheme: MinHashScheme, texts: pa.Array) -> PairTest:
    sets = build_shingle_sets(texts, scheme.shingle_words)
    signatures, _ = scheme.sketch(sets)
    # Drop shingles that occur in only one text, since they cannot be in any intersection.
    codes = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes)[codes] > 1
    in_left_set = np.zeros(len(codes), np.int32)
    codes, sizes = codes[is_shared], segment_sums(
        is_shared.astype(np.int64), sets.sizes
    )
    offsets = segment_offsets(sizes)

    def verify_pairs(pairs: np.ndarray) -> np.ndarray:
        can_match = scheme.is_similar(
            sizes[pairs].min(axis=1), sets.sizes[pairs].sum(axis=1)
        )
        pairs = scheme.survivors(signatures, pairs[can_match])
        overlap = np.empty(len(pairs), np.int64)
        for start, stop in runs(pairs[:, 0]):
            left_row = pairs[start, 0]
            right_rows = pairs[start:stop, 1]
            left_codes = codes[offsets[left_row] : offsets[left_row] + sizes[left_row]]
            in_left_set[left_codes] = 1
            hits = in_left_set[
                codes[concat_ranges(offsets[right_rows], sizes[right_rows])]
            ]
            overlap[start:stop] = segment_sums(hits, sizes[right_rows])
            in_left_set[left_codes] = 0
        return pairs[scheme.is_similar(overlap, sets.sizes[pairs].sum(axis=1))]

    return verify_pairs
