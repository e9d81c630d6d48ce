"""Tests that near-duplicate detection finds the same components as an all-pairs comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.minhash import MinHashScheme, build_shingle_sets
from riskloom.llm.near_copies import drop_near_duplicates, find_near_copies
from riskloom.llm.sql import NEAR_COPY_COMPONENTS
from riskloom.llm.support.components import connected_components
from riskloom.runtime import settings, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, rows, run_duckdb_query


def get_shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def deduplicate_brute_force(docs, shingle_size):
    shingles = {doc_id: get_shingles(text, shingle_size) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_query_matches_exact_similarity_join(spark, regular_dir):
    expected = run_duckdb_query(NEAR_COPY_COMPONENTS, regular_dir)
    assert_tables_equal(queries.near_copy_components(spark, regular_dir), expected)


def test_loose_cluster_chain_and_ties_match_brute_force(spark, block_rows):
    rng = random.Random(1)
    base_words = generate_text(0, 150).split()
    loose_cluster = [
        " ".join(f"x{n}" if rng.random() < 0.02 else word for word in base_words)
        for n in range(150)
    ]
    chain = [make_numbered_words(8 * step, 8 * step + 100, "c") for step in range(40)]
    threshold_cases = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(0, 104, "v"),
        make_numbered_words(0, 83, "v"),
    ]
    short_texts = [
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    shared_passage = [
        f"{generate_text(1, 60)} {generate_text(n, 15)}" for n in range(2, 60)
    ]
    texts = [
        *loose_cluster,
        *chain,
        *threshold_cases,
        *short_texts,
        *shared_passage,
        *[generate_text(70)] * 100,
    ]
    input_rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result_df = find_near_copies(
            create_documents_df(spark, input_rows), block_rows=block_rows
        )
    assert rows(result_df) == deduplicate_brute_force(input_rows, 5)


def test_handles_edge_case_rows(spark):
    long_near_duplicate = (
        910,
        EDGE_CASE_ROWS[3][1].replace(" ", " new ", 50),
        "en",
        "web",
    )
    shared_prefix = (
        911,
        f"{EDGE_CASE_ROWS[3][1][:500_000]} {generate_text(5, 50_000)}",
        "en",
        "web",
    )
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, long_near_duplicate, shared_prefix]
        )
    )
    results_by_id = {row.doc_id: row for row in find_near_copies(docs_df).collect()}
    assert all(
        results_by_id[doc_id] == (doc_id, 0, doc_id, True) for doc_id in (901, 902, 903)
    )
    assert tuple(results_by_id[None]) == (None, 116, None, True)
    assert (results_by_id[910].component_id, results_by_id[911].component_id) == (
        904,
        911,
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == rows(
        docs_df.filter("NOT doc_id <=> 910").distinct()
    )
    assert drop_near_duplicates(docs_df.limit(0)).count() == 0


def test_pruning_and_banding_stay_within_miss_probability():
    scheme = MinHashScheme()
    match_rate = 0.8 + 0.2 / 256
    prune_probability = sum(
        math.comb(num_hashes, matches)
        * match_rate**matches
        * (1 - match_rate) ** (num_hashes - matches)
        for num_hashes, min_matches in zip(
            itertools.count(32, 32), scheme.least_agreements
        )
        for matches in range(min_matches)
    )
    assert (
        prune_probability + (1 - 0.8**scheme.band_rows) ** scheme.bands
        <= scheme.miss_probability
    )
    with pytest.raises(ValueError):
        MinHashScheme(threshold=1.5)


@pytest.mark.parametrize(
    ("size", "part", "survive"), [(5, 4, True), (100, 80, True), (100, 50, False)]
)
def test_signature_agreement_matches_independent_trials(size, part, survive):
    scheme = MinHashScheme(shingle_words=1)
    num_pairs = 2000
    texts = [
        make_numbered_words(0, stop, f"p{pair}-")
        for pair in range(num_pairs)
        for stop in (size, part)
    ]
    signatures, buckets = scheme.sketch(build_shingle_sets(pa.array(texts), 1))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = part / size
    assert agreement.mean() == pytest.approx(similarity, abs=0.005)
    assert agreement.var() == pytest.approx(
        similarity * (1 - similarity) / 256, rel=0.15
    )
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(
        similarity**6, abs=0.01
    )
    candidate_pairs = scheme.survivors(
        signatures, np.arange(2 * num_pairs).reshape(-1, 2)
    )
    assert len(candidate_pairs) == num_pairs * survive


def test_connected_components_of_path_star_and_random_graphs_across_tasks(spark):
    rng = random.Random(3)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), links_per_task=150
    )
    expected = find_connected_components(set(itertools.chain(*edges)), edges)
    assert rows(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
