"""Tests that sequence packing preserves every token and matches best-fit decreasing placement."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.packing import (
    WindowCapacityIndex,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from riskloom.llm.tokens import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = [
    *" \n\t.,'aZs7<|é\u00a0\u2003\u3000\x85\x1c\U0001f600工",
    "  ",
    "'ll",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join)


def load_encoder_and_reference(filename):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )
    encoder = TextEncoder.from_file(filename)
    return (
        encoder,
        lambda text: reference_tokenizer.encode(
            text or "", add_special_tokens=False
        ).ids,
    )


ENCODER, plain_ids = load_encoder_and_reference(queries.TOKENIZER_FILE)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.none() | TEXT_STRATEGY, min_size=1))
def test_fragment_encoding_matches_full_text_encoding(texts):
    token_ids, token_counts = ENCODER.encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    ids_per_text = np.split(token_ids, np.cumsum(token_counts)[:-1])
    assert [ids.tolist() for ids in ids_per_text] == [plain_ids(text) for text in texts]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    encoder, encode_reference = load_encoder_and_reference("word_bpe_49k.json")
    text = "Hello, wide  World."
    assert encoder.encode(pa.array([text]))[0].tolist() == encode_reference(text)


@pytest.mark.parametrize("window", [1, 7, 64])
def test_capacity_index_matches_linear_best_fit_scan(window):
    rng, capacity_index, capacities = (
        random.Random(window),
        WindowCapacityIndex(window),
        [],
    )
    for length in (rng.randint(1, window) for _ in range(2000)):
        window_id, offset = capacity_index.place(length)
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        capacities += [window] * (window_id == len(capacities))
        assert capacities[window_id] == best_fit == window - offset
        capacities[window_id] -= length
    with pytest.raises(ValueError):
        capacity_index.place(window + 1)


def test_query_packs_every_token_once_with_low_padding(spark, regular_dir):
    texts = dict(queries.load(spark, regular_dir).select("doc_id", "text").collect())
    token_ids = {
        doc_id: np.array([*plain_ids(text), 1], "<u4") for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, regular_dir).collect()
    assert sorted(
        (p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces
    ) == [
        (doc_id, start, len(piece_ids), zlib.crc32(piece_ids), len(token_ids[doc_id]))
        for doc_id in sorted(token_ids)
        for start in range(0, len(token_ids[doc_id]), 2048)
        for piece_ids in [token_ids[doc_id][start : start + 2048]]
    ]
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)


def test_sharding_and_tie_breaking_are_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "id % 9 + 1 AS length"
    )
    packed_df = pack_pieces(pieces_df, shards=20, window=10)
    assert rows(packed_df) == rows(
        pack_pieces(pieces_df.repartition(5), shards=20, window=10)
    )
    assert (
        packed_df.groupBy("sequence_id")
        .sum("length")
        .filter("`sum(length)` > 10")
        .isEmpty()
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    packed_df = pack_documents(docs_df, ENCODER, end_id=1, window=512).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 9, 512).collect()
    }
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 512 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * padding
    restored = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        window = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += window[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == {
        doc_id: [*plain_ids(text), 1] * (1 + (doc_id == 907))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert pack_documents(docs_df.limit(0), ENCODER, end_id=1).count() == 0
