import struct
import zlib
from collections import defaultdict
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_lengths,
    pack_pieces,
)
from forecourt.llm.queries import PACKING_TOKENIZER, packed_pieces
from forecourt.llm.tokenizing import tokenize_and_chunk, resolve_tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    collect_dicts,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def compute_expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield row["doc_id"], piece_index, start, len(piece), zlib.crc32(
                struct.pack(f"<{len(piece)}I", *piece)
            )


def count_contiguous_sequences(placements, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values(), default=0) <= capacity
    return len(end_offsets)


def test_packing_is_near_optimal_on_stored_documents(spark, corpus_dir):
    packed_df = packed_pieces(spark, corpus_dir)
    expected = list(
        compute_expected_pieces(read_table_rows("documents"), PACKING_TOKENIZER, 2048)
    )
    assert_same_rows(packed_df.select(*PIECE_COLUMNS), expected)
    n_sequences = count_contiguous_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 2048
    )
    assert n_sequences <= ceil(sum(piece[3] for piece in expected) / 2048) + 1


@pytest.mark.parametrize("tokenizer", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_and_packs_edge_case_rows(spark, tokenizer):
    pieces_df = tokenize_and_chunk(
        documents(spark, make_edge_case_rows()),
        resolve_tokenizer_path(tokenizer),
        max_tokens=100,
    )
    packed_df = pack_pieces(pieces_df, capacity=100, shard_pieces=200)
    assert_same_rows(
        packed_df.select(*PIECE_COLUMNS),
        compute_expected_pieces(make_edge_case_rows(), tokenizer, 100),
    )
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert count_contiguous_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), 100
    ) == len(sequences)
    for piece in collect_dicts(packed_df):
        sequence = sequences[piece["sequence_id"]]
        token_ids = sequence["token_ids"][piece["offset"] :][: piece["length"]]
        assert zlib.crc32(np.array(token_ids, "<u4")) == piece["ids_crc32"]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        ).count()
        == 0
    )


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            tokenize_and_chunk(
                documents(spark, make_edge_case_rows()),
                resolve_tokenizer_path(PACKING_TOKENIZER),
            ),
            capacity=64,
        )


def test_packing_beats_best_fit_decreasing_on_its_worst_case():
    lengths = np.repeat([51, 27, 26, 23], [600, 600, 600, 1200])
    sequence_ids, offsets = pack_lengths(lengths, 100, n_groups=50, small_share=0.125)
    # Best-fit decreasing needs 1,100 sequences for this input.
    assert count_contiguous_sequences(zip(sequence_ids, offsets, lengths), 100) == 900


@given(st.lists(st.integers(1, 64), max_size=200), st.integers(1, 12))
@settings(deadline=None)
def test_packs_arbitrary_lengths_without_splitting(lengths, n_groups):
    sequence_ids, offsets = pack_lengths(
        np.array(lengths, np.int64), 64, n_groups, small_share=0.125
    )
    assert (sequence_ids >= 0).all()
    assert count_contiguous_sequences(
        zip(sequence_ids, offsets, lengths), 64
    ) <= 2 * ceil(sum(lengths) / 64)
