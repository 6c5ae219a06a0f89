"""Test that packing places every token exactly once in a near-minimal number of sequences."""

import math
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from skyledger.llm.packing.layouts import plan_layouts
from skyledger.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from skyledger.llm.packing.tokenizer import TextEncoder
from skyledger.llm.queries import PACKING_TOKENIZER, best_fit_packing
from skyledger.llm.support.runtime import get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def expected_pieces(texts: dict[int, str | None], capacity: int = 1024) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    pieces = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        for piece_index in range(math.ceil(len(token_ids) / capacity)):
            length = (len(token_ids) - start) % capacity or capacity
            crc = zlib.crc32(
                struct.pack(f"<{length}I", *token_ids[start : start + length])
            )
            pieces.append((doc_id, piece_index, start, length, crc))
            start += length
    return pieces


def validate_and_count_sequences(rows: list[Row], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(0, 5) | st.integers(1, 10**10)))
def test_layouts_contain_each_piece_exactly_once(counts):
    packed_counts = Counter()
    for lengths, copies in plan_layouts(counts, 60):
        assert copies > 0 and sum(lengths) <= 60
        for length in lengths:
            packed_counts[length] += copies
    assert packed_counts == +Counter(counts)


@pytest.mark.parametrize(
    "counts, sequences",
    [
        ({70: 5, 30: 5}, 5),
        ({44: 2, 32: 2, 24: 2}, 2),
        ({51: 6, 26: 12, 23: 6, 27: 3, 21: 3}, 9),
        ({60: 2, 35: 1, 33: 1}, 2),
        ({3: 100}, 4),
        ({60: 1, 70: 1, 39: 1, 20: 2, 79: 1}, 3),
    ],
)
def test_tries_exact_fit_before_best_fit(counts, sequences):
    assert sum(layout.copies for layout in plan_layouts(counts, 100)) == sequences


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    unicode_sample = "".join(
        f"a{chr(code_point)}'s 1 \n" for code_point in range(0, 0xD800, 7)
    )
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        unicode_sample,
        " " * 1_100_000 + "end",
    ]:
        assert (
            encoder.encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_sequence_count_is_close_to_lower_bound(spark, sample_texts, tmp_path):
    boundary_texts = ["a" + " a" * count for count in (1022, 1023, 2046)]
    texts = sample_texts | dict(enumerate([*EDGE_CASE_TEXTS, *boundary_texts], 10**6))
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = best_fit_packing(spark, str(tmp_path))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected_pieces(texts))
    rows = packed_df.collect()
    assert (
        validate_and_count_sequences(rows, 1024)
        <= 1.01 * sum(row.length for row in rows) / 1024
    )


def test_sequences_preserve_tokens_with_duplicate_or_null_doc_ids(spark):
    rows = (
        [(1, "same")] * 40
        + [(None, None)]
        + [(n, generate_text(n, n)) for n in range(2, 20)]
    )
    docs = with_clashing_columns(documents(spark, rows))
    packed_df = pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER), 16, 2), 16
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(pieces, 16) == len(sequences)
    assert sum(piece.piece == 0 for piece in pieces) == len(rows)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        assert token_ids.tobytes() == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_pieces_with_invalid_lengths_remain_unassigned(spark):
    rows = [(length, "old") for length in (None, 0, 11, 4, 6)]
    pieces_df = with_clashing_columns(
        spark.createDataFrame(rows, "length int, offset string")
    )
    packed_df = pack_pieces(pieces_df, 10).select(
        "length", "sequence_id", "offset", "_rank"
    )
    unassigned = [(length, None, None, "extra") for length in (None, 0, 11)]
    assert_rows_equal(packed_df, [*unassigned, (6, 0, 0, "extra"), (4, 0, 6, "extra")])
    assert pack_pieces(pieces_df.limit(0), 10).collect() == []
