"""Test the codec against the SentencePiece library with original and modified model settings."""

import hashlib
import struct
from dataclasses import replace
from functools import cache
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from skyledger.llm.pieces.codec import SentencePieceCodec, decode_pieces, encode_pieces
from skyledger.llm.pieces.model_file import read_normalizer, with_normalizer
from skyledger.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from skyledger.llm.support.runtime import get_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns

# An extra user-defined piece, `ＡＢ`, serialized in the model file's protobuf format.
USER_PIECE = b"\x0a\x0a\x0a\x06" + "ＡＢ".encode() + b"\x18\x04"

EDGE_CASE_CHARS = [
    " ",
    "  ",
    "\t",
    "　",
    "▁",
    "e",
    "́",
    "ﬁ",
    "㍿",
    "Ａ",
    "Ｂ",
    "ｶ",
    "ﾞ",
    "¨",
    "\x01",
]
EDGE_CASE_CHARS += ["​", "ﷺ", "\U0001f9a4", "\x00", "Word", "ᄒ", "ᅡ", "ᆫ"]
SOURCE_BYTES_STRATEGY = st.lists(
    st.sampled_from([*map(str.encode, EDGE_CASE_CHARS), b"\xff", b"\xe2\x96", b"\x80"])
    | st.text(max_size=3).map(str.encode),
    max_size=12,
).map(b"".join)


@cache
def variant(name: str) -> tuple[SentencePieceCodec, SentencePieceProcessor]:
    model = Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()
    nfkc_proto = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    nfkc_spec = replace(
        read_normalizer(model), character_map=read_normalizer(nfkc_proto).character_map
    )
    squeeze_spaces_spec = replace(nfkc_spec, squeeze_spaces=True)
    model = {
        "own": model,
        "mapped": with_normalizer(model, nfkc_spec),
        "squeezed": with_normalizer(model + USER_PIECE, squeeze_spaces_spec),
        "suffix": with_normalizer(
            model, replace(squeeze_spaces_spec, space_as_suffix=True)
        ),
        "bare": with_normalizer(model, replace(nfkc_spec, dummy_space=False)),
    }[name]
    return SentencePieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize("name", ["own", "mapped", "squeezed", "suffix", "bare"])
@settings(max_examples=300, deadline=None, database=None)
@given(SOURCE_BYTES_STRATEGY)
@example(" ＡＢ Ａ ﬁé  ｶﾞ ".encode())
def test_token_ids_and_spans_match_sentencepiece(name, source):
    codec, reference = variant(name)
    token_ids, bounds = (
        values.tolist() for values in codec.encode(source, begin=False, end=False)
    )
    expected = reference.encode_as_offset_mapping(source)
    assert token_ids == expected["ids"]
    assert list(zip(bounds, bounds[1:])) == expected["offsets"]


def test_spans_map_to_source_bytes_after_normalization():
    codec, reference = variant("squeezed")
    source = "  ＴＨＥ   ﬁrst".encode()
    token_ids, bounds = codec.encode(source)
    assert reference.id_to_piece(token_ids.tolist()) == [
        "<s>",
        "▁the",
        "▁first",
        "</s>",
    ]
    surface_forms = [
        source[start:end].decode() for start, end in zip(bounds, bounds[1:])
    ]
    assert surface_forms == ["", "ＴＨＥ", "   ﬁrst", ""]


def test_digests_match_sentencepiece(spark, sample_texts, tmp_path):
    texts = sample_texts | dict(enumerate(EDGE_CASE_TEXTS, 10**6))
    reference = variant("own")[1]
    documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")

    def expected_row(doc_id: int, text: str | None) -> tuple:
        token_ids = reference.encode(text or "", add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            reference.decode(token_ids).encode(),
        )
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = [expected_row(*item) for item in texts.items()]
    assert_rows_equal(sentencepiece_round_trip(spark, str(tmp_path)), expected)


def test_round_trip_preserves_rows_and_columns(spark):
    model_path = get_tokenizer_path(PIECE_MODEL)
    docs = with_clashing_columns(
        documents(spark, [(1, " é b"), (1, " é b"), (None, None)])
    )
    decoded_df = decode_pieces(encode_pieces(docs, model_path), model_path)
    expected = [(1, " é b", [0, 0, 0, 3, 5, 5], "extra")] * 2 + [
        (None, "", [0, 0, 0], "extra")
    ]
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded", "pieces.bounds", "ids"), expected
    )
    assert (
        decode_pieces(encode_pieces(docs.limit(0), model_path), model_path).collect()
        == []
    )


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([-1, None, 10**12],)], "ids array<long>"
    )
    decoded_df = decode_pieces(
        ids_df, get_tokenizer_path(PIECE_MODEL), ids="ids"
    ).select("decoded")
    assert_rows_equal(
        decoded_df, [("",), ("",), (variant("own")[1].decode([0, 0, 0]),)]
    )
