"""Encode text as SentencePiece ids with source spans, and decode ids back to text.

Text is normalised here so that the alignment can be recorded. The sentencepiece library then
tokenises the result with its own normalisation disabled. Piece lengths give offsets into the
normalised text, and the alignment maps those back to byte offsets in the original.
"""

from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from skyledger.llm.pieces.model_file import (
    NormalizerSpec,
    read_normalizer,
    with_normalizer,
)
from skyledger.llm.pieces.normalizer import Normalizer
from skyledger.llm.support.arrays import to_list_array, lengths_to_offsets
from skyledger.llm.support.runtime import prepare_workers, to_utf8_bytes


class Encoding(NamedTuple):
    """Encoded text: piece `i` has id `ids[i]` and spans source bytes `bounds[i]:bounds[i + 1]`."""

    ids: np.ndarray
    bounds: np.ndarray


class SentencePieceCodec:
    """Encoder and decoder for one SentencePiece model, used inside a Spark task."""

    def __init__(self, model: bytes):
        self._model = model
        self._vocabulary = SentencePieceProcessor(model_proto=model)

    @cached_property
    def _normalizer(self) -> Normalizer:
        return Normalizer(read_normalizer(self._model))

    @cached_property
    def _splitter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=with_normalizer(self._model, NormalizerSpec())
        )

    @cached_property
    def _piece_bytes(self) -> np.ndarray:
        vocabulary = self._vocabulary
        ids = list(range(vocabulary.piece_size()))
        byte_lengths = [len(piece.encode()) for piece in vocabulary.id_to_piece(ids)]
        return np.where(vocabulary.is_byte(ids), 1, byte_lengths)

    def encode(self, source: bytes, begin: bool = True, end: bool = True) -> Encoding:
        """Encode one text. BOS and EOS tokens have empty spans."""
        normalized, alignment = self._normalizer.normalize(source)
        ids = self._splitter.encode_as_numpy(normalized)
        lengths = self._piece_bytes[ids]
        unknown_idx = np.flatnonzero(ids == self._vocabulary.unk_id())
        if len(unknown_idx):
            surface_forms = self._splitter.encode_as_pieces(normalized.decode())
            lengths[unknown_idx] = [len(surface_forms[i].encode()) for i in unknown_idx]
        bounds = alignment[lengths_to_offsets(lengths)]
        bos = self._marker(self._vocabulary.bos_id(), begin)
        eos = self._marker(self._vocabulary.eos_id(), end)
        return Encoding(
            np.concatenate([bos, ids, eos]),
            np.concatenate(
                [bounds[: len(bos)], bounds, bounds[len(bounds) - len(eos) :]]
            ),
        )

    @staticmethod
    def _marker(piece_id: int, enabled: bool) -> np.ndarray:
        return np.array([piece_id] if enabled and piece_id >= 0 else [], np.int32)

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < self._vocabulary.piece_size())
        flat_ids = np.where(in_vocabulary, flat_ids, self._vocabulary.unk_id()).astype(
            np.int32
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        id_lists = (flat_ids[start:end] for start, end in zip(offsets, offsets[1:]))
        return [
            self._vocabulary.decode(piece_ids) if len(piece_ids) else ""
            for piece_ids in id_lists
        ]


@lru_cache(maxsize=2)
def _load_codec(model: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(model)


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    prepare_workers(spark)
    return spark.sparkContext.broadcast(Path(model_file).read_bytes())


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    begin: bool = True,
    end: bool = True,
    text: str = "text",
    output: str = "pieces",
) -> DataFrame:
    """Add a struct column `output` with the sentencepiece library's `ids` and their `bounds`.

    Piece `i` spans bytes `bounds[i]:bounds[i + 1]` of the original UTF-8 text. If one character
    produces several pieces, the last gets its span and the others get empty spans. `begin` and
    `end` add the BOS and EOS ids if the model defines them. Only the driver needs `model_file`.

    Rows are encoded independently and without truncation, so duplicates are preserved and there
    is no shuffle. Null or empty text gets only the BOS and EOS ids. An existing `output` column
    is replaced.
    """
    model = _broadcast_model(docs.sparkSession, model_file)

    @arrow_udf("struct<ids: array<int>, bounds: array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _load_codec(model.value)
        for texts in batches:
            encodings = [
                codec.encode(source, begin, end) for source in texts.to_pylist()
            ]
            ids = to_list_array([encoding.ids for encoding in encodings], np.int32)
            bounds = to_list_array(
                [encoding.bounds for encoding in encodings], np.int32
            )
            yield pa.StructArray.from_arrays([ids, bounds], Encoding._fields)

    return docs.withColumn(output, encode(to_utf8_bytes(text)))


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "pieces.ids", output: str = "decoded"
) -> DataFrame:
    """Decode the integer array column `ids` into the text column `output` using sentencepiece.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids are treated
    as the unknown piece. Duplicate rows are preserved, and an existing `output` column is replaced.
    """
    model = _broadcast_model(df.sparkSession, model_file)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _load_codec(model.value)
        for id_lists in batches:
            yield pa.array(codec.decode(id_lists), pa.string())

    return df.withColumn(output, decode(ids))
