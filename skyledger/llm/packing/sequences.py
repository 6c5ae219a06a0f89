"""Pack documents into sequences with a fixed token capacity.

Only the histogram of piece lengths is collected to the driver. The layouts planned from it define
numbered slots for each length, and each piece is assigned a slot by its rank within that length.
Token ids are stored as binary, in little-endian uint32 format.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.packing.layouts import Layout, plan_layouts
from skyledger.llm.packing.tokenizer import TextEncoder
from skyledger.llm.support.runtime import (
    prepare_workers,
    get_shuffle_partitions,
    store,
    to_utf8_bytes,
)

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("length", "_from", "_to", "_each", "_first_sequence", "_first_offset")
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, text: str = "text"
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and split those that exceed `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. Only a document's first piece can be partial. Null or empty text yields just `end_id`.
    Each row is a separate document, even if its id is null or duplicated. Other columns are
    ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    prepare_workers(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json.value)
        end_token = np.array([end_id], np.uint32)
        for batch in batches:
            pieces = []
            for doc_id, text_bytes in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                ids = encoder.encode(text_bytes.decode(errors="replace"))
                ids = np.concatenate([ids, end_token], dtype="<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece_idx, (start, stop) in enumerate(zip([0, *stops], stops)):
                    pieces.append(
                        (
                            doc_id,
                            piece_idx,
                            start,
                            stop - start,
                            ids[start:stop].tobytes(),
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, pa.struct(_PIECE_SCHEMA))
            )

    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes(text).alias("text"))
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))


def _build_placements(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Build a lookup of the rank range, first sequence and first offset per layout and length."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for lengths, copies in layouts:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + per_sequence * copies,
            )
            placements.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += copies
    batch = pa.RecordBatch.from_struct_array(
        pa.array(placements, pa.struct(_PLACEMENT_SCHEMA))
    )
    return spark.createDataFrame(pa.table(batch))


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based `_rank` within each length, salting to avoid skew on common lengths."""
    num_salts = get_shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn("_salt", pmod(xxhash64("_row"), num_salts))
    salt_sizes = salted.groupBy("length", "_salt").agg(count("*").alias("_size"))
    running_total = F.sum("_size").over(Window.partitionBy("length").orderBy("_salt"))
    rank_offsets = salt_sizes.select(
        "length", "_salt", (running_total - col("_size")).alias("_before")
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "_salt").orderBy("_row")
    )
    rank = col("_before") + local_rank - 1
    return salted.join(rank_offsets, ["length", "_salt"]).withColumn("_rank", rank)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, aiming for the fewest sequences.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are not consecutive, and the
    placement of equal-length pieces depends on input order. Full pieces are not shuffled. Existing
    `sequence_id` and `offset` columns are replaced, and other columns are preserved. Duplicate
    rows each get their own slot. Rows whose length is null, below 1 or above `capacity` are kept
    with nulls in both new columns. Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = col("length").cast("long")
    row_id = monotonically_increasing_id()
    stored = store(
        pieces.select(struct("*").alias("_piece"), length, row_id.alias("_row"))
    )
    is_partial = coalesce(length.between(1, capacity - 1), lit(False))
    partial_pieces = stored.where(is_partial)
    layouts = plan_layouts(
        dict(partial_pieces.groupBy("length").count().collect()), capacity
    )

    # Safe to broadcast: a few rows per length below the capacity, regardless of the piece count.
    placements = broadcast(_build_placements(pieces.sparkSession, layouts))
    with_placements = _rank_within_length(partial_pieces).join(placements, "length")
    packed_pieces = with_placements.where("_from <= _rank AND _rank < _to").select(
        "_piece.*",
        expr("_first_sequence + (_rank - _from) DIV _each").alias("sequence_id"),
        expr("_first_offset + (_rank - _from) % _each * length").alias("offset"),
    )
    full_sequence_id = col("_row") + sum(layout.copies for layout in layouts)
    full_or_invalid_pieces = stored.where(~is_partial).select(
        "_piece.*",
        when(length == capacity, full_sequence_id),
        when(length == capacity, 0),
    )
    return packed_pieces.union(full_or_invalid_pieces)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated `ids` and the pieces' `doc_ids` and `offsets` per `sequence_id`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    assigned_pieces = packed.where(col("sequence_id").isNotNull())
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
