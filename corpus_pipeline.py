"""Preprocess raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All stages except the last preserve the `documents` schema.

    python corpus_pipeline.py --data corpus --output prepared
"""

import json
import uuid
from argparse import ArgumentParser
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from skyledger.filesystem import exists, qualify_path, read_text, write_text
from skyledger.llm.near_duplicates.dedup import drop_near_duplicates
from skyledger.llm.near_duplicates.signatures import SimilarityConfig
from skyledger.llm.packing.sequences import tokenize_and_split, pack_pieces
from skyledger.llm.quality.classifier import keep_good_documents
from skyledger.llm.queries import (
    END_OF_DOCUMENT_ID,
    QUALITY_THRESHOLD,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    train_quality_classifier,
)
from skyledger.llm.repeats.dedup import remove_repeats
from skyledger.llm.support.runtime import save, store, get_tokenizer_path
from skyledger.llm.tables import read_corpus_table
from skyledger.session import build_session, get_local_mode_settings


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels in `sf_dir`.

    Null text is scored as empty text. If no document is labeled, all documents are kept.
    """
    return keep_good_documents(
        docs, train_quality_classifier(docs, sf_dir), QUALITY_THRESHOLD
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Documents with no words or a null ID are kept, as are all exact copies of a retained row.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a lower ID.

    Modified documents have `n_chars` recomputed and are dropped if no text remains. All other
    rows, including those with null or empty text or a null ID, pass through unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    has_duplicates = size("deduplicated.starts") > 0
    deduped_text = col("deduplicated.text")
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = when(has_duplicates, deduped_text).otherwise(col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(has_duplicates, length(deduped_text)).otherwise(
            columns["n_chars"]
        )
    deduped_df = remove_repeats(nested_df, min_bytes=50).filter(
        ~has_duplicates | (deduped_text != "")
    )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence.

    Null or empty text yields a chunk containing only the end-of-document token. Duplicate rows
    are packed separately.
    """
    chunks_df = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate and pack all documents, materializing each stage's output to storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


class StageCheckpoint(NamedTuple):
    """A completed `stage`: its corpus path (`data`), output path (`table`) and count of `rows`."""

    stage: str
    data: str
    table: str
    rows: int


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> list[StageCheckpoint]:
    """Run the pipeline, checkpointing each stage in `output` so an interrupted run can resume.

    Each stage writes a new table followed by a checkpoint file, and is skipped if that file exists.
    Use the checkpoints to locate results, since interrupted attempts leave orphaned tables. The
    corpus must not change while `output` is in use; checkpoints from another corpus are rejected.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    corpus_path = qualify_path(spark, sf_dir)
    output = qualify_path(spark, output)
    checkpoints = []
    for name, stage in STAGES:
        checkpoint_path = f"{output}/{name}.json"
        if not exists(spark, checkpoint_path):
            table_path = f"{output}/{name}-{uuid.uuid4().hex}"
            row_count = save(stage(spark, docs, sf_dir), table_path).count()
            write_text(
                spark,
                checkpoint_path,
                json.dumps(
                    StageCheckpoint(name, corpus_path, table_path, row_count)._asdict()
                ),
            )
        checkpoint = StageCheckpoint(**json.loads(read_text(spark, checkpoint_path)))
        if checkpoint.data != corpus_path:
            raise ValueError(
                f"{output} was made from {checkpoint.data}, not from {corpus_path}"
            )
        checkpoints.append(checkpoint)
        docs = spark.read.parquet(checkpoint.table)
    return checkpoints


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args(argv)

    cores = options.local
    session_args = (f"local[{cores}]", get_local_mode_settings(cores)) if cores else ()
    for checkpoint in run_with_checkpoints(
        build_session(*session_args), options.data, options.output
    ):
        print(f"{checkpoint.stage}: {checkpoint.rows} rows in {checkpoint.table}")


if __name__ == "__main__":
    main()
