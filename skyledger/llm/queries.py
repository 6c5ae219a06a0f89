"""Queries that run each operator on a full table in a data directory and report per-row metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from skyledger.llm.language_model.scoring import (
    fit_language_model,
    score_baseline,
    score_texts,
)
from skyledger.llm.licenses.rules import PHRASE
from skyledger.llm.licenses.scan import scan_licenses
from skyledger.llm.near_duplicates.dedup import group_near_duplicates
from skyledger.llm.near_duplicates.signatures import SimilarityConfig
from skyledger.llm.packing.sequences import tokenize_and_split, pack_pieces
from skyledger.llm.pieces.codec import decode_pieces, encode_pieces
from skyledger.llm.quality.classifier import fit_quality_model, score_quality
from skyledger.llm.quality.ensemble import RuleEnsemble
from skyledger.llm.repeats.dedup import remove_repeats
from skyledger.llm.support.digests import ids_sha256
from skyledger.llm.support.runtime import store, get_tokenizer_path, to_utf8_bytes
from skyledger.llm.tables import read_corpus_table
from skyledger.llm.vectors.dedup import group_similar_vectors
from skyledger.llm.vectors.search import build_index, quantize, search_index
from skyledger.llm.warc.archives import (
    fetch_records,
    normalize_archives,
    read_index,
    write_archives,
)
from skyledger.operators.joins import join_lookup
from skyledger.workspace import make_unique_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
QUALITY_THRESHOLD = 0.7


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold` (CRC-32 modulo `n_folds`); false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Train a document quality classifier on the labels in `data_dir`, holding out 25%."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~in_fold(4, 2)))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and count matches of the three base license phrases.

    `labels` covers phrase matches and all unsuppressed detections; `score` is the highest
    confidence among them.
    """
    docs = scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    phrases = F.filter(
        "licenses.detections", lambda match: match["kind"] == PHRASE.name
    )
    reported = F.filter(
        "licenses.detections",
        lambda match: (match["kind"] == PHRASE.name) | ~match["suppressed"],
    )

    def format_labels(detections: Column) -> Column:
        return array_join(array_sort(array_distinct(detections["label"])), ",")

    return docs.select(
        "doc_id",
        "licenses.n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(reported).alias("labels"),
        coalesce(array_max(reported["confidence"]), lit(0.0)).alias("score"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 1024-token sequences as possible; return one row per piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a lower id."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return remove_repeats(docs, min_bytes=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("deduplicated.kept")).alias("n_removed"),
        size("deduplicated.starts").cast("long").alias("n_spans"),
        sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read back each record's metadata.

    Revisit records take their payload size and digest from the response they reference.
    """
    archive_dir = make_unique_path(spark, "archives")
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{archive_dir}/whole"
    )
    normalized = normalize_archives(archives, f"{archive_dir}/seekable")
    if failure := normalized.filter(col("error").isNotNull()).first():
        raise OSError(f"{failure.source} cannot be read back: {failure.error}")

    records = fetch_records(read_index(spark, f"{archive_dir}/seekable"))
    records_with_size = records.withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records = store(records_with_size.drop("payload", "url", "date"))
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    referenced_ids = revisits.select(col("refers_to").alias("record_id")).distinct()
    revisits = join_lookup(
        revisits.select("page_id", "record_type", "refers_to"),
        "refers_to",
        store(
            responses.join(referenced_ids, "record_id").dropDuplicates(["record_id"])
        ),
        "record_id",
        payload_bytes="payload_bytes",
        payload_digest="payload_digest",
        original="page_id",
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    originals = responses.select(*columns, lit(None).cast("long").alias("refers_to"))
    return originals.union(revisits.select(*columns, "original"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with word-bigram similarity >= 0.8 and keep the first in each cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2, threshold=0.8))


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = store(
        embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    )
    return search_index(build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.98; keep the first per cluster."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality_classifier(docs, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a bigram model and a unigram baseline trained on 90% of them."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_language_model(docs.filter(~in_fold(10, 0)))
    return score_baseline(score_texts(docs, model), model).select(
        "doc_id",
        in_fold(10, 0).alias("held_out"),
        "baseline.n_tokens",
        "baseline.n_known",
        lit(model.words.total).cast("long").alias("train_tokens"),
        col("baseline.score").alias("base_score"),
        "score",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece; hash the token ids and decoded text."""
    model_path = get_tokenizer_path(PIECE_MODEL)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, model_path).select("doc_id", "pieces.ids")
    return decode_pieces(encoded, model_path, ids="ids").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
