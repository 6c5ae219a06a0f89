"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Compute each document's signature in one pass and deduplicate identical shingle sets.
2. Bucket documents by LSH band. Common boilerplate creates oversized buckets of otherwise
   unrelated documents, so their members are re-bucketed by their rarest shingles (prefix
   filtering). This separates the unrelated documents without losing any matches.
3. Treat documents in a bucket that agree in most signature slots as candidates. Merge candidates
   into clusters so that each text is fetched once rather than once per bucket.
4. Verify the matches within each cluster against the full shingle sets.
5. Compute the connected components of the verified matches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_128_digest

from skyledger.llm.near_duplicates.linking import link_group_members
from skyledger.llm.near_duplicates.signatures import (
    SimilarityConfig,
    compute_shingle_sets,
    superminhash,
)
from skyledger.llm.support.arrays import to_binary_array, to_list_array, slice_by_bytes
from skyledger.llm.support.counting import (
    ExactCounts,
    TextMetric,
    count_keys,
    compute_metric_by_shuffle,
)
from skyledger.llm.support.exchange import Batches
from skyledger.llm.support.grouping import (
    find_representatives,
    find_connected_components,
)
from skyledger.llm.support.runtime import (
    prepare_workers,
    store,
    store_small,
    to_utf8_bytes,
)
from skyledger.operators.joins import is_broadcastable, join_lookup

CHUNK_DOCUMENTS = 128

# When chunking texts, a document gets one unit of weight per this many bytes, rounded up.
_BYTES_PER_WEIGHT = 2**15

# Ids may be null or duplicated, so each row gets a unique id (`node`) and a text hash (`variant`).
_TEXT_KEY = ["doc_id", "variant"]
_SIGNATURE_SCHEMA = """
    doc_id long, variant long, n_shingles long, n_bytes int,
    fingerprint binary, sketch binary, bands array<long>
"""


def _compute_signatures(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["payload"]):
            shingles, offsets = compute_shingle_sets(
                batch["payload"][row_slice], similarity.shingle_words
            )
            signatures = superminhash(shingles, offsets, similarity.signature_size)
            sketches = similarity.sketches(signatures)
            sketch_offsets = np.arange(len(offsets)) * sketches.shape[1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "variant": batch["variant"][row_slice],
                    "n_shingles": np.diff(offsets),
                    "n_bytes": pc.binary_length(batch["payload"][row_slice]).cast(
                        "int32"
                    ),
                    "fingerprint": list(
                        map(xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                    ),
                    "sketch": to_binary_array(sketches.ravel(), sketch_offsets),
                    "bands": to_list_array(
                        list(similarity.band_keys(signatures)), np.int64
                    ),
                }
            )


def _with_join_hint(keys: DataFrame) -> DataFrame:
    """Broadcast a materialised DataFrame if it is small enough, to avoid shuffling the texts."""
    return broadcast(keys) if is_broadcastable(keys) else keys


def _fetch_node_texts(
    nodes: DataFrame, node_signatures: DataFrame, texts: DataFrame
) -> DataFrame:
    """Look up the text (`payload`) of each distinct `node` and materialise the result."""
    text_keys = store_small(
        nodes.join(node_signatures, "node").select("node", *_TEXT_KEY)
    )
    node_texts = texts.join(_with_join_hint(text_keys), _TEXT_KEY)
    return store_small(node_texts.select("node", "payload").distinct())


def _assign_candidate_buckets(
    node_signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    max_bucket_size: int,
) -> DataFrame:
    """Assign each `node` to every bucket (`group`) that may contain one of its near duplicates."""
    bands = node_signatures.select(explode("bands").alias("group"), "node")
    bucket_sizes = store_small(bands.groupBy("group").count().filter("count > 1"))
    buckets = store_small(bands.join(bucket_sizes, "group"))
    is_oversized = col("count") > max_bucket_size
    small_buckets = buckets.filter(~is_oversized).drop("count")
    oversized_buckets = buckets.filter(is_oversized)
    if oversized_buckets.isEmpty():
        return small_buckets
    member_texts = _fetch_node_texts(
        oversized_buckets.select("node").distinct(), node_signatures, texts
    )
    shingle_counts = count_keys(
        member_texts, "payload", similarity.shingles, ExactCounts()
    )
    prefix_metric = TextMetric(
        similarity.shingles, similarity.rare_shingles, ArrayType(LongType())
    )
    prefix_keys = compute_metric_by_shuffle(
        member_texts, "payload", shingle_counts, prefix_metric, "groups"
    )
    return small_buckets.union(
        store_small(prefix_keys.select(explode("groups"), "node"))
    )


def _flag_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, text: str, chunk_documents: int
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), xxhash64(text), to_utf8_bytes(text))
    texts = texts.toDF(*_TEXT_KEY, "payload")
    signatures = texts.mapInArrow(
        partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
    )
    node_signatures = store(
        signatures.withColumn("node", monotonically_increasing_id())
    )

    valid_docs = node_signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    shingle_sets = valid_docs.groupBy("fingerprint").agg(
        F.min("node").alias("root"), count("*").alias("n")
    )
    duplicate_sets = store_small(shingle_sets.filter("n > 1").drop("n"))
    with_roots = join_lookup(
        valid_docs, "fingerprint", duplicate_sets, "fingerprint", root="root"
    )
    duplicate_edges = with_roots.filter("root < node").select("node", "root")
    unique_docs = with_roots.filter("root IS NULL OR root = node")

    buckets = _assign_candidate_buckets(
        unique_docs, texts, similarity, chunk_documents
    ).withColumn("weight", lit(1))
    sketches = unique_docs.select("node", col("sketch").alias("payload"))
    candidate_edges = link_group_members(
        buckets, sketches, similarity.compare_sketches, chunk_documents
    )

    weight = ceil(col("n_bytes") / _BYTES_PER_WEIGHT).alias("weight")
    clusters = find_representatives(candidate_edges).withColumnRenamed(
        "leader", "group"
    )
    members = clusters.join(node_signatures.select("node", weight), "node")
    candidate_texts = _fetch_node_texts(clusters.select("node"), node_signatures, texts)
    verified_edges = link_group_members(
        members, candidate_texts, similarity.compare_texts, chunk_documents
    )

    components = find_connected_components(
        verified_edges.union(duplicate_edges), node_signatures.select("node", "doc_id")
    )
    component_id = coalesce("component", "doc_id")
    output_columns = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc_id")),
    }
    return node_signatures.join(components, "node", "left").withColumns(output_columns)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    chunk_documents: int = CHUNK_DOCUMENTS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    `component_id` is the smallest id in the connected component, and rows with that id are kept.

    Text that is null or has no words has no shingles and no matches. Each row is a separate
    document, even if its id is duplicated. A row with a null id has no matches, gets a null
    component and is kept. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    flagged = _flag_near_duplicates(docs, similarity, text, chunk_documents)
    return flagged.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, with all their columns."""
    flagged = _flag_near_duplicates(docs, similarity, text, CHUNK_DOCUMENTS)
    duplicate_keys = store_small(
        flagged.filter("NOT kept").select(_TEXT_KEY).distinct()
    )
    join_condition = [
        docs["doc_id"] == duplicate_keys["doc_id"],
        xxhash64(docs[text]) == duplicate_keys["variant"],
    ]
    return docs.join(_with_join_hint(duplicate_keys), join_condition, "left_anti")
