"""Near-duplicate detection using MinHash LSH, with odd sketches to verify candidates.

1. Reduce each text to its LSH buckets and a 128-byte odd sketch, and deduplicate shingle sets.
2. Compare sketches within each bucket to form clusters of candidate near-duplicates. An oversized
   bucket, such as one caused by a passage that many texts share, is clustered without comparisons.
3. Fetch the texts for those clusters only. Without pairwise comparisons, prune large clusters of
   texts that have too many unique shingles to match any other.
4. Within each cluster, verify the pairs that pass the sketch filter on their full shingle sets.

There are no false positives. The false negative rate is about one in a million for a pair exactly
at the threshold, and far lower for more similar pairs.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from lullcast.llm import odd_sketches
from lullcast.llm.arrays import to_binary_array, to_bytes_and_offsets, iter_slices
from lullcast.llm.documents import (
    Materializer,
    join_on_document_key,
    document_key,
    scratch_tables,
    temp_column_name,
    text_or_empty,
)
from lullcast.llm.group_links import (
    PairPredicate,
    linked_components,
    approximate_components,
)
from lullcast.llm.odd_sketches import Banding
from lullcast.operators.reuse import materialize

MIN_SIMILARITY_PERCENT = 80
WORDS_PER_SHINGLE = 5
TILE_ROWS = 256

# Approximate tile size limit in bytes, so tiles of long texts hold fewer rows.
_TILE_BYTES = 1 << 23
_SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, buckets array<bigint>, sketch binary"
)


def mark_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the connected component's smallest `doc_id`) and `kept`.

    Texts match if their shingle sets have a Jaccard similarity of at least `min_percent`. Null
    texts and texts without words never match. Rows with the same ID and text get the same result,
    while different texts with the same ID are separate documents. A null ID is kept only if its
    group has no non-null ID. Other columns pass through unless an output column overwrites them.
    Empty input returns no rows. `tile_rows` bounds task memory and does not affect the result.
    """
    dedup_results = _find_near_duplicate_groups(
        documents, min_percent, words_per_shingle, tile_rows
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return join_on_document_key(documents, dedup_results.drop("leads")).withColumn(
        "kept", is_kept
    )


def drop_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    words_per_shingle: int = WORDS_PER_SHINGLE,
) -> DataFrame:
    """Return exactly one row per near-duplicate group, even if IDs or entire rows are duplicated.

    Keeps the row with the smallest `doc_id`, breaking ties by text hash. All columns are preserved.
    """
    dedup_results = _find_near_duplicate_groups(
        documents, min_percent, words_per_shingle, TILE_ROWS
    )
    key_col = temp_column_name()
    representative_keys = dedup_results.filter("leads").select(
        col("key").alias(key_col)
    )
    keyed_df = documents.withColumn(key_col, document_key())
    return (
        keyed_df.dropDuplicates([key_col])
        .join(representative_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _find_near_duplicate_groups(
    documents: DataFrame, min_percent: int, words_per_shingle: int, tile_rows: int
) -> DataFrame:
    if not 0 < min_percent <= 100 or words_per_shingle < 1 or tile_rows < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and the other settings positive"
        )
    texts = documents.select(document_key(), text_or_empty().alias("text"))
    banding = Banding.for_similarity(min_percent / 100)
    with scratch_tables(documents.sparkSession, "near-duplicates") as store:
        signatures = store(_compute_signatures(texts, words_per_shingle, banding))
        unique_signatures = store(_deduplicate_shingle_sets(signatures))
        clusters = _find_candidate_clusters(
            unique_signatures, min_percent, tile_rows, store
        )
        candidates = store(
            _join_texts(unique_signatures.join(clusters, "node"), texts, tile_rows)
        )
        components = linked_components(
            _prune_candidates(candidates, min_percent, words_per_shingle, store),
            candidates.select("node", "sketch", "text"),
            _make_jaccard_predicate(min_percent, words_per_shingle),
            store,
            hub_by="private",
        )
        return materialize(
            _assign_duplicate_groups(signatures, unique_signatures, components, store)
        )


def _compute_signatures(
    texts: DataFrame, words_per_shingle: int, banding: Banding
) -> DataFrame:
    def compute_chunk_signatures(chunk: pa.Array) -> pa.Array:
        shingle_sets = odd_sketches.compute_shingle_sets(chunk, words_per_shingle)
        samples = odd_sketches.compute_minhash_samples(shingle_sets)
        buckets = banding.buckets(samples)
        sketches = odd_sketches.odd_sketches(samples)
        row_offsets = np.arange(len(shingle_sets) + 1)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "buckets": pa.ListArray.from_arrays(
                row_offsets * banding.bands, buckets.ravel()
            ),
            "sketch": to_binary_array(sketches, row_offsets * sketches.shape[1]).cast(
                pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @arrow_udf(_SIGNATURE_SCHEMA)
    def signature_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_chunk_signatures(chunk) for chunk in iter_slices(batch)]
        )

    return texts.select("key", signature_udf("text").alias("signature")).select(
        "key", "signature.*"
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a `node` ID and smallest `key`."""
    return (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            _min_document_key().alias("key"),
            *(
                any_value(column).alias(column)
                for column in ("n_shingles", "buckets", "sketch")
            ),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _min_document_key() -> Column:
    return min_by("key", struct(isnull("key.doc_id"), "key"))


def _find_candidate_clusters(
    unique_signatures: DataFrame, min_percent: int, tile_rows: int, store: Materializer
) -> DataFrame:
    members = unique_signatures.select(
        explode("buckets").alias("group"), "node", lit(1 / tile_rows).alias("load")
    )
    sketches = unique_signatures.select("node", "sketch")
    clusters = approximate_components(
        members, sketches, _make_sketch_predicate(min_percent), store
    )
    return clusters.withColumnRenamed("component", "group")


def _join_texts(clustered_df: DataFrame, texts: DataFrame, tile_rows: int) -> DataFrame:
    tile_fraction = greatest(octet_length("text") / _TILE_BYTES, lit(1 / tile_rows))
    return (
        clustered_df.join(texts, "key")
        .select("group", "node", "n_shingles", "sketch", "text")
        .dropDuplicates(["node"])
        .withColumn("load", least(tile_fraction, lit(1.0)))
    )


def _prune_candidates(
    candidates: DataFrame, min_percent: int, words_per_shingle: int, store: Materializer
) -> DataFrame:
    """Return all cluster members except those in large clusters that provably have no match.

    `private` counts the shingles that no other text in the cluster has. These contribute to every
    union but to no intersection, as do the other text's private shingles, of which there are at
    least the cluster minimum (`fewest`). This gives an upper bound on the Jaccard similarity.
    """

    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = odd_sketches.compute_shingle_sets(texts, words_per_shingle)
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    members = candidates.select("group", "node", "load", "n_shingles")
    large_clusters = store(
        members.groupBy("group").agg(F.sum("load").alias("total")).filter("total > 1")
    )
    private_shingles = (
        candidates.join(large_clusters, "group", "left_semi")
        .select("group", "node", explode(shingles_udf("text")).alias("shingle"))
        .groupBy("group", "shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
    )
    private_counts = private_shingles.groupBy("node").agg(count("*").alias("private"))
    members_with_counts = store(
        members.join(private_counts, "node", "left").fillna(0, ["private"])
    )
    min_private_counts = store(
        members_with_counts.groupBy("group").agg(F.min("private").alias("fewest"))
    )
    max_intersection = col("n_shingles") - col("private")
    min_union = col("n_shingles") + col("fewest")
    can_match = 100 * max_intersection >= min_percent * min_union
    return store(
        members_with_counts.join(min_private_counts, "group").filter(can_match)
    )


def _assign_duplicate_groups(
    signatures: DataFrame,
    unique_signatures: DataFrame,
    components: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Assign each document its `component_id` and flag each group's representative in `leads`.

    Both sides of each join are materialized first so that Spark can split skewed partitions.
    """
    component = coalesce("component", "node").alias("component")
    assignments = store(
        unique_signatures.join(components, "node", "left").select(
            "digest", "key", component
        )
    )
    representatives = store(
        assignments.groupBy("component").agg(_min_document_key().alias("leader"))
    )
    representative_key = coalesce("leader", "key")
    return (
        signatures.select("key", "n_shingles", "digest")
        .join(
            assignments.drop("key").join(representatives, "component"), "digest", "left"
        )
        .select(
            "key",
            "n_shingles",
            representative_key["doc_id"].alias("component_id"),
            (representative_key == col("key")).alias("leads"),
        )
        .distinct()
    )


def _make_sketch_predicate(min_percent: int) -> PairPredicate:
    estimates = odd_sketches.estimate_jaccard_similarity(
        np.arange(odd_sketches.SKETCH_BITS + 1)
    )
    passes_cutoff = estimates >= odd_sketches.similarity_estimate_cutoff(
        min_percent / 100
    )

    def make_batch_predicate(batch: pa.RecordBatch):
        sketches = (
            to_bytes_and_offsets(batch["sketch"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        return lambda left, right: passes_cutoff[
            odd_sketches.hamming_distance(sketches[left], sketches[right])
        ]

    return make_batch_predicate


def _make_jaccard_predicate(min_percent: int, words_per_shingle: int) -> PairPredicate:
    sketch_predicate = _make_sketch_predicate(min_percent)

    def make_batch_predicate(batch: pa.RecordBatch):
        passes_sketch_filter = sketch_predicate(batch)
        shingle_sets = odd_sketches.compute_shingle_sets(
            batch["text"], words_per_shingle
        )

        def meets_threshold(left_index: int, right_index: int) -> bool:
            all_shingles = np.concatenate(
                [shingle_sets[left_index], shingle_sets[right_index]]
            )
            all_shingles.sort()
            intersection_size = np.count_nonzero(all_shingles[1:] == all_shingles[:-1])
            return 100 * intersection_size >= min_percent * (
                len(all_shingles) - intersection_size
            )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = passes_sketch_filter(left, right)
            mask[np.flatnonzero(mask)] = list(
                map(meets_threshold, left[mask], right[mask])
            )
            return mask

        return is_match

    return make_batch_predicate
