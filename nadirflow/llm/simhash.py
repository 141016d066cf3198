"""Near-duplicate detection using SimHash (Charikar, 2002) over word shingles.

Fingerprints are deduplicated first, so the search processes each one once regardless of how many
documents share it. The search finds every link; see `pigeonhole`.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, to_json, when
from xxhash import xxh64_intdigest

from nadirflow.llm.arranging import salted_lookup_join
from nadirflow.llm.components import connected_components
from nadirflow.llm.pigeonhole import find_near_duplicate_links
from nadirflow.llm.tables import document_key
from nadirflow.llm.words import use_small_batches
from nadirflow.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle is counted. Text with fewer than
    `shingle_size` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_fingerprint(text, shingle_size) for text in encoded], pa.int64()
        )

    return fingerprint(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (its component's smallest doc_id).

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Text is never
    truncated, and texts without words are linked like any other. Duplicate rows get identical
    results. Rows with a null doc_id connect their neighbors but never supply a component_id, so it
    is null for components containing only such rows. Other columns are ignored. Empty input
    produces an empty result.
    """
    fingerprints_df = _fingerprint_documents(documents, shingle_size)
    clusters_df = _cluster_fingerprints(fingerprints_df, max_distance)
    return salted_lookup_join(fingerprints_df, clusters_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per component, keeping the smallest doc_id and all columns.

    Ties caused by duplicate or null doc_id values are broken deterministically.
    """
    fingerprints_df = _fingerprint_documents(documents, shingle_size)
    canonical_keys = (
        _cluster_fingerprints(fingerprints_df, max_distance)
        .filter("leads")
        .select("first.*")
    )
    keyed_df = documents.select(struct("*").alias("row"), document_key()).select(
        "row", "identity.*"
    )
    # Spark keeps only the first row per key within each task before the shuffle. The join uses
    # the same keys as the window, so the text is shuffled only once.
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(*canonical_keys.columns).orderBy(tiebreaker)
    )
    deduplicated_df = keyed_df.withColumn("repeat", row_number).filter("repeat = 1")
    return deduplicated_df.join(
        canonical_keys.hint("merge"), canonical_keys.columns, "left_semi"
    ).select("row.*")


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), dtype="<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _fingerprint_documents(documents: DataFrame, shingle_size: int) -> DataFrame:
    use_small_batches(documents.sparkSession)
    fingerprint = simhash(col("text"), shingle_size).alias("fingerprint")
    return materialize(
        documents.select("doc_id", document_key(), fingerprint), "simhashes"
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each fingerprint's `first` row key, component_id and canonical-row flag (`leads`)."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("identity").alias("first")
    )
    distinct_df = materialize(distinct_df, "distinct_simhashes")
    edges = find_near_duplicate_links(distinct_df.select("fingerprint"), max_distance)
    components = connected_components(edges).toDF("fingerprint", "root")
    roots = components.select(col("root").alias("fingerprint"), "root").distinct()
    members = materialize(
        components.union(roots).join(distinct_df, "fingerprint"), "linked_simhashes"
    )
    canonical_expr = F.min(struct("first", "fingerprint")).alias("leader")
    canonical_df = materialize(
        members.groupBy("root").agg(canonical_expr), "component_leaders"
    )
    canonical_lookup_df = salted_lookup_join(members, canonical_df, "root").select(
        "fingerprint", "leader"
    )

    canonical_key = coalesce("leader.first", "first")
    clusters_df = distinct_df.join(canonical_lookup_df, "fingerprint", "left").select(
        "fingerprint",
        "first",
        when(~canonical_key["unnamed"], canonical_key["number"]).alias("component_id"),
        (coalesce("leader.fingerprint", "fingerprint") == col("fingerprint")).alias(
            "leads"
        ),
    )
    return materialize(clusters_df, "simhash_classes")
