"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles.

Fingerprints merge exactly, because the fingerprint of a union is the k smallest hashes of its
inputs' fingerprints. They estimate resemblance and containment (Broder, 1997) and the distinct
shingle count (Bar-Yossef et al., 2002). Only Spark expressions are used; no Python runs in tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from nadirflow.llm.words import WORD_PATTERN

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds fingerprints of up to `size` ascending 63-bit hashes, as `array<long>` columns.

    A text with fewer than `shingle_words` words forms a single shingle. A null or blank text has an
    empty fingerprint. Long texts are sketched in chunks of `part_shingles` shingles, which doesn't
    affect the result. Estimates are exact for sets with fewer than `size` shingles.
    """

    size: int = 128
    shingle_words: int = 5
    part_shingles: int = 4096

    def of_text(self, text: Column) -> Column:
        """Compute the fingerprint of the full text."""
        words = regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)
        return _bind_once(transform(words, lambda word: xxhash64(word)), self._of_words)

    def of_documents(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, fingerprint and n_shingles per row, including duplicates and null ids."""
        fingerprints = documents.select(
            "doc_id", self.of_text(col("text")).alias("fingerprint")
        )
        return fingerprints.withColumn(
            "n_shingles", self.distinct_count(col("fingerprint"))
        )

    def compare(
        self, df: DataFrame, text_col: str, other_cols: Sequence[str]
    ) -> DataFrame:
        """Compare one text column with others, such as other versions of the same text.

        Adds or replaces <text_col>_fingerprint and <text_col>_shingles, plus <other>_fingerprint,
        <other>_resemblance and <other>_containment for each of `other_cols`. Containment is the
        fraction of the shingles of `text_col` found in the other column.
        """
        fingerprints = {
            f"{name}_fingerprint": self.of_text(col(name))
            for name in (text_col, *other_cols)
        }
        text_fingerprint = col(f"{text_col}_fingerprint")
        estimates = {f"{text_col}_shingles": self.distinct_count(text_fingerprint)}
        for name in other_cols:
            estimates[f"{name}_resemblance"] = self.resemblance(
                text_fingerprint, col(f"{name}_fingerprint")
            )
            estimates[f"{name}_containment"] = self.containment(
                text_fingerprint, col(f"{name}_fingerprint")
            )
        return df.withColumns(fingerprints).withColumns(estimates)

    def of_groups(self, fingerprints: DataFrame, key_col: str) -> DataFrame:
        """Merge the `fingerprint` of all rows with the same key, such as the pages of a site.

        Each task first reduces its part of a group to the smallest hashes, so groups can be
        arbitrarily large. Null keys form their own group.
        """
        hashes = fingerprints.select(
            col(key_col).alias("key"), explode_outer("fingerprint").alias("hash")
        )
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("rank", rank).filter(col("rank") <= self.size)
        )
        merged = bottom_k.groupBy("key").agg(sort_array(collect_list("hash")))
        return merged.toDF(key_col, "fingerprint")

    def merge(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of the union of two shingle sets."""
        return F.slice(sort_array(array_union(left, right)), 1, self.size)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, returning 1 if both fingerprints are empty."""
        intersection = array_intersect(left, right)

        def estimate_jaccard(union: Column) -> Column:
            return _ratio(F.size(array_intersect(union, intersection)), F.size(union))

        return _bind_once(self.merge(left, right), estimate_jaccard)

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of `inner`'s shingles in `outer`, returning 1 if `inner` is empty.

        Only hashes within the range covered by `outer` are comparable. The result is null if
        `outer` is so much larger that no hash of `inner` falls in that range.
        """
        upper_bound = coalesce(get(outer, self.size - 1), lit(_MAX_HASH))
        n_comparable = _bind_once(
            upper_bound,
            lambda bound: F.size(F.filter(inner, lambda value: value <= bound)),
        )
        estimate = try_divide(F.size(array_intersect(inner, outer)), n_comparable)
        return when(F.size(inner) == 0, 1.0).otherwise(estimate)

    def distinct_count(self, fingerprint: Column) -> Column:
        """Estimate the number of distinct shingles, as a double."""
        normalized_kth_hash = (get(fingerprint, self.size - 1) + 1.0) / float(_MAX_HASH)
        return coalesce(
            (self.size - 1) / normalized_kth_hash, F.size(fingerprint).cast("double")
        )

    def _of_words(self, word_hashes: Column) -> Column:
        last_start = greatest(F.size(word_hashes) - self.shingle_words, lit(0))

        def hash_shingle(start: Column) -> Column:
            hashes = (
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*hashes), 1)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = sequence(
                chunk_start, least(chunk_start + self.part_shingles - 1, last_start)
            )
            return self.merge(acc, transform(starts, hash_shingle))

        empty = array().cast("array<long>")
        chunk_starts = sequence(lit(0), last_start, lit(self.part_shingles))
        return when(
            F.size(word_hashes) > 0, aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 lowercase hex digits per hash."""
    digits = transform(fingerprint, lambda value: lpad(F.hex(value), 16, "0"))
    return lower(array_join(digits, ""))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(1.0))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so lambdas don't recompute it per element."""
    return transform(array(value), lambda bound: func(bound))[0]
