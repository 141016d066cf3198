"""Linking 64-bit fingerprints within a Hamming distance by the generalised pigeonhole principle.

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to distance - m + 1. Two fingerprints within the distance then differ by at most the threshold
in at least one partition (Qin et al., 2018). Any such allocation finds every link, so each
fingerprint uses the one with the fewest estimated candidates, which avoids skewed buckets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from nadirflow.llm.components import union_components
from nadirflow.llm.summing import sum_over_partitions
from nadirflow.llm.words import mix_hash, slice_by_size, ranges
from nadirflow.operators.groups import map_groups
from nadirflow.operators.joins import join_dimension
from nadirflow.sources.workspace import checkpoint

MAX_BUCKET_ROWS = 20_000

_FINGERPRINT_BITS = 64
_HISTOGRAM_BITS = 16
# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_PAIR_BATCH_SIZE = 1 << 20


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return links (left, right) between distinct values of a materialized `fingerprint` column.

    The links give the same connected components as all pairs within `max_distance`, but omit some
    of those pairs: each task reduces its verified pairs to a spanning forest. `n_partitions` is the
    number of bit partitions and defaults to the cheapest for the row count. Buckets with more than
    `max_bucket_rows` entries or probes are split into tiles across tasks. Neither setting affects
    the connected components.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError("the distance must be from 0 to 63 bits")
    fingerprints = fingerprints.select("fingerprint")
    n_rows, correlations = _bit_correlations(fingerprints)
    n_partitions = n_partitions or _choose_partition_count(n_rows, max_distance)
    partitions = _build_index(
        fingerprints, group_bits(correlations, n_partitions), max_distance
    )
    partitions_broadcast = fingerprints.sparkSession.sparkContext.broadcast(partitions)

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_signatures(
                batch, partitions_broadcast.value, max_distance
            )

    signatures = fingerprints.mapInArrow(
        emit_signatures, "fingerprint long, bucket long, probes boolean"
    )
    tiles = _tile_skewed_buckets(signatures, max_bucket_rows)
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_groups(tiles, ["tile"], [], verify, "left long, right long")


def group_bits(correlations: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Split the bits into partitions of near-equal width, keeping correlated bits together.

    This confines skew to a few partitions, which threshold allocation can then avoid.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(_FINGERPRINT_BITS))
    unassigned = list(range(_FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        bits = [
            unassigned.pop(
                abs_correlations[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Compute the minimum-cost thresholds [partition, query] by vectorized dynamic programming.

    `costs[p, t + 1, q]` is the cost of threshold t in partition p for query q, for t from -1 to the
    maximum distance. The values t + 1 must sum to that distance + 1.
    """
    n_partitions, n_levels, n_queries = costs.shape
    min_costs = np.full((n_levels, n_queries), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, dtype=np.int64)
    for partition in range(n_partitions):
        for budget in reversed(range(n_levels)):
            options = min_costs[budget::-1] + costs[partition, : budget + 1]
            choices[partition, budget], min_costs[budget] = options.argmin(
                axis=0
            ), options.min(axis=0)
    allocations = np.zeros((n_partitions, n_queries), dtype=np.int64)
    remaining = n_levels - 1
    for partition in reversed(range(n_partitions)):
        allocations[partition] = choices[partition, remaining, np.arange(n_queries)]
        remaining = remaining - allocations[partition]
    return allocations - 1


@dataclass(frozen=True)
class _BitPartition:
    """A subset of the fingerprint's bit positions, split into slices of at most 16 bits.

    `rings[s][d, v]` counts the fingerprints whose slice s is at Hamming distance d from value v.
    """

    slices: Sequence[Sequence[int]]
    rings: Sequence[np.ndarray]

    def bits(self) -> list[int]:
        return [1 << bit for bits in self.slices for bit in bits]

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate probe and candidate cost [threshold + 1, query], assuming independent slices."""
        candidate_counts, *other_counts = (
            r[:, _project_bits(values, s)] for r, s in zip(self.rings, self.slices)
        )
        total = max(1.0, self.rings[0][0].sum())
        distances = range(len(candidate_counts))
        for counts in other_counts:
            candidate_counts = np.stack(
                [
                    (candidate_counts[: d + 1] * counts[d::-1]).sum(axis=0)
                    for d in distances
                ]
            )
            candidate_counts /= total
        probe_counts = np.array(
            [[comb(len(self.bits()), distance)] for distance in distances], dtype=float
        )
        return np.cumulative_sum(
            candidate_counts + _PROBE_COST * probe_counts, axis=0, include_initial=True
        )


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _project_bits(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    signed = values.view(np.int64)
    return sum((signed >> bit & 1) << position for position, bit in enumerate(bits))


def _bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    def accumulate(batch: pa.RecordBatch, gram_matrix: np.ndarray) -> None:
        bits = np.unpackbits(
            _fingerprints_to_numpy(batch).view(np.uint8), bitorder="little"
        ).reshape(-1, _FINGERPRINT_BITS)
        augmented = np.column_stack([bits, np.ones(len(bits))])
        gram_matrix += augmented.T @ augmented

    gram_matrix = sum_over_partitions(
        fingerprints, accumulate, (_FINGERPRINT_BITS + 1,) * 2
    )
    n_rows = int(gram_matrix[-1, -1])
    moments = gram_matrix / max(n_rows, 1)
    covariances = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddevs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return n_rows, covariances / np.outer(stddevs, stddevs)


def _choose_partition_count(n_rows: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Narrower partitions need fewer probes, while wider ones yield fewer false-positive candidates.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = _FINGERPRINT_BITS // n_partitions
        allocations = map(len, np.array_split(range(max_distance + 1), n_partitions))
        n_probes = sum(
            comb(width, distance)
            for allocation in allocations
            for distance in range(allocation)
        )
        return n_probes * (_PROBE_COST + n_rows / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _build_index(
    fingerprints: DataFrame, bit_groups: list[list[int]], max_distance: int
) -> list[_BitPartition]:
    """Build bit partitions with exact fingerprint histograms (a few MB at any corpus size)."""
    sliced_groups = [
        np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS)) for bits in bit_groups
    ]
    slices = [bits.tolist() for group in sliced_groups for bits in group]

    def accumulate(batch: pa.RecordBatch, histograms: np.ndarray) -> None:
        for histogram, bits in zip(histograms, slices):
            np.add.at(histogram, _project_bits(_fingerprints_to_numpy(batch), bits), 1)

    shape = len(slices), 1 << _HISTOGRAM_BITS
    histograms = iter(sum_over_partitions(fingerprints, accumulate, shape))

    def count_by_distance(width: int) -> np.ndarray:
        counts = np.zeros((max_distance + 1, 1 << width), dtype=np.float32)
        counts[0] = next(histograms)[: 1 << width]
        for bit in range(width):
            counts[1:] += counts[:-1, np.arange(1 << width) ^ (1 << bit)]
        return counts

    return [
        _BitPartition(
            [bits.tolist() for bits in group],
            [count_by_distance(len(bits)) for bits in group],
        )
        for group in sliced_groups
    ]


def _generate_signatures(
    batch: pa.RecordBatch, partitions: Sequence[_BitPartition], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry per partition, plus probes within its thresholds."""
    values = _fingerprints_to_numpy(batch)
    thresholds = allocate_thresholds(
        np.stack([partition.costs(values) for partition in partitions])
    )

    def build_batch(
        rows: np.ndarray, buckets: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        bucketed = batch.take(rows).append_column(
            "bucket", pa.array(buckets.view(np.int64))
        )
        return bucketed.append_column("probes", pa.array(np.full(len(rows), is_probe)))

    for partition_id, partition in enumerate(partitions):
        keys = values & np.uint64(sum(partition.bits()))
        yield build_batch(np.arange(len(keys)), mix_hash(keys, partition_id), False)
        for distance in range(max_distance + 1):
            rows = np.flatnonzero(thresholds[partition_id] >= distance)
            if not len(rows):
                break
            flip_masks = np.array(
                list(map(sum, combinations(partition.bits(), distance))), np.uint64
            )
            for chunk in slice_by_size(
                np.full(len(rows), len(flip_masks)), _PAIR_BATCH_SIZE
            ):
                probe_keys = (keys[rows[chunk], None] ^ flip_masks).ravel()
                yield build_batch(
                    np.repeat(rows[chunk], len(flip_masks)),
                    mix_hash(probe_keys, partition_id),
                    True,
                )


def _tile_skewed_buckets(signatures: DataFrame, max_bucket_rows: int) -> DataFrame:
    """Salt skewed buckets into a grid of tiles, so every probe-entry pair still shares a tile."""
    is_probe = col("probes")

    def count_salts(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / max_bucket_rows), lit(1))

    grids = signatures.groupBy("bucket").agg(
        count_salts(is_probe).alias("probe_strips"),
        count_salts(~is_probe).alias("entry_strips"),
    )
    skewed_buckets = checkpoint(grids.filter("probe_strips * entry_strips > 1"))
    df = join_dimension(signatures, skewed_buckets, ["bucket"], "left").fillna(1)
    n_salts = when(is_probe, col("probe_strips")).otherwise(col("entry_strips"))
    n_replicas = when(is_probe, col("entry_strips")).otherwise(col("probe_strips"))
    df = df.withColumn("own", pmod(xxhash64("fingerprint"), n_salts))
    df = df.withColumn("across", explode(sequence(lit(0), n_replicas - 1)))
    tile = when(is_probe, xxhash64("bucket", "own", "across"))
    tile = tile.otherwise(xxhash64("bucket", "across", "own"))
    return df.select(tile.alias("tile"), "probes", "fingerprint")


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each tile's probes with its entries and return a spanning forest of the matches.

    The batch must contain complete tiles and be sorted by tile.
    """
    tiles = batch["tile"].to_numpy()
    values = _fingerprints_to_numpy(batch)
    nodes, node_ids = np.unique(batch["fingerprint"].to_numpy(), return_inverse=True)
    is_probe = batch["probes"].to_numpy(zero_copy_only=False)
    probes = np.flatnonzero(is_probe)
    entries = np.flatnonzero(~is_probe)
    starts = np.searchsorted(tiles[entries], tiles[probes], "left")
    counts = np.searchsorted(tiles[entries], tiles[probes], "right") - starts
    roots = np.arange(len(nodes))
    for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], counts[chunk])
        right = entries[ranges(starts[chunk], counts[chunk])]
        is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        roots = union_components(
            roots, node_ids[left[is_match]], node_ids[right[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"left": nodes[non_roots], "right": nodes[roots[non_roots]]})
