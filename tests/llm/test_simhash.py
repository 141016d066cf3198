import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from nadirflow.llm import pigeonhole, queries
from nadirflow.llm.components import connected_components
from nadirflow.llm.simhash import drop_near_duplicates, find_near_duplicates
from nadirflow.llm.tables import DOCUMENTS
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    edge_case_rows,
    with_conflicting_columns,
    words,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(values, max_distance: int) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in values}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = reference_connected_components({value for _, value in fingerprints}, 3)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    return sort_rows(
        (n, f"{value:016x}", min_doc_ids.get(components[value]))
        for n, value in fingerprints
    )


def make_near_duplicates() -> list[tuple]:
    """Generate chains of documents in which each differs from the previous one by one word."""
    rng, rows = random.Random(5), []
    for chain in range(4):
        tokens = words(rng, 300)
        for step in range(25):
            tokens[rng.randrange(300)] = words(rng, 1)[0]
            rows.append((1000 - 25 * chain - step, " ".join(tokens)))
    return rows


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(DOCUMENTS.read(spark, small_dir), "doc_id", "text")
    assert collect_sorted_rows(
        queries.simhash_components(spark, small_dir)
    ) == expected_rows(rows)


def test_deduplicates_edge_cases_near_duplicate_chains_and_many_exact_duplicates(spark):
    rows = (
        edge_case_rows()
        + make_near_duplicates()
        + [(n, "One and the same text") for n in range(100, 160)]
    )
    df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = expected_rows(rows)
    actual = sort_rows(
        (n, f"{v % 2**64:016x}", c) for n, v, c in find_near_duplicates(df).collect()
    )
    assert actual == expected
    components = {component for _, _, component in expected}
    assert len(components) < len({value for _, value, _ in expected}) - 30

    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    # Two different texts share doc_id 9, and each forms its own component.
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        (n,) for n in [*components, 9]
    )


@pytest.mark.parametrize(
    ("distance", "n_partitions", "bucket_rows"),
    [
        (3, None, 20_000),
        (3, 2, 20_000),
        (3, 3, 8),
        (3, 6, 8),
        (6, None, 50),
        (0, None, 50),
    ],
)
def test_components_match_reference_regardless_of_partitioning_or_tiling(
    spark, distance, n_partitions, bucket_rows
):
    rng, values = random.Random(6), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            values.add(value - 2**63)
    # A third of the values differ in only 14 bits, which creates skewed buckets.
    values |= {rng.getrandbits(14) << 20 for _ in range(220)}
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    components_df = connected_components(
        pigeonhole.find_near_duplicate_links(df, distance, n_partitions, bucket_rows)
    )
    roots = {
        value: min(group)
        for value, group in reference_connected_components(values, distance).items()
    }
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    marginal_costs = np.random.default_rng(7).lognormal(0, 2, (4, 4, 50))
    costs = np.cumulative_sum(marginal_costs, axis=1, include_initial=True)
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 4 + 1).all() and thresholds.min() == -1
    allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    for query, query_thresholds in enumerate(thresholds.T):
        min_cost = min(
            costs[range(4), allocation, query].sum() for allocation in allocations
        )
        assert costs[range(4), query_thresholds + 1, query].sum() == pytest.approx(
            min_cost
        )


def test_correlated_bits_share_a_partition():
    group_ids = np.arange(64) % 4
    groups = pigeonhole.group_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.05), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_connected_components_of_long_chain_and_large_star_graphs(spark):
    chain = random.Random(8).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "left long, right long")
    )
    expected = [(n, 0) for n in range(1, 400)] + [
        (n, 1000) for n in [*range(1001, 1300), 2000]
    ]
    assert collect_sorted_rows(components_df) == expected
