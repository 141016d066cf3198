import random

import pytest
from pyspark.sql.functions import col

from nadirflow.llm.fingerprints import BottomK, to_hex
from tests.comparing import physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    with_conflicting_columns,
    words,
)

ESTIMATE_COLUMNS = ("other_resemblance", "other_containment", "text_shingles")


def shingles(tokens: list[str]) -> set[tuple]:
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def exact_similarity(tokens: list[str], other_tokens: list[str]) -> tuple:
    left = shingles(tokens)
    right = shingles(other_tokens)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def estimate_similarity(spark, sketch: BottomK, pairs) -> list[tuple]:
    rows = [
        (n, " ".join(left), "\n ".join(right)) for n, (left, right) in enumerate(pairs)
    ]
    df = spark.createDataFrame(rows, ["n", "text", "other"])
    similarity_df = sketch.compare(df, "text", ["other"])
    return [
        row[1:] for row in collect_sorted_rows(similarity_df, "n", *ESTIMATE_COLUMNS)
    ]


def test_small_sets_are_compared_exactly(spark):
    tokens = words(random.Random(9), 60)
    pairs = [
        (tokens[:a], tokens[b:])
        for a, b in ((60, 0), (40, 20), (30, 30), (20, 0), (3, 57))
    ]
    pairs += [(tokens[:3], tokens[:3]), (tokens[:6] * 9, tokens[:6] * 2)]
    assert estimate_similarity(spark, BottomK(), pairs) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_large_set_estimates_are_within_sampling_error(spark):
    tokens = words(random.Random(10), 20_000)
    pairs = [
        (tokens[:a], tokens[b:])
        for a, b in ((15_000, 5000), (10_000, 0), (12_000, 10_000))
    ]
    for actual, pair in zip(
        estimate_similarity(spark, BottomK(size=1024), pairs), pairs
    ):
        assert actual[:2] == pytest.approx(exact_similarity(*pair)[:2], abs=0.06)
        assert actual[2] == pytest.approx(exact_similarity(*pair)[2], rel=0.12)


def test_merged_chunk_fingerprints_match_full_document_fingerprint(spark):
    tokens = words(random.Random(11), 3004)
    sketch = BottomK(size=32)
    chunks = [
        (None, " ".join(tokens[start : start + 104])) for start in range(0, 3000, 100)
    ]
    fingerprints_df = sketch.of_documents(
        make_documents_df(spark, chunks * 2 + [(1, "")])
    )
    merged_df = sketch.of_groups(fingerprints_df, "doc_id")
    full_docs_df = make_documents_df(spark, [(None, " ".join(tokens)), (1, None)])
    for part_shingles in (7, 10**6):
        expected_df = BottomK(size=32, part_shingles=part_shingles).of_documents(
            full_docs_df
        )
        assert collect_sorted_rows(
            expected_df, "doc_id", "fingerprint"
        ) == collect_sorted_rows(merged_df)


def test_fingerprints_edge_cases_without_python_udfs_or_shuffle(spark):
    df = spark.createDataFrame(edge_case_rows(), "doc_id long, text string")
    fingerprints_df = BottomK().of_documents(with_conflicting_columns(df))
    assert not any(
        node in physical_plan(fingerprints_df)
        for node in ("EvalPython", "InArrow", "Exchange")
    )
    actual = collect_sorted_rows(
        fingerprints_df.select("doc_id", to_hex(col("fingerprint")).alias("hex"))
    )
    hex_by_id = dict(actual)
    assert (
        len(actual) == len(edge_case_rows()) and actual.count((9, hex_by_id[10])) == 2
    )
    assert [len(hex_by_id[n]) // 16 for n in (1, 2, 3, 4, 7, 8)] == [0, 0, 0, 1, 128, 1]
    assert BottomK().of_documents(df.limit(0)).isEmpty()


def test_empty_texts_are_similar_only_to_each_other(spark):
    pairs = [([], []), ([], ["word"]), (["word"], [])]
    assert estimate_similarity(spark, BottomK(), pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]
