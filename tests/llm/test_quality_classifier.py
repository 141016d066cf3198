import random

import numpy as np
import pytest

from nadirflow.llm import quality_classifier, queries
from nadirflow.llm.quality_classifier import (
    FourierFeatures,
    fit_isotonic,
    score_quality,
)
from nadirflow.llm.summing import sum_over_partitions
from nadirflow.llm.tables import LABELS, held_out, select_training_labels
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_corrupted_text,
    make_labels_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples():
    """Return (doc_id, text, label) examples, 20% of which are low quality."""
    rng = random.Random(4)
    positives = [
        (n, generate_prose(rng, rng.randint(60, 300)), 1) for n in range(100, 420)
    ]
    return positives + [
        (n, generate_corrupted_text(rng, n), 0) for n in range(420, 500)
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 9, 25)
    totals = rng.binomial(weights, np.linspace(0.1, 0.9, 25))
    means = {
        (a, b): totals[a:b].sum() / weights[a:b].sum()
        for b in range(26)
        for a in range(b)
    }
    expected = [
        max(min(means[a, b] for b in range(i + 1, 26)) for a in range(i + 1))
        for i in range(25)
    ]
    assert fit_isotonic(totals, weights) == pytest.approx(expected)


def test_arrays_are_summed_over_all_partitions(spark):
    def accumulate(batch, acc):
        np.add.at(acc, np.divmod(batch["id"].to_numpy() % 6000, 3000), 1)

    assert (
        sum_over_partitions(spark.range(18_000, numPartitions=5), accumulate, (2, 3000))
        == 3
    ).all()


def test_rejects_unlabelled_low_quality_documents_regardless_of_partitioning(
    spark, examples
):
    labels_df = make_labels_df(spark, [(n, label) for n, _, label in examples if n % 3])
    dfs = (
        make_documents_df(spark, [row[:2] for row in examples], n_partitions)
        for n_partitions in (1, 5)
    )
    scores, repartitioned_scores = (
        dict(collect_sorted_rows(score_quality(df, labels_df))) for df in dfs
    )
    assert [int(scores[n] >= 0.3) for n, _, _ in examples] == [
        label for _, _, label in examples
    ]
    assert repartitioned_scores == pytest.approx(scores, abs=1e-6)


def test_query_is_accurate_and_calibrated_on_held_out_data(spark, sample_dir):
    labels_df = LABELS.read(spark, sample_dir)
    assert select_training_labels(labels_df, "quality").filter(held_out()).isEmpty()
    held_out_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    metrics = "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    accuracy, brier = held_out_df.selectExpr(*metrics).first()
    assert accuracy > 0.95 and brier < 0.04


def test_handles_edge_case_rows_and_labels(spark, examples):
    rows = edge_case_rows() + [row[:2] for row in examples]
    labels = [(n, label) for n, _, label in examples] * 2
    labels = make_labels_df(
        spark, [*labels, (None, 1), (4, None), (5, 0), (5, 1), (1, 1), (9999, 0)]
    )
    df = with_conflicting_columns(make_documents_df(spark, rows))
    scored_rows = collect_sorted_rows(score_quality(df, labels))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[1] == scores[2] == scores[3] == 0 and (9, scores[10]) in scored_rows
    filtered_df = quality_classifier.fit(
        quality_classifier.compute_document_statistics(df), labels
    ).keep(df)
    assert filtered_df.columns == df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (n,) for n, score in scored_rows if score >= 0.3
    ]


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, known, score):
    df = make_documents_df(spark, [(1, "some words"), (2, "OTHER ### words")])
    assert collect_sorted_rows(score_quality(df, make_labels_df(spark, known))) == [
        (1, score),
        (2, score),
    ]
