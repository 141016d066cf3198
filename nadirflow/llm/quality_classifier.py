"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing training to
a linear system whose size is independent of the data. Each task accumulates the normal equations of
its labelled rows, Spark aggregates them, and only the totals are collected and solved. The
equations are accumulated per fold, so that calibration can use out-of-fold scores.
"""

from collections.abc import Iterator, Sized
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, pmod, stddev_pop, xxhash64

from nadirflow.llm.measures import count_texts
from nadirflow.llm.summing import lists_to_matrix, sum_over_partitions
from nadirflow.llm.tables import select_unanimous_labels
from nadirflow.llm.words import use_small_batches
from nadirflow.sources.workspace import materialize

KEEP_THRESHOLD = 0.3

# (numerator, denominator) counts for every statistic other than text length.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_stops", "n_words"),
    ("n_exclamations", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_letters", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_capitals", "n_letters"),
)
_DIMENSIONS = len(_RATIOS) + 1
_MIN_STDDEV = 0.05
_NUM_FOLDS = 4
_CALIBRATION_BINS = 500
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel exp(-sum(((x - y) / length_scales) ** 2) / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier that maps ridge scores to probabilities with a calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, points: np.ndarray) -> np.ndarray:
        """Return the probability of good quality per row of statistics, or 0 if it has no words."""
        ridge_scores = np.hstack(
            [self.features(points[rows]) @ self.weights for rows in _parts(points)]
        )
        calibrated = np.interp(
            np.round(ridge_scores, 9), self.knots, self.probabilities
        )
        return np.where(points[:, 0] > 0, calibrated, 0.0)

    def score(self, document_stats: DataFrame) -> DataFrame:
        """Return (doc_id, score) for each row from `compute_document_statistics`."""

        @arrow_udf("double")
        def predict_quality(statistics: pa.Array) -> pa.Array:
            return pa.array(self.predict(lists_to_matrix(statistics, _DIMENSIONS)))

        return document_stats.select(
            "doc_id", predict_quality("statistics").alias("score")
        )

    def keep(
        self, documents: DataFrame, threshold: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter to documents scoring at least `threshold`, preserving all columns. No shuffle."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(_compute_text_statistics(texts)))

        use_small_batches(documents.sparkSession)
        return documents.filter(predict_quality("text") >= threshold)


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    """Compute and materialize (doc_id, statistics) for reuse in both fitting and scoring."""

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        offsets = _DIMENSIONS * np.arange(len(texts) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, _compute_text_statistics(texts).ravel()
        )

    use_small_batches(documents.sparkSession)
    document_stats = documents.select(
        "doc_id", compute_statistics("text").alias("statistics")
    )
    return materialize(document_stats, "text_statistics")


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on (doc_id, label) rows and return (doc_id, score) for every document row.

    Scores depend only on the full, untruncated text, so identical texts and duplicate rows get the
    same score. Null or blank text scores 0. Rows with a null doc_id are scored but can't be
    labelled. Other columns are ignored, and empty input gives an empty result.
    """
    document_stats = compute_document_statistics(documents)
    return fit(document_stats, labels).score(document_stats)


def fit(
    document_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.1,
    seed: int = 1,
) -> QualityModel:
    """Fit a model on all labelled, non-blank rows from `compute_document_statistics`.

    The kernel's length scale is `bandwidth` standard deviations for each statistic. Null or
    conflicting labels are excluded. With no labels, every non-blank text scores 0.5; with labels
    from a single class, it scores as that class.
    """
    non_blank = document_stats.filter(col("statistics")[0] > 0)
    # Assign duplicate texts to the same fold to prevent label leakage during calibration.
    fold = pmod(xxhash64("statistics"), _NUM_FOLDS).alias("fold")
    labelled = non_blank.join(select_unanimous_labels(labels), "doc_id").select(
        "statistics", "label", fold
    )
    labelled = materialize(labelled, "quality_examples")
    stddevs_expr = array(
        *(stddev_pop(col("statistics")[i]) for i in range(_DIMENSIONS))
    )
    label_mean, stddevs = labelled.agg(avg("label"), stddevs_expr).first()
    if label_mean is None:
        feature_map = FourierFeatures.draw(np.ones(_DIMENSIONS), n_features, seed)
        return QualityModel(
            feature_map, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )

    length_scales = bandwidth * np.maximum(np.round(stddevs, 6), _MIN_STDDEV)
    feature_map = FourierFeatures.draw(length_scales, n_features, seed)
    equations = _normal_equations(labelled, feature_map, label_mean)

    def solve(system: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            system[:, :-1] + l2_penalty * np.eye(n_features), system[:, -1]
        )

    total = equations.sum(axis=0)
    out_of_fold_weights = np.stack([solve(total - held_out) for held_out in equations])
    return QualityModel(
        feature_map,
        solve(total),
        *_calibrate(labelled, feature_map, out_of_fold_weights)
    )


def fit_isotonic(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing least-squares fit to totals / weights (pool adjacent violators)."""
    pools: list[tuple[float, float, int]] = []
    for total, weight in zip(totals, weights):
        size = 1
        while pools and pools[-1][0] * weight >= total * pools[-1][1]:
            total, weight, size = map(sum, zip(pools.pop(), (total, weight, size)))
        pools.append((total, weight, size))
    return np.concatenate(
        [np.full(size, total / weight) for total, weight, size in pools]
    )


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, all 0 for null or blank text."""
    counts = pa.RecordBatch.from_struct_array(count_texts(texts))
    ratios = (
        np.divide(counts[num], np.maximum(counts[denom], 1)) for num, denom in _RATIOS
    )
    return np.log1p(np.column_stack([counts["n_words"], *ratios]))


def _parts(rows: Sized) -> Iterator[slice]:
    return (
        slice(start, start + _ROW_BATCH_SIZE)
        for start in range(0, len(rows), _ROW_BATCH_SIZE)
    )


def _examples(
    batch: pa.RecordBatch, feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a batch's features, labels and folds in chunks of bounded size."""
    for chunk in (batch[rows] for rows in _parts(batch)):
        features = feature_map(lists_to_matrix(chunk["statistics"], _DIMENSIONS))
        yield features, chunk["label"].to_numpy(), chunk["fold"].to_numpy()


def _normal_equations(
    labelled: DataFrame, feature_map: FourierFeatures, label_mean: float
) -> np.ndarray:
    """Compute the matrix [Z'Z | Z'y] per fold, for features Z and centred labels y."""

    def accumulate(batch: pa.RecordBatch, equations: np.ndarray) -> None:
        for features, labels, folds in _examples(batch, feature_map):
            augmented = np.column_stack([features, labels - label_mean])
            for fold in range(_NUM_FOLDS):
                equations[fold] += features[folds == fold].T @ augmented[folds == fold]

    n_features = len(feature_map.phases)
    return sum_over_partitions(
        labelled, accumulate, (_NUM_FOLDS, n_features, n_features + 1)
    )


def _calibrate(
    labelled: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to a fine-grained histogram of all out-of-fold scores and labels."""

    def accumulate(batch: pa.RecordBatch, histogram: np.ndarray) -> None:
        for features, labels, folds in _examples(batch, feature_map):
            scores = np.clip((features * out_of_fold_weights[folds]).sum(axis=1), -1, 1)
            bins = np.rint((scores + 1) * _CALIBRATION_BINS).astype(int)
            np.add.at(histogram, (labels, bins), 1)

    negatives, positives = sum_over_partitions(
        labelled, accumulate, (2, 2 * _CALIBRATION_BINS + 1)
    )
    non_empty_bins = np.flatnonzero(negatives + positives)
    return non_empty_bins / _CALIBRATION_BINS - 1, fit_isotonic(
        positives[non_empty_bins], (negatives + positives)[non_empty_bins]
    )
