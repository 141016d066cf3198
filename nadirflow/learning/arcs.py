"""Estimate orbital period and inclination for each long, continuous tracking arc.

The model is sin(latitude) = amplitude * sin(2*pi*t/period + phase). For a given period the best
fit follows from sums of y*exp(iwt) and exp(2iwt) over the rows. Within a five-minute block these
are power series in t, so a few moments per block give them for *every* period, to rounding error.
Spark aggregates the moments, so the search over periods never reads the raw rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, degrees, least, lit, pmod, radians, sin

from nadirflow.constants import DAY, TRACK_BREAK_SECONDS
from nadirflow.functions.clock import floor_div
from nadirflow.learning.orbits import observed_points
from nadirflow.operators.series import Series
from nadirflow.sources.workspace import checkpoint

PERIOD_RANGE_SECONDS = (5000.0, 6500.0)
MIN_POINTS = 30
MIN_SPAN_SECONDS = 2760

# The block length equals the gap that ends an arc, so a block never spans two arcs.
_BLOCK_SECONDS = TRACK_BREAK_SECONDS
_HALF_BLOCK = _BLOCK_SECONDS / 2
_POWERS = np.arange(12)
_FACTORIALS = np.array([math.factorial(power) for power in _POWERS])
_OVERSAMPLING_FACTOR = 16
_CANDIDATE_PEAK_RATIO = 0.97
_ZOOMS, _ZOOM_POINTS = 6, 17

_BLOCK_SERIES = Series(keys=("id",), order=("start_ts",), span=30 * DAY)
_SCHEMA = (
    "id long, start_ts long, end_ts long, points long, "
    "amplitude double, period_seconds double, phase double, rmse double"
)


def fit_arcs(positions: DataFrame) -> DataFrame:
    """Fit a least-squares sinusoid to each sufficiently long arc to get period and inclination."""
    y = sin(radians("latitude"))
    offset = pmod("ts_unix", lit(_BLOCK_SECONDS)) / _HALF_BLOCK - 1
    powers = [lit(1.0)]
    while len(powers) < len(_POWERS):
        powers.append(powers[-1] * offset)
    blocks = (
        observed_points(positions)
        .groupBy("id", floor_div("ts_unix", _BLOCK_SECONDS).alias("block"))
        .agg(
            F.min("ts_unix").alias("start_ts"),
            F.max("ts_unix").alias("end_ts"),
            F.sum(y * y).alias("yy"),
            *(F.sum(power).alias(f"t{index}") for index, power in enumerate(powers)),
            *(
                F.sum(y * power).alias(f"y{index}")
                for index, power in enumerate(powers)
            ),
        )
    )
    gap_seconds = col("start_ts") - col("prev_end_ts")
    arc_window = Window.partitionBy("id", "run_no")
    span = F.max("end_ts").over(arc_window) - F.min("start_ts").over(arc_window)
    return (
        _BLOCK_SERIES.with_runs(
            checkpoint(blocks), gap_seconds >= TRACK_BREAK_SECONDS, ["end_ts"]
        )
        .withColumn(
            "is_long",
            (F.sum("t0").over(arc_window) >= MIN_POINTS) & (span >= MIN_SPAN_SECONDS),
        )
        .filter("is_long")
        .groupBy("id", "run_no")
        .applyInArrow(_fit_arc, _SCHEMA)
        .withColumn("inclination_deg", degrees(asin(least("amplitude", lit(1.0)))))
    )


@dataclass(frozen=True)
class _Arc:
    """Moments of consecutive blocks, with time measured from the midpoint of the first block."""

    plain: np.ndarray
    weighted: np.ndarray

    def fit(self, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the explained sum of squares and amplitude * exp(i * phase) per angular rate."""
        phasors = np.exp(
            1j * np.outer(rates, _BLOCK_SECONDS * np.arange(len(self.plain)))
        )
        return self._solve(rates, phasors @ self.weighted, phasors**2 @ self.plain)

    def scan(self, min_rate: float, max_rate: float) -> tuple[np.ndarray, np.ndarray]:
        """Return a grid of rates and the explained sum of squares at each, computed by FFT.

        The grid is fine enough that no peak is missed.
        """
        n_fft = 1 << max(_OVERSAMPLING_FACTOR * len(self.plain), 1024).bit_length()
        bin_width = 2 * math.pi / (n_fft * _BLOCK_SECONDS)
        bins = np.arange(
            math.ceil(min_rate / bin_width), math.floor(max_rate / bin_width) + 1
        )
        weighted, unweighted = (
            np.column_stack(
                [np.fft.rfft(moment, n_fft)[indices].conj() for moment in moments.T]
            )
            for moments, indices in ((self.weighted, bins), (self.plain, 2 * bins))
        )
        endpoints = self.fit(np.array([min_rate, max_rate]))[0]
        interior = self._solve(bins * bin_width, weighted, unweighted)[0]
        return (
            np.r_[min_rate, bins * bin_width, max_rate],
            np.r_[endpoints[0], interior, endpoints[1]],
        )

    def _solve(
        self, rates: np.ndarray, weighted: np.ndarray, unweighted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        taylor_coeffs = (1j * _HALF_BLOCK * rates[:, None]) ** _POWERS / _FACTORIALS
        signal = (taylor_coeffs * weighted).sum(axis=1)
        harmonic = (taylor_coeffs * 2.0**_POWERS * unweighted).sum(axis=1)
        count = self.plain[:, 0].sum()
        # Solve the normal equations, with the cosine and sine coefficients as one complex number.
        solution = (
            2
            * (count * signal - harmonic * signal.conj())
            / (count**2 - np.abs(harmonic) ** 2)
        )
        return (solution * signal.conj()).real, 1j * solution.conj()


def _find_best_rate(arc: _Arc) -> float:
    """Refine each candidate peak with an iterative grid search and return the best-fitting rate."""
    rates, explained = arc.scan(
        *(2 * math.pi / period for period in PERIOD_RANGE_SECONDS[::-1])
    )
    padded = np.r_[-np.inf, explained, -np.inf]
    is_peak = (explained > padded[:-2]) & (explained >= padded[2:])
    peaks = []
    for peak_idx in np.flatnonzero(
        is_peak & (explained >= _CANDIDATE_PEAK_RATIO * explained.max())
    ):
        grid = rates
        for _ in range(_ZOOMS):
            bracket = grid[max(peak_idx - 1, 0) : peak_idx + 2]
            grid = np.linspace(bracket[0], bracket[-1], _ZOOM_POINTS)
            scores = arc.fit(grid)[0]
            peak_idx = scores.argmax()
        peaks.append((scores[peak_idx], grid[peak_idx]))
    return max(peaks)[1]


def _fit_arc(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by("block")
    unweighted, weighted = (
        np.column_stack([blocks[f"{prefix}{power}"].to_numpy() for power in _POWERS])
        for prefix in "ty"
    )
    arc = _Arc(unweighted, weighted)
    num_points = round(unweighted[:, 0].sum())
    rate = _find_best_rate(arc)
    (explained,), (phasor,) = arc.fit(np.array([rate]))
    start_offset = blocks["start_ts"][0].as_py() % _BLOCK_SECONDS - _HALF_BLOCK
    return pa.table(
        {
            "id": blocks["id"][:1],
            "start_ts": blocks["start_ts"][:1],
            "end_ts": blocks["end_ts"][-1:],
            "points": [num_points],
            "amplitude": [abs(phasor)],
            "period_seconds": [np.clip(2 * math.pi / rate, *PERIOD_RANGE_SECONDS)],
            "phase": [
                (np.angle(phasor) + rate * start_offset + 2 * math.pi) % (2 * math.pi)
            ],
            "rmse": [
                math.sqrt(
                    max(blocks["yy"].to_numpy().sum() - explained, 0.0) / num_points
                )
            ],
        }
    )
