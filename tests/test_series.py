import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, when, zeroifnull

from nadirflow.operators.series import Series, change, differs_from_previous
from tests.brute_force import group_by, split
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    value_choices = (None, 0, 0, 5)
    records = [
        (
            rng.choice((1, 1, 2)),
            rng.randrange(-60, 60) ** 3 // 900,
            tiebreaker,
            rng.choice(value_choices),
        )
        for tiebreaker in range(300)
    ]
    return spark.createDataFrame(
        [*records, (3, 0, 0, None)], "key long, t long, tie long, v long"
    )


@pytest.fixture(
    params=[(("key",), 1), (("key",), 17), (("key",), 10**6), ((), 17)], ids=str
)
def series(request):
    keys, span = request.param
    return Series(keys, ("t", "tie"), span)


def whole(series):
    return Window.partitionBy(*series.keys).orderBy(*series.order)


def test_with_neighbours_matches_unchunked_window(rows, series):
    window = whole(series)
    expected = rows.select("*", lag("v").over(window), lead("v").over(window))
    actual = series.with_neighbours(rows, ["v"])
    assert collect_sorted_rows(
        actual, *rows.columns, "prev_v", "next_v"
    ) == collect_sorted_rows(expected.toDF(*"abcdef"))


def test_run_numbers_match_unchunked_window(rows, series):
    window = whole(series)
    is_run_start = differs_from_previous("v") | (change("t") > 3)
    expected = rows.withColumns(
        {f"prev_{name}": lag(name).over(window) for name in "tv"}
    )
    expected = expected.withColumn("run_no", 1 + count_if(is_run_start).over(window))
    actual = series.with_runs(rows, is_run_start, ["v"])
    assert collect_sorted_rows(actual, *rows.columns, "run_no") == collect_sorted_rows(
        expected, *rows.columns, "run_no"
    )


def test_with_close_neighbours_returns_only_neighbours_within_range(rows, series):
    window = whole(series)
    neighbour_columns = [
        when(
            F.abs(offset_fn("t").over(window) - col("t")) < 3,
            offset_fn("tie").over(window),
        )
        for offset_fn in (lag, lead)
    ]
    expected = rows.select("tie", *neighbour_columns).toDF(*"abc")
    actual = series.with_close_neighbours(rows, [], reach=3)
    assert collect_sorted_rows(
        actual, "tie", "prev_tie", "next_tie"
    ) == collect_sorted_rows(expected)


def test_runs_match_sequential_reference(rows, series):
    def is_run_start(prev_row, row):
        return (
            row.t - prev_row.t > 3
            or None not in (prev_row.v, row.v)
            and prev_row.v != row.v
        )

    expected = []
    sorted_rows = sorted(rows.collect(), key=lambda row: (row.t, row.tie))
    for group_rows in group_by(
        sorted_rows, lambda row: row.key if series.keys else None
    ).values():
        runs = [[row.tie for row in run] for run in split(group_rows, is_run_start)]
        runs_with_neighbours = zip([[None], *runs], runs, [*runs[1:], [None]])
        for run_no, (prev_run, run, next_run) in enumerate(runs_with_neighbours, 1):
            expected.append(
                (run[0], run[-1], prev_run[-1], next_run[0], run_no, len(run), sum(run))
            )

    aggregations = {"total": (F.sum("tie"), F.sum)}
    actual = series.runs(
        rows, differs_from_previous("v") | (change("t") > 3), ["v"], aggregations
    )
    tiebreaker_columns = (
        col(f"{name}.tie").alias(name) for name in ("first", "last", "before", "after")
    )
    assert collect_sorted_rows(
        actual.select(*tiebreaker_columns, "run_no", "points", "total")
    ) == sorted(expected)


def test_chunk_aggregates_and_boundaries_count_each_delta_once(rows, series):
    squared_delta = change("tie") * change("tie")
    chunks_df = series.per_chunk(rows, [], F.sum(squared_delta).alias("inner"))
    lagged_df = rows.withColumn("prev_tie", lag("tie").over(whole(series)))
    total = chunks_df.agg(F.sum("inner") + zeroifnull(F.sum(squared_delta))).first()[0]
    assert total == lagged_df.agg(F.sum(squared_delta)).first()[0]


def test_running_sum_and_max_match_unchunked_window(rows, series):
    window = whole(series)
    expected = rows.withColumns(
        {"sum": F.sum("tie").over(window), "max": F.max("v").over(window)}
    )
    actual = series.with_running_sum(rows, "sum", col("tie"))
    actual = series.with_running_max(actual, "max", col("v"))
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )
