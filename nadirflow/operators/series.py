"""Ordered window computations over series that are too large for a single task.

A window partitioned by vehicle shuffles each vehicle's full history to one task. This module splits
each series into chunks by sort key and evaluates windows within the chunks in parallel. A second
window over one summary row per chunk supplies the cross-chunk state: the boundary rows of adjacent
chunks and the running totals. The results match those of an unchunked window.

A *run* is a sequence of consecutive rows between two breaks. A *piece* is the part of a run that
falls within one chunk.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from nadirflow.constants import HOUR
from nadirflow.functions.clock import floor_div
from nadirflow.operators.chunks import has_split_chunks, with_chunks
from nadirflow.session import task_rows
from nadirflow.sources.workspace import checkpoint

# A two-stage aggregate: a partial aggregate per piece and a function that merges them per run.
Measure = tuple[Column, Callable[[str], Column]]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Series:
    """Window operations on rows partitioned by `keys` and sorted by `order`, both non-null.

    The first order column must be an integer, and each chunk covers `span` of its values. Set
    `can_crowd` if this does not bound the row count per chunk; see `with_chunks`. In methods that
    accept `columns`, the lag and lead values of those columns and of the order columns are
    available as `prev_<name>` and `next_<name>`.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    span: int
    can_crowd: bool = False

    @property
    def chunk_keys(self) -> list[str]:
        """The columns that identify a chunk."""
        return [*self.keys, "chunk"]

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add the `chunk` column. Triggers an eager row count if `can_crowd` is set."""
        max_rows = task_rows(df.sparkSession) if self.can_crowd else None
        return with_chunks(df, self.keys, self.order, self.span, max_rows)

    def with_neighbours(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Add the `prev_` and `next_` columns, which are null at the series boundaries.

        The chunk summary also detects oversized chunks, so the input is usually scanned only twice.
        """
        cols, summary = [*self.order, *columns], None
        chunked = with_chunks(df, self.keys, self.order, self.span, None)
        if self.can_crowd:
            size = count("*").alias("_rows")
            summary = checkpoint(
                chunked.groupBy(*self.chunk_keys).agg(*self._ends(cols), size)
            )
            if summary.filter(col("_rows") > task_rows(df.sparkSession)).isEmpty():
                summary = summary.drop("_rows")
            else:
                chunked, summary = self.chunked(df), None
        return self._look_across(chunked, cols, summary).drop("chunk")

    def with_close_neighbours(
        self, df: DataFrame, columns: Sequence[str], reach: int
    ) -> DataFrame:
        """Like `with_neighbours`, but ignore neighbours at a distance of `reach` or more.

        Rows near a chunk boundary are replicated to adjacent chunks to avoid the summary and join.
        """
        cols = [*self.order, *columns]
        sort_key = col(self.order[0])
        chunked = self.chunked(df)
        if has_split_chunks(chunked):
            windowed = self._look_across(chunked, cols)
        else:
            chunk_ids = sequence(
                *(
                    floor_div(sort_key + offset, self.span)
                    for offset in (1 - reach, reach - 1)
                )
            )
            windowed = self._look_around(
                df.withColumn("chunk", explode(chunk_ids)), cols
            )
            windowed = windowed.filter(col("chunk") == floor_div(sort_key, self.span))
        masked = {}
        for side in ("prev", "next"):
            in_range = F.abs(col(f"{side}_{self.order[0]}") - sort_key) < reach
            masked |= {
                f"{side}_{name}": when(in_range, col(f"{side}_{name}")) for name in cols
            }
        return windowed.withColumns(masked).drop("chunk")

    def per_chunk(
        self, df: DataFrame, columns: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate each chunk in a single pass.

        The aggregates see null `prev_` values on each chunk's first row. The result includes that
        row's columns and its actual `prev_` values so callers can account for the boundary.
        """
        cols = [*self.order, *columns]
        windowed = self._look_around(self.chunked(df), cols)
        summary = windowed.groupBy(*self.chunk_keys).agg(*self._ends(cols), *aggregates)
        return self._with_first_step(self._linked(summary))

    def runs(
        self,
        df: DataFrame,
        is_break: Column,
        columns: Sequence[str] = (),
        measures: Mapping[str, Measure] | None = None,
        skip: Column | None = None,
    ) -> DataFrame:
        """Return one row per run. Runs start at a series' first row and where `is_break` is true.

        The result contains the keys, a 1-based `run_no`, the row count `points`, the `measures`,
        and structs for the run's `first` and `last` rows and the rows `before` and `after` it.
        Rows are sorted once and pre-aggregated per piece; only the partial results are merged.

        `skip` is an optimisation that marks rows in runs the caller will discard. Those runs may
        be missing or incomplete in the result.
        """
        cols, measures = [*self.order, *columns], measures or {}
        windowed = self.in_pieces(df, is_break, columns)
        if skip is not None:
            windowed = windowed.filter(self.at_chunk_edge() | ~skip.eqNullSafe(True))

        def pair_with_neighbour(side: str) -> Column:
            neighbour = struct(*(col(f"{side}_{name}").alias(name) for name in cols))
            return struct(struct(*cols).alias("row"), neighbour.alias("other"))

        pieces = checkpoint(
            windowed.groupBy(*self.chunk_keys, "piece").agg(
                F.min(pair_with_neighbour("prev")).alias("_head"),
                F.max(pair_with_neighbour("next")).alias("_tail"),
                count("*").alias("points"),
                *(
                    partial_agg.alias(name)
                    for name, (partial_agg, _) in measures.items()
                ),
            )
        )
        boundary_aggs = F.min("_head.row").alias("_first"), F.max("_tail.row").alias(
            "_last"
        )
        numbered = pieces.join(
            self._first_runs(pieces, boundary_aggs, is_break), self.chunk_keys
        )

        def fill_neighbour(pair_col: str, fallback_col: str) -> Column:
            when_present = when(
                col(f"{pair_col}.other.{self.order[0]}").isNotNull(), col(pair_col)
            )
            return when_present.otherwise(
                col(pair_col).withField("other", col(fallback_col))
            )

        head = F.min(fill_neighbour("_head", "_before"))
        tail = F.max(fill_neighbour("_tail", "_after"))
        return numbered.groupBy(*self.keys, self._run_no()).agg(
            head["row"].alias("first"),
            tail["row"].alias("last"),
            head["other"].alias("before"),
            tail["other"].alias("after"),
            F.sum("points").alias("points"),
            *(merge_agg(name).alias(name) for name, (_, merge_agg) in measures.items()),
        )

    def with_runs(
        self, df: DataFrame, is_break: Column, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add the `prev_` and `next_` columns, `chunk`, and a `run_no` consistent with `runs`."""
        cols = [*self.order, *columns]
        windowed = self.in_pieces(df, is_break, columns)
        summary = self._first_runs(windowed, self._ends(cols), is_break)
        numbered = self._patch_edges(windowed, summary, cols).select(
            "*", self._run_no()
        )
        return numbered.drop("piece", "_first_run")

    def in_pieces(
        self, df: DataFrame, is_break: Column, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add `chunk`, chunk-local `prev_` and `next_` columns, and a 0-based `piece` per chunk."""
        windowed = self._look_around(self.chunked(df), [*self.order, *columns])
        piece = count_if(self._has("prev") & is_break).over(
            _cumulative_window(self._within_chunk())
        )
        return windowed.withColumn("piece", piece)

    def at_chunk_edge(self) -> Column:
        """Return whether a row from `in_pieces` is the first or last in its chunk."""
        return ~(self._has("prev") & self._has("next"))

    def number_pieces(
        self, df: DataFrame, is_break: Column, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add `run_no` to filtered `in_pieces` output, which must retain chunk boundary rows."""
        summary = self._first_runs(df, self._ends([*self.order, *columns]), is_break)
        return df.join(summary, self.chunk_keys).select(*df.columns, self._run_no())

    def with_running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of a non-null `value`, including the current row."""
        return self._with_running(
            df, name, value, F.sum, lambda a, b: a + zeroifnull(b)
        )

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of `value`, including the current row."""
        return self._with_running(df, name, value, F.max, greatest)

    def _with_running(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        chunked = self.chunked(df)
        preceding = self._across_chunks().rowsBetween(Window.unboundedPreceding, -1)
        prefix_totals = (
            chunked.groupBy(*self.chunk_keys)
            .agg(aggregate(value).alias("_total"))
            .select(
                *self.chunk_keys,
                aggregate(col("_total")).over(preceding).alias("_carried"),
            )
        )
        return (
            chunked.withColumn(
                name, aggregate(value).over(_cumulative_window(self._within_chunk()))
            )
            .join(prefix_totals, self.chunk_keys)
            .withColumn(name, combine(col(name), col("_carried")))
            .drop("chunk", "_carried")
        )

    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.chunk_keys).orderBy(*self.order)

    def _across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("chunk")

    def _has(self, side: str) -> Column:
        return col(f"{side}_{self.order[0]}").isNotNull()

    def _look_around(self, chunked: DataFrame, cols: Sequence[str]) -> DataFrame:
        window = self._within_chunk()
        return chunked.select(
            "*",
            *(lag(name).over(window).alias(f"prev_{name}") for name in cols),
            *(lead(name).over(window).alias(f"next_{name}") for name in cols),
        )

    def _look_across(
        self, chunked: DataFrame, cols: Sequence[str], summary: DataFrame | None = None
    ) -> DataFrame:
        if summary is None:
            summary = chunked.groupBy(*self.chunk_keys).agg(*self._ends(cols))
        windowed = self._look_around(chunked, cols)
        return self._patch_edges(windowed, self._linked(summary), cols).select(
            *windowed.columns
        )

    def _ends(self, cols: Sequence[str]) -> list[Column]:
        """Return aggregate expressions for a group's `_first` and `_last` rows."""
        if len(self.order) > 1:
            return [
                F.min(struct(*cols)).alias("_first"),
                F.max(struct(*cols)).alias("_last"),
            ]
        # Aggregating a struct forces a sort; aggregating numeric columns individually avoids it.
        return [
            struct(*(agg_func(name, *self.order).alias(name) for name in cols)).alias(
                alias
            )
            for agg_func, alias in ((min_by, "_first"), (max_by, "_last"))
        ]

    def _linked(self, summary: DataFrame) -> DataFrame:
        """Add the adjacent chunks' boundary rows, `_before` and `_after`, to an `_ends` summary."""
        window = self._across_chunks()
        return summary.withColumns(
            {
                "_before": lag("_last").over(window),
                "_after": lead("_first").over(window),
            }
        )

    def _with_first_step(self, summary: DataFrame) -> DataFrame:
        cols = summary.schema["_first"].dataType.names
        prev_cols = (col(f"_before.{name}").alias(f"prev_{name}") for name in cols)
        return summary.select("*", "_first.*", *prev_cols)

    def _first_runs(
        self, pieces: DataFrame, boundary_aggs: Sequence[Column], is_break: Column
    ) -> DataFrame:
        """Return each chunk's adjacent rows and the run number of its first piece."""
        summary = pieces.groupBy(*self.chunk_keys).agg(
            *boundary_aggs, F.max("piece").alias("_breaks")
        )
        runs_started = when(~self._has("prev") | is_break, 1).otherwise(0) + col(
            "_breaks"
        )
        first_run = F.sum(runs_started).over(
            _cumulative_window(self._across_chunks())
        ) - col("_breaks")
        return self._with_first_step(self._linked(summary)).select(
            *self.chunk_keys, "_before", "_after", first_run.alias("_first_run")
        )

    def _run_no(self) -> Column:
        return (col("_first_run") + col("piece")).alias("run_no")

    def _patch_edges(
        self, df: DataFrame, summary: DataFrame, cols: Sequence[str]
    ) -> DataFrame:
        """Fill the `prev_` and `next_` values at chunk boundaries from the adjacent chunks."""
        filled_cols = {}
        for side, fallback_col in (("prev", "_before"), ("next", "_after")):
            has_neighbour = self._has(side)
            for name in cols:
                value = col(f"{side}_{name}")
                fallback = col(f"{fallback_col}.{name}")
                filled_cols[f"{side}_{name}"] = when(has_neighbour, value).otherwise(
                    fallback
                )
        joined = df.join(summary.drop("_first", "_last"), self.chunk_keys)
        return joined.withColumns(filled_cols).drop("_before", "_after")


# Each vehicle's positions in time order.
TRACK = Series(keys=("id",), order=("ts_unix", "record_id"), span=HOUR, can_crowd=True)


def change(column: str) -> Column:
    """Return the current row's value minus the previous row's."""
    return col(column) - col(f"prev_{column}")


def next_change(column: str) -> Column:
    """Return the next row's value minus the current row's."""
    return col(f"next_{column}") - col(column)


def differs_from_previous(column: str) -> Column:
    """Return whether the current row's value differs from the previous row's."""
    return col(column) != col(f"prev_{column}")
