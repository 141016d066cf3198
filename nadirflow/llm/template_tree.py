"""A fixed-depth parse tree that clusters lines into templates, as in Drain (He et al., 2017).

Tokens containing a digit are masked as variables up front. Each line is routed to a leaf by its
token count and leading tokens, then assigned to the template of the first line it matches there.
Positions where the two differ become variables. The leaf path is the shuffle key, so leaves are
parsed in parallel. Tokens are shuffled as three-byte hash codes instead of raw text.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    col,
    countDistinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from nadirflow.llm.arranging import salted_lookup_join
from nadirflow.llm.tables import document_key
from nadirflow.llm.words import (
    Words,
    hash_runs,
    mix_hash,
    sizes_to_offsets,
    ranges,
    sum_runs,
    rebatch_by_text_size,
    use_small_batches,
)
from nadirflow.operators.joins import join_dimension
from nadirflow.sources.workspace import checkpoint, materialize

_CODE_BYTES = 3
_NUMBER, _WILDCARD = 0, -1
_LINE_CACHE_SIZE = 500_000
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class TemplateTree:
    """A parse tree that branches on the first `leading_tokens` tokens of a line.

    Two lines in a leaf match if they agree in `similarity_percent` of their positions, in at least
    one position after the leading tokens, and in at least one word. All-numeric lines are not
    masked.

    Lines in a leaf are sorted with repeated lines first. Each line takes the template of its
    representative: the first line it matches, possibly itself. Unlike Drain, comparisons use the
    representative's original tokens, so variables introduced by other lines never prevent a match.

    `leaf_lines` does not affect results. It limits each comparison cell to roughly that many query
    lines (`seeks`) and that many candidate representatives (`offers`).
    """

    leading_tokens: int = 2
    similarity_percent: int = 60
    leaf_lines: int = 5000

    def lines(self, documents: DataFrame) -> DataFrame:
        """Return the document identity, line_number, leaf and line_key of each non-blank line."""

        def index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                lines = self._descend(batch["text"])
                doc_keys = batch["identity"].take(lines["owner"])
                yield lines.drop_columns(["owner", "codes"]).append_column(
                    "identity", doc_keys
                )

        use_small_batches(documents.sparkSession)
        texts = documents.select(document_key(), "text")
        key_type = texts.schema["identity"].dataType.simpleString()
        schema = f"line_number int, leaf long, line_key long, identity {key_type}"
        return texts.mapInArrow(index_lines, schema)

    def templates(
        self, documents: DataFrame, lines: DataFrame, min_lines: int
    ) -> DataFrame:
        """Return the `template`, n_tokens and variable positions (`variables`) for each line_key.

        `template` is the representative's key. Counts are capped at `min_lines` when ranking lines
        in a leaf. Unless `min_lines` is 1, a line that is its own representative is included only
        if it is repeated. `lines` is the materialized output of the `lines` method.
        """

        def encode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Duplicates beyond `min_lines` don't affect results, so drop them before the shuffle.
            counts: dict[int, int] = {}
            for batch in rebatch_by_text_size(batches):
                parsed, mask = self._descend(batch["text"]), []
                for key in parsed["line_key"].to_numpy().tolist():
                    counts[key] = counts.get(key, 0) + 1
                    mask.append(counts[key] <= min_lines)
                yield parsed.drop_columns(["owner", "line_number"]).filter(
                    np.array(mask, bool)
                )
                if len(counts) > _LINE_CACHE_SIZE:
                    counts.clear()

        texts = documents.select("text")
        encoded = texts.mapInArrow(
            encode_lines, "leaf long, line_key long, codes binary"
        )
        cell_cols = dict(
            cell=col("leaf"), copies=lit(1), offers=lit(True), seeks=lit(True)
        )
        n_shards = ceil(countDistinct("line_key") / self.leaf_lines).alias("shares")
        skewed_leaves = checkpoint(
            lines.groupBy("leaf").agg(n_shards).where("shares > 1")
        )
        if skewed_leaves.isEmpty():
            return self._compare(encoded.withColumns(cell_cols), min_lines).drop("rank")

        encoded = join_dimension(encoded, skewed_leaves, ["leaf"], "left")
        matches = self._compare(
            encoded.where("shares is null").withColumns(cell_cols), min_lines
        )
        capped_count = least(F.count("*"), lit(min_lines)).alias("copies")
        skewed_lines = encoded.where("shares > 1").groupBy(
            "leaf", "shares", "line_key", "codes"
        )
        skewed_lines = materialize(skewed_lines.agg(capped_count), "crowded_lines")
        return matches.unionByName(self._search(skewed_lines, min_lines)).drop("rank")

    def _descend(self, texts: pa.Array) -> pa.RecordBatch:
        words = Words(texts)
        doc_idx, _, _, sizes = words.lines()
        line_numbers = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
        doc_idx = doc_idx[sizes > 0]
        line_numbers = line_numbers[sizes > 0]
        sizes = sizes[sizes > 0]
        offsets = sizes_to_offsets(sizes)

        digit_positions = np.flatnonzero(words.data - np.uint8(ord("0")) <= 9)
        numeric = np.zeros(len(words.starts), dtype=bool)
        numeric[np.searchsorted(words.starts, digit_positions, "right") - 1] = True
        numeric &= np.repeat(sum_runs(numeric, offsets) < sizes, sizes)
        tokens = np.where(
            numeric, np.uint64(_NUMBER), words.hashes() | np.uint64(1)
        ).astype("<u8")

        n_leading = np.minimum(sizes, self.leading_tokens)
        leaf_keys = mix_hash(
            hash_runs(tokens[ranges(offsets[:-1], n_leading)], n_leading), sizes
        )
        codes = tokens.view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES].tobytes()
        code_offsets = (_CODE_BYTES * offsets).astype(np.int32)
        buffers = [None, pa.py_buffer(code_offsets), pa.py_buffer(codes)]
        return pa.record_batch(
            {
                "owner": doc_idx,
                "line_number": line_numbers.astype(np.int32),
                "leaf": leaf_keys.view(np.int64),
                "line_key": hash_runs(tokens, sizes).view(np.int64),
                "codes": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
            }
        )

    def _search(self, skewed_lines: DataFrame, min_lines: int) -> DataFrame:
        """Find representatives for the distinct lines of leaves too large for a single cell.

        Each line is first compared with its leaf's top-ranked lines. A match there is final, which
        resolves large sets of near-duplicates in linear time. The remaining lines are compared
        within groups that share a rare token.
        """
        window = Window.partitionBy("leaf").orderBy(desc("copies"), "line_key")
        ranked = skewed_lines.select(
            "line_key", row_number().over(window).alias("place")
        )
        top = ranked.where(col("place") <= self.leaf_lines // 10 + 1)
        top = materialize(top, "first_lines")
        lines = skewed_lines.join(top, "line_key", "left").withColumns(
            {
                "group": col("leaf"),
                "offers": col("place").isNotNull(),
                "seeks": lit(True),
                "offering_shares": lit(1),
                "seeking_shares": col("shares"),
            }
        )
        matches = materialize(
            self._compare(self._cells(lines), min_lines), "early_fits"
        )

        resolved = (
            matches.where("line_key != template")
            .select("line_key")
            .union(top.drop("place"))
        )
        resolved = resolved.distinct().withColumn("seeks", lit(False))
        lines = skewed_lines.join(resolved, "line_key", "left").fillna({"seeks": True})
        if lines.where("seeks").isEmpty():
            return matches

        matches = matches.union(
            self._compare(self._cells(self._token_groups(lines)), min_lines)
        )
        first_match = F.min(struct(*matches.drop("line_key").columns)).alias("fit")
        return matches.groupBy("line_key").agg(first_match).select("line_key", "fit.*")

    def _token_groups(self, lines: DataFrame) -> DataFrame:
        """Group lines by each of their rare tokens, so that every matching pair shares a group.

        This is prefix filtering (Chaudhuri et al., 2006). Tokens have a global ordering, so if two
        lines must share `n` tokens, the rarest is not among either line's `n - 1` most frequent.
        """
        size = expr(f"length(codes) div {_CODE_BYTES}")
        overlap = (
            size
            - floor(size * (100 - self.similarity_percent) / 100)
            - self.leading_tokens
        )
        hashes = transform(
            sequence(lit(self.leading_tokens), size - 1),
            lambda pos: xxhash64(
                "leaf", pos, substring("codes", pos * _CODE_BYTES + 1, _CODE_BYTES)
            ),
        )
        tokens = lines.select(
            "line_key", "seeks", overlap.alias("needed"), hashes.alias("group")
        )
        tokens = materialize(tokens, "line_tokens").withColumn(
            "group", explode("group")
        )
        counts = materialize(
            tokens.groupBy("group").count().where("count > 1"), "token_counts"
        )
        window = Window.partitionBy("line_key").orderBy(desc("count"), "group")
        ranked = salted_lookup_join(tokens, counts, "group").withColumn(
            "place", row_number().over(window)
        )
        rare_tokens = ranked.where("place >= needed").select(
            "line_key", "seeks", "group"
        )
        rare_tokens = materialize(rare_tokens, "rare_tokens")

        groups = rare_tokens.groupBy("group").agg(
            F.count("*").alias("lines"),
            count_if("seeks").alias("seekers"),
            bit_xor(xxhash64("line_key")).alias("members"),
        )
        # Near-duplicates share many rare tokens, so deduplicate groups with identical members.
        groups = groups.where("lines > 1 and seekers > 0").groupBy(
            "members", "lines", "seekers"
        )
        groups = groups.agg(F.min("group").alias("group")).select(
            "group",
            ceil(col("lines") / self.leaf_lines).alias("offering_shares"),
            ceil(col("seekers") / self.leaf_lines).alias("seeking_shares"),
        )
        members = salted_lookup_join(
            rare_tokens, materialize(groups, "token_groups"), "group"
        )
        return members.join(lines.drop("seeks"), "line_key").withColumn(
            "offers", lit(True)
        )

    def _cells(self, lines: DataFrame) -> DataFrame:
        """Partition each group into a grid where every query-candidate pair shares a cell."""
        height = col("offering_shares")
        width = col("seeking_shares")
        row = pmod("line_key", height)
        column = pmod("line_key", width)
        row_cells = when(col("offers"), sequence(row * width, (row + 1) * width - 1))
        column_cells = when(col("seeks"), sequence(column, height * width - 1, width))
        cell_ids = array_union(
            row_cells.otherwise(array()), column_cells.otherwise(array())
        )
        return lines.withColumn("square", explode(cell_ids)).withColumns(
            {
                "cell": xxhash64("group", "square"),
                "offers": col("offers") & (floor(col("square") / width) == row),
                "seeks": col("seeks") & (col("square") % width == column),
            }
        )

    def _compare(self, cells: DataFrame, min_lines: int) -> DataFrame:
        """Return each query line's first match per cell, by `rank` and then `template`."""
        types = {"line_key": pa.int64(), "rank": pa.int32(), "template": pa.int64()}
        schema = pa.schema(
            types | {"n_tokens": pa.int32(), "variables": pa.list_(pa.int32())}
        )

        def parse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in batches for row in zip(*(c.to_pylist() for c in batch))
            )
            grouped = groupby(rows, itemgetter(0))
            parsed = (
                row for _, cell in grouped for row in self._parse(cell, min_lines)
            )
            while chunk := list(islice(parsed, _BATCH_ROWS)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*chunk), schema.types)), schema.names
                )

        cells = cells.select("cell", "line_key", "codes", "copies", "offers", "seeks")
        cells = cells.repartition("cell").sortWithinPartitions("cell")
        return cells.mapInArrow(parse_partition, from_arrow_schema(schema))

    def _parse(self, cell_rows: Iterator[tuple], min_lines: int) -> Iterator[tuple]:
        """Assign representatives within one cell, preferring the most frequent lines."""
        counts, min_count = Counter(), min(min_lines, 2)
        for _, key, codes, occurrences, is_candidate, is_query in cell_rows:
            counts[key, codes, is_candidate, is_query] += occurrences
        if len(counts) == 1 and counts.total() < min_count:
            return
        ordered = sorted(
            (-min(count, min_lines), *line) for line, count in counts.items()
        )
        ranks, keys, codes, is_candidate, is_query = zip(*ordered)
        lines = np.frombuffer(b"".join(codes), np.uint8).reshape(
            len(keys), -1, _CODE_BYTES
        )
        lines = lines @ 256 ** np.arange(_CODE_BYTES, dtype=np.int32)
        for idx, match_idx in enumerate(
            self._models(lines, is_candidate, is_query).tolist()
        ):
            if is_query[idx] and (match_idx != idx or -ranks[idx] >= min_count):
                line = lines[idx]
                variables = np.flatnonzero(
                    (line != lines[match_idx]) | (line == _NUMBER)
                ).tolist()
                yield keys[idx], ranks[match_idx], keys[match_idx], len(line), variables

    def _models(
        self, lines: np.ndarray, is_candidate: tuple, is_query: tuple
    ) -> np.ndarray:
        """Map each sorted line of token codes to its first earlier match's index, or its own."""
        size = lines.shape[1]
        max_diff = size * (100 - self.similarity_percent) // 100
        n_tail = size - self.leading_tokens
        min_overlap = size - max(min(max_diff, n_tail - 1), 0)
        representatives = np.arange(len(lines))
        pending = np.flatnonzero(is_query)
        pending_lines = lines[pending]
        for candidate_idx in np.flatnonzero(is_candidate):
            start = pending.searchsorted(candidate_idx, "right")
            pending = pending[start:]
            pending_lines = pending_lines[start:]
            if not len(pending):
                break
            is_equal = pending_lines == lines[candidate_idx]
            is_match = is_equal.sum(axis=1) >= min_overlap
            if is_match.any():
                is_match &= (is_equal & (lines[candidate_idx] != _NUMBER)).any(axis=1)
                representatives[pending[is_match]] = candidate_idx
                pending = pending[~is_match]
                pending_lines = pending_lines[~is_match]
        return representatives
