"""Packing tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver, where `configurations` turns it into
a plan of bounded size. Pieces of each length are indexed in parallel, and the index determines each
piece's slot in the plan. Computing the layout shuffles neither texts nor tokens.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, flatten, sort_array, struct

from nadirflow.llm.arranging import with_group_index
from nadirflow.llm.configurations import Configuration, plan_packing
from nadirflow.llm.tokenizing import BATCH_BYTES, BatchTokenizer
from nadirflow.llm.words import use_small_batches
from nadirflow.operators.joins import join_dimension
from nadirflow.sources.workspace import materialize

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
_PIECE_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.int64(),
    pa.int64(),
    pa.int64(),
    pa.list_(pa.int32()),
)
_PIECE_BATCH_SIZE = 2048


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are doc_id, piece, start, length, ids_crc32, sequence_id and offset, plus ids
    if `with_ids` is set.

    Each document is encoded as its token ids followed by `eos_token_id`, so null or empty text
    yields only that token. Only documents longer than a sequence are split: the first piece holds
    the remainder, and the rest are full sequences. Duplicate rows and rows with a null doc_id are
    packed normally, and other columns are ignored. Empty input gives an empty result. Pieces of
    equal length are assigned in hash order, so the layout is independent of row order and
    partitioning. Executors don't need access to `tokenizer_path`.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    pieces = _cut(documents, tokenizer_json, sequence_length, eos_token_id, with_ids)
    return pack_pieces(materialize(pieces, "pieces"), sequence_length)


def pack_pieces(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add sequence_id and offset to materialized pieces (doc_id, piece, length, ids_crc32, ...)."""
    histogram = np.zeros(sequence_length + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    assignment_ranges = _build_assignment_ranges(
        pieces.sparkSession, plan_packing(histogram)
    )
    indexed = with_group_index(
        pieces, "length", ["doc_id", "piece", "ids_crc32"], "number"
    )
    slot = col("number") - col("first_number")
    assigned = join_dimension(indexed, assignment_ranges, ["length"]).filter(
        slot.between(0, col("places") - 1)
    )
    return assigned.withColumn("place", slot).select(
        *pieces.columns,
        expr("first_sequence + place div per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ids, doc_ids and offsets per sequence_id. Requires packing with `with_ids=True`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _cut(
    documents: DataFrame,
    tokenizer_json: str,
    sequence_length: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    column_names = [field.split()[0] for field in _PIECE_SCHEMA.split(", ")]

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = None
        for batch in _rebatch(batches):
            tokenizer = tokenizer or BatchTokenizer(tokenizer_broadcast.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), tokenizer.encode(batch["text"])
            ):
                ids = np.append(ids, eos_token_id).astype("<i4")
                ends = range(
                    (len(ids) - 1) % sequence_length + 1, len(ids) + 1, sequence_length
                )
                for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                    tokens = ids[start:end]
                    yield doc_id, piece_index, start, len(tokens), zlib.crc32(tokens), (
                        tokens if with_ids else None
                    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = iter_pieces(batches)
        while rows := list(islice(pieces, _PIECE_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(pa.array, zip(*rows), _PIECE_TYPES)), column_names
            )
        pa.default_memory_pool().release_unused()

    use_small_batches(documents.sparkSession)
    pieces = documents.select("doc_id", "text").mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )
    return pieces if with_ids else pieces.drop("ids")


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine consecutive batches up to the tokenizer's batch size, `BATCH_BYTES`."""
    buffer = []
    for batch in batches:
        if (
            buffer
            and sum(buffered.nbytes for buffered in buffer) + batch.nbytes > BATCH_BYTES
        ):
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _build_assignment_ranges(
    spark: SparkSession, plan: Counter[Configuration]
) -> DataFrame:
    """Map piece index ranges to sequences and offsets, one row per configuration and length."""
    rows, next_index, sequence_id = [], Counter(), 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, multiplicity in configuration:
            rows.append(
                (
                    length,
                    next_index[length],
                    count * multiplicity,
                    sequence_id,
                    offset,
                    multiplicity,
                )
            )
            next_index[length] += count * multiplicity
            offset += length * multiplicity
        sequence_id += count
    column_names = [
        "length",
        "first_number",
        "places",
        "first_sequence",
        "first_offset",
        "per_sequence",
    ]
    columns = np.array(rows, dtype=np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
