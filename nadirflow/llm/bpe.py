"""Encode documents to token ids and decode them, running the streaming transducer in each task.

The vocabulary is compiled once and then broadcast; its size is that of the tokenizer file. There
is no shuffle, and each task uses constant memory beyond its input and output rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from nadirflow.llm.transducer import Decoder, Encoder
from nadirflow.llm.vocabulary import Vocabulary
from nadirflow.llm.words import rebatch_by_text_size, use_small_batches

_CHARACTER_BATCH_SIZE = 1 << 16
_ID_BATCH_SIZE = 1 << 16


class BytePairCodec:
    """BPE encoder and decoder for a tokenizer file, matching the `tokenizers` library's output.

    Ids are binary columns of little-endian unsigned 32-bit integers, the format that training code
    reads; `unpack_ids` converts them to arrays. Special tokens in the text are encoded and decoded,
    but none are added, and there is no truncation or padding.

    Each input row produces one output row, including duplicates and null doc_ids; other columns are
    ignored. Null texts and null ids are treated as empty, and long texts are streamed in chunks.
    Ties between merges are resolved leftmost first. An empty input produces an empty result.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.load(tokenizer_path))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Encode (doc_id, text) rows to (doc_id, ids)."""
        return self._transduce(documents, "text", "ids binary")

    def decode(self, encoded: DataFrame, readable: bool = False) -> DataFrame:
        """Decode (doc_id, ids) to (doc_id, decoded). For `readable`, see `Vocabulary.decoder`."""
        return self._transduce(encoded, "ids", "decoded string", readable)

    def round_trip(self, documents: DataFrame, readable: bool = False) -> DataFrame:
        """Encode and decode (doc_id, text) rows in one pass, returning (doc_id, ids, decoded)."""
        return self._transduce(
            documents, "text", "ids binary, decoded string", readable
        )

    def _transduce(
        self, df: DataFrame, input_col: str, output_schema: str, readable: bool = False
    ) -> DataFrame:
        broadcast_vocabulary = self._vocabulary
        output_cols = [field.split()[0] for field in output_schema.split(", ")]

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = broadcast_vocabulary.value
            encoder = vocabulary.encoder()
            decoder = vocabulary.decoder(readable)
            for batch in rebatch_by_text_size(batches, input_col):
                columns = {input_col: batch[input_col].to_pylist()}
                if input_col == "text":
                    columns["ids"] = [
                        _encode(text, vocabulary, encoder) for text in columns["text"]
                    ]
                if "decoded" in output_cols:
                    columns["decoded"] = [
                        _decode(ids, decoder) for ids in columns["ids"]
                    ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"]} | {c: columns[c] for c in output_cols}
                )

        use_small_batches(df.sparkSession)
        input_df = df.select(col("doc_id").cast("long"), input_col)
        return input_df.mapInArrow(process_batches, f"doc_id long, {output_schema}")


def unpack_ids(ids: Column) -> Column:
    """Convert a binary column of packed token ids to an array of integers."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        arrays = [np.frombuffer(row or b"", dtype="<i4") for row in packed.to_pylist()]
        return pa.array(arrays, pa.list_(pa.int32()))

    return unpack(ids)


def _encode(text: str | None, vocabulary: Vocabulary, encoder: Encoder) -> bytes:
    starts = range(0, len(text or ""), _CHARACTER_BATCH_SIZE)
    chunks = (text[start : start + _CHARACTER_BATCH_SIZE] for start in starts)
    ids = np.frombuffer(b"".join(vocabulary.encode(chunks, encoder)), dtype=np.uint32)
    return ids.astype("<u4", copy=False).tobytes()


def _decode(packed: bytes | None, decoder: Decoder) -> str:
    ids = np.frombuffer(packed or b"", dtype="<u4")
    starts = range(0, len(ids), _ID_BATCH_SIZE)
    chunks = [
        decoder.feed(ids[start : start + _ID_BATCH_SIZE].tolist()) for start in starts
    ]
    return "".join(chunks) + decoder.finish()
