"""Synthetic test documents: generated prose, corrupted text and edge-case rows."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from nadirflow.llm.tables import DOCUMENTS

_SYLLABLES = "ka lo mi ten ru sa vel or ne di pa tho que ran el is um bré ña zu".split()
_STOP_WORDS = "the of and to in a is".split()

# Column names that the operators use internally and that may collide with a caller's columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "identity",
        "counts",
        "statistics",
        "score",
        "label",
        "kept",
        "key",
        "limits",
    ),
    *(
        "fingerprint",
        "component_id",
        "repeat",
        "lines",
        "dropped_lines",
        "template",
        "ids",
    ),
    *(
        "length",
        "piece",
        "number",
        "size",
        "tokens",
        "slot",
        "text_digest",
        "host",
        "_salt",
        "a.b",
    ),
)


def words(rng: random.Random, word_count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return stem + rng.choice([""] * 8 + [*",."])

    return [generate_word() for _ in range(word_count)]


def generate_prose(rng: random.Random, word_count: int = 120) -> str:
    """Generate about `word_count` words of text, with up to 40 words per line."""
    line_lengths = [40] * (word_count // 40) + [word_count % 40] * (word_count % 40 > 0)
    return "\n".join(
        " ".join(words(rng, length)).capitalize() for length in line_lengths
    )


def generate_corrupted_text(rng: random.Random, corruption_type: int) -> str:
    """Generate text with one of four types of deliberate corruption."""
    clean_words = words(rng, rng.randint(80, 200))
    return (
        " | ".join(clean_words),
        " ".join(word + rng.choice(("###", "$$$", "***")) for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " ".join(clean_words[:2] * 60),
    )[corruption_type % 4]


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows: nulls, blanks, very long texts, ties, duplicates, extreme ids."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "one"),
        (5, "Two WORDS"),
        (
            6,
            "Ünï\u00a0côdé \u2003中文 😀 e\u0301 ΟΔΟΣ İ \x00 \x1c it's <|endoftext|>  12,5 \n\n",
        ),
        (7, generate_prose(rng, 40_000)),
        (8, "x" * 30_000),
        (9, duplicate_text),
        (9, duplicate_text),
        (9, generate_prose(rng)),
        (10, duplicate_text),
        (None, generate_prose(rng)),
        (None, None),
        (-(2**63), generate_prose(rng, 60)),
        (2**63 - 1, "a b c\na b c\n\n\na b c d"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) tuples; missing columns are null."""
    records = [dict(zip(DOCUMENTS.schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(DOCUMENTS.schema))
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
