"""Corpus input table definitions and the train/holdout split for labels."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, crc32, lit, struct, xxhash64
from pyspark.sql.types import StructType

from nadirflow.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
    .add("n_chars", "long"),
)
LABELS = InputTable(
    "labels",
    StructType().add("doc_id", "long").add("quality", "long").add("toxic", "long"),
)
PAGES = InputTable(
    "pages",
    StructType().add("page_id", "long").add("url", "string").add("html", "string"),
)


def document_key() -> Column:
    """Build a non-null composite key that identifies documents and sorts by doc_id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("number"),
        xxhash64("text").alias("text_hash"),
    ).alias("identity")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, label) rows for `label_col`, excluding the holdout set."""
    return labels.filter(~held_out()).select("doc_id", col(label_col).alias("label"))


def select_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, label) row per document whose valid labels are all 0 or all 1."""
    valid_df = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    mean_labels = valid_df.groupBy("doc_id").agg(avg("label").alias("label"))
    return mean_labels.filter(col("label").isin(0, 1)).select(
        "doc_id", col("label").cast("int")
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
