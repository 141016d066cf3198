"""From raw documents to packed training sequences: filter, deduplicate, pack.

    python corpus_pipeline.py DATA OUT [--work FOLDER]

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory. All but the last
return the columns of `documents` and drop any others. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from nadirflow.llm import quality_classifier, simhash
from nadirflow.llm.line_dedup import LineDedup
from nadirflow.llm.packing import pack_documents
from nadirflow.llm.quality_rules import QualityRules
from nadirflow.llm.queries import PACKING_TOKENIZER
from nadirflow.llm.tables import (
    DOCUMENTS,
    LABELS,
    get_tokenizer_path,
    select_training_labels,
)
from nadirflow.session import build_session
from nadirflow.sources import files
from nadirflow.sources.workspace import new_folder_path, unique_name


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source.

    Null and empty texts are dropped too. A null language or source forms its own group, and
    duplicate rows are kept or dropped together.
    """
    return QualityRules().keep(_select_document_columns(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below 0.3, including those with null or empty text.

    The score depends only on the text. The model is trained on the labelled documents in the data
    directory rather than on `docs`, from which the rules have already removed most bad examples.
    """
    labels = select_training_labels(LABELS.read(spark, sf_dir), "quality")
    doc_stats = quality_classifier.compute_document_statistics(
        DOCUMENTS.read(spark, sf_dir)
    )
    return quality_classifier.fit(doc_stats, labels).keep(
        _select_document_columns(docs)
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines from all but their first document and recompute `n_chars`.

    No rows are dropped. Null text stays null, with a null `n_chars`. Duplicate rows count once.
    """
    cleaned = LineDedup().clean(_select_document_columns(docs))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group of near duplicates.

    Null and empty texts form a single group. Exact duplicate rows are also deduplicated.
    """
    return simhash.drop_near_duplicates(_select_document_columns(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. Null or empty text yields only the end token."""
    return pack_documents(docs, get_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents`, saving each result as Parquet under `work_dir`.

    `work_dir` defaults to a new shared directory. Pass the directory of an earlier run over the
    same data to resume after its last completed stage. Nothing is overwritten: each stage attempt
    writes to its own directory, which is only reused once it is complete.
    """
    work_dir = work_dir or new_folder_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    pending_stages = STAGES
    for stage_number, (name, _) in enumerate(STAGES, 1):
        if path := _find_completed_attempt(spark, f"{work_dir}/{name}"):
            docs = spark.read.parquet(path)
            pending_stages = STAGES[stage_number:]
    for name, stage in pending_stages:
        result = stage(spark, docs, sf_dir)
        path = f"{work_dir}/{name}/{unique_name('attempt')}"
        result.write.option(files.SUCCESS_MARKER_SETTING, "true").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempt_paths = (
        f"{stage_dir}/{name}" for name in sorted(files.list_names(spark, stage_dir))
    )
    return next(
        (path for path in attempt_paths if files.is_complete(spark, path)), None
    )


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENTS.schema.names)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work", help="a shared folder for the stages; give it again to resume"
    )
    arguments = parser.parse_args()
    packed = run(build_session("corpus-pipeline"), arguments.data, arguments.work)
    packed.write.parquet(arguments.target)
