"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, lower, lpad, regexp_replace, sha2

from nadirflow.llm import quality_classifier, simhash
from nadirflow.llm.bpe import BytePairCodec
from nadirflow.llm.line_dedup import LineDedup
from nadirflow.llm.packing import pack_documents
from nadirflow.llm.quality_rules import QualityRules
from nadirflow.llm.segmentation import count_words
from nadirflow.llm.sharding import assign_shards
from nadirflow.llm.tables import (
    DOCUMENTS,
    LABELS,
    PAGES,
    held_out,
    get_tokenizer_path,
    select_training_labels,
)
from nadirflow.llm.toxicity import ToxicityTrainer
from nadirflow.llm.urls import UrlRule, classify_urls

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 8
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    labels = select_training_labels(LABELS.read(spark, data_dir), "quality")
    scored_df = quality_classifier.score_quality(
        DOCUMENTS.read(spark, data_dir), labels
    )
    return _with_prediction(scored_df, quality_classifier.KEEP_THRESHOLD)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components_df = simhash.find_near_duplicates(DOCUMENTS.read(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules for its language and source."""
    return QualityRules().judge(DOCUMENTS.read(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    return LineDedup().report(DOCUMENTS.read(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each page's URL is allowed, segmenting hostnames with page-text word counts."""
    pages = PAGES.read(spark, data_dir)
    word_counts = count_words(pages, regexp_replace("html", "<[^<>]*>", " "))
    return classify_urls(pages, URL_RULES, word_counts)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(
        DOCUMENTS.read(spark, data_dir), get_tokenizer_path(PACKING_TOKENIZER)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes, tokens and rows across shards."""
    return assign_shards(DOCUMENTS.read(spark, data_dir), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(WORD_TOKENIZER))
    return codec.round_trip(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    documents = DOCUMENTS.read(spark, data_dir)
    labels = select_training_labels(LABELS.read(spark, data_dir), "toxic")
    return _with_prediction(
        ToxicityTrainer().fit(documents, labels).score(documents), TOXICITY_THRESHOLD
    )


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *scored_df.drop("doc_id", "score").columns,
    )
