"""Quality rules with adaptive thresholds per language and source.

Each metric is summarized in a quantile sketch per language and source over all documents. A group's
thresholds are Tukey fences: its quartiles extended by a multiple of the interquartile range (IQR).
Unlike a percentile cutoff, they reject nothing from a group without outliers, and stay robust until
low-quality documents make up 25% of the group. They are then joined back to the documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from nadirflow.functions.evaluation import evaluate_once
from nadirflow.llm import quantiles
from nadirflow.llm.measures import text_counts
from nadirflow.llm.words import use_small_batches
from nadirflow.operators.joins import join_dimension
from nadirflow.sources.workspace import checkpoint, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RatioRule:
    """A threshold rule on the ratio of two text counts, `part` / `whole`.

    `resolution` is a lower bound on the IQR. Without it, a metric that is 0 in most documents
    would reject every document with a nonzero value.
    """

    name: str
    part: str
    whole: str
    resolution: float
    too_low: bool = False
    too_high: bool = True


RULES = (
    RatioRule("word_length", "word_chars", "n_words", 0.5, too_low=True),
    RatioRule("symbols", "n_symbols", "n_words", 0.025),
    RatioRule("letters", "n_letters", "word_chars", 0.05, too_low=True, too_high=False),
    RatioRule("capitals", "n_capitals", "n_letters", 0.05),
    RatioRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    RatioRule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """A rule set with thresholds `reach` IQRs beyond each group's quartiles.

    A source with fewer than `min_documents` in a language falls back to that language's merged
    sketch, then to the corpus sketch if the language is also too small. Sketches only include
    documents that pass the base rules: at least 50 words, at most half of them in repeated windows.

    Requires doc_id, text, lang and source columns. A null language or source forms its own group,
    null or empty text fails the base rules, and duplicate rows are each counted and evaluated.
    There is no maximum text length, and thresholds are inclusive. Other columns are ignored,
    regardless of their names. Empty input produces an empty result.
    """

    rules: Sequence[RatioRule] = RULES
    reach: float = 4.0
    min_documents: int = 100

    def judge(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, the base counts, base_failed, kept and failed_rules for each document."""
        counts_df = self._measure(documents)
        evaluated_df = self._apply(counts_df, self._limits(counts_df))
        count_cols = (col("counts")[name].alias(name) for name in _REPORTED_COUNTS)
        return evaluated_df.select(
            "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
        )

    def limits(self, documents: DataFrame) -> DataFrame:
        """Return a `limits` map of rule name to (low, high) thresholds per lang and source."""
        return self._limits(self._measure(documents))

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return passing documents with all columns. Text is scanned twice but never shuffled."""
        df = documents.select(struct("*").alias("row"), "lang", "source")
        df = evaluate_once(df, "counts", text_counts(col("row.text")))
        return self._apply(df, self.limits(documents)).filter("kept").select("row.*")

    @staticmethod
    def _measure(documents: DataFrame) -> DataFrame:
        use_small_batches(documents.sparkSession)
        counts = text_counts(col("text")).alias("counts")
        return materialize(
            documents.select("doc_id", "lang", "source", counts), "text_counts"
        )

    def _limits(self, counts_df: DataFrame) -> DataFrame:
        ratios = array(*(_rule_ratio(rule) for rule in self.rules))
        ratios_df = counts_df.select(
            "lang", "source", _fails_base_rules().alias("failed"), posexplode(ratios)
        ).withColumnRenamed("pos", "rule")
        keys = ["rule", "lang", "source"]
        # Keep failed documents at weight 0 so groups with no passing rows still get thresholds.
        sketches = quantiles.build_sketches(ratios_df, [*keys, "failed"], col("col"))
        sketches = sketches.withColumn(
            "weight", col("weight") * (~col("failed")).cast("int")
        )
        sketches = checkpoint(sketches)

        def estimate_quartiles(level: Sequence[str], name: str) -> DataFrame:
            merged_df = quantiles.merge(sketches, level)
            quartiles_df = quantiles.estimate_quantiles(
                merged_df.filter("weight > 0"), level, {"q1": 0.25, "q3": 0.75}
            )
            eligible_df = quartiles_df.filter(
                col("weight") >= (self.min_documents if level[1:] else 1)
            )
            return eligible_df.select(
                _null_safe_key(*level).alias("key"), struct("q1", "q3").alias(name)
            )

        groups = sketches.select(*keys).distinct()
        fallback_levels = {
            "of_source": keys,
            "of_language": keys[:2],
            "of_corpus": keys[:1],
        }
        for name, level in fallback_levels.items():
            keyed_df = groups.withColumn("key", _null_safe_key(*level))
            groups = keyed_df.join(estimate_quartiles(level, name), "key", "left")

        quartiles = coalesce(*fallback_levels)
        min_iqr = lit([float(rule.resolution) for rule in self.rules])[col("rule")]
        margin = self.reach * greatest(quartiles["q3"] - quartiles["q1"], min_iqr)
        bounds = struct(
            (quartiles["q1"] - margin).alias("low"),
            (quartiles["q3"] + margin).alias("high"),
        )
        name = lit([rule.name for rule in self.rules])[col("rule")]
        limits = map_from_entries(collect_list(struct(name, bounds))).alias("limits")
        return checkpoint(groups.groupBy("lang", "source").agg(limits))

    def _apply(self, counts_df: DataFrame, limits_df: DataFrame) -> DataFrame:
        join_key = _null_safe_key("lang", "source").alias("key")
        joined_df = join_dimension(
            counts_df.withColumn("key", join_key),
            limits_df.select(join_key, "limits"),
            ["key"],
            weight=lit(len(self.rules)),
        )
        failed_rules = array_compact(
            array(*(when(_violates_rule(r), r.name) for r in self.rules))
        )
        evaluated_df = joined_df.withColumns(
            {"base_failed": _fails_base_rules(), "failed_rules": failed_rules}
        )
        return evaluated_df.withColumn(
            "kept", ~col("base_failed") & (size("failed_rules") == 0)
        )


def _null_safe_key(*columns: str) -> Column:
    """Build a join key that treats nulls as equal."""
    return to_json(struct(*columns))


def _rule_ratio(rule: RatioRule) -> Column:
    return col("counts")[rule.part] / greatest(col("counts")[rule.whole], lit(1))


def _fails_base_rules() -> Column:
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _violates_rule(rule: RatioRule) -> Column:
    ratio = _rule_ratio(rule)
    bounds = col("limits")[rule.name]
    return ((ratio < bounds["low"]) & rule.too_low) | (
        (ratio > bounds["high"]) & rule.too_high
    )
