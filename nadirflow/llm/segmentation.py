"""Word segmentation of concatenated names such as `cheapflights` using a unigram model.

The model is an arbitrarily large word count table. It is never collected or broadcast in full:
each name is joined only to the counts of its own substrings.
"""

import math
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    when,
)

from nadirflow.llm.arranging import salted_lookup_join
from nadirflow.sources.workspace import materialize

MAX_WORD_LENGTH = 24

# Minimum probability for a known word, regardless of its corpus frequency.
_KNOWN_WORD_PROBABILITY = 3e-4


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return (word, count) rows for a text column, where a word is a lowercased run of letters."""
    words = explode(regexp_extract_all(text, lit(r"\p{L}+"), 0)).alias("word")
    return df.select(words).groupBy(lower("word").alias("word")).count()


def segment_names(
    names: DataFrame, counts: DataFrame, known_words: Collection[str] = ()
) -> DataFrame:
    """Split each distinct, short, non-empty `name` into `words` using `count_words` output."""
    known_words_df = names.sparkSession.range(1).select(
        explode(lit(list(known_words)).cast("array<string>"))
    )
    counts = counts.select("word", "count").union(
        known_words_df.withColumn("count", lit(0))
    )
    counts = counts.filter(length("word") <= MAX_WORD_LENGTH)
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word_counts"
    )
    total = max(counts.agg(F.sum("count")).first()[0] or 0, 1)
    min_prob = when(col("word").isin(list(known_words)), _KNOWN_WORD_PROBABILITY)
    model = counts.select(
        "word", log(greatest(col("count") / total, min_prob)).alias("log_p")
    )

    name_length = length("name")
    substrings = names.select(
        "name", explode(sequence(lit(1), name_length)).alias("start")
    )
    max_length = least(name_length - col("start") + 1, lit(MAX_WORD_LENGTH))
    substrings = substrings.withColumn("length", explode(sequence(lit(1), max_length)))
    substrings = substrings.select(
        "name", substring("name", col("start"), col("length")).alias("word")
    )
    entry = when(col("log_p").isNotNull(), struct("word", "log_p"))
    candidates_df = salted_lookup_join(substrings, model, "word", how="left")
    candidates_df = candidates_df.groupBy("name").agg(
        collect_set(entry).alias("entries")
    )
    unknown_log_p = -math.log(max(total, 1 / _KNOWN_WORD_PROBABILITY))

    @arrow_udf("array<string>")
    def segment(names: pa.Array, entries: pa.Array) -> pa.Array:
        models = (
            {e["word"]: e["log_p"] for e in name_entries}
            for name_entries in entries.to_pylist()
        )
        words = [
            viterbi(*pair, unknown_log_p) for pair in zip(names.to_pylist(), models)
        ]
        return pa.array(words, pa.list_(pa.string()))

    return candidates_df.select("name", segment("name", "entries").alias("words"))


def viterbi(name: str, log_p: Mapping[str, float], unknown_log_p: float) -> list[str]:
    """Return the most likely segmentation of a name.

    A single-letter out-of-vocabulary word has log probability `unknown_log_p`. Each additional
    letter divides the probability by 10.
    """
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = []
        for start in range(end):
            fallback_log_p = unknown_log_p - (end - start - 1) * math.log(10)
            candidates.append(
                (
                    best[start][0] + log_p.get(name[start:end], fallback_log_p),
                    end - start,
                )
            )
        best.append(max(candidates))
    words, end = [], len(name)
    while end:
        words.append(name[end - best[end][1] : end])
        end -= best[end][1]
    return words[::-1]
