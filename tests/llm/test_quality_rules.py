import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from nadirflow.llm import quantiles, queries
from nadirflow.llm.quality_rules import QualityRules
from nadirflow.llm.tables import DOCUMENTS, LABELS
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_corrupted_text,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_metrics(text: str | None) -> tuple:
    find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = find_words(text or "")
    lines = [line for line in (text or "").split("\n") if find_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "abcdefgh",
        "abcdefghi",
        "é#",
        " ",
        " ",
        "\n",
        "\r",
        "\x00",
        "\x85",
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(20, 400)
    ]
    verdicts_df = QualityRules().judge(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert collect_sorted_rows(
        verdicts_df, "doc_id", *BASE_METRIC_COLUMNS
    ) == sort_rows((n, *expected_base_metrics(t)) for n, t in rows)
    assert verdicts_df.filter("kept IS NULL OR (base_failed AND kept)").isEmpty()


def test_query_computes_exact_metrics_and_separates_low_quality_documents(
    spark, sample_dir
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    texts = collect_sorted_rows(DOCUMENTS.read(spark, sample_dir), "doc_id", "text")
    assert collect_sorted_rows(verdicts_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *expected_base_metrics(text)) for n, text in texts
    ]
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        LABELS.read(spark, sample_dir), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_limits_adapt_per_source_and_fall_back_to_language_for_small_sources(spark):
    rng = random.Random(2)
    rows = [(n, generate_prose(rng), "en", None) for n in range(200)]
    rows += [
        (n, generate_corrupted_text(rng, 1), "en", "tables") for n in range(200, 230)
    ]
    rows += [
        (300, generate_corrupted_text(rng, 1), "en", None),
        (301, generate_corrupted_text(rng, 1), "en", "tiny"),
    ]
    rows += [
        (302, generate_prose(rng), None, "tiny"),
        (303, generate_corrupted_text(rng, 2), "xx", "tiny"),
    ]
    rules = QualityRules(min_documents=20)
    df = make_documents_df(spark, rows)
    rejected = dict(
        collect_sorted_rows(
            rules.judge(df).filter("NOT kept"), "doc_id", "failed_rules"
        )
    )
    assert rejected.keys() == {300, 301, 303}
    assert "symbols" in rejected[300] and "capitals" in rejected[303]
    upper_limits = dict(
        rules.limits(df).selectExpr("source", "limits.symbols.high").collect()
    )
    assert upper_limits[None] < 0.2 < upper_limits["tables"]


def test_keep_matches_judge_and_preserves_columns(spark):
    df = with_conflicting_columns(make_documents_df(spark, edge_case_rows()))
    filtered_df = QualityRules().keep(df)
    assert filtered_df.schema.names == df.schema.names
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        QualityRules().judge(df).filter("kept"), "doc_id"
    )
    assert set(collect_sorted_rows(filtered_df, "kept", "counts")) == {
        ("theirs", "theirs")
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_with_no_valid_documents(spark, rows):
    assert collect_sorted_rows(
        QualityRules().judge(make_documents_df(spark, rows)), "kept"
    ) == [(False,)] * len(rows)


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(3).lognormal(0, 3, 3000), np.zeros(1000))
    df = spark.createDataFrame(
        [("all", n % 7, v) for n, v in enumerate(values.tolist())]
    )
    merged_df = quantiles.merge(
        quantiles.build_sketches(df, ["_1", "_2"], col("_3")), ["_1"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        quantiles.build_sketches(df, ["_1"], col("_3"))
    )
    ranks = {"low": 0.1, "middle": 0.5, "high": 0.99}
    exact = np.quantile(values, list(ranks.values()), method="inverted_cdf")
    [estimated] = collect_sorted_rows(
        quantiles.estimate_quantiles(merged_df, ["_1"], ranks), *ranks
    )
    assert estimated == pytest.approx(tuple(exact), rel=quantiles.RELATIVE_ERROR)
