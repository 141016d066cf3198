"""Tests for URL classification. All hosts and addresses are synthetic."""

import math
import random
from collections import Counter
from itertools import compress, pairwise, product

import pytest
from pyspark.sql.functions import col, lit

from nadirflow.llm import queries
from nadirflow.llm.segmentation import count_words, viterbi
from nadirflow.llm.urls import classify_urls
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import sort_rows, with_conflicting_columns

SHADY = "free bonus win lucky spin".split()
PLAIN = "city library garden news school river".split()


@pytest.fixture(scope="module")
def word_counts(spark):
    text = " ".join(
        [*SHADY, *PLAIN, "example org test"] * 20 + ["a", "in", "on", "us"] * 90
    )
    return count_words(
        spark.createDataFrame([(text,), (None,)], "text string"), col("text")
    )


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_viterbi_finds_maximum_likelihood_segmentation():
    rng = random.Random(13)
    log_probs = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): -rng.uniform(1, 9)
        for _ in range(12)
    }

    def log_likelihood(segments):
        return sum(
            log_probs.get(segment, -8 - (len(segment) - 1) * math.log(10))
            for segment in segments
        )

    for text in ("".join(rng.choices("abc", [5, 5, 1], k=9)) for _ in range(30)):
        candidate_splits = (
            [0, *compress(range(1, 9), mask), 9] for mask in product((0, 1), repeat=8)
        )
        best_score = max(
            log_likelihood(text[a:b] for a, b in pairwise(boundaries))
            for boundaries in candidate_splits
        )
        segmentation = viterbi(text, log_probs, -8)
        assert "".join(segmentation) == text and log_likelihood(
            segmentation
        ) == pytest.approx(best_score)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, word_counts):
    cases = {
        "https://WWW.Example.COM/en/A?x=/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "x://net/es/http://com/": ("net", "/es/http://com/", "net/es/", "block"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.example.net:80/fr/\n": ("É.example.net:80", "/fr/\n", None, "allow"),
        "http://" + "q" * 5000: ("q" * 5000, "", None, "allow"),
        "http://" + "q." * 100_000: ("q." * 100_000, "", None, "allow"),
        "http://192.0.2.1/7": ("192.0.2.1", "/7", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(make_pages_df(spark, cases))
    pages_df = pages_df.union(pages_df.withColumn("page_id", lit(None)))
    classified_df = classify_urls(pages_df, queries.URL_RULES, word_counts)
    assert collect_sorted_rows(
        classified_df, "host", "path", "rule", "verdict"
    ) == sort_rows([*cases.values()] * 2)


def test_model_matches_naive_bayes_and_generalizes_to_hosts_without_seed_words(
    spark, word_counts
):
    rng, tokens_by_url = random.Random(14), {}
    for page_id in range(120):
        host_tokens = (
            [*rng.sample(SHADY, 2), "casino"]
            if page_id % 4 == 0
            else rng.sample(PLAIN, 2)
        )
        tokens_by_url[f"http://{''.join(host_tokens)}.test/news/{page_id}"] = [
            *host_tokens,
            "test",
            "news",
        ]
    tokens_by_url["http://luckyspinbonus.test/news/"] = [
        "lucky",
        "spin",
        "bonus",
        "test",
        "news",
    ]
    classified_rows = collect_sorted_rows(
        classify_urls(make_pages_df(spark, tokens_by_url), [], word_counts)
    )

    blocked_counts = Counter()
    allowed_counts = Counter()
    for tokens in tokens_by_url.values():
        (blocked_counts if "casino" in tokens else allowed_counts).update(set(tokens))
    smoothing = 1 / (blocked_counts.total() + allowed_counts.total())
    for (*_, verdict, host_words, log_odds), tokens in zip(
        classified_rows, tokens_by_url.values()
    ):
        likelihoods = (
            [c[t] / c.total() + smoothing for c in (blocked_counts, allowed_counts)]
            for t in {*tokens}
        )
        expected = math.log(30 / 91) + sum(
            math.log(p_blocked / p_allowed) for p_blocked, p_allowed in likelihoods
        )
        assert host_words == tokens[:-1] and log_odds == pytest.approx(
            expected, abs=1e-5
        )
        assert verdict == ("block" if tokens[0] in SHADY else "allow")


def test_model_trains_on_reviewed_urls_without_seed_words(spark, word_counts):
    reviews = [
        (f"http://{a}{b}.test/", a in SHADY)
        for w in (SHADY, PLAIN)
        for a, b in pairwise(w)
    ]
    reviewed_df = spark.createDataFrame(
        [*reviews, (None, None)], "url string, blocked boolean"
    )
    unseen_df = make_pages_df(
        spark, ["http://luckywinbonus.test/", "http://schoolgarden.test/"]
    )
    classified_df = classify_urls(
        unseen_df, [], word_counts, reviewed_df, seed_words=[]
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]


def test_handles_single_class_and_empty_word_counts(spark, word_counts):
    classified_df = classify_urls(
        make_pages_df(spark, ["http://pokercasino.test/"]), [], word_counts.limit(0)
    )
    expected = [("block", ["poker", "casino", "test"], None)]
    assert (
        collect_sorted_rows(classified_df, "verdict", "host_words", "log_odds")
        == expected
    )


def test_query_blocks_few_pages_without_a_matching_rule(spark, sample_dir):
    unmatched_df = queries.url_verdicts(spark, sample_dir).filter("rule IS NULL")
    verdict_counts = Counter(collect_sorted_rows(unmatched_df, "verdict"))
    assert verdict_counts["block",] < 0.1 * verdict_counts["allow",]
