"""URL classification using allow/block rules, with a naive Bayes fallback.

Host names are segmented into words, and a multinomial naive Bayes model scores those together with
the path tokens. Counts and weights are stored as DataFrames, so vocabulary size is not capped. Each
distinct (host, path) is scored once, regardless of how many pages share it.
"""

import math
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    translate,
    unhex,
    when,
)

from nadirflow.llm.arranging import salted_lookup_join
from nadirflow.llm.segmentation import segment_names
from nadirflow.sources.workspace import materialize

# Words that flag a host as advertising, adult content, gambling, drug sales or fraud.
SEED_WORDS = (
    *(
        "ads",
        "adserver",
        "adult",
        "bets",
        "betting",
        "casino",
        "cialis",
        "escort",
        "gambling",
    ),
    *(
        "jackpot",
        "malware",
        "payday",
        "phishing",
        "pills",
        "poker",
        "porn",
        "spam",
        "viagra",
    ),
    *("warez", "xxx"),
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Runs of letters. A valid host label has at most 63 characters, so longer runs are split there.
_NAME_PATTERN = r"\p{L}{1,63}"
_SMOOTHING = 1.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    word_counts: DataFrame,
    labeled_urls: DataFrame | None = None,
    seed_words: Collection[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each (page_id, url) row as allowed or blocked.

    Returns page_id, host, path, rule, verdict, host_words and log_odds.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when log_odds > 0. The model is trained on `labeled_urls` (url, blocked) and on all
    other URLs in `pages`, which are labeled as blocked if their host contains a seed word. If the
    training data has only one class, log_odds is null and that class is the verdict.

    A null url, or one without "://", has an empty host and path and is allowed, as is any URL with
    no letters in its host or path. URLs are never truncated. Duplicate rows are preserved, and
    other columns are ignored. Empty input returns an empty result.
    """
    parsed_pages = materialize(
        pages.select("page_id", *split_url(col("url"))), "page_addresses"
    )
    urls = parsed_pages.select(
        "host", "path", lit(None).cast("boolean").alias("blocked")
    )
    if labeled_urls is not None:
        urls = urls.union(labeled_urls.select(*split_url(col("url")), "blocked"))
    urls = urls.groupBy("host", "path").agg(F.max("blocked").alias("blocked"))

    hosts = _segment_hosts(urls.select("host").distinct(), word_counts, seed_words)
    urls = salted_lookup_join(
        urls.select("*", _digest("site", "host")), hosts, "site"
    ).drop("site")
    has_seed_word = arrays_overlap(
        "host_words", lit(list(seed_words)).cast("array<string>")
    )
    urls = urls.withColumn("blocked", coalesce("blocked", has_seed_word))
    scored_urls = materialize(
        _score_urls(materialize(urls, "addresses")), "address_scores"
    )

    matched_rule = lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "block")):
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = coalesce(when(rule.fits(), rule_struct), matched_rule)
    model_verdict = when(col("suspect"), "block").otherwise("allow")
    return salted_lookup_join(parsed_pages, scored_urls, "host", "path").select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], model_verdict).alias("verdict"),
        "host_words",
        "log_odds",
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL has no "://"."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _digest(name: str, *columns: str) -> Column:
    """Hash columns into a fixed-size key, so token rows don't repeat an arbitrarily long URL."""
    return unhex(sha2(concat(*columns), 224)).alias(name)


def _segment_hosts(
    hosts: DataFrame, word_counts: DataFrame, known_words: Collection[str]
) -> DataFrame:
    exploded_names = posexplode_outer(
        regexp_extract_all("host", lit(_NAME_PATTERN), 0)
    ).alias("place", "name")
    names = hosts.select(_digest("site", "host"), "host").select("site", exploded_names)
    names = materialize(names, "host_names")
    segmented = segment_names(
        names.select("name").dropna().distinct(), word_counts, known_words
    )
    names_with_words = salted_lookup_join(
        names, materialize(segmented, "segmented_names"), "name", how="left"
    )
    segments = collect_list(when(col("name").isNotNull(), struct("place", "words")))
    words = flatten(sort_array(segments)["words"]).alias("host_words")
    return materialize(names_with_words.groupBy("site").agg(words), "host_words")


def _score_urls(urls: DataFrame) -> DataFrame:
    """Fit naive Bayes on the `blocked` label and add `log_odds` and `suspect` to each URL."""
    path_words = regexp_extract_all(lower("path"), lit(_NAME_PATTERN), 0)
    # Deduplicate tokens per URL, so one URL can't skew a whole class by repeating a token.
    tokens = array_union("host_words", path_words)
    blocked = col("blocked")
    n_blocked, n_allowed = urls.agg(count_if(blocked), count_if(~blocked)).first()
    if not (n_blocked and n_allowed):
        suspect = blocked & (size(tokens) > 0)
        return urls.withColumns(
            {"log_odds": lit(None).cast("double"), "suspect": suspect}
        )

    urls = urls.select("*", _digest("address", "host", "path"))
    url_tokens = urls.select("address", "blocked", explode(tokens).alias("token"))
    weighted_tokens = salted_lookup_join(
        url_tokens.drop("blocked"), _compute_token_weights(url_tokens), "token"
    )
    log_odds = F.round(math.log(n_blocked / n_allowed) + F.sum("weight"), 6).alias(
        "log_odds"
    )
    scores = weighted_tokens.groupBy("address").agg(log_odds)
    scored_urls = urls.join(scores, "address", "left")
    return scored_urls.withColumn("suspect", col("log_odds") > 0).drop("address")


def _compute_token_weights(url_tokens: DataFrame) -> DataFrame:
    """Compute each token's log-likelihood ratio of blocked to allowed.

    The smoothing pseudocount is split in proportion to class size. Equal pseudocounts would bias
    every rare token toward the minority class.
    """
    classes = {"in_blocked": col("blocked"), "in_allowed": ~col("blocked")}
    counts = url_tokens.groupBy("token").agg(
        *(count_if(c).alias(name) for name, c in classes.items())
    )
    counts = materialize(counts, "token_counts")
    totals = [max(total or 0, 1) for total in counts.agg(*map(F.sum, classes)).first()]
    blocked_likelihood, allowed_likelihood = (
        col(name) / total + _SMOOTHING / sum(totals)
        for name, total in zip(classes, totals)
    )
    return counts.select(
        "token", log(blocked_likelihood / allowed_likelihood).alias("weight")
    )
