"""Tests for URL filtering. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardshelf.llm.queries import URL_RULES
from cardshelf.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
    score_urls,
)
from cardshelf.workspace import create_small_df
from tests.llm.samples import collect_by_id, generate_text
from tests.samples import collect_sorted_rows

EXPECTED_RULE_MATCHES = {
    "http://shop.com/": ("shop.com", "/", "com/", ALLOW),
    "http://com/x?next=http://a.net/es/": ("com", "/x", "com/", ALLOW),
    "http://shop.com": ("shop.com", "", None, None),
    "http://shop.com?/en/": ("shop.com", "", None, None),
    "http://shop.com:80/": ("shop.com:80", "/", None, None),
    "http://telecom/": ("telecom", "/", None, None),
    "HTTPS://A.Example.COM/en/X#y/z": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        BLOCK,
    ),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "https://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        ALLOW,
    ),
    "://Ä.net/fr/a\nb": ("Ä.net", "/fr/a\nb", "net/fr/", BLOCK),
    "example.com/en/": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, urls):
    return create_small_df(spark, enumerate(urls), "page_id bigint, url string")


def address(seed, language, domain):
    return f"https://{generate_text(1, seed, language)}.{domain}/{generate_text(4, seed + 1000, language).replace(' ', '/')}"


def log_likelihood(url, training_urls, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [
            (padded[start : start + order], padded[start + order])
            for start in range(len(text) + 1)
        ]

    counts_by_context = defaultdict(Counter)
    for context, character in (
        ngram
        for training_url in training_urls
        for ngram in extract_ngrams(training_url)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    total = 0
    for context, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    rows = collect_by_id(
        apply_rules(make_pages_df(spark, EXPECTED_RULE_MATCHES), URL_RULES), "page_id"
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        EXPECTED_RULE_MATCHES.values()
    )


def test_first_rule_wins_length_tie_and_invalid_verdict_raises(spark):
    rules = [Rule(BLOCK, "a.org"), Rule(ALLOW, "org", "/x/")]
    assert (
        apply_rules(make_pages_df(spark, ["x://a.org/x/"]), rules).first().verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="deny"):
        Rule("deny", "org")


def test_log_ratios_match_reference_witten_bell_models(spark, as_if_large):
    verdicts = {"en": ALLOW, "de": BLOCK}
    rows = [
        (address(seed, language, "test"), verdicts[language])
        for seed in range(30)
        for language in verdicts
    ]
    labelled_df = create_small_df(spark, rows, "url string, verdict string")
    allowed, blocked = (
        [url for url, label in rows if label == verdict] for verdict in (ALLOW, BLOCK)
    )
    urls = [
        "",
        "😀😀\n",
        rows[0][0],
        address(99, "de", "test"),
        "https://" + "thing" * 4000,
    ]
    actual = dict(
        score_urls(make_pages_df(spark, urls), train_url_model(labelled_df, 3))
        .select("url", "log_ratio")
        .collect()
    )
    expected = {
        url: log_likelihood(url, allowed, 3) - log_likelihood(url, blocked, 3)
        for url in urls
    }
    assert actual == pytest.approx(expected)


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    matched_urls = [
        address(seed, *language_and_domain)
        for seed in range(150)
        for language_and_domain in (("en", "good"), ("de", "bad"))
    ]
    unmatched_urls = [
        address(500 + seed, language, "other")
        for seed in range(50)
        for language in ("en", "de")
    ]
    pages_df = make_pages_df(
        spark, [*matched_urls, *unmatched_urls, address(1, "de", "good")]
    )
    verdicts = [
        row.verdict
        for row in collect_by_id(
            classify_urls(pages_df, [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]),
            "page_id",
        )
    ]
    assert verdicts == [ALLOW, BLOCK] * 200 + [ALLOW]


def test_single_blocked_url_is_used_for_training_even_in_calibration_split(spark):
    candidates_df = make_pages_df(
        spark, [address(seed, "de", "bad") for seed in range(40)]
    )
    blocked_url = (
        candidates_df.filter(F.pmod(F.xxhash64("url"), F.lit(5)) == 0).first().url
    )
    urls = [
        blocked_url.replace(".bad/", ".other/"),
        blocked_url,
        *(address(seed, "en", "good") for seed in range(20)),
    ]
    rows = collect_by_id(
        classify_urls(
            make_pages_df(spark, urls), [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]
        ),
        "page_id",
    )
    assert (rows[0].rule, rows[0].verdict) == (None, BLOCK)


def test_model_defaults_to_allow_without_examples_of_both_classes(spark):
    rows = [(1, "x://a.bad/"), (1, "x://a.bad/"), (2, None), (None, "x://a.bad.org/")]
    classified_df = classify_urls(
        create_small_df(spark, rows, "page_id bigint, url string"), [Rule(BLOCK, "bad")]
    )
    expected = [(None, ALLOW, 0.5), (1, BLOCK, 0.5), (1, BLOCK, 0.5), (2, ALLOW, 0.5)]
    assert (
        collect_sorted_rows(
            classified_df.select("page_id", "verdict", "block_probability")
        )
        == expected
    )
