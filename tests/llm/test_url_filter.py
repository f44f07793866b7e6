import random

import pytest

from loadwright.llm.queries import URL_RULES
from loadwright.llm.url_filter import ALLOW, BLOCK, Rule, UrlClassifier, classify_urls
from tests.llm.corpora import collect_by_id, generate_text

LABELLED_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate synthetic URLs, labelled BLOCK based on a keyword in the host or path."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        site = rng.choice(["casino", "news", "wiki", "docs"])
        page = rng.choice(["jackpot", "story", "guide", "about", "casino"])
        host_prefix, path_prefix = generate_text(rng, 2).split()
        verdict = BLOCK if site == "casino" or page == "jackpot" else ALLOW
        urls.append(
            (f"https://{host_prefix}{site}.example/{path_prefix}-{page}", verdict)
        )
    return urls


def test_classifier_generalises_to_unseen_urls(spark):
    examples = generate_labelled_urls(1, 900) + [
        (None, BLOCK),
        ("http://a.example/", None),
    ]
    classifier = UrlClassifier.fit(
        spark.createDataFrame(examples, LABELLED_SCHEMA), max_examples=500
    )
    unseen_df = spark.createDataFrame(
        generate_labelled_urls(2, 400), "url string, truth string"
    )
    rows = classify_urls(unseen_df, classifier).collect()
    assert sum(row.verdict == row.truth for row in rows) / len(rows) >= 0.98


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTP://WWW.Example.NET/en/A?q=/#x": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=/en/": ("example.net", "", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://É.example.com/de/\n": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            BLOCK,
        ),
        "x://org/fr/y://a.net/": ("org", "/fr/y://a.net/", "org/fr/", ALLOW),
        "example.net/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    result = collect_by_id(classify_urls(urls, UrlClassifier(0.0), URL_RULES), "url")
    assert {url: row[1:5] for url, row in result.items()} == expected


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [Rule(BLOCK, "a.org", "/"), Rule(ALLOW, "org", "/xy")]
    urls = spark.createDataFrame([("http://a.org/xy",)], "url string")
    assert classify_urls(urls, UrlClassifier(0.0), rules).first().verdict == BLOCK


@pytest.mark.parametrize(
    "labels, verdict", [([], ALLOW), ([ALLOW], ALLOW), ([BLOCK], BLOCK)]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    examples = spark.createDataFrame(
        [("http://a.example/", label) for label in labels], LABELLED_SCHEMA
    )
    urls = spark.createDataFrame([("http://b.example/",)], "url string")
    assert classify_urls(urls, UrlClassifier.fit(examples)).first().verdict == verdict
