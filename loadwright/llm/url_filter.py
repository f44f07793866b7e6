"""URL filtering with allow/block rules and logistic regression on hashed character n-grams.

URLs are parsed, matched and scored by built-in expressions, in one pass without a shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from loadwright.llm.workspace import Workspace
from loadwright.storage import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Logit used to approximate certainty when all training examples have the same label.
_MAX_LOGIT = 30.0


class Rule(NamedTuple):
    """An allow or block rule that matches a host, its subdomains and a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression model for blocking URLs, with one weight per n-gram hash bucket."""

    intercept: float
    weights: Sequence[float] = (0.0,)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        url_column: str = "url",
        verdict_column: str = "verdict",
        max_examples: int = 20_000,
        num_buckets: int = 1 << 16,
        l2_penalty: float = 1e-3,
    ) -> "UrlClassifier":
        """Fit an L2-regularised model on at most `max_examples` distinct URLs, sampled by hash.

        Rows whose verdict is neither `allow` nor `block` are ignored. If only one class remains,
        the model always predicts it; if none remains, the model allows every URL.
        """
        parsed = _with_host_and_path(
            Workspace(labelled, url=url_column, verdict=verdict_column).rows
        )
        examples = materialize(
            parsed.filter(col("verdict").isin(ALLOW, BLOCK))
            .select(
                "host", "path", (col("verdict") == BLOCK).cast("double").alias("label")
            )
            .distinct()
            .orderBy(xxhash64("host", "path", "label"))
            .limit(max_examples)
        )
        block_rate = examples.agg(avg("label")).first()[0] or 0.0
        if block_rate in (0.0, 1.0):
            return cls(_MAX_LOGIT if block_rate else -_MAX_LOGIT)
        hashing_tf = HashingTF(
            inputCol="grams", outputCol="features", numFeatures=num_buckets, binary=True
        )
        estimator = LogisticRegression(
            regParam=l2_penalty, standardization=False, maxIter=50, tol=1e-4
        )
        model = estimator.fit(
            hashing_tf.transform(examples.withColumn("grams", _url_ngram_hashes()))
        )
        return cls(model.intercept, model.coefficients.toArray().round(6).tolist())

    def block_probability(self) -> Column:
        """Compute the block probability from `host` and `path`. Bucketing matches `HashingTF`."""
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")
        buckets = transform(
            _url_ngram_hashes(),
            lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
        )
        log_odds = aggregate(
            array_distinct(buckets),
            lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + exp(-log_odds))


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (null if no match)."""
    workspace = Workspace(df, url=url_column)
    with_rule = _with_matching_rule(_with_host_and_path(workspace.rows), rules)
    return workspace.result(with_rule, "host", "path", "rule", "verdict")


def classify_urls(
    df: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    url_column: str = "url",
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability`.

    The longest matching rule sets the verdict, with ties broken by rule order. If none matches, the
    classifier blocks URLs that score strictly above `block_threshold`. The host follows the first
    `://`, with A-Z lower-cased, and the path ends before any `?` or `#`. Both are empty for a URL
    that is null or has no `://`, which is still classified as usual. URLs are never truncated,
    rows are classified independently, and empty input produces empty output.
    """
    workspace = Workspace(df, url=url_column)
    prediction = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    classified = (
        _with_matching_rule(_with_host_and_path(workspace.rows), rules)
        .withColumn("block_probability", classifier.block_probability())
        .withColumn("verdict", coalesce("verdict", prediction))
    )
    return workspace.result(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    return df.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )


def _with_matching_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = from_json(
        lit(json.dumps([rule._asdict() for rule in longest_first])),
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    best_match = col("best")
    return df.withColumn(
        "best", get(F.filter(rules_array, matches_rule), 0)
    ).withColumns(
        {
            "rule": concat(best_match["host"], best_match["path"]),
            "verdict": best_match["verdict"],
        }
    )


def _url_ngram_hashes() -> Column:
    """Hash every character n-gram of `host` and `path`, using `#` as a boundary marker."""

    def hash_ngrams(column: str, length: int) -> Column:
        padded = concat(lit("#"), column, lit("#"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
        return transform(ngrams, lambda ngram: F.hash(lit(column), ngram))

    return concat(
        *[hash_ngrams(column, n) for column in ("host", "path") for n in NGRAM_LENGTHS]
    )
