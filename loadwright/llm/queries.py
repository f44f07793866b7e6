"""Queries that run the operators on a data directory's `documents`, `embeddings` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    transform,
)

from loadwright.llm.embedding_dedup import group_similar_embeddings
from loadwright.llm.jaccard_join import jaccard_groups
from loadwright.llm.katz import KatzModel
from loadwright.llm.language_id import LanguageIdentifier
from loadwright.llm.mixing import MixSchedule, cycle_weights
from loadwright.llm.packing import pack_documents
from loadwright.llm.personal_data import BASE_DETECTORS
from loadwright.llm.repeats import remove_duplicate_spans
from loadwright.llm.sanitising import sanitise
from loadwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    apply_rules,
    classify_urls,
)
from loadwright.llm.words import word_count
from loadwright.sources.datasets import table_scan

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

SOURCE_WEIGHTS = (1, 2, 3)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. URLs that match a rule train a classifier for the rest."""
    pages = table_scan(spark, data_dir, "pages").select("page_id", "url")
    classifier = UrlClassifier.fit(apply_rules(pages, URL_RULES))
    return classify_urls(pages, classifier, URL_RULES).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model, holding out one seventh from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _assign_fold(7) == 2)
    model, scores = KatzModel.fit_and_score(
        docs, learn_from=expr("held_out IS NOT TRUE")
    )
    train_tokens = lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of at least 35 words and summarize the result for each document."""
    cleaned = remove_duplicate_spans(_read_texts(spark, data_dir), min_words=35)
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "repeats")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    vectors = table_scan(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return group_similar_embeddings(vectors, threshold=0.9).drop("embedding")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4,096 words."""
    return pack_documents(_read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of all documents, holding out one third from training."""
    held_out = (_assign_fold(3) == 1).alias("held_out")
    docs = table_scan(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    identifier = LanguageIdentifier.fit(docs.filter("held_out IS NOT TRUE"))
    return identifier.identify(docs.drop("lang")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a corpus-sized mix."""
    size = word_count(col("text")).alias("size")
    docs = table_scan(spark, data_dir, "documents").select("doc_id", "source", size)
    usage = MixSchedule(docs, cycle_weights(docs, SOURCE_WEIGHTS)).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data, or terms that disclose it.

    `spans` lists all of them as `kind:start:end`. `base_sha256` is a digest of that list without
    the disclosing terms, so it does not depend on the rest of the corpus.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    base_kinds = [detector.name for detector in BASE_DETECTORS]
    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    groups = jaccard_groups(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_scan(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
