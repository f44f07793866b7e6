"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return only `DOCUMENT_COLUMNS`. IDs may be null or duplicated, and all other columns are
nullable. Text is never truncated, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from loadwright.llm.jaccard_join import jaccard_groups
from loadwright.llm.language_id import LanguageIdentifier
from loadwright.llm.mixing import MixSchedule, cycle_weights
from loadwright.llm.packing import pack_documents
from loadwright.llm.queries import SOURCE_WEIGHTS
from loadwright.llm.sanitising import sanitise
from loadwright.llm.words import word_count
from loadwright.sources.datasets import table_scan
from loadwright.storage import materialize_with_cleanup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in one of the labelled languages and set `lang` to the predicted language.

    Documents whose text is null, empty or contains no letters are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    accepted_df = LanguageIdentifier.fit(docs).identify(docs).filter("NOT rejected")
    return accepted_df.withColumn("lang", col("lang_pred")).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    The Jaccard threshold is 0.8 over five-word shingles. Documents with no words are always kept.
    """
    return (
        jaccard_groups(docs.select(DOCUMENT_COLUMNS))
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it. Rows without any stay as they are."""
    has_pii = size("spans") > 0
    n_chars = when(has_pii, length("sanitised_text")).otherwise(col("n_chars"))
    updates = {"text": col("sanitised_text"), "n_chars": n_chars}
    return (
        sanitise(docs.select(DOCUMENT_COLUMNS))
        .withColumns(updates)
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times.

    Documents with no words contribute nothing to the mix and are excluded.
    """
    sized_df = docs.select(*DOCUMENT_COLUMNS, word_count(col("text")).alias("size"))
    return (
        MixSchedule(sized_df, cycle_weights(sized_df, SOURCE_WEIGHTS))
        .documents()
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences of 512 to 4,096 words."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""
    docs = table_scan(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs
