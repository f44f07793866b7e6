"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

    P(c | h) = max(n(h c) - D, 0) / n(h)  +  D * distinct(h) / n(h) * P(c | h[1:])

Below the highest order, n is the continuation count: the number of distinct characters seen before
an n-gram (Chen and Goodman, 1998). Letters are lowercased and each run of non-letters is collapsed
to one space. A text is assigned the language with the lowest cross-entropy (bits per character),
and is rejected if that exceeds a threshold calibrated on the language's held-out texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadwright.llm.arrays import (
    distinct,
    sorted_lookup,
    row_hashes,
    sum_by,
    take,
    window_hashes,
)
from loadwright.llm.payloads import pack, unpack
from loadwright.llm.workspace import Workspace
from loadwright.operators.joins import join_dimension
from loadwright.storage import materialize

UNDETERMINED = "und"

# Approximate alphabet size, used for the uniform base probability of unseen characters.
ALPHABET_SIZE = 1 << 16

# Every fourth sampled text is held out for calibration. Languages with fewer than MIN_CALIBRATING
# held-out texts use a pooled threshold.
CALIBRATE_EVERY, MIN_CALIBRATING = 4, 5

# A text is never rejected within this many bits per character of its language's median.
MIN_TOLERANCE = 1.0

# Cross-entropy is noisy below this many characters, so the tolerance widens for shorter texts.
MIN_STABLE_CHARS = 400

# Number of characters a task processes per batch. Longer texts are split into chunks of this size.
_CHUNK_CHARS = 1 << 20

_SPACE = ord(" ")
_PREDICTION_SCHEMA = (
    StructType()
    .add("lang_pred", "string")
    .add("score", "double")
    .add("cross_entropy", "double")
    .add("rejected", "boolean")
)


class CharacterModel(NamedTuple):
    """One language's discounted probabilities and backoff weights for all orders, sorted by hash."""

    grams: np.ndarray
    masses: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray

    @classmethod
    def estimate(
        cls, ngrams: Sequence[np.ndarray], counts: np.ndarray
    ) -> "CharacterModel":
        """Estimate a model from the distinct highest-order n-grams (as columns) and their counts."""
        orders = []
        while ngrams:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
            contexts = row_hashes(ngrams[:-1], len(counts))
            first, context_idx = distinct(contexts)
            totals = sum_by(context_idx, counts)
            masses = (counts - discount) / totals[context_idx]
            weights = discount * np.bincount(context_idx) / totals
            orders.append(
                (row_hashes(ngrams, len(counts)), masses, contexts[first], weights)
            )
            first, suffix_idx = distinct(row_hashes(ngrams[1:], len(counts)))
            ngrams, counts = [column[first] for column in ngrams[1:]], np.bincount(
                suffix_idx
            )
        keys, masses, contexts, weights = map(np.concatenate, zip(*orders))
        by_ngram = np.argsort(keys)
        by_context = np.argsort(contexts)
        return cls(
            keys[by_ngram], masses[by_ngram], contexts[by_context], weights[by_context]
        )


class LanguageProfile(NamedTuple):
    """A language's model, median cross-entropy and rejection tolerance above that median."""

    name: str
    model: CharacterModel
    typical: float
    tolerance: float


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one profile per language, sorted by name."""

    order: int
    languages: Sequence[LanguageProfile]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        sample_chars: int = 6_000_000,
        false_rejection_rate: float = 0.002,
        text_column: str = "text",
        lang_column: str = "lang",
    ) -> "LanguageIdentifier":
        """Train on at most `sample_chars` characters, split equally among the languages.

        This bounds the size of each language's task and limits the model to `2 * order` entries per
        character. Distinct texts are sampled by hash; rows with no language or no letters are
        ignored. Tolerances are calibrated to `false_rejection_rate` on held-out sampled texts.

        Long texts are truncated so the sample can hold enough texts for calibration. A language that
        still has too few uses a threshold pooled over the calibrated languages, or over all languages
        if none are calibrated. If even that pool is too small, cross-entropy rejection is disabled.
        """
        df = Workspace(docs, text=text_column, lang=lang_column).rows

        def fit_language(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by("nth")
            held_out = sample["nth"].to_numpy() % CALIBRATE_EVERY == 0
            train_texts, holdout_texts = (
                _decode_texts(sample["text"].filter(m)) for m in (~held_out, held_out)
            )
            ngrams, codes, _ = extract_char_ngrams(list(train_texts), order)
            model = CharacterModel.estimate(ngrams, np.bincount(codes))
            (entropies,), lengths = _cross_entropies(holdout_texts, [model], order)
            payload = pack(entropies, lengths, *model)
            return pa.table({"lang": sample["lang"][:1], "model": [payload]})

        samples = _sample_labelled_texts(df, sample_chars).groupBy("lang")
        models_df = samples.applyInArrow(fit_language, "lang string, model binary")
        models = {}
        holdout_stats = {}
        for name, payload in sorted(models_df.collect()):
            entropies, lengths, *model = unpack(payload)
            models[name], holdout_stats[name] = CharacterModel(*model), np.array(
                [entropies, lengths]
            )
        eligible = {
            name: stats
            for name, stats in holdout_stats.items()
            if stats.shape[1] >= MIN_CALIBRATING
        }
        thresholds = {
            name: _calibrate(*stats, false_rejection_rate)
            for name, stats in eligible.items()
        }
        pooled_stats = np.hstack(
            [np.zeros((2, 0)), *(eligible or holdout_stats).values()]
        )
        fallback = _calibrate(*pooled_stats, false_rejection_rate)
        languages = [
            LanguageProfile(name, m, *thresholds.get(name, fallback))
            for name, m in models.items()
        ]
        return cls(order, languages)

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `lang_pred`, `score`, `cross_entropy` (bits per character) and `rejected`.

        `score` is the confidence, from 0 to 1, in the best language relative to the other languages
        and to rejection. Ties are broken by name. Rejected texts still get their best language. A
        text that is null or has no letters is labelled `und`, scores 0 and is rejected. If no
        language was trained, every text is `und`, but only those without letters are rejected. Texts
        are never truncated, no other column is read, and empty input returns an empty DataFrame.
        """
        workspace = Workspace(docs, text=text_column)
        languages, order = self.languages, self.order

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            return _predict_languages(texts, languages, order)

        # Mark the UDF nondeterministic so a downstream filter on its result does not re-evaluate it.
        prediction = predict.asNondeterministic()("text")
        predictions_df = workspace.rows.withColumn("verdict", prediction).select(
            "*", "verdict.*"
        )
        return workspace.result(predictions_df, *_PREDICTION_SCHEMA.names)


def extract_char_ngrams(
    texts: Sequence[str], order: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the distinct n-grams as columns, each character's n-gram index, and the text lengths.

    A character's n-gram is the one that ends at it. Each text is left-padded with spaces and ends
    with one space, unless it has no letters.
    """
    padding = " " * (order - 1)
    joined = "".join(f"{padding}{text} " for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    char_map = np.bincount(code_points)
    present = np.flatnonzero(char_map)
    char_map[present] = [
        ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, present)
    ]
    symbols = char_map[code_points]
    is_letter = symbols != _SPACE
    is_target = is_letter | np.roll(is_letter, 1)
    text_starts = np.cumsum([0] + [len(text) + order for text in texts[:-1]])
    keep_mask = is_target.copy()
    keep_mask[(text_starts[:, None] + np.arange(order - 1)).ravel()] = True
    symbols, ngram_starts = symbols[keep_mask], np.flatnonzero(is_target[keep_mask]) - (
        order - 1
    )
    encoded = pa.array(window_hashes(symbols, order)[ngram_starts]).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[codes] = ngram_starts
    ngrams = [symbols[distinct_starts + offset] for offset in range(order)]
    return ngrams, codes, np.add.reduceat(is_target, text_starts, dtype=np.int64)


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: Sequence[np.ndarray]
) -> np.ndarray:
    """Return P(last character | preceding characters) for each model and n-gram."""
    num_ngrams = len(ngrams[0])
    result = np.full((len(models), num_ngrams), 1 / ALPHABET_SIZE)
    for start in reversed(range(len(ngrams))):
        keys = row_hashes(ngrams[start:], num_ngrams)
        first, ranks = distinct(keys)
        contexts = row_hashes(
            [column[first] for column in ngrams[start:-1]], len(first)
        )
        distinct_contexts, context_idx = distinct(contexts)
        keys = keys[first]
        contexts = contexts[distinct_contexts]
        for row, model in zip(result, models):
            row *= take(model.weights, sorted_lookup(model.contexts, contexts), 1.0)[
                context_idx
            ][ranks]
            row += take(model.masses, sorted_lookup(model.grams, keys), 0.0)[ranks]
    return result


def _predict_languages(
    texts: pa.Array, languages: Sequence[LanguageProfile], order: int
) -> pa.Array:
    models = [language.model for language in languages]
    entropies, lengths = _cross_entropies(_decode_texts(texts), models, order)
    names = np.array([language.name for language in languages] + [UNDETERMINED], object)
    best_idx = np.full(len(texts), -1)
    min_entropy = np.zeros(len(texts))
    scores = np.zeros(len(texts))
    rejected = lengths == 0
    if languages:
        best_idx = np.where(rejected, -1, entropies.argmin(axis=0))
        min_entropy = entropies.min(axis=0)
        median, tolerance = np.array(
            [(lang.typical, lang.tolerance) for lang in languages]
        )[best_idx].T
        thresholds = median + tolerance * _short_text_factor(lengths)
        candidates = np.vstack([entropies, thresholds])
        length_scale = np.sqrt(np.maximum(lengths, 1))
        scores = (
            np.exp2(-np.logaddexp2.reduce((min_entropy - candidates) * length_scale))
            * ~rejected
        )
        rejected = rejected | (min_entropy > thresholds)
    predicted = pa.array(names[best_idx], pa.string())
    min_entropy = pa.array(min_entropy, mask=best_idx < 0)
    return pa.StructArray.from_arrays(
        [predicted, scores, min_entropy, rejected], _PREDICTION_SCHEMA.names
    )


def _cross_entropies(
    texts: Iterable[str], models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy (bits per character) under each model, and its length."""
    text_idx, sums = [], [np.zeros((len(models) + 1, 0))]
    for indices, chunks in _chunk_texts(texts):
        ngrams, codes, lengths = extract_char_ngrams(chunks, order)
        starts = np.cumsum(lengths) - lengths
        non_empty = lengths > 0
        bits = np.zeros((len(models), len(chunks)))
        for row, neg_log_probs in zip(
            bits, -np.log2(ngram_probabilities(models, ngrams))
        ):
            row[non_empty] = np.add.reduceat(neg_log_probs[codes], starts[non_empty])
        text_idx += indices
        sums.append(np.vstack([bits, lengths]))
    totals = np.array(
        [sum_by(np.array(text_idx, np.int64), row) for row in np.hstack(sums)]
    )
    return totals[:-1] / np.maximum(totals[-1], 1), totals[-1]


def _chunk_texts(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Split texts into chunks and yield size-bounded batches of (source text indices, chunks)."""
    indices, chunks, batch_chars = [], [], 0
    for index, text in enumerate(texts):
        for start in range(0, len(text) or 1, _CHUNK_CHARS):
            indices.append(index)
            chunks.append(text[start : start + _CHUNK_CHARS])
            batch_chars += len(chunks[-1])
            if batch_chars >= _CHUNK_CHARS:
                yield indices, chunks
                indices, chunks, batch_chars = [], [], 0
    if indices:
        yield indices, chunks


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Decode texts, replacing invalid UTF-8 (which Spark allows) with non-letter characters."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def _short_text_factor(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(MIN_STABLE_CHARS / np.maximum(lengths, 1), 1))


def _calibrate(
    entropies: np.ndarray, lengths: np.ndarray, false_rejection_rate: float
) -> np.ndarray:
    """Estimate a language's median cross-entropy (`typical`) and `tolerance` from held-out texts."""
    if len(lengths) < MIN_CALIBRATING:
        return np.array([0.0, np.inf])
    median = np.median(entropies)
    excess = (entropies - median) / _short_text_factor(lengths)
    tolerance = np.quantile(excess, 1 - false_rejection_rate, method="higher")
    return np.array([median, max(tolerance, MIN_TOLERANCE)])


def _sample_labelled_texts(df: DataFrame, max_chars: int) -> DataFrame:
    """Sample distinct labelled texts up to `max_chars` in total, numbered by `nth` within `lang`."""
    labelled_df = df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(col("lang").cast("string"), "text", xxhash64("text").alias("lot"))
    sizes_df = materialize(
        labelled_df.select("lang", "lot", length("text").alias("size")).distinct()
    )
    totals_df = materialize(sizes_df.groupBy("lang").agg(F.sum("size").alias("total")))
    quota = max(1, max_chars // max(1, totals_df.count()))
    min_texts = min(CALIBRATE_EVERY * MIN_CALIBRATING, quota)
    window = Window.partitionBy("lang").orderBy("lot")
    row_number = F.row_number().over(window)
    required_df = sizes_df.withColumn("nth", row_number).filter(col("nth") <= min_texts)
    bounds_df = materialize(
        required_df.groupBy("lang")
        .agg(F.max("lot").alias("due"))
        .join(totals_df, "lang")
    )
    # Sample twice the per-language quota map-side, so only that subset is shuffled and sorted.
    is_sampled = col("lot") / 2.0**64 + 0.5 < 2 * quota / col("total")
    # Reserve an equal part of the quota for each required text, then allocate the rest in hash order.
    reserved_chars = when(
        col("nth") <= min_texts, least(length("text"), lit(quota // min_texts))
    )
    extra_chars = length("text") - col("assured")
    unreserved = quota - F.sum("assured").over(Window.partitionBy("lang"))
    char_limit = col("assured") + greatest(
        unreserved - F.sum(extra_chars).over(window) + extra_chars, lit(0)
    )
    return (
        join_dimension(labelled_df, bounds_df, "lang", "inner")
        .filter(is_sampled | (col("lot") <= col("due")))
        .dropDuplicates(["lang", "lot"])
        .withColumns(
            {"text": regexp_replace("text", r"^\P{L}++", ""), "nth": row_number}
        )
        .withColumn("assured", reserved_chars.otherwise(0))
        .withColumn("room", char_limit)
        .filter("room > 0")
        .select("lang", "nth", left("text", col("room").cast("int")).alias("text"))
    )
