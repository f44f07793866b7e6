import random
from collections import Counter

import numpy as np
import pytest

from loadwright.llm.language_id import (
    ALPHABET_SIZE,
    CALIBRATE_EVERY,
    MIN_CALIBRATING,
    CharacterModel,
    LanguageIdentifier,
    _sample_labelled_texts,
    extract_char_ngrams,
    ngram_probabilities,
)
from tests.llm.corpora import SYLLABLES, collect_by_id, make_docs_df, generate_text

LABELLED_SCHEMA = "text string, lang string"


def generate_labelled_texts(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (generate_text(rng, rng.randint(3, 90), lang), lang)
        for lang in [*SYLLABLES] * 80
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    examples = generate_labelled_texts(1)
    examples += [examples[0]] * 200 + [
        (None, "en"),
        ("123", "it"),
        ("unlabelled", None),
    ]
    return LanguageIdentifier.fit(
        spark.createDataFrame(examples, LABELLED_SCHEMA), sample_chars=45_000
    )


def test_probabilities_match_kneser_ney_reference_and_sum_to_one():
    text = generate_text(random.Random(0), 150)
    padded = f"  {text} "
    counts = {3: Counter(padded[i : i + 3] for i in range(len(padded) - 2))}
    for n in (2, 1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def reference_probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        order_counts = counts[len(ngram)]
        histogram = Counter(order_counts.values())
        n1, n2 = histogram[1], histogram[2]
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return reference_probability(ngram[1:])
        backoff_mass = discount * len(context_counts) * reference_probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_mass) / sum(
            context_counts
        )

    ngrams, codes, _ = extract_char_ngrams([text.upper().replace(" ", ", 7 ")], 3)
    model = CharacterModel.estimate(ngrams, np.bincount(codes))
    letters = sorted(set(text))
    for context in ("th", "  ", "qe", "qq"):
        query_ngrams = [context + letter for letter in [*letters, "q"]]
        columns = list(np.array([list(map(ord, ngram)) for ngram in query_ngrams]).T)
        *known, unknown = actual = ngram_probabilities([model], columns)[0]
        assert actual == pytest.approx(list(map(reference_probability, query_ngrams)))
        assert sum(known) + unknown * (ALPHABET_SIZE - len(letters)) == pytest.approx(1)


def test_held_out_texts_are_identified_and_not_rejected(spark, identifier):
    rows = identifier.identify(
        spark.createDataFrame(generate_labelled_texts(2), LABELLED_SCHEMA)
    ).collect()
    assert [language.name for language in identifier.languages] == ["de", "en", "fr"]
    assert all(row.lang_pred == row.lang and not row.rejected for row in rows)
    assert all(0.9 < row.score <= 1 for row in rows)


def test_rejects_unknown_languages_and_texts_without_letters(spark, identifier):
    unknown_texts = [
        "Это предложение написано на другом языке.",
        "kolmivuorovuo pyykkipoika " * 20,
    ]
    result = collect_by_id(
        identifier.identify(
            make_docs_df(spark, [*unknown_texts, None, "", "12 + 3 = 😀"])
        )
    )
    assert all(row.rejected and row.score < 0.5 for row in result.values())
    assert [result[doc_id].lang_pred == "und" for doc_id in range(5)] == [0, 0, 1, 1, 1]


def test_long_text_is_classified_using_all_chunks(spark, identifier):
    rng = random.Random(3)
    text = (
        f"{generate_text(rng, 100, 'en')} " * 1800
        + f"{generate_text(rng, 100, 'de')} " * 6000
    )
    assert identifier.identify(make_docs_df(spark, [text])).first().lang_pred == "de"


def rejects_russian(spark, examples: list[tuple[str, str]], **fit_kwargs) -> bool:
    fitted = LanguageIdentifier.fit(
        spark.createDataFrame(examples, LABELLED_SCHEMA), **fit_kwargs
    )
    return (
        fitted.identify(make_docs_df(spark, ["Это написано на другом языке. " * 20]))
        .first()
        .rejected
    )


def test_rare_labels_do_not_disable_rejection(spark):
    assert rejects_russian(
        spark, [*generate_labelled_texts(1), ("kolmivuorovuo pyykkipoika", "fi")]
    )
    assert rejects_russian(spark, generate_labelled_texts(1)[:36])


def test_long_texts_yield_enough_calibration_examples_within_sample_limit(spark):
    rng = random.Random(4)
    examples = [(generate_text(rng, 2000), "en") for _ in range(40)]
    sample = _sample_labelled_texts(
        spark.createDataFrame(examples, LABELLED_SCHEMA), 10_000
    ).collect()
    assert len(sample) >= CALIBRATE_EVERY * MIN_CALIBRATING
    assert sum(len(row.text) for row in sample) == 10_000
    assert rejects_russian(spark, examples, sample_chars=10_000)


def test_tie_is_broken_alphabetically_and_scores_one_half(spark):
    tied_df = spark.createDataFrame(
        [("the same", "b"), ("the same", "a")], LABELLED_SCHEMA
    )
    row = LanguageIdentifier.fit(tied_df).identify(tied_df).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.5, False)


def test_empty_model_marks_texts_undetermined_without_rejecting_them(spark):
    docs = spark.createDataFrame([("some text", None)], LABELLED_SCHEMA)
    assert LanguageIdentifier.fit(docs).identify(docs).first()[2:] == (
        "und",
        0.0,
        None,
        False,
    )
