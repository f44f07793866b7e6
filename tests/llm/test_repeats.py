import random
from collections import Counter

import pytest

from loadwright.llm.exchange import PartitionLayout
from loadwright.llm.repeats import remove_duplicate_spans
from tests.llm.corpora import (
    FINE_LAYOUT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    words,
)


def removed_by_brute_force(texts: list, width: int) -> list[set[int]]:
    windows = [
        [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        for tokens in map(words, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            start + i
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(width)
        }
        for doc_windows in windows
    ]


@pytest.mark.parametrize(
    "width, layout", [(35, FINE_LAYOUT), (8, PartitionLayout()), (1, PartitionLayout())]
)
def test_duplicate_spans_match_brute_force_at_every_alignment(spark, width, layout):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        "tick tock " * 40,
        "same " * width,
        "again " * (width + 1),
    ]
    for offset in range(20):
        for length in (width - 1, width, width + 7):
            passage = generate_text(rng, length)
            texts.append(
                f"{generate_text(rng, offset)} {passage}\n{generate_text(rng, offset % 3)}"
            )
            texts.append(f"{generate_text(rng, offset * 7 % 11)}\t{passage}")
    repeated = generate_text(rng, width)
    split_tokens = generate_text(rng, 2 * width).split()
    texts += [
        f"{repeated} between {repeated}",
        repeated.upper(),
        " ".join(split_tokens[width // 2 :][:width]),
    ]
    texts += [" ".join(split_tokens[:width]), " ".join(split_tokens[width:])]

    result = collect_by_id(
        remove_duplicate_spans(make_docs_df(spark, texts), width, layout=layout)
    )
    for doc_id, removed in enumerate(removed_by_brute_force(texts, width)):
        row, tokens = result[doc_id], words(texts[doc_id])
        assert (row.n_words, row.n_removed) == (len(tokens), len(removed))
        assert row.kept_text == " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        assert [i for start, end in row.repeats for i in range(start, end)] == sorted(
            removed
        )
        assert not any(
            start - 1 in removed or end in removed for start, end in row.repeats
        )
