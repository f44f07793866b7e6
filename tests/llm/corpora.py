"""Small synthetic test corpora and pure-Python reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from loadwright.llm.exchange import PartitionLayout

DOCS_SCHEMA = "doc_id bigint, text string"

# Small enough that a few pages of text need many bundles and shards, with relays between them.
FINE_LAYOUT = PartitionLayout(bundle_bytes=4000, fan_out=4)

SYLLABLES = {
    "en": ["th", "e", "ing", "and", "er", "st", "ou", "ly", "wh"],
    "de": ["sch", "ung", "ei", "ü", "ß", "keit", "ge", "tz", "ach"],
    "fr": ["eau", "é", "oi", "que", "è", "ment", "ç", "aux", "ier"],
}

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "ONE", "one two", "a a a a a"]
EDGE_CASE_TEXTS += ["Élan\u00a0vital \x0b😀\x0cÉLAN"]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate text of random pseudo-words built from the syllables of `lang`."""
    lengths = [rng.randint(1, 4) for _ in range(num_words)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with random tokens."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_docs_df(spark, texts: list, ids: list | None = None):
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), DOCS_SCHEMA
    )


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def compute_degrees_and_components(num_nodes: int, has_edge) -> list[tuple[int, int]]:
    """Return (degree, smallest node in its component) for nodes 0 to `num_nodes` - 1."""
    labels, degrees = list(range(num_nodes)), Counter()
    for i, j in combinations(range(num_nodes), 2):
        if has_edge(i, j):
            degrees.update((i, j))
            low, high = sorted((labels[i], labels[j]))
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [(degrees[node], labels[node]) for node in range(num_nodes)]
