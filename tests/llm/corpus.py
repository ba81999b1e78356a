"""Helpers for building small test corpora. All text is synthetic."""

import random

from lodeworks.sources.tables import create_local_table

SYLLABLES = {
    "en": ["th", "he", "ing", "er", "an", "ou", "wh", "ly"],
    "de": ["sch", "ung", "ei", "ü", "tz", "ch", "ver", "ß"],
    "es": ["ción", "que", "ñ", "os", "ado", "ll", "ía", "rr"],
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate ``n_words`` synthetic words from the syllables of ``lang``."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with placeholder tokens."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(spark, texts):
    """Create a ``(doc_id, text)`` DataFrame with sequential IDs starting at 0."""
    return create_local_table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df, column):
    """Collect a column's values, sorted by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]


def collect_spans(df, column):
    """Collect each document's spans as a list of tuples, in ``doc_id`` order."""
    return [[tuple(span) for span in spans] for spans in collect_by_doc_id(df, column)]
