"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.languages import LANGUAGE_REFERENCES
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING"
FULL_DOCUMENTS_SCHEMA = (
    "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
)

# Synthetic edge cases for word splitters and tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading and trailing  ",
    "no break em　wide\u0085next   x    y",
    "It's WE'LL don't 'tis ''s '' 'd'",
    "Ünï cödé ΟΔΟΣ İstanbul ǅ 漢字かな 🙂👍🏽 Привет, мир! \x00\x1c\x1f",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>.",
    "line\nline\n\nline\r\n\n  x\n\ty.\nZ ×÷. é, ≠",
    "aaaaaaaaaaaaaaa 1234567890 !!!!!!! ........ 3.14 a.b,c",
    "x" * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab_size: int = 100_000
) -> list[str]:
    """Return a near-duplicate of `words` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2), vocab_size
        )
    return edited


def assign_doc_ids(
    texts: list[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Pair each text with a unique random ID, including negative IDs and IDs that exceed 32 bits."""
    ids = random.Random(seed).sample(range(-len(texts), 3 * len(texts)), len(texts))
    return [
        (doc_id if doc_id % 3 else doc_id << 40, text)
        for doc_id, text in zip(ids, texts)
    ]


def create_documents_df(
    spark: SparkSession, records: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return create_df(spark, records, schema).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names need quoting or may collide with an operator's internal columns."""
    return docs.selectExpr(
        "*",
        *(f"'clutter' AS `{name}`" for name in ("a.b", "row", "count", "key", *names)),
    )


def generate_prose(rng: random.Random, n_words: int, language: str = "en") -> str:
    """Generate sentences that mix a language's common words, at their typical frequencies, with random words."""
    frequencies = LANGUAGE_REFERENCES[language].word_shares
    sampled = rng.choices(
        [*frequencies, None],
        [*frequencies.values(), 1 - sum(frequencies.values())],
        k=n_words,
    )
    words = [
        word or "".join(rng.choices("aeioubcdlmnrst", k=rng.randrange(4, 9)))
        for word in sampled
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )
