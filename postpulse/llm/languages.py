"""Per-language reference statistics for typical prose, used as baselines by the document quality rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Character classes in Java regex syntax. "lower" also covers letters from caseless scripts.
# Characters outside these classes count as symbols.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "space": r"\x20\x09-\x0D\p{Z}",
    "upper": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:!?'"()\-‘’“”„«»–—…¿¡""",
}


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes (symbols last) and of its most common words."""

    character_shares: Sequence[float]
    word_shares: Mapping[str, float]


def zipf_shares(words: str) -> dict[str, float]:
    """Estimate relative frequencies of rank-ordered words using Zipf's law, starting at about 6.5%."""
    return {word: 0.1 / (rank + 0.5) for rank, word in enumerate(words.split(), 1)}


_PROSE_CLASS_SHARES = (0.775, 0.16, 0.025, 0.007, 0.03, 0.003)
_CAPITALIZED_NOUN_CLASS_SHARES = (0.77, 0.14, 0.05, 0.007, 0.03, 0.003)

# The 20 most frequent words in each written language.
_ENGLISH_COMMON_WORDS = (
    "the of and to a in is that it for was on with as by be at this are from"
)
_GERMAN_COMMON_WORDS = (
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als"
)
_FRENCH_COMMON_WORDS = (
    "de la le et les des en un du une que est pour qui dans par plus pas au sur"
)
_SPANISH_COMMON_WORDS = (
    "de la que el en y a los del se las por un para con no una su al es"
)

LANGUAGE_REFERENCES = {
    "en": LanguageReference(_PROSE_CLASS_SHARES, zipf_shares(_ENGLISH_COMMON_WORDS)),
    "de": LanguageReference(
        _CAPITALIZED_NOUN_CLASS_SHARES, zipf_shares(_GERMAN_COMMON_WORDS)
    ),
    "fr": LanguageReference(_PROSE_CLASS_SHARES, zipf_shares(_FRENCH_COMMON_WORDS)),
    "es": LanguageReference(_PROSE_CLASS_SHARES, zipf_shares(_SPANISH_COMMON_WORDS)),
}
