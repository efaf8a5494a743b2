"""Quality rules that compare a document's character and common-word distributions with those of reference prose.

Metrics are computed as a projection of built-in Spark functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.corpus import passthrough_struct, text_or_empty, words
from postpulse.llm.languages import (
    CHARACTER_CLASSES,
    LANGUAGE_REFERENCES,
    LanguageReference,
)
from postpulse.operators.ordering import top_k_per_group
from postpulse.sources.tables import repartition_if_small

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "character_distance",
    "word_distance",
    "kept",
)

_REPEAT_NGRAM_SIZE = 8

# These characters make up most of a text, so they are stripped first and the other classes counted in the remainder.
_LOWER_OR_SPACE_CHARS = CHARACTER_CLASSES["lower"] + r"\x20"

# Surface forms that count as a common word: lowercase or capitalized, optionally followed by a comma or period.
_COMMON_WORD_PATTERN = r"\A(\p{L}[\p{Ll}\p{Lo}\p{Lm}\p{M}]*)[,.]?\z"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances are base-2 Jensen-Shannon distances, ranging from 0 to 1.

    Short texts deviate from their language's distribution due to sampling noise. Histograms are therefore only
    compared from a minimum length, and both distance thresholds are relaxed by `allowance / sqrt(n_words)`.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_chars_to_compare: int = 100
    max_character_distance: float = 0.12
    min_words_to_compare: int = 50
    max_word_distance: float = 0.23
    allowance: float = 1.1


def add_quality_metrics(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, LanguageReference] = LANGUAGE_REFERENCES,
) -> DataFrame:
    """Add the `METRIC_COLUMNS` for each `text`, overwriting any that exist. Words are split on ASCII whitespace.

    - `word_chars`: number of code points in words. `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by an 8-gram that occurs at least twice in the text.
    - `base_failed`: true if there are too few words, or too many of them are in repeated 8-grams.
    - `character_distance`, `word_distance`: distance to the nearest reference, since `lang` is often wrong. Both are
      null below the minimum length, and `word_distance` is also null if `lang` has no reference. "EN" and "en-US"
      are normalized to "en".
    - `kept`: true if the base rules passed and neither distance exceeds its threshold.

    Each row is evaluated independently on its full text, so duplicate rows and null ids pass through. A null or blank
    text has no words and is not kept. Empty input produces empty output.
    """
    is_unknown_language = F.lit(False)
    if "lang" in docs.columns:
        is_unknown_language = F.coalesce(
            ~_language_code().isin(list(references)), F.lit(False)
        )
    text, word_array = F.col("text"), F.col("words")
    df = repartition_if_small(docs).select(
        passthrough_struct(docs, *METRIC_COLUMNS).alias("row"),
        text_or_empty().alias("text"),
        is_unknown_language.alias("unknown_language"),
    )
    df = _with_columns_evaluated_once(
        df,
        words=words(text),
        marks=F.regexp_replace(text, f"[{_LOWER_OR_SPACE_CHARS}]+", ""),
    )
    df = _with_columns_evaluated_once(
        df,
        n_words=F.size(word_array).cast("long"),
        word_chars=F.length(F.array_join(word_array, "")).cast("long"),
        n_symbols=F.length(F.regexp_replace("marks", "[^#*$%&|<>]+", "")).cast("long"),
        n_dup_lines=_count_duplicate_lines(text).cast("long"),
        n_repeat_words=_count_repeated_words(word_array).cast("long"),
        characters=_character_counts(text, F.col("marks")),
        common_words=_common_word_counts(word_array, references),
    )
    n_words = F.col("n_words")
    n_chars = F.length(text)
    word_distances = [
        _word_js_distance(F.col("common_words"), n_words, reference.word_shares)
        for reference in references.values()
    ]
    character_distances = [
        _js_distance(
            reduce(
                add,
                (
                    _js_bin_overlap(F.col("characters")[i] / n_chars, F.lit(freq))
                    for i, freq in enumerate(freqs)
                ),
            )
        )
        for freqs in {
            tuple(reference.character_shares): None for reference in references.values()
        }
    ]
    has_enough_chars = n_chars >= max(rules.min_chars_to_compare, 1)
    has_enough_words = n_words >= max(rules.min_words_to_compare, 1)
    df = _with_columns_evaluated_once(
        df,
        base_failed=(n_words < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words),
        character_distance=F.when(
            has_enough_chars, F.array_min(F.array(*character_distances))
        ),
        word_distance=F.when(
            has_enough_words & ~F.col("unknown_language"),
            F.array_min(F.array(*word_distances)),
        ),
    )
    excess_distance = F.greatest(
        F.col("character_distance") - rules.max_character_distance,
        F.col("word_distance") - rules.max_word_distance,
    )
    is_outlier = excess_distance > rules.allowance / F.sqrt(
        F.greatest(n_words, F.lit(1))
    )
    return df.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    ).select("row.*", *METRIC_COLUMNS)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, LanguageReference] = LANGUAGE_REFERENCES,
) -> DataFrame:
    """Return the rows that `add_quality_metrics` marks as `kept`, with their original columns unchanged."""
    wrapped = docs.select(
        passthrough_struct(docs).alias("original"),
        *(name for name in ("text", "lang") if name in docs.columns),
    )
    return (
        add_quality_metrics(wrapped, rules, references)
        .filter("kept")
        .select("original.*")
    )


def fit_references(
    trusted_docs: DataFrame, languages: Collection[str], n_common: int = 20
) -> dict[str, LanguageReference]:
    """Fit references for `add_quality_metrics` on all `trusted_docs` whose `lang` is one of `languages`.

    A language's common words are its `n_common` most frequent words, with ties broken by code point order. Only those
    words and one row of totals per language are collected to the driver. Texts are not truncated, rows are not
    deduplicated, and other columns are ignored. Null and empty texts contribute nothing, and a language with no words
    gets no reference.
    """
    texts = repartition_if_small(
        trusted_docs.select(
            _language_code().alias("language"), text_or_empty().alias("text")
        )
    )
    texts = texts.filter(F.col("language").isin([name.lower() for name in languages]))
    text = F.col("text")
    spelling_counts = (
        texts.select("language", F.explode(words(text)).alias("spelling"))
        .groupBy("language", "spelling")
        .count()
    )
    word = F.lower(F.regexp_extract("spelling", _COMMON_WORD_PATTERN, 1)).alias("word")
    word_counts = (
        spelling_counts.groupBy("language", word)
        .agg(F.sum("count").alias("n"))
        .filter(F.col("word") != "")
    )
    common_words: dict[str, dict[str, int]] = {}
    for row in sorted(
        top_k_per_group(
            word_counts, "language", [F.desc("n"), F.col("word")], n_common
        ).collect()
    ):
        common_words.setdefault(row["language"], {})[row["word"]] = row["n"]

    with_marks = _with_columns_evaluated_once(
        texts, marks=F.regexp_replace(text, f"[{_LOWER_OR_SPACE_CHARS}]+", "")
    )
    doc_stats = _with_columns_evaluated_once(
        with_marks,
        n_words=F.size(words(text)),
        characters=_character_counts(text, F.col("marks")),
    )
    char_class_sums = (
        F.sum(F.col("characters")[i]) for i in range(len(CHARACTER_CLASSES) + 1)
    )
    return {
        language: LanguageReference(
            tuple(n / sum(char_counts) for n in char_counts),
            {word: n / n_words for word, n in common_words[language].items()},
        )
        for language, n_words, *char_counts in doc_stats.groupBy("language")
        .agg(F.sum("n_words"), *char_class_sums)
        .collect()
        if language in common_words
    }


def _language_code() -> Column:
    return F.lower(F.regexp_substr(F.col("lang").cast("string"), F.lit("[A-Za-z]+")))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns via a generator, so that the optimizer does not duplicate their expressions in filters and lambdas."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(word_array: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact comparison."""

    def double_ngram_size(hashes: Column, step: int) -> Column:
        def hash_pairs(values: Column) -> Column:
            n = F.size(values) - step
            return F.zip_with(
                F.slice(values, 1, n),
                F.slice(values, 1 + step, n),
                lambda a, b: F.xxhash64(a, b),
            )

        return _let(hashes, hash_pairs)

    def keep_duplicates(
        sorted_items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def has_equal_neighbor(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_equal_neighbor)

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(word_array, start, _REPEAT_NGRAM_SIZE), " ").alias(
                "words"
            ),
            start.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        """Sum the words from each n-gram's start to the next one's, capped at 8, so that overlaps count once."""
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, n: acc + n)

    def count_verified_repeats(hashes: Column) -> Column:
        # Pack 32 bits of each hash and the n-gram's start position into one long, which sorts much faster than a struct.
        by_hash = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.shiftleft(value, 32).bitwiseOR(i + 1)
            )
        )
        candidates = _let(
            by_hash,
            lambda items: keep_duplicates(items, lambda item: F.shiftright(item, 32)),
        )
        ngrams = F.transform(
            F.transform(
                candidates, lambda item: item.bitwiseAND(0xFFFFFFFF).cast("int")
            ),
            build_ngram,
        )
        by_words = F.sort_array(ngrams)
        repeated = _let(
            by_words, lambda items: keep_duplicates(items, lambda item: item["words"])
        )
        return _let(F.sort_array(repeated["at"]), count_covered_words)

    ngram_hashes = reduce(
        double_ngram_size,
        (1, 2, 4),
        F.transform(word_array, lambda word: F.xxhash64(word)),
    )
    count = _let(
        ngram_hashes,
        lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            count_verified_repeats(hashes),
        ).otherwise(0),
    )
    return F.when(F.size(word_array) > _REPEAT_NGRAM_SIZE, count).otherwise(0)


def _character_counts(text: Column, stripped_text: Column) -> Column:
    """Count characters per class, with symbols last. `stripped_text` is `text` without lowercase letters and spaces."""
    n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    counts = {
        name: F.length(F.regexp_replace(stripped_text, f"[^{chars}]+", ""))
        for name, chars in CHARACTER_CLASSES.items()
    }
    counts["lower"] = F.length(text) - F.length(stripped_text) - n_spaces
    counts["space"] += n_spaces
    n_symbols = F.length(
        F.regexp_replace(stripped_text, f"[{''.join(CHARACTER_CLASSES.values())}]+", "")
    )
    return F.array(*counts.values(), n_symbols)


def _common_word_counts(
    word_array: Column, references: Mapping[str, LanguageReference]
) -> Column:
    """Return (`word`, `n`) counts of the reference words found, allowing capitalization and a trailing comma or period."""
    vocabulary = {
        word for reference in references.values() for word in reference.word_shares
    }
    variants = sorted(
        form + suffix
        for word in vocabulary
        for form in {word, word.capitalize()}
        for suffix in ("", ",", ".")
    )
    matches = F.transform(
        F.filter(word_array, lambda word: word.isin(variants)),
        lambda word: F.lower(F.rtrim(word, F.lit(",."))),
    )

    def run_length_encode(sorted_words: Column) -> Column:
        def build_runs(run_ends: Column) -> Column:
            def build_run(end: Column, i: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(sorted_words[end].alias("word"), length.alias("n"))

            return F.transform(run_ends, build_run)

        ends_or_null = F.transform(
            sorted_words,
            lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
        return _let(F.filter(ends_or_null, F.isnotnull), build_runs)

    return _let(F.sort_array(matches), run_length_encode)


def _js_bin_overlap(p: Column, q: Column) -> Column:
    """Return how much one bin reduces the Jensen-Shannon divergence from 1, its value for disjoint histograms."""
    return F.when(
        (p > 0) & (q > 0), (p * F.log2((p + q) / p) + q * F.log2((p + q) / q)) / 2
    ).otherwise(0.0)


def _js_distance(overlap: Column) -> Column:
    return F.sqrt(F.greatest(1 - overlap, F.lit(0.0)))


def _word_js_distance(
    counts: Column, n_words: Column, reference_freqs: Mapping[str, float]
) -> Column:
    """Return the Jensen-Shannon distance, using one bin per common word of the language and one for all other words."""
    freq_map = F.create_map(
        *(F.lit(value) for entry in reference_freqs.items() for value in entry)
    )

    def compute_distance(language_counts: Column) -> Column:
        overlap = F.aggregate(
            language_counts,
            F.lit(0.0),
            lambda acc, item: acc
            + _js_bin_overlap(item["n"] / n_words, freq_map[item["word"]]),
        )
        n_other_words = n_words - F.aggregate(
            language_counts, F.lit(0), lambda acc, item: acc + item["n"]
        )
        return _js_distance(
            overlap
            + _js_bin_overlap(
                n_other_words / n_words, F.lit(1 - sum(reference_freqs.values()))
            )
        )

    return _let(
        F.filter(counts, lambda item: item["word"].isin(list(reference_freqs))),
        compute_distance,
    )
