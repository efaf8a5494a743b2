"""Group rare spellings of a word under its most frequent spelling, using an equi-join on PartEnum signatures.

One edit changes a word's letter multiset in at most two dimensions, so words one edit apart share a signature (see
`part_enum`). Words are joined on signature and length, and each candidate pair is verified by edit distance.

Anagrams share all signatures, which skews some groups. An edit leaves one half of a word unchanged, so an oversized
group is split once by its words' first halves and once by their second, until all groups are small. No pairs are lost.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import list_array
from postpulse.llm.corpus import SaveFn, select_texts, workspace
from postpulse.llm.part_enum import PartEnum
from postpulse.operators.lookup import SkewSafeJoin, resolve_roots
from postpulse.session import materialize
from postpulse.sources.tables import repartition_if_small

LETTERS = r"A-Za-zÀ-ÿ"
MAX_GROUP_SIZE = 32

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Verification is quadratic in the number of letters compared, so above this limit even a two-word group is split.
_MAX_LETTERS_COMPARED = 2_000

_BYTES_PER_KEY = 32

_QUARTER_HASH_COLUMNS = [f"outside_quarter_{number}" for number in range(4)]


def extract_words(docs_df: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` Latin-1 `LETTERS`, lowercasing A-Z.

    Rows are processed independently and in full, so duplicate rows yield duplicate words and null ids pass through.
    Null or empty text yields no words, other columns are ignored, and empty input returns an empty result.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}"), 0
    )
    words_df = select_texts(docs_df).select("doc_id", F.explode(matches).alias("word"))
    return words_df.withColumn("word", F.translate("word", _UPPER, _LOWER))


def group_spelling_variants(
    occurrences_df: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
    scheme: PartEnum = PartEnum(),
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Map each distinct `word` with at least `min_length` code points and `min_count` rows to its canonical spelling.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. The output columns are:

    - `n` and `n_near`: the word's occurrence count and its number of neighbors;
    - `form` and `form_n`: the most frequent neighbor and its count, or null if that count is below `min_ratio` * `n`;
    - `root`: the word at the end of the `form` chain, or the word itself if it has no `form`.

    Ties are broken by code point order. Words of any length are compared in full. Null words are dropped, duplicate
    rows are all counted, other columns are ignored, and empty input returns an empty result. `scheme` and `max_group`,
    the size above which a group is split, affect only performance.
    """
    if min_ratio <= 1 or max_group < 1 or scheme.distance < 2:
        raise ValueError(
            "min_ratio must exceed 1, max_group be positive, and the scheme reach a distance of 2"
        )
    filtered_df = occurrences_df.select(F.make_valid_utf8("word").alias("word")).filter(
        F.length("word") >= min_length
    )
    counts_df = filtered_df.groupBy("word").agg(F.count("*").alias("n"))
    with workspace(occurrences_df.sparkSession) as save:
        words_df = save(counts_df.filter(F.col("n") >= min_count))
        pairs_df = save(find_near_pairs(words_df, scheme, max_group, save))
        directed_pairs = (
            F.struct(f"{src}.word", f"{src}.n", F.col(dst).alias("near"))
            for src, dst in ("ab", "ba")
        )
        neighbors_df = pairs_df.select(F.inline(F.array(*directed_pairs))).unionByName(
            words_df, allowMissingColumns=True
        )
        sort_key = F.when(
            F.col("near").isNotNull(),
            F.struct((-F.col("near.n")).alias("minus_n"), "near.word"),
        )
        top_neighbor_df = neighbors_df.groupBy("word", "n").agg(
            F.count("near").alias("n_near"), F.min(sort_key).alias("best")
        )
        meets_ratio = -F.col("best.minus_n") >= F.col("n") * min_ratio
        form = F.when(meets_ratio, F.col("best.word"))
        form_n = F.when(meets_ratio, -F.col("best.minus_n"))
        forms_df = save(
            top_neighbor_df.select(
                "word", form.alias("form"), "n", "n_near", form_n.alias("form_n")
            )
        )
        roots_df = resolve_roots(forms_df.select("word", "form").dropna(), save).toDF(
            "word", "root"
        )
        resolved_df = forms_df.join(roots_df, "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return materialize(
            resolved_df.select("word", "form", "root", "n", "n_near", "form_n")
        )


def find_near_pairs(
    words_df: DataFrame, scheme: PartEnum, max_group: int, save: SaveFn
) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as structs `a` and `b` with fields `word` and `n`."""
    entries_df = _split_oversized_groups(
        _build_blocking_keys(words_df, scheme, save), max_group, save
    ).repartition("key")
    word = F.col("word")
    head = F.col("head")
    tail = F.col("tail")
    features_df = entries_df.select(
        "key",
        "is_longer",
        F.struct("word", "n").alias("entry"),
        F.concat(F.left(word, head), F.right(word, tail)).alias("ends"),
        F.substr(word, head + 1, F.length(word) - head - tail).alias("middle"),
        *_leave_one_quarter_out_hashes(),
    )
    is_one_edit_apart = (
        reduce(
            or_,
            (
                F.col(f"a.{name}") == F.col(f"b.{name}")
                for name in _QUARTER_HASH_COLUMNS
            ),
        )
        & (F.col("a.entry.word") < F.col("b.entry.word"))
        & ~(F.col("a.is_longer") & F.col("b.is_longer"))
        & F.startswith(F.col("a.ends"), F.col("b.ends"))
        & (F.levenshtein("a.middle", "b.middle", 1) == 1)
    )
    # Within a key, all `ends` have the same length, so startswith tests equality. Unlike ==, it keeps `ends` out of
    # the join key, which lets both sides reuse one shuffle.
    matched_df = features_df.alias("a").join(
        features_df.alias("b").hint("merge"),
        (F.col("a.key") == F.col("b.key")) & is_one_edit_apart,
    )
    return matched_df.select(
        F.col("a.entry").alias("a"), F.col("b.entry").alias("b")
    ).distinct()


def _leave_one_quarter_out_hashes() -> list[Column]:
    """Return four hashes of the word, each omitting one quarter of its unkeyed letters.

    An edit falls within one quarter, so words one edit apart match on at least one hash. This filters out most other
    pairs before their edit distance is computed.
    """
    word = F.col("word")
    head = F.col("head")
    tail = F.col("tail")
    quarter_offsets = (F.shiftright(_count_unkeyed_letters() * i, 2) for i in range(5))
    return [
        F.hash(
            F.left(word, head + start),
            F.right(word, tail + _count_unkeyed_letters() - stop),
        ).alias(name)
        for name, (start, stop) in zip(_QUARTER_HASH_COLUMNS, pairwise(quarter_offsets))
    ]


def _add_signatures(
    scheme: PartEnum, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = scheme.signatures(batch["word"])
        offsets = np.arange(len(batch) + 1) * signatures.shape[1]
        yield batch.append_column("signatures", list_array(offsets, signatures.ravel()))


def _build_blocking_keys(
    words_df: DataFrame, scheme: PartEnum, save: SaveFn
) -> DataFrame:
    """Return one row per word and blocking `key`, a hash of one of its signatures and its length.

    Some signatures are also keyed with the length minus one, so the word can match as the longer of a pair.
    `head` and `tail` are the lengths of the prefix and suffix that are part of the key.
    """
    signatures_df = save(
        repartition_if_small(words_df).mapInArrow(
            partial(_add_signatures, scheme),
            "word STRING, n LONG, signatures ARRAY<LONG>",
        )
    )
    key_specs = [(signature_idx, False) for signature_idx in range(len(scheme.choices))]
    key_specs += [(signature_idx, True) for signature_idx in scheme.enough_for(1)]
    keys = (
        F.struct(
            F.xxhash64(
                F.col("signatures")[signature_idx],
                F.lit(signature_idx),
                F.length("word") - int(is_longer),
            ).alias("key"),
            F.lit(is_longer).alias("is_longer"),
        )
        for signature_idx, is_longer in key_specs
    )
    return repartition_if_small(signatures_df).select(
        "word",
        "n",
        F.inline(F.array(*keys)),
        F.lit(0).alias("head"),
        F.lit(0).alias("tail"),
    )


def _count_unkeyed_letters() -> Column:
    """Count the letters of the shorter word that are not part of the key and may therefore contain the edit."""
    return (
        F.length("word")
        - F.col("is_longer").cast("int")
        - F.col("head")
        - F.col("tail")
    )


def _split_oversized_groups(
    entries_df: DataFrame, max_group: int, save: SaveFn
) -> DataFrame:
    """Split oversized groups iteratively, halving their unkeyed letters on each pass.

    Once a single unkeyed letter remains, the group size is bounded by the alphabet size.
    """
    completed_dfs = []
    while True:
        splittable_df = entries_df.filter(_count_unkeyed_letters() > 1)
        group_stats_df = splittable_df.groupBy("key").agg(
            F.count("*").alias("size"), F.max(_count_unkeyed_letters()).alias("open")
        )
        size_limit = F.when(F.col("open") > _MAX_LETTERS_COMPARED, 1).otherwise(
            max_group
        )
        oversized_df = save(
            group_stats_df.filter(F.col("size") > size_limit).select(
                "key", F.lit(True).alias("is_crowded")
            )
        )
        n_oversized = oversized_df.count()
        if not n_oversized:
            return reduce(DataFrame.unionByName, [*completed_dfs, entries_df])
        skew_safe_join = SkewSafeJoin(
            entries_df, oversized_df, "key", table_bytes=n_oversized * _BYTES_PER_KEY
        )
        flagged_df = save(skew_safe_join(entries_df, oversized_df, "left"))
        completed_dfs.append(
            flagged_df.filter(F.col("is_crowded").isNull()).drop("is_crowded")
        )
        entries_df = _split_entries_by_half(flagged_df.filter("is_crowded"))


def _split_entries_by_half(entries_df: DataFrame) -> DataFrame:
    """Emit each entry twice: keyed for an edit in the second half of its unkeyed letters, and for one in the first."""
    word = F.col("word")
    head = F.col("head")
    tail = F.col("tail")
    half = F.shiftright(_count_unkeyed_letters(), 1)

    def build_subkey(new_head: Column, new_tail: Column) -> Column:
        key = F.xxhash64(
            "key", new_head, F.left(word, new_head), F.right(word, new_tail)
        )
        return F.struct(
            key.alias("key"), new_head.alias("head"), new_tail.alias("tail")
        )

    subkeys = F.array(
        build_subkey(head + half, tail),
        build_subkey(head, tail + _count_unkeyed_letters() - half),
    )
    return entries_df.select("word", "n", "is_longer", F.inline(subkeys))
