"""Allow or block pages by URL, using Bloom filter cascades instead of joins.

A rule consists of a host and a path prefix. Each URL is expanded into lookup keys for every entry that could match it:
each host suffix combined with each path prefix whose length matches some rule's, each host suffix alone, and each word
in the host. The lookup keys of all input pages form the cascade's universe, so results are exact for those pages and
the cascade is rebuilt for each new input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bloom_cascade import MAX_BYTES, filter_keys
from postpulse.llm.corpus import passthrough_struct

RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

# Words that mark a host as a gambling or adult site.
BLOCKED_HOST_WORDS = (
    "bet",
    "bets",
    "betting",
    "casino",
    "casinos",
    "poker",
    "slots",
    "porn",
    "xxx",
)

# A key's first character encodes its entry type. The block prefix sorts after the allow prefix, so block wins ties.
_ALLOWS = "a"
_BLOCKS = "b"
_HOST = "h"
_WORD = "w"

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_host_words: Sequence[str] = BLOCKED_HOST_WORDS,
    blocked_hosts: DataFrame | None = None,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the `host`, `path`, matching `rule` and `verdict` for each `url`, overwriting columns with those names.

    `rules` has the columns `verdict` (allow or block), `host` and `path`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match (host plus path) wins; ties go to the longer host,
    then to block over allow. If no rule matches, `rule` is null, and the URL is blocked if its host equals or is a
    subdomain of a `host` in `blocked_hosts`, or contains a word from `blocked_host_words`. Neither table has a limit
    on row count or entry length.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path follows it, up to `?`
    or `#`. A null URL or one without `://` has an empty host and path and is allowed. Rows are classified independently
    regardless of URL length, so duplicate rows and null ids pass through. Entries without a host or verdict are
    ignored, a null rule path defaults to `/`, and a missing leading `/` is added to rule paths. Empty input returns an
    empty DataFrame.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parsed_df = pages.select(
        passthrough_struct(pages, *_OUTPUT_COLUMNS).alias("row"),
        F.translate(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), _UPPER, _LOWER).alias(
            "host"
        ),
        F.regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
    )
    entries = _build_rule_entries(rules, blocked_hosts)
    word_keys = F.explode(
        F.lit([_WORD + word for word in blocked_host_words]).cast("array<string>")
    )
    entry_keys = entries.select("key").union(
        pages.sparkSession.range(1, numPartitions=1).select(word_keys)
    )
    matched_df = filter_keys(
        parsed_df.withColumn("keys", _build_lookup_keys(*_collect_key_shapes(entries))),
        entry_keys,
        max_bytes,
    )

    matching_rules = F.filter(
        "keys", lambda key: F.left(key, F.lit(1)).isin(_ALLOWS, _BLOCKS)
    )
    resolved_df = matched_df.withColumn(
        "rule", F.array_max(F.transform(matching_rules, _rule_precedence))["key"]
    )
    verdict = F.when(
        F.coalesce(F.col("rule").startswith(_BLOCKS), F.size("keys") > 0), "block"
    ).otherwise("allow")
    return resolved_df.select(
        "row.*",
        "host",
        "path",
        F.substr("rule", F.lit(2)).alias("rule"),
        verdict.alias("verdict"),
    )


def _rule_precedence(key: Column) -> Column:
    return F.struct(
        F.length(key).alias("length"),
        F.instr(key, "/").alias("host_length"),
        key.alias("key"),
    )


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Union rules and blocked hosts as `kind`, `host`, `path` and `key`. Unknown verdicts get a null `kind`."""
    verdict = F.col("verdict")
    entries = rules.filter(verdict.isNotNull()).select(
        F.when(verdict == "allow", _ALLOWS)
        .when(verdict == "block", _BLOCKS)
        .alias("kind"),
        "host",
        F.regexp_replace(F.coalesce("path", F.lit("")), "^/?", "/").alias("path"),
    )
    if blocked_hosts is not None:
        entries = entries.union(blocked_hosts.select(F.lit(_HOST), "host", F.lit("")))
    normalized_df = entries.filter(F.length("host") > 0).withColumn(
        "host", F.translate("host", _UPPER, _LOWER)
    )
    return normalized_df.withColumn("key", F.concat("kind", "host", "path"))


def _collect_key_shapes(entries: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the entries and collect their distinct host label counts and path lengths.

    Both lists stay small, since n distinct values require about n^2 / 2 bytes of entries.
    """
    is_invalid = F.col("kind").isNull() | F.col("host").contains("/")
    label_counts, path_lengths, invalid_rule = entries.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.nullif(F.length("path"), F.lit(0))),
        F.min(F.when(is_invalid, F.concat("host", "path"))),
    ).first()
    if invalid_rule is not None:
        raise ValueError(
            f"the rule {invalid_rule[:100]} has a slash in its host, or neither allows nor blocks"
        )
    return sorted(label_counts), sorted(path_lengths)


def _build_lookup_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    host, path = F.col("host"), F.col("path")
    counts, lengths = (
        F.lit(values).cast("array<int>") for values in (label_counts, path_lengths)
    )
    suffixes = F.array_distinct(
        F.transform(
            counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
        )
    )
    prefixes = F.transform(
        F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.left(path, n)
    )
    rules_by_suffix = F.transform(
        suffixes,
        lambda suffix: F.transform(prefixes, lambda prefix: F.concat(suffix, prefix)),
    )
    rules = F.flatten(rules_by_suffix)

    def tag_keys(kind: str, keys: Column) -> Column:
        return F.transform(keys, lambda key: F.concat(F.lit(kind), key))

    words = F.split(host, "[^a-z]+")
    return F.concat(
        tag_keys(_ALLOWS, rules),
        tag_keys(_BLOCKS, rules),
        tag_keys(_HOST, suffixes),
        tag_keys(_WORD, words),
    )
