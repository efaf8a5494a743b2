"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Each source gets a target based on its weight. Any shortfall from a small source is redistributed to the others.
2. Blocks are apportioned to sources by highest quotient, then to each source's shards in the same way.
3. Each shard orders its documents by a seeded hash and takes its quota of consecutive blocks, starting at a
   seeded offset and wrapping around if the quota exceeds the shard size.

Every step runs as a Spark job, so the number of sources is not limited.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.ratios import zero_fill
from postpulse.llm.corpus import (
    WORD_PATTERN,
    SaveFn,
    passthrough_struct,
    deduplicate_by_key,
    text_or_empty,
    workspace,
)
from postpulse.operators.lookup import SkewSafeJoin
from postpulse.operators.ordering import OrderedRanges
from postpulse.session import materialize
from postpulse.sources.tables import repartition_if_small

_MAX_BLOCK_WORDS = 2_048
_MIN_BLOCKS = 100_000
_MIN_BLOCKS_PER_SOURCE = 100
_TARGET_SHARDS = 1_024
_DOCS_PER_SHARD = (64, 1_000_000)
_SEATS_PER_ARRAY = 1 << 16

Weights = Mapping[str | None, float] | Sequence[float]


def apportion_sainte_lague(entries: DataFrame, by: str | None = None) -> DataFrame:
    """Allocate `seats` to each `entry` by highest quotient votes / (2 * seats + 1). Ties go to the lower entry.

    Each row holds its `votes` and its group's `n_seats`, `n_entries` and `total_votes`. `by` is an optional grouping
    column. Two common divisors give lower and upper bounds. Only the seats between them, about two per entry, are
    sorted, so the cost does not grow with the seat count. Without `by`, ranking is distributed across all tasks.
    """
    votes, seat, min_seats, max_seats = map(
        F.col, ("votes", "seat", "sure", "possible")
    )
    group_cols = [by] if by else []
    slack = F.col("n_entries") / 2 + 1

    def estimate_seats(n_seats: Column) -> Column:
        return F.floor(
            zero_fill(
                F.try_divide(votes * F.greatest(n_seats, F.lit(0)), "total_votes")
            )
            + 0.5
        )

    bounds = {
        "sure": estimate_seats(F.col("n_seats") - slack),
        "possible": estimate_seats(F.col("n_seats") + slack),
    }
    chunk_starts = F.sequence(min_seats, max_seats, F.lit(_SEATS_PER_ARRAY))
    chunk_seats = F.sequence(seat, F.least(max_seats, seat + _SEATS_PER_ARRAY - 1))
    chunks = entries.withColumns(bounds).withColumn("seat", F.explode(chunk_starts))
    # An entry's first row carries all its guaranteed seats and sorts ahead of every contested seat.
    candidates = chunks.withColumn("seat", F.explode(chunk_seats)).select(
        *group_cols,
        "entry",
        "n_seats",
        F.when(seat == min_seats, 0.0)
        .otherwise((2 * seat - 1) / votes)
        .alias("inverse_quotient"),
        F.when(seat == min_seats, min_seats).otherwise(1).alias("claimed"),
    )
    order_cols = ("inverse_quotient", "entry")
    if by:
        ranked = candidates.withColumn(
            "given", F.sum("claimed").over(Window.partitionBy(by).orderBy(*order_cols))
        )
    else:
        ranked = OrderedRanges.by_sample(candidates, *order_cols).with_running_sums(
            {"given": F.col("claimed")}
        )
    allocated_seats = F.when(
        F.col("given") <= F.col("n_seats"), F.col("claimed")
    ).otherwise(0)
    return ranked.groupBy(*group_cols, "entry").agg(
        F.sum(allocated_seats).alias("seats")
    )


def capped_target(sources: DataFrame, total: float) -> Column:
    """Return each source's share of `total` by `weight`, limited to its `cap`, redistributing the excess iteratively.

    Each iteration runs one aggregation and caps every source that exceeds its limit.
    """
    weight, cap = F.col("weight"), F.col("cap")
    target = F.lit(0.0)
    prev_uncapped_weight = float("inf")
    while True:
        is_capped = (weight > 0) & (target >= cap)
        # Decimal sums are order-independent, which keeps reruns deterministic.
        uncapped_sum = F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")).cast(
            "double"
        )
        capped_total, uncapped_weight = sources.agg(
            zero_fill(F.sum(F.when(is_capped, cap))), uncapped_sum
        ).first()
        if not uncapped_weight or uncapped_weight >= prev_uncapped_weight:
            return target
        target = F.least(
            cap.cast("double"), weight * float(total - capped_total) / uncapped_weight
        )
        prev_uncapped_weight = uncapped_weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words to sample from each document for a mix of `share` times the corpus word count.

    `weights` is either a mapping from source to weight (omitted sources get 0) or a sequence cycled over the sources
    in code point order, nulls last. No source or document is sampled more than `max_repeats` times. Returns `doc_id`,
    `size` (words), `source_size`, `target` (per source) and `taken` (sampled words, including repeats).

    Each source meets its target to within about one block: 2,048 words, or as few as one if any target is small.
    Blocks ignore document boundaries, so two documents per shard may be partially sampled. The result depends on `seed`
    and the data, not on row order or partitioning. A null source is treated as a regular source. Null or blank texts
    have size 0, and texts are never truncated. Rows with a null `doc_id` are dropped, duplicate ids are deduplicated
    by keeping the greatest text, and other columns are ignored. Empty input produces an empty result.
    """
    spark = docs.sparkSession
    min_weight = min(
        weights.values() if isinstance(weights, Mapping) else weights, default=0
    )
    if share < 0 or min_weight < 0 or max_repeats < 1:
        raise ValueError(
            "weights and share must not be negative, and max_repeats must be positive"
        )
    rows = repartition_if_small(
        deduplicate_by_key(
            docs.select("doc_id", "text", F.col("source").cast("string"))
        )
    )
    with workspace(spark) as save:
        size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
        sizes = save(
            rows.select(
                "doc_id",
                _source_sort_key(F.col("source")).alias("source"),
                size.alias("size"),
            )
        )
        sources, block_words = _plan_sources(sizes, weights, share, max_repeats, save)
        shard = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("shard")), "n_shards")
        sharded = SkewSafeJoin(sizes, sources, "source")(sizes, sources).withColumn(
            "shard", shard
        )
        shards = save(
            sharded.groupBy("source_no", "shard", "n_seats").agg(
                F.sum("size").alias("votes")
            )
        )
        shard_window = Window.partitionBy("source_no", "shard").orderBy(
            F.xxhash64("doc_id", F.lit(seed)), "doc_id"
        )
        offset = F.sum("size").over(shard_window) - F.col("size")
        with_offsets = sharded.withColumn("offset", offset).join(
            _apportion_shards(shards), ["source_no", "shard"]
        )

        shard_length = F.greatest("shard_size", F.lit(1))
        start_offset = (
            F.pmod(
                F.xxhash64("source_no", "shard", F.lit(seed)),
                F.ceil(shard_length / block_words),
            )
            * block_words
        )
        n_words = F.least(
            F.col("quota") * block_words, F.col("shard_size") * max_repeats
        )

        def count_words_before(position: Column) -> Column:
            """Count the document's words within the first `position` words of the shard, with wraparound."""
            partial_cycle_words = F.least(
                F.greatest(position % shard_length - F.col("offset"), F.lit(0)),
                F.col("size"),
            )
            return (
                F.call_function("div", position, shard_length) * F.col("size")
                + partial_cycle_words
            )

        sampled_words = count_words_before(start_offset + n_words) - count_words_before(
            start_offset
        )
        return materialize(
            with_offsets.select(
                "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
            )
        )


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of `docs` as many times as `plan_mix` samples it, rounding partial copies half up."""
    docs = deduplicate_by_key(docs)
    plan = plan_mix(docs, weights, share, max_repeats, seed).filter(F.col("taken") > 0)
    copies = plan.select(
        "doc_id",
        F.floor(F.col("taken") / F.col("size") + 0.5).cast("int").alias("n_copies"),
    )
    rows = docs.select("doc_id", passthrough_struct(docs).alias("row")).join(
        copies.hint("shuffle_hash"), "doc_id"
    )
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), "n_copies"))).select(
        "row.*"
    )


def _source_sort_key(source: Column) -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, Mapping):
        weight_cycle = [float(weight) for weight in weights] or [0.0]
        cycle_idx = ((F.col("source_no") - 1) % len(weight_cycle)).cast("int")
        return sources.withColumn("weight", F.get(F.lit(weight_cycle), cycle_idx))
    table = pa.table(
        {
            "name": pa.array(list(weights), pa.string()),
            "weight": pa.array(weights.values(), pa.float64()),
        }
    )
    join_key = _source_sort_key(F.col("name")).alias("source")
    source_weights = sources.sparkSession.createDataFrame(table).select(
        join_key, "weight"
    )
    return sources.join(source_weights, "source", "left").fillna({"weight": 0.0})


def _plan_sources(
    sizes: DataFrame, weights: Weights, share: float, max_repeats: int, save: SaveFn
) -> tuple[DataFrame, int]:
    """Return each source's target, block quota (`n_seats`) and shard count, along with the block size in words."""
    totals = save(
        sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
    )
    numbered = OrderedRanges.by_sample(totals, "source").with_position("source_no")
    sources = save(
        _with_weight(numbered, weights).withColumn(
            "cap", F.col("source_size") * max_repeats
        )
    )
    n_words, n_docs = sources.agg(
        zero_fill(F.sum("source_size")), zero_fill(F.sum("n_docs"))
    ).first()
    sources = sources.withColumn("target", capped_target(sources, share * n_words))
    target = F.col("target")
    n_sources, min_target, max_words = (
        sources.filter(target > 0)
        .agg(F.count("*"), F.min(target), F.sum("cap"))
        .first()
    )

    mix_words = min(share * n_words, max_words or 0)
    block_words = max(
        1,
        int(
            min(
                mix_words / _MIN_BLOCKS,
                (min_target or 0) / _MIN_BLOCKS_PER_SOURCE,
                _MAX_BLOCK_WORDS,
            )
        ),
    )
    group_totals = {
        "n_seats": round(mix_words / block_words),
        "n_entries": n_sources,
        "total_votes": mix_words,
    }
    entries = sources.select(F.col("source_no").alias("entry"), target.alias("votes"))
    quotas = apportion_sainte_lague(
        entries.withColumns(
            {name: F.lit(value) for name, value in group_totals.items()}
        )
    )

    min_shard_docs, max_shard_docs = _DOCS_PER_SHARD
    n_shards = F.ceil(
        F.col("n_docs")
        / min(max(n_docs // _TARGET_SHARDS, min_shard_docs), max_shard_docs)
    ).alias("n_shards")
    with_quotas = sources.join(quotas.toDF("source_no", "n_seats"), "source_no")
    return (
        save(
            with_quotas.select(
                "source", "source_no", "source_size", "target", "n_seats", n_shards
            )
        ),
        block_words,
    )


def _apportion_shards(shards: DataFrame) -> DataFrame:
    """Return each shard's size and `quota`. A source has up to a few thousand shards, or one per million documents."""
    source_window = Window.partitionBy("source_no")
    group_totals = {
        "n_entries": F.count("*").over(source_window),
        "total_votes": F.sum("votes").over(source_window),
    }
    quotas = apportion_sainte_lague(
        shards.withColumnRenamed("shard", "entry").withColumns(group_totals),
        by="source_no",
    )
    sizes = shards.select("source_no", "shard", F.col("votes").alias("shard_size"))
    return sizes.join(
        quotas.toDF("source_no", "shard", "quota"), ["source_no", "shard"]
    )
