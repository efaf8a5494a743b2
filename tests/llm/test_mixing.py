import heapq
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from postpulse.llm import mixing
from postpulse.llm.mixing import (
    capped_target,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tests.llm.support import create_documents_df, with_extra_columns
from tests.support import assert_rows, create_df, rows

SOURCE_DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, source STRING"


def corpus():
    rng = random.Random(7)
    sources = rng.choices(
        ["B", "a", "é", "Ａ", "🙂", None], [1, 30, 10, 10, 10, 10], k=1_200
    )
    records = [
        (doc_id, "w " * rng.choice([0, 3, 40, 400]), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*records, (-1, "w " * 30_000, "a"), (-2, None, "empty")]


def allocate_seats_sequentially(votes, n_seats):
    seats = [0] * len(votes)
    queue = [(-Fraction(vote), entry) for entry, vote in enumerate(votes)]
    heapq.heapify(queue)
    for _ in range(n_seats if any(votes) else 0):
        entry = queue[0][1]
        seats[entry] += 1
        heapq.heapreplace(
            queue, (-Fraction(votes[entry]) / (2 * seats[entry] + 1), entry)
        )
    return seats


def compute_capped_targets(weights, caps, total):
    """Allocate `total` by weight, repeatedly capping the first entry over its cap and redistributing the excess."""
    capped = set()
    while True:
        uncapped_weight = sum(
            weight for entry, weight in enumerate(weights) if entry not in capped
        )
        scale = Fraction(
            total - sum(caps[entry] for entry in capped), uncapped_weight or 1
        )
        targets = [
            cap if entry in capped else scale * weights[entry]
            for entry, cap in enumerate(caps)
        ]
        over_cap = [entry for entry, cap in enumerate(caps) if targets[entry] > cap]
        if not over_cap:
            return targets
        capped.add(over_cap[0])


def create_votes_df(spark, *elections):
    records = [
        (election_id, entry, vote, n_seats, len(votes), sum(votes))
        for election_id, (votes, n_seats) in enumerate(elections)
        for entry, vote in enumerate(votes)
    ]
    return create_df(
        spark,
        records,
        "election INT, entry INT, votes LONG, n_seats LONG, n_entries INT, total_votes LONG",
    )


def test_apportionment_matches_sequential_allocation(spark):
    rng = random.Random(3)
    elections = [
        ([rng.randrange(31) for _ in range(rng.randrange(1, 9))], rng.randrange(61))
        for _ in range(1_000)
    ]
    expected = [
        (i, *allocation)
        for i, election in enumerate(elections)
        for allocation in enumerate(allocate_seats_sequentially(*election))
    ]
    assert_rows(
        apportion_sainte_lague(create_votes_df(spark, *elections), by="election"),
        expected,
    )
    skewed_election = [100_000, *(rng.randrange(5) for _ in range(3_000))], 20_000
    assert_rows(
        apportion_sainte_lague(create_votes_df(spark, skewed_election)),
        enumerate(allocate_seats_sequentially(*skewed_election)),
    )


def test_seats_and_targets_match_known_values(spark):
    seats = apportion_sainte_lague(
        create_votes_df(spark, ([53_000, 24_000, 23_000], 7), ([5, 2, 1], 8 * 10**12)),
        by="election",
    )
    assert [n_seats for *_, n_seats in sorted(rows(seats))] == [
        3,
        2,
        2,
        5 * 10**12,
        2 * 10**12,
        10**12,
    ]
    # Capping the first entry redistributes 40, which pushes the second entry over its own cap.
    sources = create_df(
        spark, zip([5.0, 2.0, 1.0, 0.0], [10, 30, 900, 900]), "weight DOUBLE, cap LONG"
    )
    assert rows(sources.select(capped_target(sources, 80))) == [
        (10.0,),
        (30.0,),
        (40.0,),
        (0.0,),
    ]
    assert rows(sources.select(capped_target(sources, 8_000))) == [
        (10.0,),
        (30.0,),
        (900.0,),
        (0.0,),
    ]


def test_sampled_word_counts_match_circular_scan_of_each_shard(spark):
    rng = random.Random(4)
    records = [
        (doc_id, "w " * rng.randrange(9), rng.choice("abbbbbbbbbccc"))
        for doc_id in range(400)
    ]
    docs = create_documents_df(spark, records, SOURCE_DOCUMENTS_SCHEMA)
    sizes = {doc_id: len(text.split()) for doc_id, text, _ in records}
    # Seeded Spark hashes determine each document's shard, its position in the shard, and each shard's start offset.
    hashed_docs = rows(
        docs.selectExpr(
            "xxhash64(doc_id, 0)", "xxhash64(doc_id, 0, 'shard')", "doc_id", "source"
        )
    )
    shard_keys = spark.range(40).selectExpr("id div 10 AS source", "id % 10 AS shard")
    offsets = {
        row[:2]: row[2]
        for row in rows(
            shard_keys.withColumn("draw", F.xxhash64("source", "shard", F.lit(0)))
        )
    }

    docs_by_source = [
        [row[:3] for row in sorted(hashed_docs) if row[3] == source] for source in "abc"
    ]
    totals = [
        sum(sizes[doc_id] for *_, doc_id in source_docs)
        for source_docs in docs_by_source
    ]
    quotas = allocate_seats_sequentially(
        compute_capped_targets([5, 2, 1], [3 * total for total in totals], sum(totals)),
        sum(totals),
    )
    sampled_counts = Counter()
    for source, (source_docs, quota) in enumerate(zip(docs_by_source, quotas), 1):
        doc_ids_by_shard = defaultdict(list)
        for _, shard, doc_id in source_docs:
            doc_ids_by_shard[shard % -(-len(source_docs) // 64)] += [doc_id] * sizes[
                doc_id
            ]
        shards = sorted(doc_ids_by_shard.items())
        for (shard, doc_ids), n_words in zip(
            shards, allocate_seats_sequentially([len(ids) for _, ids in shards], quota)
        ):
            sampled_counts.update(
                doc_ids[(offsets[source, shard] + step) % len(doc_ids)]
                for step in range(n_words)
            )
    assert_rows(
        plan_mix(docs, (5, 2, 1)).select("doc_id", "taken"),
        [(doc_id, sampled_counts[doc_id]) for doc_id in sizes],
    )


def test_many_small_sources_are_each_within_one_word_of_target(spark):
    docs = spark.range(250_000).selectExpr(
        "id AS doc_id", "repeat('w ', 20) AS text", "CAST(id AS STRING) AS source"
    )
    summary = plan_mix(docs, (5, 2, 1)).selectExpr(
        "count(*)", "sum(taken)", "min(target)", "max(abs(taken - target))"
    )
    n_rows, n_sampled, min_target, max_error = summary.first()
    assert (
        (n_rows, n_sampled) == (250_000, 5_000_000)
        and min_target == pytest.approx(7.5, 1e-4)
        and max_error < 1
    )


@pytest.mark.parametrize("min_blocks", [100_000, 1_000])
def test_plan_meets_source_targets_within_one_block_and_is_deterministic(
    spark, monkeypatch, min_blocks
):
    monkeypatch.setattr(mixing, "_MIN_BLOCKS", min_blocks)
    records = corpus()
    plan = rows(
        plan_mix(
            create_documents_df(spark, records, SOURCE_DOCUMENTS_SCHEMA), (5, 2, 1)
        )
    )
    source_by_id = {doc_id: source for doc_id, _, source in records}
    sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in records:
        sizes[source] += len((text or "").split())
    sources = ["B", "a", "empty", "é", "Ａ", "🙂", None]
    targets = dict(
        zip(
            sources,
            compute_capped_targets(
                [5, 2, 1, 5, 2, 1, 5],
                [3 * sizes[source] for source in sources],
                sizes.total(),
            ),
        )
    )
    assert len(plan) == len(records) and targets["B"] == 3 * sizes["B"]
    for doc_id, size, source_size, target, n_sampled in plan:
        assert (source_size, target) == (
            sizes[source_by_id[doc_id]],
            float(targets[source_by_id[doc_id]]),
        )
        assert 0 <= n_sampled <= 3 * size
        sampled_counts[source_by_id[doc_id]] += n_sampled
    assert all(
        abs(sampled_counts[source] - targets[source])
        <= max(sizes.total() // min_blocks, 1)
        for source in sources
    )
    assert_rows(
        plan_mix(
            create_documents_df(
                spark, records[::-1], SOURCE_DOCUMENTS_SCHEMA
            ).repartition(7),
            (5, 2, 1),
        ),
        plan,
    )


def test_mix_depends_on_seed_and_upsamples_whole_documents(spark):
    records = [
        (doc_id, "a b c d", "big" if doc_id < 900 else "small")
        for doc_id in range(1_000)
    ]
    docs = with_extra_columns(
        create_documents_df(spark, records, SOURCE_DOCUMENTS_SCHEMA), "n_copies", "size"
    )
    first, second = (
        mix_documents(docs, {"big": 1, "small": 1}, share=0.5, seed=seed)
        for seed in (0, 1)
    )
    assert first.columns == docs.columns
    first_counts, second_counts = (
        Counter(row[0] for row in rows(mix)) for mix in (first, second)
    )
    assert {first_counts[doc_id] for doc_id in range(900, 1_000)} == {2, 3} and max(
        first_counts[doc_id] for doc_id in range(900)
    ) == 1
    assert abs(first_counts.total() - 500) <= 15 and first_counts != second_counts


def test_handles_edge_case_rows_and_empty_input(spark):
    records = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "a", "x"),
        (2, None, None),
        (3, " ", "x"),
    ]
    assert_rows(
        plan_mix(
            create_documents_df(spark, records, SOURCE_DOCUMENTS_SCHEMA), (5, 2, 1)
        ),
        [(1, 2, 2, 2.0, 2), (2, 0, 2, 2.0, 0), (3, 0, 0, 0.0, 0)],
    )
    assert_rows(
        plan_mix(
            create_documents_df(spark, records[3:4], SOURCE_DOCUMENTS_SCHEMA), (5, 2, 1)
        ),
        [(2, 0, 0, 0.0, 0)],
    )
    assert (
        rows(
            mix_documents(
                create_documents_df(spark, [], SOURCE_DOCUMENTS_SCHEMA), (5, 2, 1)
            )
        )
        == []
    )
