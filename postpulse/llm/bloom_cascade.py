"""Exact set membership using a cascade of Bloom filters, for keys from a known universe.

The first level stores the members of the set. The second stores the first level's false positives among the rest of
the universe, the third stores the members that are false positives of the second, and so on until a level has no
false positives (Larisch et al., "CRLite", IEEE S&P 2017). A key is a member if an odd number of levels accept it
before the first rejection. Construction and lookup use only built-in Spark functions, and lookup needs no join.
Large sets are hash-partitioned, with one cascade of bounded size per partition.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import prevent_pushdown
from postpulse.llm.corpus import SaveFn, workspace
from postpulse.session import new_temp_path
from postpulse.sources import files

# The cascade is shipped to every task. At about 5 bytes per member, this limit allows for 3 million keys.
MAX_BYTES = 16 << 20

_LATER_LEVEL_FALSE_POSITIVE_RATE = 1 / 64
_SINGLE_KEY_BYTES = 64


class CascadeTooLarge(ValueError):
    pass


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]
    n_hashes: int
    salt: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, fp_rate: float, salt: int, max_bytes: int
    ) -> "BloomFilter":
        n_hashes = max(1, round(-math.log2(fp_rate)))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words > max_bytes:
            raise CascadeTooLarge(
                f"a level for {n_keys} keys needs {8 * n_words} bytes, and {max_bytes} are left"
            )
        bits = keys.select(
            F.explode(
                F.array(*_bit_positions(F.col("key"), n_words, n_hashes, salt))
            ).alias("bit")
        )
        bitmask = F.bit_or(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")
            )
        )
        words = [0] * n_words
        # Collects at most `n_words` rows. A lazy iterator would still be reading when the workspace cleans up the
        # shuffle files.
        for index, word in bits.groupBy(F.shiftright("bit", 6)).agg(bitmask).collect():
            words[index] = word
        return cls(tuple(words), n_hashes, salt)

    def accepts(self, key: Column) -> Column:
        # Spark constant-folds this into a single array, which is much faster to build than one literal per word.
        words = F.from_json(
            F.lit(json.dumps(self.words, separators=(",", ":"))), "array<long>"
        )
        bits = F.array(*_bit_positions(key, len(self.words), self.n_hashes, self.salt))
        return F.forall(
            bits,
            lambda bit: F.getbit(
                F.get(words, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
            )
            == 1,
        )


def _bit_positions(key: Column, n_words: int, n_hashes: int, salt: int) -> list[Column]:
    return [
        F.pmod(F.xxhash64(F.lit(salt), F.lit(seed), key), F.lit(64 * n_words))
        for seed in range(n_hashes)
    ]


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members: DataFrame,
        universe: DataFrame,
        save: SaveFn,
        max_bytes: int = MAX_BYTES,
    ) -> "BloomCascade":
        """Build the cascade from two DataFrames with a non-null string column `key`. Duplicate keys are allowed.

        The first level is sized to produce fewer false positives than there are members, so the cascade grows linearly
        with the member count and only logarithmically with the universe. Raises `CascadeTooLarge` if it would exceed
        `max_bytes`.
        """
        included = save(members.select("key").distinct())
        n_included, levels = included.count(), []
        excluded = None
        fp_rate = min(
            n_included / max(universe.count(), 1) / 2, _LATER_LEVEL_FALSE_POSITIVE_RATE
        )
        while n_included:
            remaining_bytes = max_bytes - sum(
                8 * len(bloom_filter.words) for bloom_filter in levels
            )
            level = BloomFilter.of(
                included, n_included, fp_rate, len(levels), remaining_bytes
            )
            levels.append(level)
            if excluded is None:
                accepted = (
                    universe.select("key")
                    .filter(level.accepts(F.col("key")))
                    .distinct()
                )
                false_positives = accepted.join(included, "key", "left_anti")
            else:
                false_positives = excluded.filter(level.accepts(F.col("key")))
            excluded = included
            included = save(false_positives)
            fp_rate = _LATER_LEVEL_FALSE_POSITIVE_RATE
            n_included = included.count()
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test whether `key` is a member. The result is exact only for members and keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return is_member


def filter_keys(
    df: DataFrame, members: DataFrame, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Filter each row's `keys` array to the values in the `key` column of `members`, without joining or shuffling `df`.

    Any hash partition of `members` whose cascade would exceed `max_bytes` is split in two until it fits. Each partition
    takes one pass over `df`, and intermediate results are saved so that no task or plan holds more than one cascade.
    """
    if max_bytes < _SINGLE_KEY_BYTES:
        raise ValueError(f"a cascade needs at least {_SINGLE_KEY_BYTES} bytes")
    spark = df.sparkSession
    pending_partitions = [(1, 0)]
    checkpoint_path = None
    while pending_partitions:
        n_partitions, partition_id = pending_partitions.pop()
        try:
            df = _filter_keys_in_partition(
                df, members, n_partitions, partition_id, max_bytes
            )
        except CascadeTooLarge:
            pending_partitions += [
                (2 * n_partitions, partition_id),
                (2 * n_partitions, partition_id + n_partitions),
            ]
            continue
        if pending_partitions:
            previous_path = checkpoint_path
            checkpoint_path = new_temp_path(spark, "table")
            df.write.parquet(checkpoint_path)
            df = spark.read.schema(df.schema).parquet(checkpoint_path)
            if previous_path:
                files.remove_owned_folder(spark, previous_path)
    return df


def _filter_keys_in_partition(
    df: DataFrame,
    members: DataFrame,
    n_partitions: int,
    partition_id: int,
    max_bytes: int,
) -> DataFrame:
    def in_partition(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_partitions)) == partition_id

    universe = df.select(F.explode("keys").alias("key"))
    with workspace(df.sparkSession) as save:
        cascade = BloomCascade.of(
            *(keys.filter(in_partition(F.col("key"))) for keys in (members, universe)),
            save,
            max_bytes,
        )
    return df.withColumn(
        "keys",
        prevent_pushdown(
            F.filter("keys", lambda key: ~in_partition(key) | cascade.contains(key))
        ),
    )
