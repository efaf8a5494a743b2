"""Joins and word lookups against tables whose size is not known in advance."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from postpulse.functions import prevent_pushdown
from postpulse.operators.sketches import estimate_frequent_items
from postpulse.schema import get_unused_column_name

MAX_BROADCAST_BYTES = 64 << 20

# Lower than the broadcast limit because each running task holds its own copy. Fits about half a million words.
MAX_DICTIONARY_BYTES = 32 << 20

_BYTES_PER_ROW = 32
_HOT_KEY_FRACTION = 0.0005
_N_SALTS = 256
_GROUPS_PER_TASK = 64
_WORDS_PER_BUCKET = 2


class SkewSafeJoin:
    """A many-to-one join on `key` that handles data skew.

    The table size is measured once, and a small table is broadcast. Otherwise both sides are shuffled
    and hot keys are salted: their rows are spread over many tasks and the matching table row is
    replicated to each. An instance can be reused for tables with the same keys, as in iterative jobs.
    """

    def __init__(
        self,
        rows: DataFrame,
        table: DataFrame,
        key: str,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        table_bytes: int | None = None,
    ) -> None:
        self._key = key
        self._broadcast = (
            _measure_json_bytes(table) if table_bytes is None else table_bytes
        ) < max_broadcast_bytes
        self._salts = (
            None
            if self._broadcast
            else F.when(_is_hot_key(rows, key), _N_SALTS).otherwise(1)
        )

    def __call__(
        self, rows: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self._broadcast:
            return rows.join(F.broadcast(table), self._key, how)
        salted = rows.withColumn("_salt", F.spark_partition_id() % self._salts)
        replicated = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts - 1))
        )
        return salted.join(replicated, [self._key, "_salt"], how).drop("_salt")


def _is_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching keys that account for roughly `_HOT_KEY_FRACTION` of `rows` or more.

    At most about 1 / `_HOT_KEY_FRACTION` keys can qualify. A stream cannot be profiled in advance,
    so its skew is left to adaptive query execution.
    """
    if rows.isStreaming:
        return F.lit(False)
    hashes = (
        estimate_frequent_items(rows, F.xxhash64(key), _HOT_KEY_FRACTION)
        .select("item")
        .collect()
    )
    return F.xxhash64(key).isin([key_hash for (key_hash,) in hashes])


def _sum_json_bytes(*columns: str) -> Column:
    return F.sum(F.octet_length(F.to_json(F.struct(*columns))))


def _measure_json_bytes(table: DataFrame) -> int:
    return table.agg(_sum_json_bytes("*")).first()[0] or 0


def resolve_roots(
    edges: DataFrame, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Given the (child, parent) edges of a forest, return each child as `node` with the `root` of its tree.

    Uses pointer jumping: each iteration doubles the distance covered, and observes the table size
    while `save` writes it.
    """
    edges = edges.toDF("node", "root").withColumn("further", F.col("root"))
    size_bytes = F.sum(
        F.octet_length(F.concat_ws("", "node", "root", "further")) + _BYTES_PER_ROW
    )
    while True:
        observation = Observation()
        observed = edges.observe(
            observation, F.count("further").alias("n_moved"), size_bytes.alias("size")
        )
        ancestors = save(
            observed.select("node", F.coalesce("further", "root").alias("root"))
        )
        if not observation.get["n_moved"]:
            return ancestors
        next_hops = ancestors.toDF("root", "further")
        edges = SkewSafeJoin(
            ancestors, next_hops, "root", table_bytes=observation.get["size"]
        )(ancestors, next_hops, "left")


class WordLookup:
    """Look up arrays of words in a table of any size that has one row per `word`.

    The table size is measured once. Below `max_broadcast_bytes` it is sent to every task as a hash table, and a
    lookup is a JVM projection that neither shuffles nor reorders rows. A larger table is joined on the exploded words,
    which gives the same rows after a shuffle. Both strategies are stateless and support batch and streaming input.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_bytes: int = MAX_DICTIONARY_BYTES
    ) -> None:
        entry = F.struct(*table.drop("word").columns).alias("entry")
        self._table = table.where(F.col("word").isNotNull()).select("word", entry)
        n_words, n_bytes = self._table.agg(F.count("*"), _sum_json_bytes("*")).first()
        self._n_buckets = n_words // _WORDS_PER_BUCKET + 1
        self._dictionary = (
            self._hashed() if (n_bytes or 0) < max_broadcast_bytes else None
        )

    def with_columns(
        self, rows: DataFrame, words: Column, compute: Callable[[Column], Column]
    ) -> DataFrame:
        """Add or replace a column for each field of the struct returned by `compute`. Other columns are unchanged.

        `compute` receives an array with one element for each of the row's `words`: a struct of the table's other
        columns, or null if the word is not in the table.
        """
        temp_col = get_unused_column_name(rows)
        looked_up = (
            self._joined(rows, words, temp_col)
            if self._dictionary is None
            else self._in_place(rows, words, temp_col)
        )
        computed = looked_up.withColumn(
            temp_col, prevent_pushdown(compute(F.col(temp_col)))
        )
        fields = computed.schema[temp_col].dataType.fieldNames()
        return computed.withColumns(
            {field: F.col(temp_col)[field] for field in fields}
        ).drop(temp_col)

    def _bucket(self, word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(self._n_buckets))

    def _hashed(self) -> DataFrame:
        """Pack the table into a single array of small maps, because a Spark map lookup is a linear scan."""
        entries = (
            self._table.withColumn("bucket", self._bucket(F.col("word")))
            .toArrow()
            .sort_by("bucket")
        )
        offsets = np.searchsorted(
            entries["bucket"].to_numpy(), np.arange(self._n_buckets + 1)
        ).astype(np.int32)
        buckets = pa.MapArray.from_arrays(
            offsets, entries["word"].combine_chunks(), entries["entry"].combine_chunks()
        )
        hash_table = pa.ListArray.from_arrays([0, self._n_buckets], buckets)
        return self._table.sparkSession.createDataFrame(
            pa.table({"buckets": hash_table})
        )

    def _in_place(self, rows: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add the matching entries as `output_col` using the hash table.

        A lambda cannot contain a subquery, so it references a column that the optimizer replaces with the subquery.
        `prevent_pushdown` keeps that column from being collapsed into an earlier projection and copied into every row.
        """
        tokenized = rows.withColumn(output_col, prevent_pushdown(words))
        buckets_col = get_unused_column_name(tokenized)
        entries = F.transform(
            output_col, lambda word: F.get(buckets_col, self._bucket(word))[word]
        )
        looked_up = tokenized.withColumn(
            buckets_col, self._dictionary.scalar()
        ).withColumn(buckets_col, entries)
        return looked_up.drop(output_col).withColumnRenamed(buckets_col, output_col)

    def _joined(self, rows: DataFrame, words: Column, output_col: str) -> DataFrame:
        """Add the matching entries as `output_col` using a join. Only a row's first word carries the packed row."""
        aliases = [f"column_{index}" for index in range(len(rows.columns))]
        packed = (
            rows.select("*", words)
            .toDF(*aliases, "words")
            .select(F.struct(*aliases).alias("row"), "words")
        )
        if rows.isStreaming:
            keyed = packed.withColumns(
                {"row_id": F.uuid(), "task": F.spark_partition_id()}
            )
        else:
            # Sort so that a retried task assigns the same ids to the same words, regardless of input order.
            keyed = packed.sortWithinPartitions("words").withColumn(
                "row_id", F.monotonically_increasing_id()
            )
        exploded = keyed.select(
            "*", F.posexplode_outer("words").alias("place", "word")
        ).drop("words")
        exploded = exploded.withColumn(
            "row", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("row"))
        )
        joined = SkewSafeJoin(exploded, self._table, "word", 0, 0)(
            exploded, self._table.hint("merge"), "left"
        ).drop("word")
        collected = (
            _collect_entries_streaming(joined)
            if rows.isStreaming
            else _collect_entries(joined)
        )
        return collected.select("row.*", "entries").toDF(*rows.columns, output_col)


def _collect_entries(words: DataFrame) -> DataFrame:
    """Regroup exploded words into their original `row`, with its `entries` in word order."""
    sorted_entries = F.sort_array(
        F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "entry")))
    )
    row = F.first("row", ignorenulls=True)
    return words.groupBy("row_id").agg(
        row.alias("row"), sorted_entries["entry"].alias("entries")
    )


def _collect_entries_streaming(words: DataFrame) -> DataFrame:
    """Streaming version of `_collect_entries`, whose aggregation would keep every row in the state store.

    Each group is a hash bucket of one task's rows.
    """
    schema = words.select("row", F.array("entry").alias("entries")).schema
    arrow_schema = to_arrow_schema(schema)

    def collect_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("row_id", "ascending"), ("place", "ascending")])
        is_first, is_word = (
            group[name].is_valid().to_numpy() for name in ("row", "place")
        )
        offsets = np.append(
            (np.cumsum(is_word) - is_word)[is_first], is_word.sum()
        ).astype(np.int32)
        entries = pa.ListArray.from_arrays(
            offsets, group["entry"].filter(is_word).combine_chunks()
        )
        return pa.table(
            {"row": group["row"].filter(is_first), "entries": entries}
        ).cast(arrow_schema)

    bucketed = words.withColumn(
        "share", F.pmod(F.hash("row_id"), F.lit(_GROUPS_PER_TASK))
    )
    return bucketed.groupBy("task", "share").applyInArrow(collect_group, schema)
