"""Parquet tables that support upserts by key, at a cost independent of the table's history."""

import json
import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from postpulse.sources import files
from postpulse.sources.slots import VersionSlots, Version
from postpulse.sources.tables import create_overwrite_writer

_CHANGES_FOLDER = "changes"
_COMPACTED_FOLDER = "folded"
_METADATA_FILE = "_note.json"
_NO_RANGE = "none"
_METADATA_FIELDS = [
    StructField("_version", LongType()),
    StructField("_removed", BooleanType()),
]

_NUM_HASH_RANGES = 64
_MAX_UNFOLDED_ROWS = 200_000

# Each range rotates through this many folders, so a reader's files stay valid until the fourth subsequent compaction.
_ROTATION_LENGTH = 4


class KeyedTable:
    """A merge-on-read table: upserts write only changed rows as a new version, and reads take the latest row per key.

    Every `fold_every` versions, and after a large upsert, the changes are compacted into a base table partitioned by
    `key_range`, an integer derived from the key with at most about 100,000 distinct values (a hash by default).
    Compaction reads only the ranges that changed. A version is committed once all its writes finish, so a crash leaves
    the table unchanged and retries are idempotent. Only the `writer` that created a table may write to it.
    """

    def __init__(
        self,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        key_range: Column | None = None,
        writer: str = "",
        fold_every: int = 20,
    ) -> None:
        self.path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._writer = writer
        self._fold_every = fold_every
        key_range = (
            F.pmod(F.xxhash64(*key), F.lit(_NUM_HASH_RANGES))
            if key_range is None
            else key_range
        )
        self._range = F.coalesce(key_range.cast("string"), F.lit(_NO_RANGE))
        self._slots = VersionSlots(path, 2 * fold_every + 1, "rows")

    def latest_version(self, spark: SparkSession) -> int | None:
        """Return the latest committed version number, or None for a new table."""
        return max(
            (version.number for version in self._slots.versions(spark)), default=None
        )

    def progress(self, spark: SparkSession) -> tuple[int | None, Any]:
        """Return the latest version number and the `progress` committed with it. For the table's writer only."""
        versions = self._own_versions(spark)
        return (
            (versions[0].number, self._note(spark, versions[0])["progress"])
            if versions
            else (None, None)
        )

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`. `keys` filters rows and prunes ranges."""
        uncompacted, rotations = self._in_force(
            spark, self._slots.versions(spark), before
        )
        if keys is not None and rotations:
            rotations = {
                name: rotations[name]
                for name in self._ranges_of(keys) & rotations.keys()
            }
        df = self._rows_of(spark, uncompacted, rotations)
        if keys is not None:
            df = df.join(keys, self._key, "left_semi")
        return self._visible(
            self._combined(df) if len(uncompacted) + bool(rotations) > 1 else df
        )

    def read_ranges(self, spark: SparkSession, ranges: range) -> DataFrame:
        """Read the rows whose `key_range` is in `ranges`, pruning all other partitions."""
        uncompacted, rotations = self._in_force(
            spark, self._slots.versions(spark), None
        )
        rotations = {
            name: rotation
            for name, rotation in rotations.items()
            if name != _NO_RANGE and int(name) in ranges
        }
        is_in_range = self._range.try_cast("long").between(
            ranges.start, ranges.stop - 1
        )
        return self._visible(
            self._combined(
                self._rows_of(spark, uncompacted, rotations).filter(is_in_range)
            )
        )

    def changes(self, spark: SparkSession) -> DataFrame:
        """Return the rows upserted by the latest version."""
        return self._visible(self._rows_of(spark, self._slots.versions(spark)[:1], {}))

    def upsert(
        self,
        changes: DataFrame,
        version: int,
        removed: Column | None = None,
        progress: Any = None,
    ) -> None:
        """Upsert `changes`, which must have one row per key. Keys for which `removed` is true are deleted instead."""
        spark = changes.sparkSession
        versions = self._own_versions(spark, up_to=version)
        if versions and versions[0].number == version:
            return
        uncompacted, rotations = self._in_force(spark, versions, None)
        new_version = Version(version, _CHANGES_FOLDER, self._slots.free_slot(versions))
        observation = Observation()
        versioned_df = changes.select(
            *self._schema.fieldNames(),
            F.lit(version).cast("long").alias("_version"),
            (F.lit(False) if removed is None else removed).alias("_removed"),
        )
        create_overwrite_writer(
            versioned_df.observe(observation, F.count("*").alias("n_rows"))
        ).parquet(self._folder(new_version))
        metadata = {"writer": self._writer, "progress": progress}
        if (
            len(uncompacted) >= self._fold_every
            or observation.get["n_rows"] > _MAX_UNFOLDED_ROWS
        ):
            metadata["turns"] = self._fold(
                spark, [new_version, *uncompacted], rotations
            )
            new_version = new_version._replace(kind=_COMPACTED_FOLDER)
        files.write_text(
            spark, f"{self._folder(new_version)}/{_METADATA_FILE}", json.dumps(metadata)
        )
        self._slots.mark(spark, new_version)

    def _own_versions(
        self, spark: SparkSession, up_to: float = math.inf
    ) -> list[Version]:
        versions = self._slots.versions(spark)
        if versions and (
            versions[0].number > up_to
            or self._note(spark, versions[0])["writer"] != self._writer
        ):
            raise RuntimeError(
                f"{self.path} was written by a job with another checkpoint; give this one its own table"
            )
        return versions

    def _combined(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_version"))
        )
        return (
            df.withColumn("_age", version_rank).filter(F.col("_age") == 1).drop("_age")
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("_removed")).select(*self._schema.fieldNames())

    def _fold(
        self,
        spark: SparkSession,
        uncompacted: Sequence[Version],
        rotations: Mapping[str, int],
    ) -> dict[str, int]:
        """Compact each range these versions changed into its next folder. Return the rotation index of every range."""
        changes = self._rows_of(spark, uncompacted, {})
        changed_ranges = self._ranges_of(changes)
        base_df = self._rows_of(
            spark,
            [],
            {name: rotations[name] for name in changed_ranges & rotations.keys()},
        ).filter("NOT _removed")
        next_rotations = {
            name: (rotations.get(name, -1) + 1) % _ROTATION_LENGTH
            for name in changed_ranges
        }
        ranges_by_rotation = {
            i: [name for name in changed_ranges if next_rotations[name] == i]
            for i in range(1, _ROTATION_LENGTH)
        }
        rotation_col = F.coalesce(
            *(
                F.when(self._range.isin(names), i)
                for i, names in ranges_by_rotation.items()
            ),
            F.lit(0),
        )
        merged_df = self._combined(base_df.union(changes)).withColumn(
            "range", F.concat_ws("_", self._range, rotation_col)
        )
        writer = (
            merged_df.hint("rebalance", "range")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("range").parquet(f"{self.path}/ranges")
        return {**rotations, **next_rotations}

    def _ranges_of(self, keys: DataFrame) -> set[str]:
        return {name for (name,) in keys.select(self._range).distinct().collect()}

    def _in_force(
        self, spark: SparkSession, versions: Sequence[Version], before: int | None
    ) -> tuple[list[Version], dict[str, int]]:
        """Return the uncompacted versions and the rotation index of each compacted range, prior to version `before`."""
        uncompacted = []
        for version in versions:
            if before is None or version.number < before:
                if version.kind == _COMPACTED_FOLDER:
                    return uncompacted, self._note(spark, version)["turns"]
                uncompacted.append(version)
        return uncompacted, {}

    def _rows_of(
        self,
        spark: SparkSession,
        versions: Sequence[Version],
        rotations: Mapping[str, int],
    ) -> DataFrame:
        range_paths = (
            f"{self.path}/ranges/range={name}_{rotation}"
            for name, rotation in rotations.items()
        )
        schema = StructType([*self._schema.fields, *_METADATA_FIELDS])
        return spark.read.schema(schema).parquet(
            *map(self._folder, versions), *range_paths
        )

    def _folder(self, version: Version) -> str:
        return f"{self._slots.folder(version.slot)}/{self._slots.table}"

    def _note(self, spark: SparkSession, version: Version) -> dict[str, Any]:
        return json.loads(
            files.read_text(spark, f"{self._folder(version)}/{_METADATA_FILE}")
        )


class CountTable(KeyedTable):
    """A table of counts by key, including null keys. Versions store deltas, so adding counts requires no read."""

    def add(self, counts: DataFrame, version: int, progress: Any = None) -> None:
        """Add `counts`, one row per key. Counts may be negative, and keys whose counts are all 0 are deleted."""
        self.upsert(counts, version, self._is_zero(), progress)

    def difference(self, increments: DataFrame, decrements: DataFrame) -> DataFrame:
        """Return `increments` minus `decrements`, with one row per key that has a nonzero net change."""
        negated_df = decrements.select(
            *self._key, *((-F.col(name)).alias(name) for name in self._counts())
        )
        sum_exprs = (F.sum(name).alias(name) for name in self._counts())
        return (
            increments.unionByName(negated_df)
            .groupBy(*self._key)
            .agg(*sum_exprs)
            .filter(~self._is_zero())
        )

    def _counts(self) -> list[str]:
        return [name for name in self._schema.fieldNames() if name not in self._key]

    def _is_zero(self) -> Column:
        return F.array_max(F.array(*map(F.abs, self._counts()))) == 0

    def _combined(self, df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self._counts())
        totals_df = df.groupBy(*self._key).agg(
            *sum_exprs, F.max("_version").alias("_version")
        )
        return totals_df.withColumn("_removed", self._is_zero())
