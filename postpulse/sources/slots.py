"""A ring buffer of folders that stores the versions of a result."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from postpulse.sources import files

_VERSION_MARKER = "_version"


class Version(NamedTuple):
    number: int
    kind: str
    slot: int


@dataclass(frozen=True)
class VersionSlots:
    """A fixed set of slots in which each new version overwrites the oldest and is committed with a marker file.

    Readers never see a partial version, a crash cannot corrupt a version in use, and the number of folders
    stays bounded across runs. The marker is stored in `table`, one of the tables present in every version,
    so overwriting that table also deletes the marker.
    """

    path: str
    count: int
    table: str

    def folder(self, slot: int) -> str:
        return f"{self.path}/slot-{slot}"

    def versions(self, spark: SparkSession) -> list[Version]:
        """Return the committed versions, newest first."""
        committed = []
        for slot, _, marker in files.glob_entries(
            spark, self.path, f"slot-*/{self.table}/{_VERSION_MARKER}.*"
        ):
            _, number, kind = marker.split(".")
            committed.append(
                Version(int(number), kind, int(slot.removeprefix("slot-")))
            )
        return sorted(committed, reverse=True)

    def free_slot(self, versions: Collection[Version]) -> int:
        """Return a slot not used by `versions`, or the oldest version's slot if all are in use."""
        unused_slots = set(range(self.count)) - {version.slot for version in versions}
        return min(unused_slots) if unused_slots else min(versions).slot

    def mark(self, spark: SparkSession, version: Version) -> None:
        files.touch(
            spark,
            f"{self.folder(version.slot)}/{self.table}/{_VERSION_MARKER}.{version.number}.{version.kind}",
        )
