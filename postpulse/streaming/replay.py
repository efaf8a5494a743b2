"""Replay a static table through a streaming job, to rebuild its output or test it on historical data."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import new_temp_path
from postpulse.sources import files
from postpulse.sources.tables import stream_files

REPLAY_BATCHES = 3

# Parquet files split only at row group boundaries, so small row groups let a batch with few files use all cores.
_ROW_GROUP_SIZE_BYTES = 2 << 20


def assign_batch_numbers(
    table: DataFrame, batches: int, order: str | None = None
) -> Column:
    """Return zero-based batch numbers that split `table` about evenly, by range of `order` if given, else by hash."""
    if order is None:
        return F.pmod(F.xxhash64(*table.columns), F.lit(batches))
    bounds = table.agg(
        F.percentile_approx(
            order, [step / batches for step in range(1, batches + 1)], 100
        )
    ).first()[0]
    return sum(
        ((F.col(order) > bound).cast("int") for bound in (bounds or [])[:-1]), F.lit(0)
    )


class Replay:
    """Stages a table as batches in the shared folder and moves them into `inbox` one at a time.

    Use as a context manager to delete the staged data on exit.
    """

    def __init__(self, table: DataFrame, batch_number: Column) -> None:
        self._spark = table.sparkSession
        self._schema = table.schema
        self._folder = new_temp_path(self._spark, "replay")
        self.inbox = f"{self._folder}/inbox"
        writer = table.withColumn("batch", batch_number).write.option(
            "parquet.block.size", _ROW_GROUP_SIZE_BYTES
        )
        writer.partitionBy("batch").parquet(f"{self._folder}/waiting")
        files.make_folder(self._spark, self.inbox)

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info) -> None:
        files.remove_owned_folder(self._spark, self._folder)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads from `inbox`."""
        return stream_files(self._spark, self.inbox, "parquet", self._schema)

    def deliver(self, batch_number: int) -> None:
        """Move one batch into `inbox`. The whole folder moves at once, so a stream never sees a partial batch."""
        staged_path = f"{self._folder}/waiting/batch={batch_number}"
        if files.exists(self._spark, staged_path):
            files.move(self._spark, staged_path, f"{self.inbox}/{batch_number}")

    def feed(self, query: StreamingQuery, batches: Iterable[int]) -> None:
        """Deliver `batches` to a running query, waiting for each to be processed, then stop the query."""
        try:
            for batch_number in batches:
                self.deliver(batch_number)
                query.processAllAvailable()
        finally:
            query.stop()


def replay(
    table: DataFrame,
    start_job: Callable[[Replay], StreamingQuery],
    order: str | None = None,
    batches: int = REPLAY_BATCHES,
    runs: int = 1,
) -> None:
    """Replay `table` through a streaming job and block until all batches are processed.

    With multiple `runs`, the job is stopped and restarted from its checkpoint between runs, like a
    scheduled job.
    """
    with Replay(table, assign_batch_numbers(table, batches, order)) as staged:
        for run in range(runs):
            staged.feed(
                start_job(staged),
                range(batches * run // runs, batches * (run + 1) // runs),
            )
