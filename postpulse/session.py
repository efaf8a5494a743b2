"""Spark session setup and helpers for storing intermediate data in a shared folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources import files

# Tuned for jobs that re-plan the same small queries on every micro-batch.
_DEFAULT_SETTINGS = {
    # Capturing the Python call site of every column accounts for a third of plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With Spark's default of 100, a single dashboard refresh evicts its own generated code from the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit setting applies.

    Sessions created elsewhere also work: days and time buckets are always UTC regardless of the
    session time zone, and the operators run with ANSI mode on or off.
    """
    builder = SparkSession.builder.appName("postpulse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    A local session without that setting gets a temporary folder. On a cluster such a folder
    would exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back, so the result survives executor loss.

    Unlike `checkpoint()`, Parquet is compressed and supports column pruning.
    """
    return _materialize_to_parquet(rows, new_temp_path(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folder = new_temp_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{next(table_ids)}")
    finally:
        files.remove_owned_folder(spark, folder)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
