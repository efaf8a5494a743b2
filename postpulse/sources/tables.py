"""Read input tables from a data folder and write result tables."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from postpulse.schema import LOGGED_MESSAGE_SCHEMA, SENT_POST_SCHEMA, STORED_POST_SCHEMA
from postpulse.sources import files

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "stored_posts": STORED_POST_SCHEMA,
    "story_posts": STORED_POST_SCHEMA,
    "post_messages": LOGGED_MESSAGE_SCHEMA,
    "outgoing_posts": SENT_POST_SCHEMA,
    "legacy_posts": "store_id STRING, text STRING, topic STRING, timestamp STRING, sentiment STRING",
    "sentiment_lexicon": "word STRING, weight INT",
    "modifier_words": "word STRING, kind STRING",
    "documents": "doc_id BIGINT, text STRING",
}

_SMALL_TABLE_BYTES_PER_CORE = 32 << 20

# A backlog is processed in micro-batches of this size, with progress checkpointed after each.
_BYTES_PER_BATCH = 256 << 30

# By default a file stream skips files a week older than the newest, which often affects restored or moved files.
_UNLIMITED_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder, either a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_if_small(df: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Repartition a small DataFrame across all cores ahead of expensive per-row work.

    A Parquet file splits only at row group boundaries, so a small one would be parsed or scored
    on a single core. To avoid an unnecessary shuffle, the DataFrame is returned unchanged if it
    is large, already has enough partitions, or is smaller than `min_bytes`.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    if not min_bytes <= estimated_bytes < n_cores * _SMALL_TABLE_BYTES_PER_CORE:
        return df
    n_splits = len(df.inputFiles()) or df.rdd.getNumPartitions()
    return df.repartition(n_cores) if 2 * n_splits <= n_cores else df


def create_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole table and adds a `_SUCCESS` marker, regardless of session defaults."""
    return df.write.mode("overwrite").options(
        **{
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
    )


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back.

    Raises `FileExistsError` if the folder has unexpected entries, so a mistyped path cannot destroy unrelated data.
    """
    spark = df.sparkSession
    expected_prefixes = ("_", ".", f"{partition_by}=" if partition_by else "part-")
    unexpected_entries = [
        name
        for name in files.list_entry_names(spark, path)
        if not name.startswith(expected_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"will not replace {path}: it holds {unexpected_entries[0]}, which this job does not write"
        )
    create_overwrite_writer(df).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_result(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist yet."""
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files under `path`, reading each once as it appears. The folder is created if it is missing."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _BYTES_PER_BATCH}
    )
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": _UNLIMITED_FILE_AGE,
        **rate_limit,
    }
    reader = spark.readStream.format(file_format).schema(schema).options(**options)
    if files.is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        folder, separator, name = path.rpartition("/")
        return reader.load(f"{folder}{separator}{{{name}}}")
    if not files.exists(spark, path):
        files.make_folder(spark, path)
    return reader.load(path)
