"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Results are materialized
as Parquet in the shared directory, so losing an executor recomputes at most part of one stage.

No stage truncates long texts, and empty input produces empty output. All stages except the last preserve their input
columns, including extra columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.corpus import passthrough_struct, deduplicate_by_key, quoted
from postpulse.llm.jaccard_join import jaccard_join
from postpulse.llm.mixing import mix_documents
from postpulse.llm.quality_rules import filter_by_quality
from postpulse.llm.queries import SOURCE_WEIGHTS, read, round_trip_digests
from postpulse.llm.substring_dedup import remove_repeated_spans
from postpulse.session import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Null and blank texts fail; nulls in other columns are ignored.

    Rows are evaluated independently on their full text, so duplicates get the same result. Extra columns pass through.
    """
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, unchanged.

    Texts without words are not clustered and are kept. From this stage on, rows with a null `doc_id` are dropped and
    duplicate ids resolve to the row with the maximum text. Texts are compared in full, and extra columns pass through.
    """
    docs = deduplicate_by_key(docs)
    duplicates = (
        jaccard_join(docs, count_links=False)
        .filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
    )
    return docs.join(duplicates.hint("shuffle_hash"), "doc_id", "left_anti").select(
        *map(quoted, docs.columns)
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 20-word spans, and drop documents whose words are all removed.

    `n_chars` is recomputed for modified documents. Null texts and texts without words are unchanged, and long texts are
    searched in full. The occurrence with the smallest `doc_id` is kept. Rows with a null `doc_id` are dropped, the rest
    are deduplicated by `doc_id`, and extra columns pass through.
    """
    deduplicated = remove_repeated_spans(
        docs.select(
            "doc_id",
            "text",
            passthrough_struct(docs).dropFields("text").alias("others"),
        )
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    retained = deduplicated.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return retained.select(*(column.alias(name) for name, column in columns.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights of 5, 2 and 1, assigned in turn.

    A null source is a separate source. Null texts and texts without words are excluded; long texts count in full.
    Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and extra columns pass through.
    """
    return mix_documents(docs, SOURCE_WEIGHTS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token `ids`, the token count, and digests of the ids and the decoded text.

    Null or empty texts produce no tokens, and long texts are encoded in full. Duplicate rows and null ids pass through.
    `doc_id` is the only input column kept, so extra columns cannot collide with the output columns.
    """
    return round_trip_digests(docs, "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table produces an empty result."""
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
