"""Queries that run each operator on a full table in a data directory, with the signature `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import bpe, toxicity
from postpulse.llm.corpus import text_or_empty
from postpulse.llm.jaccard_join import jaccard_join
from postpulse.llm.lexical_search import search
from postpulse.llm.mixing import plan_mix
from postpulse.llm.packing import PackingConfig, pack_documents
from postpulse.llm.pre_tokens import get_tokenizer_path
from postpulse.llm.quality_rules import METRIC_COLUMNS, add_quality_metrics
from postpulse.llm.substring_dedup import remove_repeated_spans
from postpulse.llm.token_counts import count_document_tokens
from postpulse.llm.token_files import read_token_files, write_token_files
from postpulse.llm.top_k import quantize_vectors, search_top_k
from postpulse.llm.url_filter import RULE_SCHEMA, classify_urls
from postpulse.session import new_temp_path
from postpulse.sources import files
from postpulse.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

CONTEXT_TOKENS = 1_024
END_OF_DOCUMENT_ID = 2
MIN_TOXIC_SCORE = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
WINDOW_TOKENS = 4_096

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, at 0.75 Jaccard similarity on five-word shingles."""
    return jaccard_join(read(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of 1,024 tokens."""
    counts = count_document_tokens(
        read(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    leading_columns = ["doc_id", *METRIC_COLUMNS[:6], "kept"]
    return add_quality_metrics(read(spark, data_dir)).select(
        *leading_columns, "character_distance", "word_distance"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, and return each document's removed word count and remaining text digest."""
    deduplicated = remove_repeated_spans(
        read(spark, data_dir).select("doc_id", "text"), keep_spacing=False
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked, with the matching rule. An optional `blocked_hosts` table is the fallback."""
    rules = spark.range(1).select(
        F.inline(
            F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)).cast(
                f"array<struct<{RULE_SCHEMA}>>"
            )
        )
    )
    has_blocklist = files.exists(spark, table_path(data_dir, "blocked_hosts"))
    blocklist = read(spark, data_dir, "blocked_hosts") if has_blocklist else None
    return classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"),
        rules,
        blocked_hosts=blocklist,
    ).drop("url")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location, length and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(
        read(spark, data_dir),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, output_dir, with_ids=False)


def is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    docs = read(spark, data_dir).select("doc_id", "text")
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~is_held_out()))
    predicted = (F.col("score") >= MIN_TOXIC_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors by inner product for every 20th embedding, excluding self-matches."""
    vectors = quantize_vectors(read(spark, data_dir, "embeddings"))
    return search_top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors)


def round_trip_digests(docs: DataFrame, *extra_outputs: str) -> DataFrame:
    """Encode and decode each text, and return SHA-256 digests of the token ids and the decoded text."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"),
        get_tokenizer_path(WORD_TOKENIZER),
        ("id_bytes", "decoded", *extra_outputs),
    )
    digests = F.sha2("id_bytes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests, *extra_outputs)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip_digests(read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix with source weights cycling through 5, 2, 1."""
    return plan_mix(read(spark, data_dir), SOURCE_WEIGHTS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token windows, and return each piece's position and the checksum of its packed ids."""
    packing = PackingConfig(WINDOW_TOKENS, END_OF_DOCUMENT_ID)
    sequences = pack_documents(
        read(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER), packing, "id_bytes"
    )
    piece_bytes = F.substr(
        "id_bytes",
        (4 * F.col("offset") + 1).cast("int"),
        (4 * F.col("length")).cast("int"),
    )
    return sequences.select("sequence_id", "id_bytes", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_bytes).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item, as candidates for test set contamination."""
    return search(read(spark, data_dir), read(spark, data_dir, "benchmark"))
