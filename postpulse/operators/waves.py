"""Detection of duplicate-post waves across accounts, a sign of coordinated sentiment manipulation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.messages import fingerprint
from postpulse.functions.text import tokenize
from postpulse.functions.times import HOUR, MICROS_PER_SECOND, epoch_micros
from postpulse.operators.lookup import SkewSafeJoin
from postpulse.operators.recent import drop_invalid_time
from postpulse.operators.scoring import Scorer
from postpulse.schema import SENT_POST_SCHEMA, require_columns
from postpulse.session import materialize, scratch_tables


def detect_duplicate_waves(
    posts: DataFrame, scorer: Scorer, max_gap: float = HOUR, min_authors: int = 2
) -> DataFrame:
    """Return the `phrase`, time span, counts and label of each wave with at least `min_authors` distinct authors.

    A post's phrase is its tokens joined by spaces. A wave is a session of posts with the same phrase and at most
    `max_gap` seconds between consecutive posts. Posts with no tokens or an invalid timestamp are excluded. Null
    authors and topics count towards `n_posts` only. The label comes from scoring the phrase.

    To limit skew, posts are grouped into cells (phrase and time bucket) of width `max_gap`, so no wave boundary can
    fall inside a cell. A single task then sorts only a phrase's cells, not its posts, which may be a third of the data.
    """
    require_columns(posts, *SENT_POST_SCHEMA.fieldNames())
    if max_gap < 0:
        raise ValueError(f"the longest gap must not be negative, not {max_gap}")
    gap_micros = round(max_gap * MICROS_PER_SECOND)
    micros = F.col("micros")
    phrase = F.array_join(tokenize(), " ").alias("text")
    normalized = drop_invalid_time(posts).select(
        phrase, "author", "topic", epoch_micros().alias("micros")
    )
    cell_key = F.struct(
        fingerprint("text").alias("digest"),
        (micros - F.pmod(micros, F.lit(gap_micros + 1))).alias("start"),
    )
    with scratch_tables(posts.sparkSession) as save:
        keyed_posts = save(normalized.withColumn("cell", cell_key)).filter(
            F.col("text") != ""
        )
        cells = save(_assign_cells_to_waves(keyed_posts, gap_micros, min_authors))
        wave_posts = save(
            SkewSafeJoin(keyed_posts, cells, "cell")(keyed_posts, cells).drop("cell")
        )
        waves = _aggregate_waves(wave_posts).filter(F.col("n_authors") >= min_authors)
        time_cols = (
            F.timestamp_micros(name).alias(f"{name}_time") for name in ("first", "last")
        )
        summary_cols = ["n_posts", "n_authors", "n_topics", "sentiment"]
        return materialize(
            scorer.label(waves).select(
                F.col("text").alias("phrase"), *time_cols, *summary_cols
            )
        )


def _assign_cells_to_waves(
    keyed_posts: DataFrame, gap_micros: int, min_authors: int
) -> DataFrame:
    """Map each `cell` to its wave's start time (`first`), pruning the many waves too small to reach `min_authors`."""
    cells = keyed_posts.groupBy("cell").agg(
        F.min("micros").alias("earliest"),
        F.max("micros").alias("latest"),
        F.count("author").alias("n_signed"),
    )
    cells = cells.withColumn("digest", F.col("cell.digest"))
    phrase_window = Window.partitionBy("digest").orderBy("earliest")
    is_same_wave = F.col("earliest") - F.lag("latest").over(phrase_window) <= gap_micros
    sessionized = cells.withColumn(
        "first",
        F.max(F.when(is_same_wave, None).otherwise(F.col("earliest"))).over(
            phrase_window
        ),
    )
    with_totals = sessionized.withColumn(
        "n_signed", F.sum("n_signed").over(Window.partitionBy("digest", "first"))
    )
    return with_totals.filter(F.col("n_signed") >= min_authors).select("cell", "first")


def _aggregate_waves(wave_posts: DataFrame) -> DataFrame:
    """Aggregate posts by wave. Spark deduplicates each wave's authors and topics in parallel before counting."""
    return wave_posts.groupBy("text", "first").agg(
        F.max("micros").alias("last"),
        F.count("*").alias("n_posts"),
        F.count_distinct("author").alias("n_authors"),
        F.count_distinct("topic").alias("n_topics"),
    )
