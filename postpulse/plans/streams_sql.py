"""DuckDB equivalents of the reports in `streams`, giving each job's expected output after all input is processed."""

from postpulse.plans.inputs_sql import (
    DECODED_POSTS,
    LABELLED_MESSAGES,
    LABELLED_WINDOW,
    SENDABLE_POSTS,
    VALID_TIME,
    bucket_start_sql,
    label_count_sql,
    feed,
    gap_free_series,
    label_percentages_sql,
    scored_posts_sql,
    topic_matrix_sql,
)

LABELLED_LOG = (
    f"SELECT log_offset, text, topic, timestamp, sentiment FROM ({LABELLED_MESSAGES})"
)

LABELLED_DEDUPLICATED_LOG = (
    f"{LABELLED_LOG} QUALIFY log_offset = min(log_offset) OVER (PARTITION BY value)"
)

PUBLISHED_POSTS = SENDABLE_POSTS

OUTGOING_TOPIC_KPIS = f"""
SELECT topic, count(*) AS n_posts, {label_percentages_sql()}
FROM ({scored_posts_sql("FROM outgoing_posts")}) WHERE text IS NOT NULL AND topic IS NOT NULL AND {VALID_TIME} GROUP BY topic
"""

MESSAGE_FEED = feed(LABELLED_WINDOW)


def topic_window_kpis_sql(posts: str) -> str:
    return f"""
    SELECT topic, max(ingest_seq) AS newest_seq, count(sentiment) AS n_posts, {label_percentages_sql()}
    FROM (SELECT topic, ingest_seq, CASE WHEN {VALID_TIME} THEN sentiment END AS sentiment FROM ({posts})
          WHERE topic IS NOT NULL QUALIFY row_number() OVER (PARTITION BY topic ORDER BY ingest_seq DESC) <= 2000)
    GROUP BY topic
    """


def negative_alerts_sql(posts: str) -> str:
    return f"""
    SELECT topic, make_timestamp(start * 1000000) AS datetime, count(*) AS n_posts,
           {label_count_sql("NEGATIF")} / count(*) * 100 AS neg_pct
    FROM (SELECT topic, sentiment, {bucket_start_sql(900)} - unnest([0, 900, 1800, 2700]) AS start
          FROM ({posts}) WHERE {VALID_TIME})
    WHERE topic IS NOT NULL GROUP BY topic, start HAVING count(*) >= 5 AND 3 * {label_count_sql("NEGATIF")} >= 2 * count(*)
    """


TOPIC_WINDOW_KPIS = topic_window_kpis_sql("FROM stored_posts")

_UNLABELLED_MESSAGES = f"SELECT timestamp, '' AS sentiment FROM ({DECODED_POSTS})"

MESSAGE_VOLUME = (
    f"SELECT datetime, n_posts FROM ({gap_free_series(_UNLABELLED_MESSAGES, 60)})"
)

MESSAGE_POSITIVE_SHARE = f"SELECT datetime, n_posts, pos_pct FROM ({gap_free_series(LABELLED_MESSAGES, 300)})"

MESSAGE_TOPIC_MATRIX = topic_matrix_sql(LABELLED_MESSAGES)

NEGATIVE_ALERTS = negative_alerts_sql("FROM stored_posts")
