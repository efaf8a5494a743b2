"""DuckDB equivalents of the reports in `dashboard`."""

from postpulse.plans.inputs_sql import (
    LEGACY_POSTS,
    VALID_TIME,
    WINDOW_POSTS,
    feed,
    gap_free_series,
    order_by_event_time_sql,
    label_percentages_sql,
    sparse_series,
    topic_shares_sql,
)

WINDOW_IN_TIME_ORDER = order_by_event_time_sql(WINDOW_POSTS)

WINDOW_KPIS = f"""
SELECT *, CAST(printf('%.1f', pos_pct) AS DOUBLE) AS pos_shown, CAST(printf('%.1f', neg_pct) AS DOUBLE) AS neg_shown,
       CAST(printf('%.1f', neu_pct) AS DOUBLE) AS neu_shown
FROM (SELECT count(*) AS n_posts, {label_percentages_sql()} FROM ({WINDOW_POSTS}))
"""

WINDOW_TOPIC_SHARES = topic_shares_sql(WINDOW_POSTS)

WINDOW_FEED = feed(WINDOW_POSTS)


def panel_metrics_sql(window_sql: str, series_fn=gap_free_series) -> str:
    return f"""
WITH posts AS ({window_sql}),
pairs AS ({topic_shares_sql("FROM posts")}),
labels AS (SELECT unnest(['NEGATIF', 'NEUTRE', 'POSITIF']) AS sentiment),
cells AS (
    SELECT topic, unnest((SELECT list(DISTINCT sentiment) FROM pairs)) AS sentiment
    FROM (SELECT DISTINCT topic FROM pairs)
)
SELECT 'total' AS panel, CAST(NULL AS VARCHAR) AS topic, CAST(NULL AS VARCHAR) AS sentiment,
       CAST(NULL AS TIMESTAMP) AS datetime, CAST(count(*) AS DOUBLE) AS value
FROM posts HAVING count(*) > 0
UNION ALL
SELECT 'kpi', NULL, sentiment, NULL, count(ingest_seq) / (SELECT count(*) FROM posts) * 100
FROM labels LEFT JOIN posts USING (sentiment) WHERE EXISTS (FROM posts) GROUP BY sentiment
UNION ALL
SELECT 'sentiment', NULL, sentiment, NULL, count(*) FROM posts GROUP BY sentiment
UNION ALL
SELECT 'topic', topic, NULL, NULL, sum(n_posts) FROM pairs GROUP BY topic
UNION ALL
SELECT 'topic_sentiment', topic, sentiment, NULL, n_posts FROM pairs
UNION ALL
SELECT 'topic_share', topic, sentiment, NULL, pct FROM pairs
UNION ALL
SELECT 'matrix', topic, sentiment, NULL, coalesce(n_posts, 0) FROM cells LEFT JOIN pairs USING (topic, sentiment)
UNION ALL
SELECT 'volume', NULL, NULL, datetime, n_posts FROM ({series_fn("FROM posts", 60)})
UNION ALL
SELECT 'positive_share', NULL, NULL, datetime, pos_pct FROM ({series_fn("FROM posts", 300)})
"""


def panel_metrics_and_feed_sql(window_sql: str, series_fn=gap_free_series) -> str:
    return f"""
SELECT panel, topic, sentiment, datetime, CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS text, value
FROM ({panel_metrics_sql(window_sql, series_fn)})
UNION ALL
SELECT 'feed', topic, sentiment, datetime, position, text, NULL FROM ({feed(window_sql)})
"""


DASHBOARD_METRICS = panel_metrics_sql(WINDOW_POSTS)

LEGACY_DASHBOARD = panel_metrics_and_feed_sql(
    f"""
    SELECT *, store_id AS ingest_seq FROM (FROM ({LEGACY_POSTS}) ORDER BY store_id DESC LIMIT 2000) WHERE {VALID_TIME}
    """,
    sparse_series,
)

ROLLING_KPIS = f"""
SELECT ingest_seq, count(sentiment) OVER newest AS n_posts, {label_percentages_sql("OVER newest")}
FROM (SELECT ingest_seq, CASE WHEN {VALID_TIME} THEN sentiment END AS sentiment FROM stored_posts)
WINDOW newest AS (ORDER BY ingest_seq ROWS 1999 PRECEDING)
"""
