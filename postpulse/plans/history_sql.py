"""DuckDB equivalents of the reports in `history`."""

from postpulse.plans.inputs_sql import (
    EVENT_TIME,
    VALID_TIME_POSTS,
    UTC_DAY,
    bucket_start_sql,
    label_count_sql,
    gap_free_series,
    label_percentages_sql,
    percent_sql,
    topic_matrix_sql,
    topic_shares_sql,
)

_TOPIC_POSTS = f"{VALID_TIME_POSTS} AND topic IS NOT NULL"

KPIS = (
    f"SELECT count(*) AS n_posts, {label_percentages_sql()} FROM ({VALID_TIME_POSTS})"
)

SENTIMENT_RANKING = f"""
SELECT sentiment, count(*) AS n_posts, count(*) / sum(count(*)) OVER () * 100 AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, sentiment) AS INTEGER) AS position
FROM ({VALID_TIME_POSTS}) GROUP BY sentiment
"""

TOPIC_COUNTS = f"SELECT topic, count(*) AS n_posts FROM ({_TOPIC_POSTS}) GROUP BY topic"

TOPIC_SHARES = topic_shares_sql(VALID_TIME_POSTS)

TOPIC_MATRIX = topic_matrix_sql(VALID_TIME_POSTS)

VOLUME_PER_MINUTE = (
    f"SELECT datetime, n_posts FROM ({gap_free_series(VALID_TIME_POSTS, 60)})"
)

POSITIVE_SHARE = gap_free_series(VALID_TIME_POSTS, 300)

SMOOTHED_POSITIVE_SHARE = f"""
SELECT datetime, CAST(sum(n_posts) OVER last_hour AS BIGINT) AS n_posts_hour,
       {percent_sql("sum(n_positive) OVER last_hour", "sum(n_posts) OVER last_hour")} AS pos_pct_hour,
       {percent_sql("sum(n_positive) OVER so_far", "sum(n_posts) OVER so_far")} AS pos_pct_running
FROM ({POSITIVE_SHARE})
WINDOW last_hour AS (ORDER BY datetime ROWS 11 PRECEDING), so_far AS (ORDER BY datetime ROWS UNBOUNDED PRECEDING)
"""

TOPIC_SERIES = f"""
WITH placed AS (SELECT topic, {bucket_start_sql(3600)} AS start, sentiment FROM ({_TOPIC_POSTS})),
calendar AS (SELECT topic, unnest(generate_series(min(start), max(start), 3600)) AS start FROM placed GROUP BY topic)
SELECT topic, make_timestamp(start * 1000000) AS datetime, count(sentiment) AS n_posts, {label_percentages_sql()}
FROM calendar LEFT JOIN placed USING (topic, start) GROUP BY topic, start
"""

SUBTOTALS = f"""
WITH posts AS (SELECT {UTC_DAY} AS day, topic, sentiment FROM ({VALID_TIME_POSTS}))
SELECT 'day_topic' AS level, day, topic, count(*) AS n_posts, {label_percentages_sql()}
FROM posts WHERE topic IS NOT NULL GROUP BY day, topic
UNION ALL
SELECT 'day', day, NULL, count(*), {label_percentages_sql()} FROM posts GROUP BY day
UNION ALL
SELECT 'topic', NULL, topic, count(*), {label_percentages_sql()} FROM posts WHERE topic IS NOT NULL GROUP BY topic
UNION ALL
SELECT 'all', NULL, NULL, count(*), {label_percentages_sql()} FROM posts
"""

DAILY_SENTIMENT_CHANGE = f"""
WITH days AS (
    SELECT topic, {UTC_DAY} AS day, count(*) AS n_posts,
           ({label_count_sql("POSITIF")} - {label_count_sql("NEGATIF")}) / count(*) * 100 AS net_pct
    FROM ({_TOPIC_POSTS}) GROUP BY ALL
)
SELECT today.*, today.net_pct - yesterday.net_pct AS change,
       CAST(rank() OVER (PARTITION BY today.day ORDER BY today.n_posts DESC) AS INTEGER) AS volume_rank
FROM days AS today LEFT JOIN days AS yesterday ON yesterday.topic = today.topic AND yesterday.day = today.day - 1
"""

VOLUME_SPIKES = f"""
WITH hours AS (
    SELECT topic, {bucket_start_sql(3600)} AS start, count(*) AS n_posts, {label_percentages_sql()} FROM ({_TOPIC_POSTS}) GROUP BY ALL
), with_history AS (
    SELECT *, (SELECT coalesce(sum(n_posts), 0) FROM hours AS earlier
               WHERE earlier.topic = hours.topic
                 AND earlier.start BETWEEN hours.start - 86400 AND hours.start - 1) AS n_before
    FROM hours WHERE n_posts >= 5
)
SELECT topic, make_timestamp(start * 1000000) AS datetime, n_posts, n_before / 24 AS baseline, pos_pct, neg_pct
FROM with_history WHERE n_posts * 24 > 3 * n_before
"""

TOPIC_FEEDS = f"""
SELECT topic,
       CAST(row_number() OVER (PARTITION BY topic ORDER BY timestamp DESC, ingest_seq DESC) AS INTEGER) AS position,
       ingest_seq, {EVENT_TIME} AS datetime, sentiment, text
FROM ({_TOPIC_POSTS}) QUALIFY position <= 50
"""
