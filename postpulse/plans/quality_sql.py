"""DuckDB equivalents of the reports in `quality`."""

from postpulse.plans.inputs_sql import (
    DECODED_POSTS,
    MICROS,
    PARSED_MESSAGES,
    VALID_TIME_POSTS,
    VALID_TIME,
    percent_sql,
)

LOG_HOUR = "date_trunc('hour', make_timestamp(epoch_us(log_time)))"

POST_LAGS = f"""
SELECT topic, {LOG_HOUR} AS hour, epoch_us(log_time) - {MICROS} AS lag_us FROM ({DECODED_POSTS}) WHERE {VALID_TIME}
"""

INVALID_MESSAGES = f"""
SELECT log_offset, reason, reason IN ('no_time', 'time_out_of_range') AS stored
FROM (
    SELECT log_offset,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
                WHEN object IS NULL THEN 'malformed'
                WHEN text IS NULL THEN 'no_text'
                WHEN timestamp IS NULL THEN 'no_time'
                WHEN NOT {VALID_TIME} THEN 'time_out_of_range' END AS reason
    FROM ({PARSED_MESSAGES})
) WHERE reason IS NOT NULL
"""

FIELD_PROFILE = f"""
SELECT field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS n_messages, min(log_offset) AS first_offset, field IN ('text', 'topic', 'timestamp') AS declared
FROM (SELECT log_offset, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
      FROM ({PARSED_MESSAGES}) WHERE object IS NOT NULL)
GROUP BY ALL
"""

INGEST_RECONCILIATION = f"""
SELECT {LOG_HOUR} AS hour, count(*) AS n_messages, count(text) AS n_stored, count(*) - count(text) AS n_dropped,
       count(text) FILTER (timestamp IS NULL OR NOT {VALID_TIME}) AS n_bad_time,
       count(text) FILTER (topic IS NULL) AS n_no_topic,
       count(text) FILTER (log_offset > first_offset) AS n_resent
FROM (SELECT *, min(log_offset) OVER (PARTITION BY value) AS first_offset FROM ({PARSED_MESSAGES}))
GROUP BY hour
"""

LAG_BY_TOPIC = f"""
SELECT topic, count(*) AS n_posts, count(*) FILTER (lag_us < 0) AS n_early,
       count(*) FILTER (lag_us > 60000000) AS n_late,
       list_sort(list(lag_us))[(count(*) + 1) // 2] AS median_lag_us, max(lag_us) AS max_lag_us
FROM ({POST_LAGS}) WHERE topic IS NOT NULL GROUP BY topic
"""

_POST_LATENESS = f"""
SELECT ingest_seq, topic, make_timestamp(micros) AS datetime,
       max(micros) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - micros AS behind_us
FROM (SELECT *, {MICROS} AS micros FROM ({VALID_TIME_POSTS}))
"""

LATE_ARRIVALS = f"FROM ({_POST_LATENESS}) WHERE behind_us > 600000000"

DROPS_BY_WATERMARK = f"""
WITH posts AS ({_POST_LATENESS}),
waits AS (SELECT CAST(unnest([60, 300, 600, 1800, 3600, 21600, 86400]) AS BIGINT) AS wait_seconds)
SELECT *, {percent_sql("n_late", "n_posts")} AS late_pct
FROM (SELECT wait_seconds, (SELECT count(*) FROM posts WHERE behind_us > wait_seconds * 1000000) AS n_late,
             (SELECT count(*) FROM posts) AS n_posts
      FROM waits)
"""

LOG_OUTAGES = """
SELECT make_timestamp(previous) AS silent_from, make_timestamp(micros) AS silent_until,
       (micros - previous) / 1000000 AS seconds
FROM (SELECT epoch_us(log_time) AS micros, lag(epoch_us(log_time)) OVER (ORDER BY log_time) AS previous
      FROM post_messages)
WHERE micros - previous > 600000000
"""

TOPIC_VARIANTS = """
SELECT topic, count(*) AS n_posts, first(topic) OVER busiest_first AS usual_topic,
       first(count(*)) OVER busiest_first AS n_usual_posts
FROM stored_posts WHERE topic IS NOT NULL GROUP BY topic
WINDOW busiest_first AS (PARTITION BY lower(trim(topic, ' ')) ORDER BY count(*) DESC, topic)
QUALIFY topic <> usual_topic
"""

STORE_AUDIT = f"""
SELECT topic, count(*) AS n_posts,
       count(*) FILTER (timestamp IS NULL OR isnan(timestamp)) AS n_missing_time,
       count(*) FILTER (NOT isnan(timestamp) AND NOT {VALID_TIME}) AS n_out_of_range,
       count(*) FILTER ({VALID_TIME}) AS n_usable,
       count(*) FILTER (text = '') AS n_empty_text,
       count(*) - count(DISTINCT (text, timestamp)) AS n_resent
FROM stored_posts GROUP BY topic
"""
