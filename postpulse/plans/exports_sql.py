"""DuckDB equivalents of the reports in `exports`."""

from postpulse.plans.inputs_sql import (
    EVENT_TIME,
    LEGACY_POSTS,
    VALID_TIME_POSTS,
    UTC_DAY,
    VALID_TIME,
    order_by_event_time_sql,
    label_percentages_sql,
    sparse_series,
)

STORE_IN_TIME_ORDER = order_by_event_time_sql(VALID_TIME_POSTS)

POSITIVE_POSTS = f"""
SELECT ingest_seq, CAST({EVENT_TIME} AS DATE) AS day, {EVENT_TIME} AS datetime, topic, sentiment, text
FROM ({VALID_TIME_POSTS}) WHERE sentiment = 'POSITIF'
"""

LEGACY_EVENT_TIMES = f"""
SELECT store_id, timestamp AS seconds, {EVENT_TIME} AS datetime, topic, sentiment
FROM ({LEGACY_POSTS}) WHERE {VALID_TIME}
"""

BOTH_STORES_BY_DAY = f"""
SELECT {UTC_DAY} AS day, count(*) FILTER (is_legacy) AS n_legacy, count(*) FILTER (NOT is_legacy) AS n_current,
       {label_percentages_sql()}
FROM (SELECT timestamp, sentiment, true AS is_legacy FROM ({LEGACY_POSTS})
      UNION ALL SELECT timestamp, sentiment, false FROM stored_posts)
WHERE {VALID_TIME} GROUP BY day
"""

LEGACY_VOLUME_INTERVALS = f"""
SELECT datetime, n_posts, nullif(lag(datetime) OVER (ORDER BY datetime) + INTERVAL 1 MINUTE, datetime) AS empty_from
FROM ({sparse_series(LEGACY_POSTS, 60)})
"""
