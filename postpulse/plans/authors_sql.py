"""DuckDB equivalents of the reports in `authors`."""

from postpulse.plans.inputs_sql import (
    LABELLED_MESSAGES,
    MICROS,
    TOKENS,
    VALID_TIME,
    label_count_sql,
    label_percentages_sql,
)

AUTHOR_PROFILES = f"""
SELECT author, count(*) AS n_posts, count(DISTINCT topic) AS n_topics, {label_percentages_sql()}
FROM ({LABELLED_MESSAGES}) WHERE author IS NOT NULL GROUP BY author
"""

BALANCED_POSITIVE_SHARE = f"""
SELECT topic, CAST(sum(n) AS BIGINT) AS n_posts, count(*) AS n_authors, sum(n_positive) / sum(n) * 100 AS pos_pct,
       avg(n_positive / n * 100) AS balanced_pos_pct, max(n) / sum(n) * 100 AS top_author_pct
FROM (SELECT topic, author, count(*) AS n, {label_count_sql("POSITIF")} AS n_positive
      FROM ({LABELLED_MESSAGES}) WHERE topic IS NOT NULL AND author IS NOT NULL GROUP BY ALL)
GROUP BY topic
"""

DUPLICATE_WAVES = f"""
WITH posts AS (
    SELECT log_offset, array_to_string({TOKENS}, ' ') AS phrase, {MICROS} AS micros, author, topic, sentiment
    FROM ({LABELLED_MESSAGES}) WHERE {VALID_TIME} AND phrase <> ''
), gaps AS (SELECT *, micros - lag(micros) OVER (PARTITION BY phrase ORDER BY micros, log_offset) AS gap FROM posts),
numbered AS (
    SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY phrase ORDER BY micros, log_offset) AS wave
    FROM gaps
)
SELECT phrase, make_timestamp(min(micros)) AS first_time, make_timestamp(max(micros)) AS last_time, count(*) AS n_posts,
       count(DISTINCT author) AS n_authors, count(DISTINCT topic) AS n_topics, sentiment
FROM numbered GROUP BY phrase, wave, sentiment HAVING n_authors >= 2
"""
