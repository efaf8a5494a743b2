"""DuckDB equivalents of the reports in `words`."""

from postpulse.plans.inputs_sql import (
    TOKENS,
    label_count_sql,
    label_percentages_sql,
    word_hits_sql,
)

_POST_WORDS = f"SELECT ingest_seq, sentiment, unnest(list_distinct({TOKENS})) AS word FROM stored_posts"

TOP_CONTRIBUTING_WORDS = f"""
SELECT topic, direction,
       CAST(row_number() OVER (PARTITION BY topic, direction ORDER BY abs(total) DESC, word) AS INTEGER) AS position,
       word, hits, total
FROM (SELECT topic, word, count(*) AS hits, sum(score) AS total,
             CASE WHEN sum(score) > 0 THEN 'positive' ELSE 'negative' END AS direction
      FROM stored_posts JOIN ({word_hits_sql("FROM stored_posts")}) ON text_md5 = md5(text)
      WHERE topic IS NOT NULL GROUP BY topic, word HAVING sum(score) <> 0)
QUALIFY position <= 10
"""

_HASHTAGS = r"regexp_extract_all(lower(text), '(?:^|[\s\v])(#[\p{L}\p{M}\p{N}_]+)', 1)"

HASHTAG_KPIS = f"""
SELECT hashtag, count(*) AS n_posts, {label_percentages_sql()}
FROM (SELECT sentiment, unnest(list_distinct({_HASHTAGS})) AS hashtag FROM stored_posts) GROUP BY hashtag
"""

UNKNOWN_WORDS = f"""
SELECT word, count(*) AS n_posts, {label_count_sql("POSITIF")} AS n_positive, {label_count_sql("NEGATIF")} AS n_negative,
       (n_positive - n_negative) / n_posts AS lean
FROM ({_POST_WORDS}) ANTI JOIN sentiment_lexicon USING (word) ANTI JOIN modifier_words USING (word)
GROUP BY word
"""

PROPAGATED_POLARITY = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT ingest_seq, word, weight / 100 AS fixed FROM ({_POST_WORDS}) LEFT JOIN sentiment_lexicon USING (word)
), passes AS (
    SELECT 0 AS pass, word, count(*) AS n_posts, CAST(0 AS DOUBLE) AS score FROM links WHERE fixed IS NULL GROUP BY word
    UNION ALL
    SELECT pass + 1, word, count(*), avg(post_score)
    FROM (SELECT pass, word, avg(coalesce(fixed, score)) OVER (PARTITION BY ingest_seq) AS post_score
          FROM links LEFT JOIN passes USING (word))
    WHERE pass < 10 GROUP BY pass, word
)
SELECT word, n_posts, score FROM passes WHERE pass = 10
"""
