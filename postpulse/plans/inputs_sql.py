"""Shared SQL fragments for the reports' DuckDB equivalents, which read each table through a view of the same name."""

VALID_TIME = "timestamp BETWEEN -9223372036 AND 9223372036"
MICROS = "CAST(round(timestamp * 1e6) AS BIGINT)"
EVENT_TIME = f"make_timestamp({MICROS})"
UTC_DAY = "DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)"
TOKENS = r"regexp_extract_all(replace(lower(text), 'n''t', ' not'), '\p{L}+')"

VALID_TIME_POSTS = f"SELECT * FROM stored_posts WHERE {VALID_TIME}"
WINDOW_POSTS = f"SELECT * FROM (FROM stored_posts ORDER BY ingest_seq DESC LIMIT 2000) WHERE {VALID_TIME}"

# DuckDB rejects invalid UTF-8, so decode such values per character and replace invalid sequences with U+FFFD.
_VALUE_AS_TEXT = """
coalesce(try(decode(value)), array_to_string(list_transform(
    regexp_extract_all(hex(value), '[CD].[89AB].|E.(?:[89AB].){1,2}|F.(?:[89AB].){1,3}|..'),
    lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))
"""

PARSED_MESSAGES = f"""
SELECT log_offset, log_time, value, object,
       object ->> '$.text' AS text, object ->> '$.author' AS author, object ->> '$.topic' AS topic,
       CASE WHEN json_type(object, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(object ->> '$.timestamp' AS DOUBLE) END AS timestamp
FROM (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object
      FROM (SELECT *, {_VALUE_AS_TEXT} AS body FROM post_messages))
"""

DECODED_POSTS = f"SELECT * FROM ({PARSED_MESSAGES}) WHERE text IS NOT NULL"

LEGACY_POSTS = r"""
SELECT DISTINCT store_id, text, topic,
       CASE WHEN regexp_full_match(timestamp, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(timestamp) AS DOUBLE) END AS timestamp,
       sentiment
FROM legacy_posts
"""

SENDABLE_POSTS = """
SELECT text, author, topic, CASE WHEN isfinite(timestamp) THEN timestamp END AS timestamp FROM outgoing_posts
"""


def label_count_sql(label: str, over_clause: str = "") -> str:
    return f"count(*) FILTER (sentiment = '{label}') {over_clause}"


def percent_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0) * 100, 0)"


def label_percentages_sql(over_clause: str = "") -> str:
    label_by_column = {"pos_pct": "POSITIF", "neg_pct": "NEGATIF", "neu_pct": "NEUTRE"}
    total = f"count(sentiment) {over_clause}"
    return ", ".join(
        f"{percent_sql(label_count_sql(label, over_clause), total)} AS {name}"
        for name, label in label_by_column.items()
    )


def bucket_start_sql(width: int) -> str:
    """Return an expression for the start of a post's time bucket, in Unix seconds."""
    return f"CAST(floor(timestamp / {width}) AS BIGINT) * {width}"


def word_hits_sql(posts: str) -> str:
    """Build a query for the `word` and `score` of each lexicon match per distinct text, keyed by `text_md5`."""
    return f"""
    WITH words AS (
        SELECT text_md5, unnest(tokens) AS word, unnest(range(len(tokens))) AS place
        FROM (SELECT md5(text) AS text_md5, {TOKENS} AS tokens FROM (SELECT DISTINCT text FROM ({posts})))
    ), in_context AS (
        SELECT text_md5, word, lag(kind, 1) OVER in_text AS one_back, lag(kind, 2) OVER in_text AS two_back
        FROM words LEFT JOIN modifier_words USING (word)
        WINDOW in_text AS (PARTITION BY text_md5 ORDER BY place)
    )
    SELECT text_md5, word,
           CAST(weight AS DOUBLE)
           * CASE WHEN one_back = 'intensifier' THEN 1.5 ELSE 1 END
           * CASE WHEN one_back = 'negator' OR (one_back = 'intensifier' AND two_back = 'negator')
                  THEN -0.5 ELSE 1 END AS score
    FROM in_context JOIN sentiment_lexicon USING (word)
    """


def scored_posts_sql(posts: str) -> str:
    """Build a query that adds `hits`, `polarity` and `sentiment` to `posts`, which must have no `sentiment` column."""
    return f"""
    SELECT posts.*, coalesce(hits, 0) AS hits,
           greatest(-1, least(1, coalesce(total / (100 * hits), 0))) AS polarity,
           CASE WHEN total > 0 THEN 'POSITIF' WHEN total < 0 THEN 'NEGATIF' ELSE 'NEUTRE' END AS sentiment
    FROM ({posts}) AS posts
    LEFT JOIN (SELECT text_md5, count(*) AS hits, sum(score) AS total FROM ({word_hits_sql(posts)}) GROUP BY text_md5)
           ON text_md5 = md5(posts.text)
    """


LABELLED_MESSAGES = scored_posts_sql(DECODED_POSTS)
RESCORED_POSTS = scored_posts_sql(
    "SELECT * EXCLUDE (sentiment), sentiment AS stored_label FROM stored_posts"
)
LABELLED_WINDOW = f"""
SELECT *, log_offset AS ingest_seq FROM (FROM ({LABELLED_MESSAGES}) ORDER BY log_offset DESC LIMIT 2000)
WHERE {VALID_TIME}
"""


def topic_shares_sql(posts: str) -> str:
    return f"""
    SELECT topic, sentiment, count(*) AS n_posts, count(*) / sum(count(*)) OVER (PARTITION BY topic) * 100 AS pct
    FROM ({posts}) WHERE topic IS NOT NULL GROUP BY topic, sentiment
    """


def topic_matrix_sql(posts: str) -> str:
    return f"""
    SELECT topic, {label_count_sql("NEGATIF")} AS negatif, {label_count_sql("NEUTRE")} AS neutre, {label_count_sql("POSITIF")} AS positif
    FROM ({posts}) WHERE topic IS NOT NULL AND {VALID_TIME} GROUP BY topic
    """


def gap_free_series(posts: str, width: int) -> str:
    """Build a query for `datetime`, `n_posts`, `n_positive` and `pos_pct` per bucket, filling gaps with zeros."""
    return f"""
    WITH placed AS (SELECT {bucket_start_sql(width)} AS start, sentiment FROM ({posts}) WHERE {VALID_TIME}),
    calendar AS (SELECT unnest(generate_series(min(start), max(start), {width})) AS start FROM placed)
    SELECT make_timestamp(start * 1000000) AS datetime, count(sentiment) AS n_posts,
           {label_count_sql("POSITIF")} AS n_positive, {percent_sql(label_count_sql("POSITIF"), "count(sentiment)")} AS pos_pct
    FROM calendar LEFT JOIN placed USING (start) GROUP BY start
    """


def sparse_series(posts: str, width: int) -> str:
    """Build a query for `datetime`, `n_posts` and `pos_pct` per non-empty bucket."""
    return f"""
    SELECT make_timestamp({bucket_start_sql(width)} * 1000000) AS datetime, count(*) AS n_posts,
           {percent_sql(label_count_sql("POSITIF"), "count(*)")} AS pos_pct
    FROM ({posts}) WHERE {VALID_TIME} GROUP BY ALL
    """


def feed(window_posts: str) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, ingest_seq DESC) AS INTEGER) AS position,
           {EVENT_TIME} AS datetime, topic, sentiment, text
    FROM ({window_posts}) ORDER BY position LIMIT 50
    """


def order_by_event_time_sql(posts: str) -> str:
    return f"""
    SELECT ingest_seq, row_number() OVER (ORDER BY timestamp, ingest_seq) AS position,
           {EVENT_TIME} AS datetime, topic, sentiment, text
    FROM ({posts})
    """
