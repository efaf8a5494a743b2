"""DuckDB equivalents of the reports in `labelling`."""

from postpulse.plans.inputs_sql import (
    DECODED_POSTS,
    LABELLED_WINDOW,
    RESCORED_POSTS,
    percent_sql,
    scored_posts_sql,
    topic_shares_sql,
)

DECODED_MESSAGES = f"SELECT log_offset, text, topic, timestamp FROM ({DECODED_POSTS})"

POST_POLARITY = f"SELECT ingest_seq, hits, polarity, sentiment FROM ({RESCORED_POSTS})"

DOCUMENT_POLARITY = f"SELECT doc_id, hits, polarity, sentiment FROM ({scored_posts_sql('SELECT doc_id, text FROM documents')})"

EMOTICON_POLARITY = """
WITH counted AS (
    SELECT ingest_seq, text, len(string_split(text, ':)')) - 1 AS smiles, len(string_split(text, ':(')) - 1 AS frowns
    FROM stored_posts
)
SELECT ingest_seq, coalesce((smiles - frowns) / nullif(smiles + frowns, 0), 0) AS polarity,
       text <> '' AND smiles + frowns = 0 AS failed,
       CASE WHEN smiles > frowns THEN 'POSITIF' WHEN smiles < frowns THEN 'NEGATIF' ELSE 'NEUTRE' END AS sentiment
FROM counted
"""

LABEL_AGREEMENT = f"""
WITH labels AS (SELECT ['NEGATIF', 'NEUTRE', 'POSITIF'] AS all_labels),
pairs AS (
    SELECT stored_label, unnest(all_labels) AS sentiment FROM (SELECT *, unnest(all_labels) AS stored_label FROM labels)
)
SELECT stored_label, sentiment AS lexicon_label, count(ingest_seq) AS n_posts,
       {percent_sql("count(ingest_seq)", "sum(count(ingest_seq)) OVER (PARTITION BY stored_label)")} AS pct
FROM pairs LEFT JOIN ({RESCORED_POSTS}) USING (stored_label, sentiment)
GROUP BY stored_label, sentiment
"""

MESSAGE_TOPIC_SHARES = topic_shares_sql(LABELLED_WINDOW)
