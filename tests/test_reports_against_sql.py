"""Check that every report expressible in SQL returns the same rows as its DuckDB equivalent."""

import pytest

from postpulse.plans import (
    authors,
    authors_sql,
    dashboard,
    dashboard_sql,
    exports,
    exports_sql,
    history,
    history_sql,
    labelling,
    labelling_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    words,
    words_sql,
)
from tests.odd_data import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql

SQL_EQUIVALENTS = {
    labelling.decode_messages: labelling_sql.DECODED_MESSAGES,
    labelling.score_polarity: labelling_sql.POST_POLARITY,
    labelling.label_documents: labelling_sql.DOCUMENT_POLARITY,
    labelling.label_with_custom_scorer: labelling_sql.EMOTICON_POLARITY,
    labelling.scorer_agreement: labelling_sql.LABEL_AGREEMENT,
    labelling.messages_to_topic_shares: labelling_sql.MESSAGE_TOPIC_SHARES,
    dashboard.recent_window: dashboard_sql.WINDOW_IN_TIME_ORDER,
    dashboard.window_kpis: dashboard_sql.WINDOW_KPIS,
    dashboard.window_topic_shares: dashboard_sql.WINDOW_TOPIC_SHARES,
    dashboard.latest_posts_feed: dashboard_sql.WINDOW_FEED,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_METRICS,
    dashboard.legacy_export_dashboard: dashboard_sql.LEGACY_DASHBOARD,
    dashboard.window_kpi_replay: dashboard_sql.ROLLING_KPIS,
    history.history_kpis: history_sql.KPIS,
    history.history_sentiment_counts: history_sql.SENTIMENT_RANKING,
    history.history_topic_counts: history_sql.TOPIC_COUNTS,
    history.history_topic_sentiment_share: history_sql.TOPIC_SHARES,
    history.history_topic_matrix: history_sql.TOPIC_MATRIX,
    history.history_volume_per_minute: history_sql.VOLUME_PER_MINUTE,
    history.history_positive_share: history_sql.POSITIVE_SHARE,
    history.moving_positive_share: history_sql.SMOOTHED_POSITIVE_SHARE,
    history.topic_sentiment_series: history_sql.TOPIC_SERIES,
    history.sentiment_rollup: history_sql.SUBTOTALS,
    history.topic_daily_shift: history_sql.DAILY_SENTIMENT_CHANGE,
    history.topic_volume_spikes: history_sql.VOLUME_SPIKES,
    history.latest_posts_per_topic: history_sql.TOPIC_FEEDS,
    quality.quarantine_messages: quality_sql.INVALID_MESSAGES,
    quality.message_field_profile: quality_sql.FIELD_PROFILE,
    quality.ingest_reconciliation: quality_sql.INGEST_RECONCILIATION,
    quality.arrival_lag_by_topic: quality_sql.LAG_BY_TOPIC,
    quality.out_of_order_posts: quality_sql.LATE_ARRIVALS,
    quality.late_posts_by_wait: quality_sql.DROPS_BY_WATERMARK,
    quality.message_log_outages: quality_sql.LOG_OUTAGES,
    quality.topic_spelling_variants: quality_sql.TOPIC_VARIANTS,
    quality.store_quality_audit: quality_sql.STORE_AUDIT,
    exports.chronological_export: exports_sql.STORE_IN_TIME_ORDER,
    exports.export_positive_posts: exports_sql.POSITIVE_POSTS,
    exports.convert_legacy_times: exports_sql.LEGACY_EVENT_TIMES,
    exports.legacy_volume_intervals: exports_sql.LEGACY_VOLUME_INTERVALS,
    exports.combined_store_report: exports_sql.BOTH_STORES_BY_DAY,
    authors.author_sentiment_profile: authors_sql.AUTHOR_PROFILES,
    authors.author_balanced_share: authors_sql.BALANCED_POSITIVE_SHARE,
    authors.copied_post_waves: authors_sql.DUPLICATE_WAVES,
    words.topic_sentiment_drivers: words_sql.TOP_CONTRIBUTING_WORDS,
    words.hashtag_sentiment: words_sql.HASHTAG_KPIS,
    words.lexicon_gaps: words_sql.UNKNOWN_WORDS,
    words.expand_lexicon: words_sql.PROPAGATED_POLARITY,
    streams.stream_enrich_and_store: streams_sql.LABELLED_LOG,
    streams.stream_enrich_without_resends: streams_sql.LABELLED_DEDUPLICATED_LOG,
    streams.stream_quarantine_messages: quality_sql.INVALID_MESSAGES,
    streams.stream_publish_posts: streams_sql.PUBLISHED_POSTS,
    streams.publish_enrich_report: streams_sql.OUTGOING_TOPIC_KPIS,
    streams.stream_dashboard_refresh: dashboard_sql.DASHBOARD_METRICS,
    streams.stream_latest_feed: streams_sql.MESSAGE_FEED,
    streams.stream_topic_recent_kpis: streams_sql.TOPIC_WINDOW_KPIS,
    streams.stream_volume_per_minute: streams_sql.MESSAGE_VOLUME,
    streams.stream_positive_share: streams_sql.MESSAGE_POSITIVE_SHARE,
    streams.stream_topic_matrix: streams_sql.MESSAGE_TOPIC_MATRIX,
    streams.stream_negative_alerts: streams_sql.NEGATIVE_ALERTS,
}


@pytest.mark.parametrize("report", SQL_EQUIVALENTS, ids=lambda report: report.__name__)
def test_report_matches_sql(spark, report, data_dir):
    assert_matches_sql(report(spark, data_dir), SQL_EQUIVALENTS[report], data_dir)


@pytest.mark.parametrize(
    "report",
    [
        streams.stream_topic_matrix,
        streams.stream_latest_feed,
        words.topic_sentiment_drivers,
        words.expand_lexicon,
    ],
    ids=lambda report: report.__name__,
)
def test_report_matches_sql_with_large_lexicon(spark, report, tmp_path):
    tables = generate_edge_case_tables()
    tables["sentiment_lexicon"] += [(f"unused {number}", 1) for number in range(60_000)]
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(report(spark, data_dir), SQL_EQUIVALENTS[report], data_dir)
