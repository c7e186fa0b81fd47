"""Every job with check SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from keelson.plans import access_log as A
from keelson.plans import feed as FD
from keelson.plans import incidents as I
from keelson.plans import metrics as M
from keelson.plans import ratings as R
from keelson.plans import sessions as S
from keelson.plans import streams as ST
from keelson.plans import text_files as TF
from tests.helpers import assert_same, duck

BATCH = [
    (A.error_rate, A.ERROR_RATE_SQL),
    (A.error_rate_by_client, A.ERROR_RATE_BY_CLIENT_SQL),
    (A.hourly_error_rate, A.HOURLY_ERROR_RATE_SQL),
    (A.hourly_error_rate_by_host, A.HOURLY_ERROR_RATE_BY_HOST_SQL),
    (A.sliding_error_rate, A.SLIDING_ERROR_RATE_SQL),
    (A.distinct_clients_per_hour, A.DISTINCT_CLIENTS_PER_HOUR_SQL),
    (A.clients_per_hour, A.CLIENTS_PER_HOUR_SQL),
    (A.top_clients_per_hour, A.TOP_CLIENTS_PER_HOUR_SQL),
    (A.top_clients, A.TOP_CLIENTS_SQL),
    (A.bottom_routes_by_bytes, A.BOTTOM_ROUTES_BY_BYTES_SQL),
    (A.requests_by_status_category, A.REQUESTS_BY_STATUS_CATEGORY_SQL),
    (A.status_class, A.STATUS_CLASS_SQL),
    (A.requests_per_path, A.REQUESTS_PER_PATH_SQL),
    (A.server_summary, A.SERVER_SUMMARY_SQL),
    (A.log_totals, A.LOG_TOTALS_SQL),
    (A.requests_by_client, A.REQUESTS_BY_CLIENT_SQL),
    (A.client_request_sequence, A.CLIENT_REQUEST_SEQUENCE_SQL),
    (A.requests_before, A.REQUESTS_BEFORE_SQL),
    (A.hourly_windows, A.HOURLY_WINDOWS_SQL),
    (A.request_routes, A.REQUEST_ROUTES_SQL),
    (A.path_segments, A.PATH_SEGMENTS_SQL),
    (A.latency_record_highs, A.LATENCY_RECORD_HIGHS_SQL),
    (A.count_and_discard, A.COUNT_AND_DISCARD_SQL),
    (A.audited_requests, A.AUDITED_REQUESTS_SQL),
    (A.late_arrivals_per_hour, A.LATE_ARRIVALS_PER_HOUR_SQL),
    (A.latency_percentiles, A.LATENCY_PERCENTILES_SQL),
    (I.server_errors_with_metrics, I.SERVER_ERRORS_WITH_METRICS_SQL),
    (FD.text_stats_per_connection, FD.TEXT_STATS_PER_CONNECTION_SQL),
    (TF.blobs, TF.BLOBS_SQL),
    (TF.files_by_size, TF.FILES_BY_SIZE_SQL),
    (FD.written_feed, FD.WRITTEN_FEED_SQL),
    (FD.encoded_feed, FD.ENCODED_FEED_SQL),
    (FD.feed_tokens, FD.FEED_TOKENS_SQL),
    (FD.top_feed_words, FD.TOP_FEED_WORDS_SQL),
    (FD.hourly_feed_word_count, FD.HOURLY_FEED_WORD_COUNT_SQL),
    (M.record_highs, M.RECORD_HIGHS_SQL),
    (M.record_lows, M.RECORD_LOWS_SQL),
    (M.record_highs_or_ties, M.RECORD_HIGHS_OR_TIES_SQL),
    (M.record_lows_or_ties, M.RECORD_LOWS_OR_TIES_SQL),
    (M.samples_with_event_time, M.SAMPLES_WITH_EVENT_TIME_SQL),
    (M.record_high_counts, M.RECORD_HIGH_COUNTS_SQL),
    (M.sliding_sample_windows, M.SLIDING_SAMPLE_WINDOWS_SQL),
    (R.score_as_key, R.SCORE_AS_KEY_SQL),
    (R.ratings_by_subject, R.RATINGS_BY_SUBJECT_SQL),
    (R.ratings_by_score, R.RATINGS_BY_SCORE_SQL),
    (R.subject_score_moments, R.SUBJECT_SCORE_MOMENTS_SQL),
    (R.comment_pieces, R.COMMENT_PIECES_SQL),
    (R.ratings_as_text, R.RATINGS_AS_TEXT_SQL),
    (R.top_subjects_by_mean_score, R.TOP_SUBJECTS_BY_MEAN_SCORE_SQL),
    (R.rating_windows, R.RATING_WINDOWS_SQL),
    (S.session_clients, S.SESSION_CLIENTS_SQL),
    (S.session_pages, S.SESSION_PAGES_SQL),
    (S.session_visits, S.SESSION_VISITS_SQL),
    (S.page_positions, S.PAGE_POSITIONS_SQL),
    (S.page_popularity, S.PAGE_POPULARITY_SQL),
]

STREAMS = [
    (A.error_burst_windows, A.ERROR_BURST_WINDOWS_SQL),
    (A.client_visits, A.CLIENT_VISITS_SQL),
    (ST.replayed_access_log, ST.REPLAYED_ACCESS_LOG_SQL),
    (ST.running_feed_word_count, ST.RUNNING_FEED_WORD_COUNT_SQL),
    (ST.sliding_feed_text_stats, ST.SLIDING_FEED_TEXT_STATS_SQL),
    (ST.running_feed_text_stats, ST.RUNNING_FEED_TEXT_STATS_SQL),
    (ST.running_server_totals, ST.RUNNING_SERVER_TOTALS_SQL),
    (ST.numbered_feed_stream, ST.NUMBERED_FEED_SQL),
    (ST.streamed_record_highs, ST.STREAMED_RECORD_HIGHS_SQL),
    (ST.running_top_clients, A.TOP_CLIENTS_SQL),
    (ST.streamed_hourly_error_rate, ST.STREAMED_HOURLY_ERROR_RATE_SQL),
    (ST.deduplicated_requests, ST.DEDUPLICATED_REQUESTS_SQL),
    (ST.streamed_hourly_record_highs, ST.STREAMED_HOURLY_RECORD_HIGHS_SQL),
    (ST.running_totals_audit, ST.RUNNING_TOTALS_AUDIT_SQL),
    (ST.archived_log_files, ST.ARCHIVED_LOG_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_batch_job_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir).toPandas(), duck(data_dir).execute(sql).df())


@pytest.mark.parametrize("job,sql", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_stream_final_result_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd).toPandas(), duck(odd).execute(sql).df())
