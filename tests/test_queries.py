"""Tests comparing every query that has a SQL equivalent with the result of that SQL in DuckDB."""

import pytest

from postlane.queries import (
    archive,
    audits,
    cleaning,
    intake,
    loading,
    reads,
    reports,
    streams,
)
from postlane.queries.catalogue import all_queries
from tests.duck import sql_table
from tests.samples import to_multiset

QUERIES_WITH_SQL = [
    (intake.intake_validate_publish, intake.PUBLISHED_REQUESTS_SQL),
    (intake.intake_rejections, intake.REJECTED_REQUESTS_SQL),
    (intake.source_table_publish, intake.COMPLETE_SOURCE_ROWS_SQL),
    (intake.source_changes_publish, intake.CHANGED_SOURCE_ROWS_SQL),
    (intake.mistyped_messages_republish, intake.REPAIRED_MESSAGES_SQL),
    (intake.requests_to_serving, intake.LATEST_SUBMITTED_POSTS_SQL),
    (archive.topic_archive_stream, archive.ARCHIVED_MESSAGES_SQL),
    (archive.archive_day_scan, archive.POSTS_FOR_DAY_SQL),
    (archive.archive_compaction, archive.NUMBERED_LINES_SQL),
    (archive.archive_retention, archive.RETAINED_FILES_SQL),
    (archive.removed_posts_purge, archive.POSTS_AFTER_PURGE_SQL),
    (archive.archive_republish, archive.ARCHIVED_OBJECTS_SQL),
    (loading.batch_clean_day, loading.TABLE_AFTER_DAY_SQL),
    (loading.serving_live_sql, loading.LISTINGS_BETWEEN_LOADS_SQL),
    (loading.batch_backfill_days, loading.TABLE_AFTER_ALL_DAYS_SQL),
    (loading.batch_day_tables, loading.DAY_TABLES_SQL),
    (loading.archive_incremental_load, loading.LATEST_ARCHIVED_POSTS_SQL),
    (loading.batch_load_log, loading.FILE_OUTCOMES_SQL),
    (loading.day_upsert_changes, loading.CHANGES_FOR_DAY_SQL),
    (loading.source_bulk_upsert, loading.TABLE_AFTER_SOURCE_SQL),
    (cleaning.tag_list_split, cleaning.TAG_LISTS_SQL),
    (cleaning.brace_characters_strip, cleaning.TEXT_WITHOUT_BRACES_SQL),
    (cleaning.brace_segments_drop, cleaning.TEXT_WITHOUT_SEGMENTS_SQL),
    (cleaning.dedup_by_unique_id, cleaning.FIRST_BY_UNIQUE_ID_SQL),
    (cleaning.dedup_by_index, cleaning.FIRST_BY_INDEX_SQL),
    (cleaning.dedup_linked_ids, cleaning.LINKED_IDS_SQL),
    (cleaning.replay_duplicates_repair, cleaning.DISTINCT_STREAMED_ROWS_SQL),
    (cleaning.sort_by_category, cleaning.POSITIONS_BY_CATEGORY_SQL),
    (cleaning.sort_video_first, cleaning.POSITIONS_VIDEOS_FIRST_SQL),
    (cleaning.archive_full_cleaning, cleaning.CLEANED_ARCHIVE_SQL),
    (reads.serving_full_read, reads.SERVED_POSTS_SQL),
    (reads.serving_title_listing, reads.SERVED_TITLES_SQL),
    (reads.serving_preview, reads.FIRST_SERVED_POSTS_SQL),
    (reads.serving_adhoc_sql, reads.STREAM_ACTIVITY_BY_CATEGORY_SQL),
    (reads.two_layer_current_view, reads.CURRENT_POSTS_SQL),
    (reads.serving_relational_export, reads.FLAT_SERVED_POSTS_SQL),
    (reads.source_row_at_offset, reads.MIDDLE_SOURCE_ROW_SQL),
    (streams.stream_clean_append, streams.CLEANED_MESSAGES_SQL),
    (streams.stream_full_cleaning, streams.FULLY_CLEANED_MESSAGES_SQL),
    (streams.stream_quarantine, streams.MESSAGE_STATUSES_SQL),
    (streams.stream_new_or_changed, streams.MESSAGE_CHANGE_STATUSES_SQL),
    (streams.stream_keyed_upsert, streams.TABLE_AFTER_TOPIC_SQL),
    (streams.topic_to_both_layers, streams.MESSAGES_PER_LAYER_SQL),
    (streams.stream_dedup_posts, streams.EARLIEST_MESSAGE_PER_ID_SQL),
    (streams.stream_dedup_recent, streams.MESSAGES_DEDUPLICATED_WITHIN_HOUR_SQL),
    (streams.stream_category_hourly, streams.HOURLY_COUNTS_SQL),
    (streams.stream_trending_tags, streams.TRENDING_TAGS_SQL),
    (streams.stream_late_messages, streams.LATE_MESSAGES_SQL),
    (audits.archive_completeness_audit, audits.TOPIC_ARCHIVE_RECONCILIATION_SQL),
    (audits.archive_missing_versions, audits.UNARCHIVED_VERSIONS_SQL),
    (audits.source_delivery_coverage, audits.DELIVERY_COVERAGE_SQL),
    (audits.layer_reconciliation, audits.SERVED_STREAMED_RECONCILIATION_SQL),
    (audits.topic_offset_audit, audits.PARTITION_OFFSETS_SQL),
    (audits.id_conflict_report, audits.CONFLICTING_IDS_SQL),
    (audits.shared_image_report, audits.SHARED_IMAGES_SQL),
    (audits.post_change_history, audits.POST_VERSIONS_SQL),
    (audits.field_quality_profile, audits.FIELD_QUALITY_SQL),
    (audits.schema_drift_report, audits.FIELD_TYPES_SQL),
    (audits.approx_message_sizes, audits.MESSAGE_SIZES_SQL),
    (reports.category_media_summary, reports.MEDIA_SUMMARY_SQL),
    (reports.top_tags_per_category, reports.TOP_TAGS_SQL),
    (reports.posts_by_tag_table, reports.POSTS_BY_TAG_SQL),
    (reports.related_tags, reports.TAG_COOCCURRENCE_SQL),
    (reports.top_posts_by_followers, reports.MOST_FOLLOWED_SQL),
]

PROPERTY_TESTED_QUERIES = {
    archive.message_archive_ids,
    audits.approx_distinct_posts,
    audits.approx_most_repeated_posts,
    intake.post_wire_encode,
    intake.source_sample_publish,
    reads.source_random_picks,
    reports.category_prediction,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd rows"])
def folder(request, data_root, odd_folder):
    return odd_folder if request.param == "odd rows" else data_root / request.param


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    result_df = query(spark, str(folder))
    expected = sql_table(folder, statement)
    assert result_df.columns == expected.column_names
    assert expected.num_rows > 0
    assert to_multiset(result_df) == to_multiset(expected.to_pylist())


def test_all_queries_have_test_coverage():
    assert (
        set(all_queries().values())
        == {query for query, _ in QUERIES_WITH_SQL} | PROPERTY_TESTED_QUERIES
    )
