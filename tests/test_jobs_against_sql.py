"""Compare each job's output with its reference SQL query."""

import pytest

from docferry.jobs import (
    converting,
    extracting,
    loading,
    reconciling,
    reporting,
    reshaping,
    running,
    schemaless,
    shared,
    tracking,
    upserting,
)
from tests.support import assert_matches_sql

ANY_DATA_CASES = [
    (converting.store_as_json_and_restore, converting.RECORDS_TO_THE_MILLISECOND_SQL),
    (converting.store_with_type_tags, shared.ALL_RECORDS_SQL),
    (extracting.extract_and_cache, extracting.REPORTS_PER_MONTH_SQL),
    (extracting.extract_collection, extracting.ALL_ORDER_LINES_SQL),
    (extracting.extract_inferred, extracting.CUSTOMERS_AS_INFERRED_SQL),
    (extracting.extract_selected_fields, extracting.TRUE_RECORDS_OF_MARCH_SQL),
    (extracting.protect_view, extracting.PROTECTED_VIEW_SQL),
    (extracting.replace_view, extracting.REPLACED_VIEW_SQL),
    (loading.append_new_fields, loading.CUSTOMERS_AND_UPDATES_SQL),
    (loading.append_twice, loading.COPIES_AFTER_APPENDS_SQL),
    (loading.compact_in_place, loading.DISTINCT_RECORDS_SQL),
    (loading.load_as_side_output, shared.ALL_RECORDS_SQL),
    (loading.load_then_extract, shared.ALL_RECORDS_SQL),
    (loading.load_view, loading.ALL_CUSTOMERS_SQL),
    (reconciling.explain_differences, reconciling.CHANGED_RECORDS_SQL),
    (reconciling.list_one_sided_rows, reconciling.UNMATCHED_ROWS_SQL),
    (reconciling.list_uneven_copies, reconciling.COUNT_MISMATCHES_SQL),
    (reconciling.reload_changed_days, reconciling.RELOADED_DATES_SQL),
    (reconciling.repair_copy, reconciling.REPAIRS_PER_RECORD_SQL),
    (reshaping.bucket_records, reshaping.RECORD_BUCKETS_SQL),
    (reshaping.embed_order_lines, reshaping.ORDERS_WITH_LINES_SQL),
    (reshaping.flatten_contacts, reshaping.FLAT_CONTACTS_SQL),
    (running.copy_database, running.VERIFIED_COPIES_SQL),
    (running.refuse_streaming, running.STREAMING_REFUSALS_SQL),
    (running.report_failed_copy, running.FAILED_COPY_STAGES_SQL),
    (running.run_by_environment, running.WRITTEN_PER_ENVIRONMENT_SQL),
    (tracking.apply_change_feed, tracking.SURVIVING_CUSTOMERS_SQL),
    (tracking.load_version_history, tracking.CUSTOMER_VERSIONS_SQL),
    (upserting.insert_new_customers, upserting.CUSTOMERS_AFTER_INSERTS_SQL),
    (upserting.merge_into_customers, upserting.MERGED_CUSTOMERS_SQL),
    (upserting.remove_orphaned_records, upserting.RECORDS_WITHOUT_ORPHANS_SQL),
    (upserting.replace_customers, upserting.REPLACED_CUSTOMERS_SQL),
]

# DuckDB parses JSON leniently and fails on decimal overflow, so the brute-force tests cover these jobs' edge cases.
REGULAR_DATA_CASES = [
    (converting.ingest_text_feed, converting.INGESTED_PER_FILE_SQL),
    (converting.type_text_feed, converting.TYPED_LINES_SQL),
    (extracting.extract_documents, extracting.REPORT_FIELDS_SQL),
    (reporting.extract_transform_load, reporting.SEGMENT_MONTH_TOTALS_SQL),
    (reporting.join_collections, reporting.REPORTS_PER_SEGMENT_AND_BUILD_SQL),
    (schemaless.check_conformance, schemaless.CONFORMANCE_SQL),
    (schemaless.infer_collection_schema, schemaless.MERGED_SCHEMA_SQL),
    (schemaless.normalize_conflicting_fields, schemaless.NORMALIZED_REPORTS_SQL),
    (schemaless.quarantine_malformed_documents, schemaless.QUARANTINED_REPORTS_SQL),
    (schemaless.track_drift, schemaless.MONTHLY_DRIFT_SQL),
]


def parametrize_jobs(cases):
    return pytest.mark.parametrize(
        ("job", "sql"), cases, ids=[job.__name__ for job, _ in cases]
    )


@parametrize_jobs(ANY_DATA_CASES + REGULAR_DATA_CASES)
def test_job_matches_sql_on_sample_data(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


@parametrize_jobs(ANY_DATA_CASES)
def test_job_matches_sql_on_edge_case_data(spark, awkward_dir, job, sql):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
