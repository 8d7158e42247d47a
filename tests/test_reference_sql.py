"""Each query against SQL written separately (DuckDB) over the same tables, on two data sets."""

import os

import pytest

import compare as C
from rostermill.plans import dedupe, imports, leads, reports, scoring

CASES = [
    (leads.folded_names, leads.FOLDED_NAMES_SQL),
    (leads.person_names, leads.PERSON_NAMES_SQL),
    (leads.sorted_names, leads.SORTED_NAMES_SQL),
    (leads.company_names, leads.COMPANY_NAMES_SQL),
    (leads.phone_validity, leads.PHONE_VALIDITY_SQL),
    (leads.email_domain_types, leads.EMAIL_DOMAIN_TYPES_SQL),
    (leads.escaped_cells, leads.ESCAPED_CELLS_SQL),
    (leads.status_counts, leads.STATUS_COUNTS_SQL),
    (leads.search_leads, leads.SEARCH_LEADS_SQL),
    (leads.leads_page, leads.LEADS_PAGE_SQL),
    (leads.import_history, leads.IMPORT_HISTORY_SQL),
    (leads.lead_history, leads.LEAD_HISTORY_SQL),
    (leads.check_invariants, leads.CHECK_INVARIANTS_SQL),
    (imports.inverted_mappings, imports.INVERTED_MAPPINGS_SQL),
    (imports.mapped_rows, imports.MAPPED_ROWS_SQL),
    (imports.normalized_emails, imports.NORMALIZED_EMAILS_SQL),
    (imports.company_sizes, imports.COMPANY_SIZES_SQL),
    (imports.normalized_staging_rows, imports.NORMALIZED_ROWS_SQL),
    (imports.validation_errors, imports.VALIDATION_ERRORS_SQL),
    (imports.batch_row_counts, imports.BATCH_COUNTS_SQL),
    (imports.batch_error_report, imports.ERROR_REPORT_SQL),
    (imports.kept_rows_per_email, imports.KEPT_ROWS_SQL),
    (imports.trimmed_cells, imports.TRIMMED_CELLS_SQL),
    (imports.ellipsized_cells, imports.ELLIPSIZED_CELLS_SQL),
    (dedupe.pair_hashes, dedupe.PAIR_HASHES_SQL),
    (dedupe.stored_pair_similarity, dedupe.STORED_PAIR_SIMILARITY_SQL),
    (dedupe.stored_pair_tiers, dedupe.STORED_PAIR_TIERS_SQL),
    (dedupe.similar_name_pairs, dedupe.SIMILAR_NAME_PAIRS_SQL),
    (dedupe.scan_near_duplicates, dedupe.SCAN_NEAR_DUPLICATES_SQL),
    (dedupe.reject_decisions, dedupe.REJECT_DECISIONS_SQL),
    (dedupe.merge_forward_pointers, dedupe.MERGE_POINTERS_SQL),
    (dedupe.status_changes, dedupe.STATUS_CHANGES_SQL),
    (dedupe.last_status_event, dedupe.LAST_STATUS_EVENT_SQL),
    (dedupe.auto_resolve_pairs, dedupe.AUTO_RESOLVE_SQL),
    (dedupe.pair_decision_counts, dedupe.PAIR_DECISION_COUNTS_SQL),
    (scoring.rule_score_histogram, scoring.RULE_SCORE_HISTOGRAM_SQL),
    (scoring.score_status, scoring.SCORE_STATUS_SQL),
    (scoring.leads_with_scores, scoring.LEADS_WITH_SCORES_SQL),
    (scoring.score_divergence, scoring.SCORE_DIVERGENCE_SQL),
    (scoring.top_leads, scoring.TOP_LEADS_SQL),
    (scoring.input_hashes, scoring.INPUT_HASH_SQL),
    (scoring.cache_misses, scoring.CACHE_MISSES_SQL),
    (scoring.parsed_replies, scoring.PARSED_REPLIES_SQL),
    (reports.late_staged_rows, reports.LATE_STAGED_ROWS_SQL),
    (reports.email_collapse_rate, reports.EMAIL_COLLAPSE_SQL),
    (reports.hot_email_report, reports.HOT_EMAIL_SQL),
    (reports.lead_source_batches, reports.LEAD_SOURCE_BATCHES_SQL),
    (reports.batch_quality_report, reports.BATCH_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_reference_sql(spark, fn, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, got = C.spark_rows(fn(spark, d))
    want = C.duck_rows(C.duck(d), sql, cols)
    assert got == want, C.diff(got, want)
