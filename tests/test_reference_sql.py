"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from docflat.plans import jobs
from docflat.reference_sql import reference_sql

from .compare import diff

QUERIES = {
    "current_submissions": jobs.current_submissions,
    "current_forms": jobs.current_forms,
    "submission_answer": jobs.submission_answer,
    "submission_meta": jobs.submission_meta,
    "submission_question": jobs.submission_question,
    "submission_initial_answer": jobs.submission_initial_answer,
    "submission_reference": jobs.submission_reference,
    "submission_location": jobs.submission_location,
    "form_questions": jobs.form_questions,
    "form_language": jobs.form_language,
    "form_child": jobs.form_child,
    "form_parent": jobs.form_parent,
    "form_validation": jobs.form_validation,
    "form_answer_option": jobs.form_answer_option,
    "form_range_rule": jobs.form_range_rule,
    "form_restriction": jobs.form_restriction,
    "form_restriction_order": jobs.form_restriction_order,
    "form_resource_url": jobs.form_resource_url,
    "form_projects": jobs.form_projects,
    "form_get_dynamic_option_mapping": jobs.form_get_dynamic_option_mapping,
    "submissions_per_form_day": jobs.submissions_per_form_day,
    "surveyor_daily_activity": jobs.surveyor_daily_activity,
    "area_rollup": jobs.area_rollup,
    "time_taken_by_form": jobs.time_taken_by_form,
    "duplicate_transactions": jobs.duplicate_transactions,
    "shared_devices": jobs.shared_devices,
    "sync_delay_by_device": jobs.sync_delay_by_device,
    "orphan_submissions": jobs.orphan_submissions,
    "raw_envelope": jobs.raw_envelope,
    "scan_collection": jobs.scan_submissions,
    "document_version_counts": jobs.document_version_counts,
    "late_lines": jobs.late_lines,
    "duplicate_lines": jobs.duplicate_lines,
    "answer_value_counts": jobs.answer_value_counts,
    "top_answers_per_question": jobs.top_answers_per_question,
    "approx_frequent_answers": jobs.approx_frequent_answers,
    "partitioned_answer_export": jobs.partitioned_answer_export,
    "answers_with_question_labels": jobs.answers_with_question_labels,
    "number_range_violations": jobs.number_range_violations,
    "pattern_violations": jobs.pattern_violations,
    "choice_value_violations": jobs.choice_value_violations,
    "form_usage_summary": jobs.form_usage_summary,
    "surveyor_sessions": jobs.surveyor_sessions,
    "location_quality": jobs.location_quality,
    "translation_coverage": jobs.translation_coverage,
    "incremental_changes": jobs.incremental_changes,
    "reconcile_load_state": jobs.reconcile_load_state,
    "form_version_history": jobs.form_version_history,
    "orphan_references": jobs.orphan_references,
    "unknown_questions": jobs.unknown_questions,
    "error_records": jobs.error_records,
    "form_meta": jobs.form_meta,
    "form_weightage": jobs.form_weightage,
    "form_get_dynamic_option": jobs.form_get_dynamic_option,
    "form_create_dynamic_option": jobs.form_create_dynamic_option,
    "skip_logic_edges": jobs.skip_logic_edges,
    "skip_logic_reachability": jobs.skip_logic_reachability,
    "skip_logic_cycles": jobs.skip_logic_cycles,
    "submission_form_version_asof": jobs.submission_form_version_asof,
    "submission_completeness": jobs.submission_completeness,
    "required_question_missing": jobs.required_question_missing,
    "edited_answers": jobs.edited_answers,
    "time_taken_outliers": jobs.time_taken_outliers,
    "first_document": jobs.first_submission,
    "lookup_by_id": jobs.lookup_recorded_submissions,
    "run_summary": jobs.run_summary,
    "merge_load_state": jobs.merge_load_state,
    "dynamic_option_dependencies": jobs.dynamic_option_dependencies,
    "response_tree_roots": jobs.response_tree_roots,
    "reference_components": jobs.reference_components,
    "load_forms": jobs.load_forms,
    "load_submissions": jobs.load_submissions,
    "load_manifest": jobs.load_manifest,
    "load_single_document": jobs.load_first_submission,
    "incremental_form_load": jobs.incremental_form_load,
    "incremental_submission_load": jobs.incremental_submission_load,
    "form_question_changes": jobs.form_question_changes,
}

# Stream statements describe the final state after all files arrived; the
# stream jobs need their input staged as files and are checked in
# test_streaming.py instead.
STAGED = {"stream_form_load", "stream_submission_load", "stream_hourly_submission_counts", "stream_error_quarantine"}


@pytest.mark.parametrize("name", sorted(set(reference_sql()) - STAGED))
@pytest.mark.parametrize("folder", ["root_small", "root_odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert name in QUERIES, f"no query registered for {name}.sql"
    report = diff(QUERIES[name](spark, root), root, reference_sql()[name])
    assert report == "", report
