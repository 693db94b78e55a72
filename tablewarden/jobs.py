"""Every job of the library by name: a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewarden.plans import catalog, dashboard, generate, governance, integrity, landing, publish, review, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "governance_scan": dashboard.governance_scan,
    "status_by_hour": dashboard.status_by_hour,
    "status_by_minute": dashboard.status_by_minute,
    "tables_by_day": dashboard.tables_by_day,
    "approx_tables_by_day": dashboard.approx_tables_by_day,
    "tables_latest_day": dashboard.tables_latest_day,
    "score_grades_by_day": dashboard.score_grades_by_day,
    "error_breakdown": dashboard.error_breakdown,
    "run_summary": dashboard.run_summary,
    "latest_action_per_table": dashboard.latest_action_per_table,
    "repeated_proposals": dashboard.repeated_proposals,
    "score_quantiles_by_day": dashboard.score_quantiles_by_day,
    "review_queue": review.review_queue,
    "review_view": review.review_view,
    "apply_decisions": review.apply_decisions,
    "comment_plan": review.comment_plan,
    "apply_comments": review.apply_comments,
    "comment_history": review.comment_history,
    "decision_conflicts": review.decision_conflicts,
    "orphan_decisions": review.orphan_decisions,
    "reviewer_activity": review.reviewer_activity,
    "review_backlog_age": review.review_backlog_age,
    "acceptance_by_table": review.acceptance_by_table,
    "orphan_orders": integrity.orphan_orders,
    "orphan_payments": integrity.orphan_payments,
    "orphan_sample": integrity.orphan_sample,
    "integrity_summary": integrity.integrity_summary,
    "integrity_gate": integrity.integrity_gate,
    "duplicate_keys": integrity.duplicate_keys,
    "payment_rule_violations": integrity.payment_rule_violations,
    "order_payment_summary": integrity.order_payment_summary,
    "dense_payment_ids": integrity.dense_payment_ids,
    "read_responses": governance.read_responses,
    "read_scores": governance.read_scores,
    "comment_requests": governance.comment_requests,
    "score_requests": governance.score_requests,
    "govern_table_comments": governance.govern_table_comments,
    "table_inventory": catalog.table_inventory,
    "table_profile": catalog.table_profile,
    "comment_rules": catalog.comment_rules,
    "comment_coverage": catalog.comment_coverage,
    "column_comment_coverage": catalog.column_comment_coverage,
    "tables_never_governed": catalog.tables_never_governed,
    "stale_governance": catalog.stale_governance,
    "generate_orders": generate.generate_orders,
    "generate_payments": generate.generate_payments,
    "audit_sample": dashboard.audit_sample,
    "acceptance_model": review.acceptance_model,
    "csv_header_check": landing.csv_header_check,
    "landing_line_errors": landing.landing_line_errors,
    "conform_quarantine": landing.conform_quarantine,
    "recover_refused_files": landing.recover_refused_files,
    "publish_csv": publish.publish_csv,
    "publish_clean_data": publish.publish_clean_data,
    "stream_status_by_hour": streams.stream_status_by_hour,
    "stream_apply_decisions": streams.stream_apply_decisions,
    "stream_replies_to_actions": streams.stream_replies_to_actions,
    "comment_generation": governance.comment_generation,
    "comment_scoring": governance.comment_scoring,
    "regovern_until_sufficient": governance.regovern_until_sufficient,
    "failed_requests": governance.failed_requests,
    "proposal_rejections": review.proposal_rejections,
    "comment_drift": review.comment_drift,
    "review_turnaround": review.review_turnaround,
    "table_governance_overview": catalog.table_governance_overview,
    "tables_by_period": dashboard.tables_by_period,
    "retire_outdated_records": review.retire_outdated_records,
    "review_backlog_by_day": review.review_backlog_by_day,
    "model_consistency": review.model_consistency,
    "stream_tables_by_day": streams.stream_tables_by_day,
    "comment_audit": review.comment_audit,
    "restore_comments": review.restore_comments,
    "review_thresholds": review.review_thresholds,
    "column_comment_requests": governance.column_comment_requests,
    "column_value_samples": governance.column_value_samples,
}
