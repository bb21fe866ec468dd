"""The library's queries by name, as (spark, folder) functions, for the tests."""

from __future__ import annotations

from openorders.plans import audit_jobs, folder_jobs, line_jobs, report_jobs, version_jobs, workbook_jobs

QUERIES = {
    "clean_text": line_jobs.clean_text_job,
    "normalize_label": line_jobs.normalize_label_job,
    "cod_lines": line_jobs.cod_lines,
    "cod_lines_whole_word": line_jobs.cod_lines_whole_word,
    "exclude_unpaid": line_jobs.exclude_unpaid,
    "order_day_key": line_jobs.order_day_key_job,
    "day_label": line_jobs.day_label_job,
    "filter_account": line_jobs.filter_account_job,
    "first_line_per_order": line_jobs.first_line_per_order_job,
    "funnel_metrics": line_jobs.funnel_metrics_job,
    "detail_rows": line_jobs.detail_rows,
    "store_day_counts": line_jobs.store_day_counts_job,
    "backlog_pending_rule": line_jobs.backlog_pending_rule,
    "known_days": line_jobs.known_days_job,
    "day_axis": line_jobs.day_axis_job,
    "pivot_grid": line_jobs.pivot_grid_job,
    "totals_all_days": line_jobs.totals_all_days_job,
    "totals_known_days": line_jobs.totals_known_days_job,
    "overdue_vs_latest": line_jobs.overdue_vs_latest_job,
    "overdue_vs_latest_folded": line_jobs.overdue_vs_latest_folded,
    "overdue_vs_today": line_jobs.overdue_vs_today_job,
    "report_order": line_jobs.report_order_job,
    "render_count": line_jobs.render_count_job,
    "column_width_profile": line_jobs.column_width_profile,
    "mixed_line_orders": line_jobs.mixed_line_orders,
    "first_populated_sheet": workbook_jobs.first_populated_sheet_job,
    "conform_columns": workbook_jobs.conform_columns_job,
    "unmapped_field_files": workbook_jobs.unmapped_field_files,
    "header_layout_catalog": workbook_jobs.header_layout_catalog,
    "account_by_name": workbook_jobs.account_by_name_job,
    "account_by_value": workbook_jobs.account_by_value_job,
    "account_detection_per_file": workbook_jobs.account_detection_per_file,
    "scan_workbooks": workbook_jobs.scan_workbooks_job,
    "scan_exports": workbook_jobs.scan_exports_job,
    "export_file_reconciliation": workbook_jobs.export_file_reconciliation,
    "backlog_report": report_jobs.backlog_report_job,
    "backlog_report_all_accounts": report_jobs.backlog_report_all_accounts,
    "backlog_by_account": report_jobs.backlog_by_account,
    "backlog_per_export_file": report_jobs.backlog_per_export_file,
    "fixed_layout_backlog_report": report_jobs.fixed_layout_backlog_report,
    "summary_table_write": report_jobs.summary_table_write,
    "detail_table_write": report_jobs.detail_table_write,
    "mixed_export_backlog_report": report_jobs.mixed_export_backlog_report,
    "workbook_backlog_report": report_jobs.workbook_backlog_report,
    "report_request_batch": report_jobs.report_request_batch,
    "delivery_manifest": report_jobs.delivery_manifest,
    "distinct_report_runs": report_jobs.distinct_report_runs,
    "ordinal_date_label": report_jobs.ordinal_date_label_job,
    "bad_line_quarantine": audit_jobs.bad_line_quarantine,
    "date_format_profile": audit_jobs.date_format_profile,
    "unparsed_date_audit": audit_jobs.unparsed_date_audit,
    "payment_status_profile": audit_jobs.payment_status_profile,
    "payment_method_profile": audit_jobs.payment_method_profile,
    "duplicate_line_audit": audit_jobs.duplicate_line_audit,
    "order_number_collisions": audit_jobs.order_number_collisions,
    "store_name_variants": audit_jobs.store_name_variants,
    "shared_order_numbers": audit_jobs.shared_order_numbers,
    "report_line_trace": audit_jobs.report_line_trace,
    "late_lines": audit_jobs.late_lines,
    "recipient_validation": audit_jobs.recipient_validation,
    "backlog_age_buckets": audit_jobs.backlog_age_buckets,
    "funnel_metrics_by_file": audit_jobs.funnel_metrics_by_file,
    "backlog_trend_by_export_day": audit_jobs.backlog_trend_by_export_day,
    "overdue_summary_by_account": audit_jobs.overdue_summary_by_account,
    "store_backlog_rank": audit_jobs.store_backlog_rank,
    "current_order_lines_upsert": version_jobs.current_order_lines_upsert,
    "current_order_lines_as_of": version_jobs.current_order_lines_as_of,
    "order_line_history": version_jobs.order_line_history_job,
    "backlog_changes_between_exports": version_jobs.backlog_changes_between_exports,
    "resent_export_files": version_jobs.resent_export_files,
    "conform_with_overrides": folder_jobs.conform_with_overrides_job,
    "summary_grid_wide": line_jobs.summary_grid_wide,
    "request_run_metrics": report_jobs.request_run_metrics,
    "payment_status_transitions": version_jobs.payment_status_transitions,
}
