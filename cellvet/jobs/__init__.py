"""Jobs: named, ready-to-run queries over a folder of exports (one function per job).

Every job takes ``(spark, data_dir)`` and returns a DataFrame; ``JOBS`` maps job names to them.
"""

from cellvet.jobs import audits, campaigns, cells, history, learning, patterns, profiles, streams, upserts

JOBS = {
    "site_format_audit": audits.site_format_audit,
    "site_activity_audit": audits.site_activity_audit,
    "site_address_audit": audits.site_address_audit,
    "contact_name_audit": audits.contact_name_audit,
    "user_phone_audit": audits.user_phone_audit,
    "audit_report_lines": audits.audit_report_lines,
    "result_cells_of_run": audits.save_audit_results_cells,
    "verdict_table": audits.verdict_table,
    "failure_counts": audits.user_failure_counts,
    "failure_sample_report": audits.failure_sample_report,
    "check_scorecard": audits.check_scorecard,
    "optional_field_audit": audits.optional_field_audit,
    "scoped_check_audit": audits.scoped_check_audit,
    "audit_as_of": audits.audit_as_of,
    "anchoring_difference": audits.anchoring_difference,
    "quarantine_failing_rows": audits.quarantine_failing_rows,
    "row_failure_profile": audits.row_failure_profile,
    "failing_value_top": audits.failing_value_top,
    "sampled_failure_rates": audits.sampled_failure_rates,
    "audit_against_last_run": audits.audit_against_last_run,
    "audit_run_outcomes": audits.audit_run_outcomes,
    "site_cell_store": audits.site_cell_store,
    "where_condition_proposals": patterns.where_condition_proposals,
    "checks_failing_together": patterns.checks_failing_together,
    "contact_field_dependencies": patterns.contact_field_dependencies,
    "failure_level_changes": patterns.failure_level_changes,
    "monthly_failing_rows": patterns.monthly_failing_rows,
    "site_failure_episodes": audits.site_failure_episodes,
    "site_format_repairs": audits.site_format_repairs,
    "wide_layout_audit": audits.wide_layout_audit,
    "discover_campaign_files": campaigns.discover_campaign_files,
    "parse_campaign_docs": campaigns.parse_campaign_docs,
    "validate_campaign_docs": campaigns.validate_campaign_docs,
    "rejected_campaigns": campaigns.rejected_campaigns,
    "duplicate_check_ids": campaigns.duplicate_check_ids,
    "uncovered_fields": campaigns.uncovered_fields,
    "misspelt_rule_fields": campaigns.misspelt_rule_fields,
    "campaign_directory_audit": campaigns.campaign_directory_audit,
    "field_rule_coverage": campaigns.field_rule_coverage,
    "customer_format_audit": audits.customer_format_audit,
    "rule_change_impact": campaigns.rule_change_impact,
    "campaign_scorecards": campaigns.campaign_scorecards,
    "where_scope_counts": campaigns.where_scope_counts,
    "current_cell_values": cells.current_cell_values,
    "contact_records": cells.contact_records,
    "contact_wide": cells.contact_wide,
    "user_wide": cells.user_wide,
    "invalid_utf8_cells": cells.invalid_utf8_cells,
    "duplicate_cells": cells.duplicate_cells,
    "version_conflicts": cells.version_conflicts,
    "versions_per_field": cells.versions_per_field,
    "daily_write_volume": cells.daily_write_volume,
    "hot_rows": cells.hot_rows,
    "bulk_load_cells": cells.bulk_load_cells,
    "field_completeness": profiles.field_completeness,
    "field_top_values": profiles.field_top_values,
    "field_value_shapes": profiles.field_value_shapes,
    "rare_value_shapes": profiles.rare_value_shapes,
    "field_length_stats": profiles.field_length_stats,
    "case_space_variants": profiles.case_space_variants,
    "unicode_form_variants": profiles.unicode_form_variants,
    "approx_distinct_values": profiles.approx_distinct_values,
    "approx_value_length_quantiles": profiles.approx_value_length_quantiles,
    "approx_top_values": profiles.approx_top_values,
    "parse_result_history": history.parse_result_history,
    "saved_run_history": history.saved_run_history,
    "unparsed_result_cells": history.unparsed_result_cells,
    "dedupe_retried_results": history.dedupe_retried_results,
    "latest_results_per_check": history.latest_results_per_check,
    "failure_trend": history.failure_trend,
    "new_and_fixed_keys": history.new_and_fixed_keys,
    "persistent_failures": history.persistent_failures,
    "key_failure_history": history.key_failure_history,
    "failure_spikes": history.failure_spikes,
    "history_table_upsert": upserts.history_table_upsert,
    "incremental_verdict_upsert": upserts.incremental_verdict_upsert,
    "stream_history_ingest": streams.stream_history_ingest,
    "stream_window_failures": streams.stream_window_failures,
    "stream_current_audit": streams.stream_current_audit,
    "rule_suggestion": learning.rule_suggestion,
    "value_anomaly_scores": learning.value_anomaly_scores,
    "failure_forecast": learning.failure_forecast,
}
