"""The report jobs by name, for tests that run every job the same way."""

from __future__ import annotations

from callboard.plans import activity, aliases, audits, call_log_jobs, jobs, name_matching, payroll, performance, sketches
from callboard.streaming import jobs as streaming

JOBS = {
    "agent_sets": jobs.agent_sets,
    "agent_contact_totals": jobs.agent_contact_totals,
    "agent_dials": jobs.agent_dials,
    "agent_contacts": jobs.agent_contacts,
    "agent_conversion": jobs.agent_conversion,
    "agent_calling_hours": jobs.agent_calling_hours,
    "agent_productivity": jobs.agent_productivity,
    "agent_paid_hours": jobs.agent_paid_hours,
    "agent_scorecard": jobs.agent_scorecard,
    "agent_scorecard_merged_aliases": jobs.agent_scorecard_merged_aliases,
    "agent_scorecard_percent_text": jobs.agent_scorecard_percent_text,
    "agent_scorecard_period_hours": jobs.agent_scorecard_period_hours,
    "period_calling_hours": activity.period_calling_hours_job,
    "agent_daily_calling_hours": activity.agent_daily_calling_hours_job,
    "daily_agent_sets": activity.daily_agent_sets_job,
    "daily_center_activity": activity.daily_center_activity_job,
    "weekly_agent_activity": activity.weekly_agent_activity_job,
    "top_setters_per_day": activity.top_setters_per_day_job,
    "cumulative_sets": activity.cumulative_sets_job,
    "rolling_7day_sets": activity.rolling_7day_sets_job,
    "period_over_period_sets": activity.period_over_period_sets_job,
    "sets_by_campaign": activity.sets_by_campaign_job,
    "sets_by_dealer": activity.sets_by_dealer_job,
    "sets_by_hour_of_day": activity.sets_by_hour_of_day_job,
    "agent_first_last_call": activity.agent_first_last_call_job,
    "idle_agents": activity.idle_agents_job,
    "set_leaderboard": activity.set_leaderboard_job,
    "agent_state_hours": audits.agent_state_hours_job,
    "state_time_by_email": audits.state_time_by_email_job,
    "bad_state_durations": audits.bad_state_durations_job,
    "disposition_totals": audits.disposition_totals_job,
    "dial_counts_long": audits.dial_counts_long_job,
    "disposition_measures": audits.disposition_measures_job,
    "agent_group_summary": audits.agent_group_summary_job,
    "scorecard_totals": audits.scorecard_totals_job,
    "unmatched_setters": audits.unmatched_setters_job,
    "agent_roster": audits.agent_roster_job,
    "login_case_conflicts": audits.login_case_conflicts_job,
    "login_domain_conflicts": audits.login_domain_conflicts_job,
    "alias_split_agents": audits.alias_split_agents_job,
    "display_name_collisions": audits.display_name_collisions_job,
    "timecard_only_employees": audits.timecard_only_employees_job,
    "agents_without_timecard": audits.agents_without_timecard_job,
    "cross_feed_name_mismatch": audits.cross_feed_name_mismatch_job,
    "caller_spellings": audits.caller_spellings_job,
    "contact_dial_consistency": audits.contact_dial_consistency_job,
    "clean_call_log": call_log_jobs.clean_call_log_job,
    "calls_in_period": call_log_jobs.calls_in_period_job,
    "completed_sets": call_log_jobs.completed_sets_job,
    "call_log_rejects": call_log_jobs.call_log_rejects_job,
    "call_log_duplicates": call_log_jobs.call_log_duplicates_job,
    "distinct_call_log": call_log_jobs.distinct_call_log_job,
    "latest_lead_outcome": call_log_jobs.latest_lead_outcome_job,
    "late_logged_calls": call_log_jobs.late_logged_calls_job,
    "late_sets_by_agent": call_log_jobs.late_sets_by_agent_job,
    "agent_overturned_sets": call_log_jobs.agent_overturned_sets_job,
    "dialer_set_reconciliation": call_log_jobs.dialer_set_reconciliation_job,
    "repeat_lead_calls": call_log_jobs.repeat_lead_calls_job,
    "bonus_value_counts": call_log_jobs.bonus_value_counts_job,
    "export_scorecard": call_log_jobs.export_scorecard_job,
    "timecard_blocks": payroll.timecard_blocks_job,
    "timecard_block_check": payroll.timecard_block_check_job,
    "timecard_pay_breakdown": payroll.timecard_pay_breakdown_job,
    "paid_hours_by_file": payroll.paid_hours_by_file_job,
    "timecard_name_matching": name_matching.timecard_name_matching_job,
    "agent_scorecard_matched_names": name_matching.agent_scorecard_matched_names_job,
    "paid_vs_logged_hours": name_matching.paid_vs_logged_hours_job,
    "agent_bonus_payout": performance.agent_bonus_payout_job,
    "agent_sets_vs_expected": performance.agent_sets_vs_expected_job,
    "agent_group_scorecard": performance.agent_group_scorecard_job,
    "timecard_match_accuracy": name_matching.timecard_match_accuracy_job,
    "resolve_alias_chains": aliases.resolve_alias_chains_job,
    "approx_distinct_callers_by_day": sketches.approx_distinct_callers_by_day_job,
    "approx_calling_hours_quantiles": sketches.approx_calling_hours_quantiles_job,
    "approx_top_callers": sketches.approx_top_callers_job,
    "streaming_agent_sets": streaming.streaming_agent_sets_job,
    "streaming_state_hours": streaming.streaming_state_hours_job,
    "streaming_call_log_ingest": streaming.streaming_call_log_ingest_job,
    "streaming_scorecard": streaming.streaming_scorecard_job,
    "streaming_late_sets_watermark": streaming.streaming_late_sets_watermark_job,
}
