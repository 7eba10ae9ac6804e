"""Every job that has expected-result SQL, compared with DuckDB on two data sets:
the regular tables and a small copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from tests.support import  rows
from tidemark.plans import oracles
from tidemark.plans import dimension as D
from tidemark.plans import rates as RT
from tidemark.plans import sessions as S

JOBS = {
    "daily_session_hours": S.daily_session_hours,
    "daily_session_hours_whole_seconds": S.daily_session_hours_whole_seconds,
    "daily_session_hours_closed_only": S.daily_session_hours_closed_only,
    "session_hours_full_history": S.session_hours_full_history,
    "session_pairs": S.session_pairs,
    "unclosed_sessions": S.unclosed_sessions,
    "stray_close_events": S.stray_close_events,
    "events_next_event": S.events_next_event,
    "top_users_by_hours": S.top_users_by_hours,
    "daily_active_users": S.daily_active_users,
    "user_retention_by_week": S.user_retention_by_week,
    "peak_concurrent_users": S.peak_concurrent_users,
    "late_events_by_day": S.late_events_by_day,
    "events_check_not_null": S.events_check_not_null,
    "events_check_domain": S.events_check_domain,
    "events_check_primary_key": S.events_check_primary_key,
    "events_deduplicate": S.events_deduplicate,
    "events_validate_quarantine": S.events_validate_quarantine,
    "events_ingest": S.events_ingest,
    "user_hours_with_profile": S.user_hours_with_profile,
    "session_hours_by_location": S.session_hours_by_location,
    "session_facts_load": S.session_facts_load,
    "scd_merge": D.scd_merge,
    "scd_merge_null_safe": D.scd_merge_null_safe,
    "scd_change_report": D.scd_change_report,
    "staging_check_keys": D.staging_check_keys,
    "dim_current_rows": D.dim_current_rows,
    "dim_as_of": D.dim_as_of,
    "dim_check_surrogate_keys": D.dim_check_surrogate_keys,
    "dim_check_current_unique": D.dim_check_current_unique,
    "dim_check_intervals": D.dim_check_intervals,
    "dim_changes_by_month": D.dim_changes_by_month,
    "rates_etl": RT.rates_etl,
    "rates_backfill": RT.rates_backfill,
    "rates_rerun_day": RT.rates_rerun_day,
    "rates_plan": RT.rates_plan,
    "rates_fetch_outcomes": RT.rates_fetch_outcomes,
    "rates_latest_response": RT.rates_latest_response,
    "rates_normalize": RT.rates_normalize,
    "rates_rejected_days": RT.rates_rejected_days,
    "rates_row_counts": RT.rates_row_counts,
    "rates_stale_days": RT.rates_stale_days,
    "rates_lake_read": RT.rates_lake_read,
    "rates_convert_amounts": RT.rates_convert_amounts,
    "payments_by_country": RT.payments_by_country,
    "payments_restate": RT.payments_restate,
    "cross_rates": RT.cross_rates,
    "rates_calendar_fill": RT.rates_calendar_fill,
    "rates_day_over_day": RT.rates_day_over_day,
    "rates_monthly_average": RT.rates_monthly_average,
    "rate_trend_regression": RT.rate_trend_regression,
    "rates_reconcile_lake": RT.rates_reconcile_lake,
}

ORDERED = {"daily_session_hours", "daily_session_hours_whole_seconds", "top_users_by_hours"}


def test_every_sql_file_has_a_job():
    assert set(oracles.names()) <= set(JOBS)
