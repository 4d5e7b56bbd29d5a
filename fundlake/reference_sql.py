"""Reference SQL of the queries whose result plain SQL can state, keyed by query name.

Each statement is a top-level constant beside its query's code; this module only
gathers them, for tests that run them in DuckDB over the same raw tables.
"""

from fundlake.plans import dedup_reports, intake, marts, rates, registry

ORACLE_SQL: dict[str, str] = {
    "source_listing": intake.LAST_SEEN_LISTING_SQL,
    "source_read": intake.SHORT_READS_SQL,
    "zip_extract": intake.MEMBER_CHECK_SQL,
    "encoding_check": intake.NON_ASCII_CONTENTS_SQL,
    "layout_detect": intake.LAYOUT_VERSIONS_SQL,
    "nonempty_check": intake.HEADER_ONLY_CONTENTS_SQL,
    "rate_series_load": rates.TYPED_RATES_SQL,
    "cdi_monthly_factor": rates.CDI_MONTHLY_RETURN_SQL,
    "scd2_history": registry.CLASS_HISTORY_SQL,
    "registry_changes": registry.REGISTRY_CHANGES_SQL,
    "registry_latest": registry.REGISTRY_LATEST_SQL,
    "conform_rename": dedup_reports.CONFORMED_ROWS_SQL,
    "kept_rows": dedup_reports.KEPT_ROWS_SQL,
    "monthly_net_flow": dedup_reports.MONTHLY_NET_FLOW_SQL,
    "negative_value_flags": dedup_reports.NEGATIVE_VALUES_SQL,
    "fact_daily_return": marts.DAILY_RETURN_SQL,
    "monthly_class_return": marts.MONTHLY_RETURN_SQL,
    "twelve_month_return": marts.TWELVE_MONTH_RETURN_SQL,
    "series_lifecycle": marts.SERIES_LIFECYCLE_SQL,
    "discard_summary": dedup_reports.DISCARD_SUMMARY_SQL,
    "report_gaps": dedup_reports.REPORT_GAPS_SQL,
    "dim_date": marts.CALENDAR_SQL,
    "duplicate_key_count": intake.DUPLICATE_KEY_ROWS_SQL,
}
