"""Catalogue of the library's queries by name, for the command line and tests.

Each entry takes ``(spark, data_dir)`` and returns a ``DataFrame``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from portflow.plans import approx, charts, countries, entry_points, feed_reports, flow, forecast, routes, series, suggestions

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "top_entry_points": entry_points.top_entry_points,
    "top_entry_summary": entry_points.top_entry_summary,
    "entry_point_map": entry_points.entry_point_map,
    "top_entry_points_by_type": entry_points.top_entry_points_by_type,
    "entry_point_rank_change": entry_points.entry_point_rank_change,
    "entry_point_peak_year": entry_points.entry_point_peak_year,
    "unlocated_entry_points": entry_points.unlocated_entry_points,
    "state_arrivals_by_year": entry_points.state_arrivals_by_year,
    "distinct_countries_by_entry_point": entry_points.distinct_countries_by_entry_point,
    "gender_consistency_report": entry_points.gender_consistency_report,
    "monthly_arrivals_by_type": entry_points.monthly_arrivals_by_type,
    "entry_type_shares_by_year": entry_points.entry_type_shares_by_year,
    "recovery_by_entry_type": entry_points.recovery_by_entry_type,
    "calendar_growth_by_entry_point": entry_points.calendar_growth_by_entry_point,
    "flow_detail_deduped_countries": flow.flow_detail_deduped_countries,
    "flow_rollup_levels": flow.flow_rollup_levels,
    "flow_detail_without_metadata": flow.flow_detail_without_metadata,
    "flow_detail_top_rows": flow.flow_detail_top_rows,
    "top_countries_by_mode": flow.top_countries_by_mode,
    "top_country_summary": flow.top_country_summary,
    "top_countries_per_region_year": flow.top_countries_per_region_year,
    "countries_one_per_code": flow.countries_one_per_code,
    "countries_canonical_columns": flow.countries_canonical_columns,
    "country_codes_on_two_continents": flow.country_codes_on_two_continents,
    "unmatched_countries": flow.unmatched_countries,
    "unmatched_entry_points": flow.unmatched_entry_points,
    "country_share_by_year": countries.country_share_by_year,
    "gender_ratio_by_country": countries.gender_ratio_by_country,
    "yoy_growth_by_country": countries.yoy_growth_by_country,
    "gender_split": countries.gender_split,
    "gender_summary": countries.gender_summary,
    "arrivals_dates_lenient": feed_reports.arrivals_dates_lenient,
    "arrivals_counts_zero_filled": feed_reports.arrivals_counts_zero_filled,
    "arrivals_in_year": feed_reports.arrivals_in_year,
    "invalid_arrival_dates": feed_reports.invalid_arrival_dates,
    "arrivals_quarantine": feed_reports.arrivals_quarantine,
    "arrivals_dedupe": feed_reports.arrivals_dedupe,
    "late_rows_report": feed_reports.late_rows_report,
    "duplicate_keys_report": feed_reports.duplicate_keys_report,
    "arrivals_profile": feed_reports.arrivals_profile,
    "quarterly_series_with_growth": series.quarterly_series_with_growth,
    "indexed_series": series.indexed_series,
    "headline_growth": series.headline_growth,
    "arrivals_gdp_correlation": series.arrivals_gdp_correlation,
    "null_period_groups": series.null_period_groups,
    "approx_distinct_countries_by_entry_point": approx.approx_distinct_countries_by_entry_point,
    "approx_top_entry_points": approx.approx_top_entry_points,
    "approx_daily_quantiles_by_entry_point": approx.approx_daily_quantiles_by_entry_point,
    "entry_point_share_by_state": entry_points.entry_point_share_by_state,
    "quarterly_arrivals_by_region": flow.quarterly_arrivals_by_region,
    "active_routes_trailing": routes.active_routes_trailing,
    "entry_point_name_suggestions": suggestions.entry_point_name_suggestions,
    "arrivals_forecast": forecast.arrivals_forecast,
    "chart_tables_for_all_settings": charts.chart_tables_for_all_settings,
    "chart_category_order": charts.chart_category_order,
}
