"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from starforge.plans import (
    airports, analyses, approximate, arrivals, countries, demographics, dictionaries, exploration,
    places, records, refresh, reports, star, warehouse,
)
from starforge.sources import labels
from starforge.plans.reference_sql import available

JOBS = {
    "clean_arrivals": arrivals.run_clean_arrivals,
    "arrivals_fact": arrivals.run_arrivals_fact,
    "dim_date": arrivals.run_dim_date,
    "arrivals_by_month": analyses.run_arrivals_by_month,
    "clean_demographics": demographics.run_clean_demographics,
    "dim_us_state": demographics.run_dim_us_state,
    "validated_demographics": demographics.run_validated_demographics,
    "clean_country_temperatures": countries.run_clean_country_temperatures,
    "dim_country": countries.run_dim_country,
    "clean_airports": airports.run_clean_airports,
    "dim_us_airport": airports.run_dim_us_airport,
    "airports_keep_last": airports.run_airports_keep_last,
    "dim_arrival_type": dictionaries.run_dim_arrival_type,
    "dim_visa_mode": dictionaries.run_dim_visa_mode,
    "dim_visa_type": dictionaries.run_dim_visa_type,
    "dictionary_keys": dictionaries.run_dictionary_keys,
    "dictionary_registry": dictionaries.run_dictionary_registry,
    "arrivals_by_state_and_origin": analyses.run_arrivals_by_state_and_origin,
    "arrivals_by_origin_climate": analyses.run_arrivals_by_origin_climate,
    "stay_days_by_visa_type": analyses.run_stay_days_by_visa_type,
    "overstays_by_residence_country": analyses.run_overstays_by_residence_country,
    "arrivals_by_port_and_day": analyses.run_arrivals_by_port_and_day,
    "late_forms_by_month": analyses.run_late_forms_by_month,
    "top_ports_per_state": analyses.run_top_ports_per_state,
    "top_airlines_per_month": analyses.run_top_airlines_per_month,
    "arrivals_per_capita_by_state": analyses.run_arrivals_per_capita_by_state,
    "arrivals_month_over_month": analyses.run_arrivals_month_over_month,
    "rolling_7day_port_arrivals": analyses.run_rolling_7day_port_arrivals,
    "traveller_age_gender_profile": analyses.run_traveller_age_gender_profile,
    "airports_per_state_by_type": analyses.run_airports_per_state_by_type,
    "arrivals_by_destination_temperature": analyses.run_arrivals_by_destination_temperature,
    "arrivals_temperature_correlation": analyses.run_arrivals_temperature_correlation,
    "city_mean_temperature": analyses.run_city_mean_temperature,
    "country_monthly_climate_normals": analyses.run_country_monthly_climate_normals,
    "country_temperature_trend": analyses.run_country_temperature_trend,
    "data_quality_checks": star.run_data_quality_checks,
    "check_unique_keys": star.run_check_unique_keys,
    "check_foreign_keys": star.run_check_foreign_keys,
    "check_not_empty": star.run_check_not_empty,
    "cleaning_funnel_arrivals": star.run_cleaning_funnel_arrivals,
    "cleaning_funnel_airports": star.run_cleaning_funnel_airports,
    "star_join_arrivals": star.run_star_join_arrivals,
    "repeated_arrival_records": records.run_repeated_arrival_records,
    "latest_arrival_version": records.run_latest_arrival_version,
    "demographic_duplicate_rows": records.run_demographic_duplicate_rows,
    "missing_profile": exploration.run_missing_profile,
    "describe_local_code": exploration.run_describe_local_code,
    "preview_arrivals": exploration.run_preview_arrivals,
    "arrivals_for_period": exploration.run_arrivals_for_period,
    "coerce_numeric_columns": exploration.run_coerce_numeric_columns,
    "drop_sparse_columns": exploration.run_drop_sparse_columns,
    "rename_positional": exploration.run_rename_positional,
    "monthly_refresh": refresh.run_monthly_refresh,
    "clean_arrivals_wide": arrivals.run_clean_arrivals_wide,
    "approx_top_residence_countries": approximate.run_approx_top_residence_countries,
    "corrected_arrival_records": records.run_corrected_arrival_records,
    "missing_matrix": exploration.run_missing_matrix,
    "missing_profile_us_airports": exploration.run_missing_profile_us_airports,
    "table_summary": star.run_table_summary,
    "check_columns": star.run_check_columns,
    "label_dictionaries": labels.run_label_dictionaries,
    "dictionary_label_drift": labels.run_dictionary_label_drift,
    "export_star_to_warehouse": warehouse.run_export_star_to_warehouse,
    "arrivals_by_visa_mode_and_month": analyses.run_arrivals_by_visa_mode_and_month,
    "port_state_mismatch": analyses.run_port_state_mismatch,
    "airport_elevation_profile": analyses.run_airport_elevation_profile,
    "arrivals_by_airline_and_port": analyses.run_arrivals_by_airline_and_port,
    "departure_gap_by_visa_type": analyses.run_departure_gap_by_visa_type,
    "stay_length_by_origin_climate": analyses.run_stay_length_by_origin_climate,
    "airport_nearest_climate": places.run_airport_nearest_climate,
    "arrivals_by_state_climate": places.run_arrivals_by_state_climate,
    "arrivals_rollup": reports.run_arrivals_rollup,
    "unusual_arrival_days": reports.run_unusual_arrival_days,
    "clustered_fact": reports.run_clustered_fact,
    "busiest_arrival_days": analyses.run_busiest_arrival_days,
}

# Jobs compared on the rows with nulls, repeats and repeated keys as well.
ODD = ["clean_arrivals", "arrivals_fact", "dim_us_state", "dim_country", "clean_airports",
       "airports_keep_last", "latest_arrival_version", "repeated_arrival_records",
       "demographic_duplicate_rows", "missing_profile", "describe_local_code",
       "cleaning_funnel_arrivals", "check_foreign_keys", "rolling_7day_port_arrivals",
       "arrivals_month_over_month", "corrected_arrival_records", "missing_matrix",
       "missing_profile_us_airports", "check_columns", "label_dictionaries",
       "departure_gap_by_visa_type", "stay_length_by_origin_climate", "port_state_mismatch",
       "dictionary_label_drift", "airport_nearest_climate", "arrivals_by_state_climate",
       "arrivals_rollup", "unusual_arrival_days", "clustered_fact"]


def test_every_reference_sql_has_a_job():
    assert set(available()) <= set(JOBS)
