"""Registry of the jobs that the CLI can run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from beatbook.plans.batch import comparison, standing_reports
from beatbook.plans.changes import durations, history, merging
from beatbook.plans.closure import breakdowns, ranking, refresh
from beatbook.plans.income import distribution, per_person
from beatbook.plans.ingest import loading
from beatbook.plans.linkage import chains, double_filing, near_repeats
from beatbook.plans.methods import code_sets, themes
from beatbook.plans.models import classifiers, forecasting
from beatbook.plans.places import addresses, hotspots, postal_areas
from beatbook.plans.preparation import archive, cleaning, enrichment, register
from beatbook.plans.quality import (
    feed_checks,
    join_audits,
    locations,
    profiling,
    validation,
)
from beatbook.plans.recipes import (
    converting,
    exporting,
    joining,
    previewing,
    selecting,
    summarising,
)
from beatbook.plans.sketches import estimates
from beatbook.plans.stations import coverage, siting
from beatbook.plans.trends import late_reports, offenses, series
from beatbook.plans.victims import age_groups
from beatbook.plans.weapons import by_division, shares
from beatbook.streaming import closings, landing, live_reports, new_filings

Job = Callable[..., DataFrame]

# Jobs that read tables from a data directory.
TABLE_JOBS: tuple[Job, ...] = (
    loading.ingest_crime_csv,
    loading.ingest_mo_codebook,
    age_groups.assault_victims_by_age_group,
    age_groups.assault_victims_in_english,
    age_groups.assault_victims_custom_rule,
    age_groups.assault_victims_text_report,
    age_groups.assault_age_crosstab,
    ranking.top_precincts_by_closure,
    ranking.top_precincts_text_report,
    ranking.closure_ranking_from_sql,
    ranking.closure_year_over_year,
    ranking.steadied_closure_ranking,
    breakdowns.closure_cube,
    breakdowns.case_mix_adjusted_closure,
    breakdowns.closure_by_weapon_and_age,
    breakdowns.open_case_backlog,
    refresh.refresh_closure_rates,
    per_person.income_per_person,
    per_person.income_per_person_text_report,
    distribution.income_deciles,
    by_division.weapon_incidents_by_division,
    by_division.weapon_job_funnel,
    by_division.repaired_weapon_incidents,
    shares.weapon_share_by_year,
    standing_reports.run_all_reports,
    comparison.compare_report_runs,
    cleaning.typed_reports,
    cleaning.dedup_reports,
    cleaning.fill_missing_coordinates,
    enrichment.report_mo_codes,
    enrichment.nearest_division_station,
    register.export_reports_in_order,
    archive.archive_reports_by_year,
    validation.validate_reports,
    profiling.column_profile,
    profiling.conflicting_report_numbers,
    profiling.offense_mix_drift,
    join_audits.unmatched_areas,
    join_audits.mo_code_usage,
    join_audits.zip_join_audit,
    locations.misplaced_points,
    feed_checks.feed_health,
    merging.merge_report_feed,
    history.case_status_history,
    history.daily_case_states,
    durations.closure_speed_by_area,
    series.monthly_trend,
    series.daily_spikes,
    series.weekday_hour_profile,
    offenses.top_offenses_per_area,
    offenses.reporting_delay_percentiles,
    late_reports.expected_late_reports,
    coverage.nearest_station_citywide,
    coverage.station_closure_impact,
    coverage.station_coverage_rings,
    siting.best_station_site,
    siting.relocate_stations,
    hotspots.weapon_hotspot_cells,
    hotspots.hotspot_zones,
    hotspots.emerging_hotspot_cells,
    addresses.repeat_address_episodes,
    postal_areas.crime_rate_by_zip,
    postal_areas.crime_by_income_quintile,
    code_sets.mo_code_pairs,
    code_sets.frequent_mo_sets,
    code_sets.similar_mo_reports,
    themes.mo_themes,
    double_filing.double_filed_reports,
    near_repeats.near_repeat_reports,
    chains.crime_series,
    estimates.approx_distinct_counts,
    estimates.approx_distance_percentiles,
    estimates.approx_busiest_addresses,
    classifiers.predict_case_closure,
    classifiers.predict_weapon_use,
    classifiers.suggest_offense,
    forecasting.forecast_monthly_reports,
    landing.stream_ingest_feed,
    live_reports.stream_assault_victims,
    live_reports.stream_top_precincts,
    new_filings.stream_weapon_alerts,
    new_filings.stream_area_windows,
    closings.stream_time_to_close,
)

# Jobs that read source files directly.
FILE_JOBS: tuple[Job, ...] = (
    per_person.income_per_person_from_csv,
    landing.land_csv_deliveries,
    comparison.compare_stored_runs,
    previewing.reports_from_csv,
    previewing.guess_csv_types,
    previewing.codebook_mentions,
)

RECIPE_JOBS: tuple[Job, ...] = (
    selecting.recent_statuses,
    selecting.under_source_headers,
    selecting.ever_filed,
    selecting.place_names,
    selecting.reporting_delays,
    selecting.described_victims,
    selecting.filled_case_fields,
    selecting.aggravated_assaults,
    selecting.vehicle_offenses,
    selecting.usable_household_sizes,
    selecting.stated_incomes,
    selecting.located_reports,
    converting.report_days,
    converting.report_years,
    converting.income_amounts,
    converting.typed_census,
    converting.padded_zip_codes,
    converting.uniform_case,
    converting.trimmed_statuses,
    converting.houses_and_streets,
    converting.listed_codes,
    converting.implied_households,
    converting.whole_household_sizes,
    converting.victim_age_bands,
    converting.not_open_flags,
    converting.distances_from_centre,
    converting.case_lines,
    joining.community_populations,
    joining.gun_reports,
    joining.responsible_stations,
    joining.open_case_distances,
    summarising.reports_by_status,
    summarising.uncoded_by_area,
    summarising.closure_by_premises,
    summarising.mean_victim_ages,
    summarising.distinct_changes,
    summarising.oldest_open_cases,
    summarising.busiest_years,
    summarising.caseload_ranking,
    summarising.top_addresses_per_area,
    summarising.premises_by_frequency,
    summarising.daily_caseloads,
    summarising.offense_families,
    summarising.yearly_outcomes,
    exporting.open_cases_as_parquet,
    exporting.open_cases_as_csv,
    exporting.open_cases_as_text,
)

JOBS = {job.__name__: job for job in (*TABLE_JOBS, *FILE_JOBS, *RECIPE_JOBS)}
