"""Registry of all jobs and reports that run on a directory of tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.fleet import capacity, history, ownership, projects, sites
from wattledger.plans.generation import (
    allocation,
    efficiency,
    fuels,
    gaps,
    trends,
    utilisation,
)
from wattledger.plans.ingest import (
    files,
    header_suggestions,
    measure_cells,
    preflight,
    production_sheets,
    register_sheets,
)
from wattledger.plans.inventory import master, publication, registry, reports
from wattledger.plans.models import cancellation, forecast, prime_mover, seasonal_types
from wattledger.plans.production import export, refresh, releases, series, sync
from wattledger.plans.quality import (
    audit,
    identity,
    register_checks,
    report_checks,
    series_checks,
)
from wattledger.streaming import (
    current_tables,
    load_monitor,
    stage_alerts,
    workbook_ingest,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        files.workbook_links,
        files.discover_production_files,
        files.duplicate_workbooks,
        files.scan_workbooks,
        files.scan_legacy_workbooks,
        files.read_code_tables,
        files.read_state_mappings,
        header_suggestions.suggest_header_mappings,
        production_sheets.locate_production_headers,
        production_sheets.normalise_production_headers,
        production_sheets.header_drift,
        production_sheets.resolve_measure_columns,
        production_sheets.stage_production_sheets,
        measure_cells.quarantine_measure_cells,
        preflight.publication_preflight,
        register_sheets.route_generator_sheets,
        register_sheets.stage_generator_sheets,
        master.generator_master,
        publication.generator_inventory_from_workbooks,
        publication.generator_inventory_from_sheets,
        publication.generator_inventory,
        registry.plant_registry_upsert,
        reports.latest_generator_reports,
        reports.inventory_as_of,
        export.production_export_from_workbooks,
        export.plant_dimension,
        export.plant_series_files,
        export.read_plant_series_files,
        sync.plant_files_sync,
        refresh.monthly_series_refresh,
        releases.release_verdicts,
        series.monthly_series,
        series.monthly_readings,
        series.sensor_catalog,
        series.plant_monthly_totals,
        series.single_plant_series,
        series.single_plant_table,
        audit.audit_sample,
        register_checks.inventory_key_conflicts,
        register_checks.vanished_generators,
        register_checks.generator_rule_violations,
        register_checks.register_completeness,
        register_checks.remote_register_completeness,
        report_checks.unmatched_codes,
        report_checks.measure_cell_profile,
        report_checks.annual_total_mismatches,
        series_checks.plant_export_outcomes,
        series_checks.series_collisions,
        series_checks.release_revisions,
        series_checks.plant_coverage,
        identity.plant_identity_conflicts,
        capacity.capacity_rollup,
        capacity.capacity_additions_retirements,
        capacity.approx_fleet_counts,
        history.generator_status_history,
        history.generator_change_feed,
        history.plant_operator_history,
        ownership.owner_concentration,
        ownership.owner_networks,
        ownership.ownership_transfers,
        projects.planned_start_slippage,
        projects.project_cohort_outcomes,
        sites.nearest_peer_plants,
        sites.plant_site_clusters,
        sites.similar_plant_names,
        allocation.allocate_generation_to_generators,
        allocation.allocate_annual_totals,
        efficiency.plant_heat_rates,
        efficiency.fuel_use_curves,
        efficiency.station_own_use,
        fuels.state_fuel_mix,
        fuels.top_plants_by_fuel,
        fuels.fuel_switches,
        fuels.approx_generation_quantiles,
        gaps.series_gaps,
        gaps.idle_spells,
        gaps.fill_series_gaps,
        trends.generation_trends,
        trends.seasonal_profiles,
        trends.generation_outliers,
        trends.output_degradation,
        utilisation.plant_capacity_factors,
        utilisation.generation_outside_service,
        cancellation.cancellation_risk,
        forecast.forecast_generation,
        prime_mover.infer_prime_mover,
        prime_mover.recovered_series,
        seasonal_types.seasonal_shape_clusters,
        current_tables.stream_generator_master,
        current_tables.stream_monthly_series,
        load_monitor.stream_load_monitor,
        stage_alerts.stream_stage_alerts,
        workbook_ingest.stream_workbook_ingest,
    )
}
