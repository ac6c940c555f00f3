"""Job registry. Each job takes a ``SparkSession`` and a data directory and returns a ``DataFrame``."""

from forecourt.plans.analytics.geography import (
    cheapest_nearby,
    local_markets,
    nearest_adblue_station,
    price_map_grid,
)
from forecourt.plans.analytics.networks import price_leader_rank, station_identities
from forecourt.plans.analytics.series import (
    price_cycle_peaks,
    price_spells,
    time_weighted_prices,
    weekday_hour_pattern,
    weekly_price_board,
)
from forecourt.plans.analytics.sketches import (
    approx_active_stations,
    approx_price_quantiles,
    heavy_reporters,
)
from forecourt.plans.analytics.summaries import (
    brand_price_index,
    cheapest_stations,
    daily_fuel_prices,
    fuel_premiums,
    monthly_price_cube,
)
from forecourt.plans.enrich.coordinates import (
    backfill_coordinates,
    enrich_prices,
    geocode_first_hits,
    geocode_requests,
    unlocated_addresses,
    unlocated_reports,
)
from forecourt.plans.enrich.directory import publish_station_directory
from forecourt.plans.enrich.export import (
    export_sources,
    full_run,
    full_run_as_written,
    full_run_resume,
    full_run_without_geocoding,
)
from forecourt.plans.enrich.live_export import fetch_and_export
from forecourt.plans.enrich.logos import (
    brand_dimension,
    brand_logo_links,
    brand_logo_store,
    logo_review,
    pending_logos,
    registered_brands,
)
from forecourt.plans.enrich.matching import match_misspelled_names, match_station_names
from forecourt.plans.enrich.register import (
    branded_prices,
    prices_as_of_station,
    update_reports_by_station,
)
from forecourt.plans.ingest.archive import (
    all_price_sources,
    consolidate_export,
    infer_file_schemas,
    preview_prices,
    price_history,
    scan_csv_folder,
    scan_manifest,
    scan_workbook_folder,
    unite_supplied_files,
)
from forecourt.plans.ingest.feed import tsv_round_trip
from forecourt.plans.ingest.harvest import fetch_live_services, fetch_urls
from forecourt.plans.ingest.links import (
    count_links,
    crawl_depths,
    extract_links,
    filter_links,
)
from forecourt.plans.ingest.stations import (
    flat_stations,
    live_prices,
    raw_station_records,
    station_details,
    station_field_census,
)
from forecourt.plans.loads.archive_ledger import incremental_file_ingest
from forecourt.plans.loads.enriched import refresh_enriched_prices
from forecourt.plans.loads.geocode_cache import refresh_geocode_cache
from forecourt.plans.loads.monthly_summary import refresh_monthly_summary
from forecourt.plans.loads.postings import merge_archive_prices
from forecourt.plans.loads.stations import station_history, upsert_stations
from forecourt.plans.loads.warehouse import load_price_warehouse
from forecourt.plans.models.adblue import adblue_classifier
from forecourt.plans.models.forecast import price_forecast
from forecourt.plans.models.prices import price_anomaly_model, price_model
from forecourt.plans.models.segments import station_segments
from forecourt.plans.quality.audits import (
    coordinate_audit,
    join_coverage,
    live_price_check,
    validation_report,
)
from forecourt.plans.quality.cleaning import (
    clean_archive_table,
    clean_prices,
    fill_down_station_cells,
    impute_prices,
)
from forecourt.plans.quality.monitoring import feed_delays, fetch_health
from forecourt.plans.quality.profiling import (
    column_profile,
    price_outliers,
    repeated_postings,
    reporting_gaps,
    review_sample,
)
from forecourt.streaming.files import stream_file_ingest
from forecourt.streaming.jumps import stream_price_jumps
from forecourt.streaming.prices import (
    stream_current_prices,
    stream_dedup_reports,
    stream_enrich_prices,
    stream_hourly_prices,
)
from forecourt.streaming.sessions import stream_update_sessions

__all__ = [
    "adblue_classifier",
    "all_price_sources",
    "approx_active_stations",
    "approx_price_quantiles",
    "backfill_coordinates",
    "brand_dimension",
    "brand_logo_links",
    "brand_logo_store",
    "brand_price_index",
    "branded_prices",
    "cheapest_nearby",
    "cheapest_stations",
    "clean_archive_table",
    "clean_prices",
    "column_profile",
    "consolidate_export",
    "coordinate_audit",
    "count_links",
    "crawl_depths",
    "daily_fuel_prices",
    "enrich_prices",
    "export_sources",
    "extract_links",
    "feed_delays",
    "fetch_and_export",
    "fetch_health",
    "fetch_live_services",
    "fetch_urls",
    "fill_down_station_cells",
    "filter_links",
    "flat_stations",
    "fuel_premiums",
    "full_run",
    "full_run_as_written",
    "full_run_resume",
    "full_run_without_geocoding",
    "geocode_first_hits",
    "geocode_requests",
    "heavy_reporters",
    "impute_prices",
    "incremental_file_ingest",
    "infer_file_schemas",
    "join_coverage",
    "live_price_check",
    "live_prices",
    "load_price_warehouse",
    "local_markets",
    "logo_review",
    "match_misspelled_names",
    "match_station_names",
    "merge_archive_prices",
    "monthly_price_cube",
    "nearest_adblue_station",
    "pending_logos",
    "preview_prices",
    "price_anomaly_model",
    "price_cycle_peaks",
    "price_forecast",
    "price_history",
    "price_leader_rank",
    "price_map_grid",
    "price_model",
    "price_outliers",
    "price_spells",
    "prices_as_of_station",
    "publish_station_directory",
    "raw_station_records",
    "refresh_enriched_prices",
    "refresh_geocode_cache",
    "refresh_monthly_summary",
    "registered_brands",
    "repeated_postings",
    "reporting_gaps",
    "review_sample",
    "scan_csv_folder",
    "scan_manifest",
    "scan_workbook_folder",
    "station_details",
    "station_field_census",
    "station_history",
    "station_identities",
    "station_segments",
    "stream_current_prices",
    "stream_dedup_reports",
    "stream_enrich_prices",
    "stream_file_ingest",
    "stream_hourly_prices",
    "stream_price_jumps",
    "stream_update_sessions",
    "time_weighted_prices",
    "tsv_round_trip",
    "unite_supplied_files",
    "unlocated_addresses",
    "unlocated_reports",
    "update_reports_by_station",
    "upsert_stations",
    "validation_report",
    "weekday_hour_pattern",
    "weekly_price_board",
]
