"""Fetch from the web services and export in one call, reusing the logos and geocodes cached by earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import column, union_all
from forecourt.operators.wide import WideTable
from forecourt.plans.enrich.export import ExportJob, ExportOptions
from forecourt.plans.enrich.logos import read_initial_logos, filter_missing_logos
from forecourt.plans.ingest.harvest import Harvester, get_configured_services
from forecourt.plans.loads.geocode_cache import read_cached_coordinates, merge_lookups
from forecourt.session import run_concurrently
from forecourt.sources.services import Services
from forecourt.sources.stations import SERVICE_FIELDS
from forecourt.sources.store import TableStore
from forecourt.sources.tables import read_table
from forecourt.workspace import ScratchScope, resolve_output_folder


class LiveExportJob(ExportJob):
    """An :class:`ExportJob` that fetches its own inputs and logs them under ``visits`` in the output folder.

    ``logo_store`` and ``geocode_cache`` in that folder persist across runs. Failed requests are recorded under
    ``failed_inputs``. With ``resume``, the previous fetch run continues and skips requests that already succeeded.
    """

    def __init__(
        self,
        spark: SparkSession,
        services: Services,
        output_dir: str,
        options: ExportOptions,
        resume: bool = False,
    ):
        fetch_run_store = TableStore(spark, f"{output_dir}/visits")
        if not (resume and fetch_run_store.version):
            with fetch_run_store.commit() as commit:
                commit.notes["options"] = repr(options)
        self.harvest = Harvester(
            spark, services, f"{fetch_run_store.folder}/{fetch_run_store.version}"
        )
        self._cache = TableStore(spark, f"{output_dir}/geocode_cache")
        super().__init__(spark, self.harvest.folder, output_dir, options, resume)

    def fetch_and_run(
        self, page_urls: DataFrame, areas: DataFrame
    ) -> dict[str, WideTable]:
        """Fetch the pages, their linked files and each area's stations, then export them with any required lookups."""
        run_concurrently(
            self.spark,
            lambda: self.harvest.prices(page_urls, self.options.link_tokens),
            lambda: self.harvest.stations(areas),
        )
        datasets = self.run()
        failed_requests = self.harvest.outcomes().filter("NOT succeeded")
        self._list_failures(
            "requests",
            failed_requests.select("service", "request_key", "error_text", "replayed"),
        )
        return datasets

    def _address_points(self, addresses: DataFrame) -> DataFrame:
        cache_misses = addresses.join(
            read_cached_coordinates(self._cache), "address", "left_anti"
        )
        merge_lookups(self._cache, self.harvest.geocodes(cache_misses))
        return read_cached_coordinates(self._cache)

    def _logo_answers(self, brands: DataFrame) -> tuple[DataFrame, DataFrame]:
        brands_without_logo = filter_missing_logos(
            brands, self.logos.read(), self.options.logo_folder
        )
        return self.harvest.logos(brands_without_logo.select("brand"))


def fetch_and_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Services | None = None,
) -> DataFrame:
    """Fetch and export three times, the first without geocoding, and count each run's requests and combined rows.

    Page URLs and areas are read from ``data_dir``. ``services`` defaults to the result of ``get_configured_services``.
    """
    folder = resolve_output_folder(spark, output_dir, "live-export")
    services = services or get_configured_services(spark, data_dir)
    page_urls = read_table(spark, data_dir, "index_pages").select("url")
    areas = read_table(spark, data_dir, "station_responses").select("area")
    run_metrics = []
    for run_no, geocode in enumerate([False, True, True], start=1):
        with ScratchScope() as scope:
            job = LiveExportJob(
                spark, services, folder, ExportOptions(combine=True, geocode=geocode)
            )
            job.logos.start_from(read_initial_logos(spark, data_dir))
            combined = job.fetch_and_run(page_urls, areas)[job.options.combined_name]
            run_metrics.append(
                scope.keep(
                    _compute_run_metrics(run_no, job.harvest.outcomes(), combined.rows)
                )
            )
    return union_all(run_metrics)


def _compute_run_metrics(
    run_no: int, requests: DataFrame, combined: DataFrame
) -> DataFrame:
    latitudes = combined.select(column(SERVICE_FIELDS["latitude"]).alias("latitude"))
    service = F.col("service")
    return (
        requests.select("service")
        .unionByName(latitudes, allowMissingColumns=True)
        .agg(
            F.lit(run_no).alias("run_no"),
            F.count_if(service == "file").alias("file_requests"),
            F.count_if(service == "geocode").alias("geocode_requests"),
            F.count_if(service == "logo_search").alias("logo_requests"),
            F.count_if(service.isNull()).alias("row_count"),
            F.count("latitude").alias("located_count"),
        )
    )
