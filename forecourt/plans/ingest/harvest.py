"""Fetch data from the web services into a data folder that every other job can read."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.frames import distinct_keys, union_all
from forecourt.plans.enrich.coordinates import filter_needs_geocoding
from forecourt.plans.enrich.logos import (
    read_initial_logos,
    get_first_logo_hits,
    filter_missing_logos,
)
from forecourt.session import run_concurrently
from forecourt.sources.archive import LinkedFiles
from forecourt.sources.feed import read_feed
from forecourt.sources.pages import NARROW_PERIOD_TOKENS, extract_download_links
from forecourt.sources.services import (
    Services,
    build_live_services,
    build_replay_services,
)
from forecourt.sources.stations import (
    get_latest_responses,
    read_register,
    parse_station_records,
)
from forecourt.sources.store import TableStore
from forecourt.sources.tables import (
    SCHEMAS,
    read_table,
    is_successful_fetch,
    table_path,
)
from forecourt.sources.transports import ReplayTransport, Transport, fetch_missing
from forecourt.workspace import Location, resolve_output_folder, write_parquet

SERVICES_CONFIG_KEY = "spark.forecourt.services"

# Maps each request type to the input table that logs its responses.
_LOG_TABLES = {
    "page": "index_pages",
    "file": "price_files",
    "stations": "station_responses",
    "geocode": "geocode_responses",
    "logo_search": "logo_searches",
    "logo_image": "logo_images",
}


class Harvester:
    """Logs one snapshot of the services' responses to a data folder. Request keys are single-column DataFrames.

    A rerun on the same folder sends only the requests that have not succeeded yet. Use a new folder for a new snapshot.
    """

    def __init__(self, spark: SparkSession, services: Services, folder: str):
        self.spark = spark
        self.services = services
        self.folder = folder
        self._outcomes: list[DataFrame] = []

    def run(
        self,
        page_urls: DataFrame,
        areas: DataFrame,
        tokens: Iterable[str] = NARROW_PERIOD_TOKENS,
        geocode: bool = True,
    ) -> DataFrame:
        """Fetch prices and stations, then the logos and geocodes they need, and return the request outcomes."""
        (pages, files), station_responses = run_concurrently(
            self.spark,
            lambda: self.prices(page_urls, tokens),
            lambda: self.stations(areas),
        )
        stations = parse_station_records(get_latest_responses(station_responses))
        if geocode:
            self.geocodes(
                filter_needs_geocoding(
                    LinkedFiles.load(pages, files, tokens).prices(), stations
                ).select("address")
            )
        self.logos(stations.select("brand"))
        return self.outcomes()

    def prices(
        self, page_urls: DataFrame, tokens: Iterable[str] = NARROW_PERIOD_TOKENS
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch the index pages, then download the price files they link to."""
        pages = self._fetch("page", page_urls.toDF("url"), F.col("url"))
        return pages, self._fetch(
            "file",
            extract_download_links(pages, tokens).selectExpr("href AS url"),
            F.col("url"),
        )

    def stations(self, areas: DataFrame) -> DataFrame:
        return self._fetch(
            "stations",
            areas.toDF("area"),
            self.services.endpoints.station_request(F.col("area")),
        )

    def geocodes(self, addresses: DataFrame) -> DataFrame:
        request_url = self.services.endpoints.geocode_request(F.col("address"))
        return self._fetch("geocode", addresses.toDF("address"), request_url)

    def logos(self, brands: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Run a logo search for each brand, then download the icon of its first hit."""
        request_url = self.services.endpoints.logo_request(F.col("brand"))
        searches = self._fetch("logo_search", brands.toDF("brand"), request_url)
        return searches, self._fetch(
            "logo_image",
            get_first_logo_hits(searches).selectExpr("icon AS url"),
            F.col("url"),
        )

    def outcomes(self) -> DataFrame:
        """Return the outcome of each request so far, keyed by ``service`` and ``request_key``."""
        return union_all(self._outcomes)

    def _fetch(self, service: str, keys: DataFrame, url: Column) -> DataFrame:
        """Request each distinct key once and write the responses using the schema of the service's input table."""
        table, (key,) = _LOG_TABLES[service], keys.columns
        responses = fetch_missing(
            distinct_keys(keys, key).withColumn("url", url),
            self.services.transports[table],
            TableStore(self.spark, f"{self.folder}/_responses/{table}"),
            self.services.instalments,
        )
        request_columns = [
            F.lit(service).alias("service"),
            F.col(key).alias("request_key"),
        ]
        self._outcomes.append(
            responses.select(
                *request_columns, *_response_metadata_columns(), "replayed"
            )
        )

        body_text = F.make_valid_utf8(F.col("content").cast("string"))
        fetch_id = F.xxhash64("url")
        log_rows = responses.withColumns(
            {
                **dict.fromkeys(["page_id", "response_id", "lookup_id"], fetch_id),
                **dict.fromkeys(["html", "body"], body_text),
                "fetched_at": F.coalesce("fetched_at", F.localtimestamp()),
                "content_type": F.lit(None).cast("string"),
            }
        )
        column_names = [
            definition.split()[0] for definition in SCHEMAS[table].split(",")
        ]
        return write_parquet(
            log_rows.select(*column_names), table_path(self.folder, table)
        )


def _response_metadata_columns() -> list[Column | str]:
    content = F.when(is_successful_fetch(), F.coalesce("content", F.lit(b"")))
    return [
        "url",
        "status",
        is_successful_fetch().alias("succeeded"),
        F.length(content).cast("long").alias("byte_count"),
        F.sha2(content, 256).alias("sha256"),
        "error_text",
    ]


def fetch_urls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Download every linked CSV and XLSX file into a persistent response table, recording failures as rows.

    Without a ``transport``, the downloads logged in the data folder are replayed. A rerun on the same
    ``output_dir`` skips URLs that already have a successful response stored.
    """
    transport = transport or ReplayTransport(read_table(spark, data_dir, "price_files"))
    requests = (
        extract_download_links(read_table(spark, data_dir, "index_pages"))
        .selectExpr("href AS url")
        .distinct()
    )
    store = TableStore(spark, resolve_output_folder(spark, output_dir, "downloads"))
    return fetch_missing(requests, transport, store).select(
        *_response_metadata_columns()
    )


def fetch_live_services(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Services | None = None,
) -> DataFrame:
    """Refetch a data folder's pages, files and stations, along with the geocodes its feed needs and any missing logos.

    The logs are written to a new data folder. ``services`` defaults to the result of :func:`get_configured_services`.
    """
    folder = resolve_output_folder(spark, output_dir, "harvest")
    if Location(spark, folder).qualified == Location(spark, str(data_dir)).qualified:
        raise ValueError(
            "The new logs would replace the ones that they are fetched from; choose another folder"
        )
    harvester = Harvester(
        spark, services or get_configured_services(spark, data_dir), folder
    )
    register = read_register(spark, data_dir)
    run_concurrently(
        spark,
        lambda: harvester.prices(
            read_table(spark, data_dir, "index_pages").select("url")
        ),
        lambda: harvester.stations(
            read_table(spark, data_dir, "station_responses").select("area")
        ),
        lambda: harvester.geocodes(
            filter_needs_geocoding(read_feed(spark, data_dir), register).select(
                "address"
            )
        ),
        lambda: harvester.logos(
            filter_missing_logos(register, read_initial_logos(spark, data_dir)).select(
                "brand"
            )
        ),
    )
    return harvester.outcomes().select(
        "service", "request_key", "status", "succeeded", "sha256", "replayed"
    )


def get_configured_services(spark: SparkSession, data_dir: str) -> Services:
    """Build services from the JSON file set in ``spark.forecourt.services``, or replay the folder's logs if unset."""
    settings_path = spark.conf.get(SERVICES_CONFIG_KEY, None)
    return (
        read_services(spark, settings_path)
        if settings_path
        else build_replay_services(spark, data_dir)
    )


def read_services(spark: SparkSession, settings_path: str) -> Services:
    return build_live_services(json.loads(Location(spark, settings_path).read_text()))
