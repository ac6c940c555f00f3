"""End-to-end export of fetched pages, files and API responses to TSV datasets of prices, stations and brands.

::

    index_pages -> links -> price_files -> fuel_price.csv ---+
    station_responses -> records -> station_detail.csv ------+-> join by name -> geocode the rest -> all.csv
                                 -> brands -> logo store -> brand.csv
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.enrich import (
    enrich_left,
    fill_missing_from_lookup,
    update_by_key,
)
from forecourt.operators.frames import (
    column,
    distinct_keys,
    keys_with_missing_value,
    union_all,
)
from forecourt.operators.wide import OTHER_CELLS_COLUMN, WideTable
from forecourt.plans.enrich.logos import (
    LOGO_FOLDER,
    LogoStore,
    with_logo_path,
    read_initial_logos,
)
from forecourt.plans.ingest.archive import load_linked_files
from forecourt.session import run_concurrently, memoize_action
from forecourt.sources.archive import (
    build_linked_rows,
    typed_price_columns,
    restore_invalid_cells,
)
from forecourt.sources.geocodes import get_address_coordinates
from forecourt.sources.pages import NARROW_PERIOD_TOKENS
from forecourt.sources.records import flatten_as_text
from forecourt.sources.stations import (
    COORDINATE_COLUMNS,
    SERVICE_FIELDS,
    get_latest_responses,
    find_invalid_responses,
    parse_station_records,
)
from forecourt.sources.store import TableStore
from forecourt.sources.tables import (
    fetch_failure_reason,
    read_table,
    is_successful_fetch,
)
from forecourt.sources.tsv import read_wide_tsv, write_wide_tsv
from forecourt.workspace import (
    Location,
    resolve_output_folder,
    materialize,
    write_parquet,
)

# Source column names used as the join keys from prices to stations and to address lookups.
_NAME, _ADDRESS = "ServiceStationName", "Address"
_ADDED_COLUMNS = {
    name: SERVICE_FIELDS[name] for name in [*COORDINATE_COLUMNS, "is_adblue_available"]
}
_LOCATION_COLUMNS = [SERVICE_FIELDS[name] for name in COORDINATE_COLUMNS]
_DECODED_PRICES_DATASET = "decoded_prices"


@dataclass(frozen=True)
class ExportOptions:
    """Options that control the output of an export run.

    Attributes:
        combine: also write the prices joined to their stations.
        geocode: when combining, geocode the addresses of rows that have no latitude after the join.
        compatibility: reproduce the legacy export, including its bugs. Null names match each other, geocoded latitude
            and longitude are swapped, and a lookup overwrites every row at its address, with nulls if it finds nothing.
        logo_files: also write the stored logos as image files to ``logo_folder`` under the output folder.
        link_tokens: only links that contain one of these tokens are loaded.
    """

    combine: bool = False
    geocode: bool = True
    compatibility: bool = False
    logo_files: bool = False
    # Output dataset names. The data is tab-separated despite the .csv extension.
    prices_name: str = "fuel_price.csv"
    stations_name: str = "station_detail.csv"
    brands_name: str = "brand.csv"
    combined_name: str = "all.csv"
    link_tokens: Sequence[str] = NARROW_PERIOD_TOKENS
    logo_folder: str = LOGO_FOLDER


class ExportJob:
    """A single export run. Failed inputs are recorded under ``failed_inputs`` and do not fail the job.

    A completion marker is committed after each dataset is written. Markers are scoped to a run, so ``resume``
    never treats a partially written dataset or the output of an older run as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        options: ExportOptions,
        resume: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = str(output_dir)
        self.options = options
        run_store = TableStore(spark, f"{self.output_dir}/_runs")
        settings = repr((str(data_dir), options))
        if not (resume and run_store.notes.get("settings") == settings):
            with run_store.commit() as commit:
                commit.notes.update(
                    run=run_store.notes.get("run", 0) + 1, settings=settings
                )
        self._markers = f"{run_store.folder}/{run_store.notes['run']}"
        self.logos = LogoStore(
            spark, f"{self.output_dir}/logo_store", options.logo_folder
        )

    def run(self) -> dict[str, WideTable]:
        """Write the incomplete datasets concurrently, then read back and return all datasets, keyed by name."""
        options = self.options
        get_records = memoize_action(self._records)
        (prices, *combined), stations, brands = run_concurrently(
            self.spark,
            lambda: self._price_datasets(get_records if options.combine else None),
            lambda: self._dataset(
                options.stations_name, lambda: self._stations(get_records())
            ),
            lambda: self._dataset(
                options.brands_name, lambda: self._brands(get_records())
            ),
        )
        names = [
            options.prices_name,
            options.stations_name,
            options.brands_name,
            options.combined_name,
        ]
        return dict(zip(names, [prices, stations, brands, *combined]))

    def run_prices(self) -> WideTable:
        """Write only the price dataset, which is the expensive step. A later run with ``resume`` reuses it."""
        return self._price_datasets(records=None)[0]

    def _price_datasets(
        self, records: Callable[[], DataFrame] | None
    ) -> list[WideTable]:
        """Write and return the price dataset, plus the combined dataset if station ``records`` are provided."""
        prices, options = self._prices(), self.options
        write_tasks = [
            lambda: self._dataset(
                options.prices_name, lambda: restore_invalid_cells(prices)
            )
        ]
        if records is not None:
            write_tasks.append(
                lambda: self._dataset(
                    options.combined_name, lambda: self._combined(prices, records())
                )
            )
        return run_concurrently(self.spark, *write_tasks)

    def _dataset(self, name: str, build_table: Callable[[], WideTable]) -> WideTable:
        path = f"{self.output_dir}/{name}"
        if not self._is_complete(name):
            self._mark_complete(name, write_wide_tsv(build_table(), path))
        return read_wide_tsv(self.spark, path, *self._layout(name))

    def _is_complete(self, name: str) -> bool:
        has_marker = TableStore(self.spark, f"{self._markers}/{name}").version > 0
        return (
            has_marker
            and Location(self.spark, f"{self.output_dir}/{name}/_SUCCESS").exists()
        )

    def _mark_complete(self, name: str, table: WideTable) -> None:
        with TableStore(self.spark, f"{self._markers}/{name}").commit() as marker:
            marker.notes.update(
                header=table.header,
                known=table.rows.drop(OTHER_CELLS_COLUMN).schema.jsonValue(),
            )

    def _layout(self, name: str) -> tuple[list[str], StructType]:
        """Return the header of a completed dataset and the schema of its known columns."""
        metadata = TableStore(self.spark, f"{self._markers}/{name}").notes
        return metadata["header"], StructType.fromJson(metadata["known"])

    def _read(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)

    def _list_failures(self, name: str, failures: DataFrame) -> None:
        write_parquet(failures, f"{self.output_dir}/failed_inputs/{name}")

    def _prices(self) -> WideTable:
        """Decode the linked files once for both price datasets, and checkpoint the result for resumed runs."""
        path = f"{self.output_dir}/{_DECODED_PRICES_DATASET}"
        if not self._is_complete(_DECODED_PRICES_DATASET):
            linked_files = load_linked_files(
                self.spark, self.data_dir, self.options.link_tokens, path
            )
            failed_pages = (
                self._read("index_pages")
                .filter(~is_successful_fetch())
                .select("url", fetch_failure_reason().alias("problem"))
            )
            failures = linked_files.failures().drop("listings").union(failed_pages)
            table, _ = run_concurrently(
                self.spark,
                linked_files.table,
                lambda: self._list_failures("links", failures),
            )
            self._mark_complete(_DECODED_PRICES_DATASET, table)
            return table
        return WideTable(
            build_linked_rows(self.spark.read.parquet(path)),
            self._layout(_DECODED_PRICES_DATASET)[0],
        )

    def _records(self) -> DataFrame:
        return materialize(
            parse_station_records(
                get_latest_responses(self._read("station_responses"))
            ),
            "records",
        )

    def _stations(self, records: DataFrame) -> WideTable:
        self._list_failures(
            "station_responses", find_invalid_responses(self._read("station_responses"))
        )
        return flatten_as_text(records, leading=list(SERVICE_FIELDS.values()))

    def _brands(self, records: DataFrame) -> WideTable:
        brands = materialize(distinct_keys(records, "brand"), "brands")
        self.logos.start_from(read_initial_logos(self.spark, self.data_dir))
        outcomes = self.logos.complete(brands, *self._logo_answers(brands))
        self._list_failures(
            "logos", outcomes.filter("sha256 IS NULL").select("brand", "outcome")
        )
        if self.options.logo_files:
            self.logos.write_files(f"{self.output_dir}/{self.options.logo_folder}")
        return WideTable.of(with_logo_path(brands, self.options.logo_folder))

    def _logo_answers(self, brands: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the logo search and image download logs that cover ``brands``."""
        return self._read("logo_searches"), self._read("logo_images")

    def _address_points(self, addresses: DataFrame) -> DataFrame:
        """Return ``(address, latitude, longitude)`` for at least the ``addresses`` that have a geocoder response."""
        return get_address_coordinates(self._read("geocode_responses"))

    def _combined(self, prices: WideTable, records: DataFrame) -> WideTable:
        added_cols = list(_ADDED_COLUMNS.values())
        prices = prices.making_way_for(added_cols, suffix="_x")
        stations = records.select("name", *_ADDED_COLUMNS).withColumnsRenamed(
            _ADDED_COLUMNS
        )
        joined = enrich_left(
            prices.rows, stations, _NAME, "name", match_nulls=self.options.compatibility
        )
        enriched = (
            self._geocoded(materialize(joined, "joined"))
            if self.options.geocode
            else joined
        )
        return WideTable(enriched, [*prices.header, *added_cols])

    def _geocoded(self, joined: DataFrame) -> DataFrame:
        """Geocode each distinct address with no latitude, write the results to ``address_lookups``, and apply them."""
        pending_addresses = keys_with_missing_value(
            joined, _ADDRESS, _LOCATION_COLUMNS[0]
        ).toDF("address")
        address_coords = pending_addresses.join(
            self._address_points(pending_addresses), "address", "left"
        )
        address_coords = write_parquet(
            address_coords, f"{self.output_dir}/address_lookups"
        )
        if self.options.compatibility:
            swapped_coords = address_coords.select(
                "address", "longitude", "latitude"
            ).toDF(_ADDRESS, *_LOCATION_COLUMNS)
            return update_by_key(joined, swapped_coords, _ADDRESS)
        return fill_missing_from_lookup(
            joined,
            address_coords.toDF(_ADDRESS, *_LOCATION_COLUMNS),
            _ADDRESS,
            _LOCATION_COLUMNS,
        )


def export_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Write the price, station and brand datasets, then read them back and count the non-null values per column."""
    datasets = ExportJob(
        spark, data_dir, resolve_output_folder(spark, output_dir, "export"), options
    ).run()
    return union_all(
        _count_non_null_cells(name, table) for name, table in datasets.items()
    )


def _count_non_null_cells(dataset_name: str, table: WideTable) -> DataFrame:
    # Count every row under a null column name to get the total. The window then runs over one row per column.
    column_name = F.explode(F.array_append(table.filled_names(), F.lit(None))).alias(
        "column_name"
    )
    row_count = F.max("count").over(Window.partitionBy("dataset")).alias("row_count")
    counts = (
        table.rows.select(F.lit(dataset_name).alias("dataset"), column_name)
        .groupBy("dataset", "column_name")
        .count()
    )
    return counts.select(
        "dataset", "column_name", row_count, F.col("count").alias("filled_count")
    ).dropna()


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: ExportOptions = ExportOptions(combine=True),
) -> DataFrame:
    """Write all four datasets, then read back and return the combined dataset with typed columns.

    Each price has its station's coordinates or, if the latitude is missing, the geocoder's first hit for its address.
    """
    combined = ExportJob(
        spark, data_dir, resolve_output_folder(spark, output_dir, "export"), options
    ).run()[options.combined_name]
    return combined.rows.select(
        *typed_price_columns(),
        *(column(field).alias(name) for name, field in _ADDED_COLUMNS.items()),
    )


def full_run_as_written(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full export in compatibility mode, with the swapped and overwritten coordinates of legacy exports."""
    return full_run(
        spark, data_dir, output_dir, ExportOptions(combine=True, compatibility=True)
    )


def full_run_without_geocoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full export without address lookups, for users who have no geocoder."""
    return full_run(
        spark, data_dir, output_dir, ExportOptions(combine=True, geocode=False)
    )


def full_run_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full export in two phases, prices first, then read back each dataset and return its row counts.

    Each phase reuses the datasets already completed in ``output_dir``.
    """
    folder = resolve_output_folder(spark, output_dir, "export")
    options = ExportOptions(combine=True)
    ExportJob(spark, data_dir, folder, options, resume=True).run_prices()
    datasets = ExportJob(spark, data_dir, folder, options, resume=True).run()

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        located_count = (
            F.count(column(_LOCATION_COLUMNS[0]))
            if name == options.combined_name
            else F.lit(None).cast("long")
        )
        return df.agg(
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            located_count.alias("located_count"),
        )

    return union_all(count_rows(name, table.rows) for name, table in datasets.items())
