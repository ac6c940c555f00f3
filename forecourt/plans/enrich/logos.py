"""Look up brand logos, store each one once, and flag suspect logos for review.

Images are stored as binary values in a table, keyed by their file path. Brands are matched exactly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.documents import first_hit, has_hits, json_array, text_field
from forecourt.functions.urls import asset_path
from forecourt.operators.frames import distinct_keys, empty_table, filter_not_null
from forecourt.operators.skew import skew_aware_join
from forecourt.sources.feed import read_feed
from forecourt.sources.landing import land_files
from forecourt.sources.services import Endpoints
from forecourt.sources.store import TableStore
from forecourt.sources.tables import SCHEMAS, read_table, filter_successful, table_path
from forecourt.sources.tsv import write_tsv
from forecourt.workspace import (
    Location,
    resolve_output_folder,
    materialize,
    write_parquet,
)

# Prefix of the image paths in the brand table.
LOGO_FOLDER = "./src/"


def get_first_logo_hits(searches: DataFrame) -> DataFrame:
    """Return ``(brand, has_hit, hit_name, icon)`` for the first hit of each successful search, ignoring later hits."""
    parsed = filter_successful(searches).select(
        "brand", json_array("body").alias("hits")
    )
    hit = first_hit("hits")
    return parsed.select(
        "brand",
        has_hits("hits").alias("has_hit"),
        text_field(hit, "$.name").alias("hit_name"),
        text_field(hit, "$.icon").alias("icon"),
    )


def with_logo_images(
    brands: DataFrame, searches: DataFrame, images: DataFrame
) -> DataFrame:
    """Add each brand's first search hit, plus the icon's ``content`` if it was downloaded and is not empty."""
    downloads = (
        filter_successful(images)
        .filter("length(content) > 0")
        .selectExpr("url AS icon", "content")
    )
    return skew_aware_join(
        brands.join(get_first_logo_hits(searches), "brand", "left"), downloads, "icon"
    )


def with_logo_path(brands: DataFrame, logo_folder: str = LOGO_FOLDER) -> DataFrame:
    """Add each brand's logo storage path as ``img_path``, whether or not the logo exists."""
    return brands.withColumn("img_path", asset_path("brand", logo_folder))


def filter_missing_logos(
    brands: DataFrame, stored_logos: DataFrame, logo_folder: str = LOGO_FOLDER
) -> DataFrame:
    """Return the brands that have no stored logo, with their ``img_path``. Stored images never expire."""
    return with_logo_path(brands, logo_folder).join(
        stored_logos.select("img_path"), "img_path", "left_anti"
    )


class LogoStore:
    """Append-only store of logo images with the schema ``(img_path, saved_at, content)``."""

    def __init__(
        self, spark: SparkSession, folder: str, logo_folder: str = LOGO_FOLDER
    ):
        self._store = TableStore(spark, folder)
        self._logo_folder = logo_folder

    def read(self) -> DataFrame:
        return self._store.read("logos", SCHEMAS["stored_logos"])

    def start_from(self, initial_logos: DataFrame) -> None:
        """Seed the store with existing images, unless it is already initialized."""
        if not self._store.has("logos"):
            with self._store.commit() as commit:
                commit.append("logos", initial_logos)

    def write_files(self, folder: str) -> None:
        """Write the images to a folder as ``<brand>.jpg``, with any ``%``, ``/`` or backslash percent-encoded."""
        file_name = F.substr("url", F.lit(len(self._logo_folder.rstrip("/")) + 2))
        land_files(self.read().withColumnRenamed("img_path", "url"), folder, file_name)

    def complete(
        self, brands: DataFrame, searches: DataFrame, images: DataFrame
    ) -> DataFrame:
        """Store the missing logos for ``brands``, which must be distinct.

        Returns ``(brand, img_path, outcome, sha256)``, where the outcome is ``cached``, ``downloaded``, ``no_hit``
        or ``failed``. Failed and empty downloads are not stored, so the next run retries them.
        """
        attempts = with_logo_images(
            filter_missing_logos(brands, self.read(), self._logo_folder),
            searches,
            images,
        )
        downloaded = filter_not_null(attempts, "content").select(
            "img_path", F.localtimestamp().alias("saved_at"), "content"
        )
        with self._store.commit() as commit:
            commit.append("logos", downloaded)
        outcome = (
            F.when(F.col("icon").isNull(), "no_hit")
            .when(F.col("content").isNull(), "failed")
            .otherwise("downloaded")
        )
        return (
            with_logo_path(brands, self._logo_folder)
            .join(
                attempts.select("img_path", outcome.alias("outcome")),
                "img_path",
                "left",
            )
            .join(
                self.read().select("img_path", F.sha2("content", 256).alias("sha256")),
                "img_path",
                "left",
            )
            .selectExpr(
                "brand", "img_path", "coalesce(outcome, 'cached') AS outcome", "sha256"
            )
        )


def read_initial_logos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the optional ``stored_logos`` table, or return an empty DataFrame if it does not exist."""
    if Location(spark, table_path(data_dir, "stored_logos")).exists():
        return read_table(spark, data_dir, "stored_logos")
    return empty_table(spark, SCHEMAS["stored_logos"])


def store_logos(
    spark: SparkSession, data_dir: str, brands: DataFrame, folder: str
) -> DataFrame:
    """Seed the logo store in ``folder`` from ``stored_logos``, then add missing logos from the logs in ``data_dir``."""
    store = LogoStore(spark, folder)
    store.start_from(read_initial_logos(spark, data_dir))
    return store.complete(
        brands,
        read_table(spark, data_dir, "logo_searches"),
        read_table(spark, data_dir, "logo_images"),
    )


def registered_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct brands in the station register. The comparison is case- and whitespace-sensitive."""
    return distinct_keys(read_table(spark, data_dir, "stations"), "brand")


def brand_logo_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store missing logos, write ``brand.csv``, and return the outcome for each brand."""
    folder = resolve_output_folder(spark, output_dir, "brand-logos")
    brands = registered_brands(spark, data_dir)
    outcomes = store_logos(spark, data_dir, brands, f"{folder}/logo_store")
    write_tsv(with_logo_path(brands), f"{folder}/brand.csv")
    return outcomes


def brand_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store missing logos and build the brand dimension, with a null ``img_path`` where no image is stored.

    Empty files are treated as missing.
    """
    folder = resolve_output_folder(spark, output_dir, "brand-dimension")
    outcomes = store_logos(
        spark, data_dir, registered_brands(spark, data_dir), f"{folder}/logo_store"
    )
    return outcomes.selectExpr(
        "brand", "if(sha256 != sha2('', 256), img_path, NULL) AS img_path"
    )


def brand_logo_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand table with the remote URL of each logo. Nothing is downloaded or stored."""
    hits = get_first_logo_hits(read_table(spark, data_dir, "logo_searches"))
    return (
        registered_brands(spark, data_dir)
        .join(hits, "brand", "left")
        .selectExpr("brand", "icon AS img_path")
    )


def pending_logos(
    spark: SparkSession, data_dir: str, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """List the station and report brands that have no stored logo, with the search URL for each."""
    brand_occurrences = (
        read_feed(spark, data_dir)
        .selectExpr("brand", "1 AS reports")
        .union(read_table(spark, data_dir, "stations").selectExpr("brand", "0"))
    )
    brands = (
        filter_not_null(brand_occurrences, "brand")
        .groupBy("brand")
        .agg(F.sum("reports").alias("report_count"))
    )
    return filter_missing_logos(
        brands, read_table(spark, data_dir, "stored_logos")
    ).select(
        "brand",
        "img_path",
        endpoints.logo_request(F.col("brand")).alias("search_url"),
        "report_count",
    )


def logo_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag brands whose logo is missing, appears to belong to another company, or is a shared placeholder.

    Brands with a finding other than ``ok`` are written to ``review_list``.
    """
    stations = filter_not_null(read_table(spark, data_dir, "stations"), "brand")
    brands = stations.groupBy("brand").agg(F.count("*").alias("station_count"))
    searches = read_table(spark, data_dir, "logo_searches")
    images = read_table(spark, data_dir, "logo_images")
    logos = with_logo_images(brands, searches, images).withColumn(
        "image", F.sha2("content", 256)
    )
    logos = materialize(logos.drop("content"), "logos")
    image_counts = logos.groupBy("image").agg(F.count("*").alias("sharers"))
    finding = (
        F.when(F.expr("has_hit IS NOT TRUE"), "no_hit")
        .when(F.col("image").isNull(), "no_image")
        .when(
            F.expr("contains(lower(hit_name), lower(brand)) IS NOT TRUE"),
            "name_mismatch",
        )
        .when(F.col("sharers") > 1, "shared_image")
        .otherwise("ok")
    )
    findings = skew_aware_join(logos, image_counts, "image").withColumn(
        "finding", finding
    )
    findings = findings.select("brand", "station_count", "hit_name", "finding")
    folder = resolve_output_folder(spark, output_dir, "logo-review")
    write_parquet(findings.filter("finding != 'ok'"), f"{folder}/review_list")
    return findings
