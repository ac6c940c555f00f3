"""Endpoints and transports for the web services behind the input tables, called live or replayed from logs."""

import json
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.urls import url_with_parameters, url_with_segment
from forecourt.operators.bulk import join_without_payload_shuffle
from forecourt.operators.ranking import latest_per_key
from forecourt.sources.tables import read_table, is_successful_fetch
from forecourt.sources.transports import (
    HttpTransport,
    ReplayTransport,
    HttpResponse,
    Transport,
    http_get,
)
from forecourt.workspace import materialize


@dataclass(frozen=True)
class Endpoints:
    """Base URLs of the services, with methods that build a request URL from a lookup key."""

    stations: str = "https://stations.example/prices"
    geocoder: str = "https://geo.example/search"
    logo_search: str = "https://logos.example/search/"

    def station_request(self, area: Column) -> Column:
        """Build the station request URL for an area. An empty area requests all stations."""
        return F.when(area == "", self.stations).otherwise(
            url_with_parameters(self.stations, {"area": area})
        )

    def geocode_request(self, address: Column) -> Column:
        return url_with_parameters(
            self.geocoder, {"q": address, "format": F.lit("json")}
        )

    def logo_request(self, brand: Column) -> Column:
        return url_with_segment(self.logo_search, brand)


@dataclass(frozen=True)
class Services:
    """Service endpoints and one transport per fetch log table."""

    endpoints: Endpoints
    transports: Mapping[str, Transport]
    instalments: int = 1


@dataclass
class StationCredentials:
    """Build station request headers, refreshing the OAuth access token from the client credentials as needed."""

    token_url: str
    authorization: str = field(repr=False)
    api_key: str = field(repr=False)
    send: Callable[[str, Mapping[str, str], float], HttpResponse] = http_get
    _token: str = field(default="", init=False, repr=False)
    _renew_at: float = field(default=0.0, init=False)

    def __call__(self) -> dict[str, str]:
        if time.time() >= self._renew_at:
            self._renew()
        # The station API requires these header names and this timestamp format.
        return {
            "content-type": "application/json; charset=utf-8",
            "authorization": f"Bearer {self._token}",
            "apikey": self.api_key,
            "transactionid": uuid.uuid4().hex,
            "requesttimestamp": datetime.now(UTC).strftime("%d/%m/%Y %I:%M:%S %p"),
        }

    def _renew(self) -> None:
        response = self.send(
            f"{self.token_url}?grant_type=client_credentials",
            {"authorization": self.authorization},
            30,
        )
        token_data = json.loads(response.content) if response.status < 400 else {}
        if "access_token" not in token_data:
            raise PermissionError(
                f"no access token was granted (HTTP status {response.status})"
            )
        self._token = token_data["access_token"]
        self._renew_at = time.time() + 0.9 * float(token_data.get("expires_in", 600))


def build_live_services(
    settings: Mapping[str, Any], send: Callable[..., HttpResponse] = http_get
) -> Services:
    """Build services that send live HTTP requests.

    ``settings`` has the sections ``portal``, ``stations``, ``geocoder`` and ``logos``; see the README. Each section
    may include ``limits``, which are passed to :class:`HttpTransport` as keyword arguments.
    """

    def build_transport(
        section: str, headers: Callable[[], Mapping[str, str]] = dict
    ) -> HttpTransport:
        return HttpTransport(
            **settings.get(section, {}).get("limits", {}), headers=headers, send=send
        )

    station_config = settings["stations"]
    logo_config = settings["logos"]
    credentials = StationCredentials(
        station_config["token_url"],
        station_config["authorization"],
        station_config["api_key"],
        send,
    )
    return Services(
        Endpoints(
            station_config["url"], settings["geocoder"]["url"], logo_config["url"]
        ),
        {
            "index_pages": build_transport("portal"),
            "price_files": build_transport("portal"),
            "station_responses": build_transport("stations", credentials),
            "geocode_responses": build_transport("geocoder"),
            "logo_searches": build_transport(
                "logos", partial(dict, Authorization=f"Bearer {logo_config['api_key']}")
            ),
            "logo_images": build_transport("logos"),
        },
        settings.get("instalments", 1),
    )


def build_replay_services(spark: SparkSession, data_dir: str) -> Services:
    """Build services that replay the fetch logs in ``data_dir``.

    Each request returns its latest successful response, or its latest failure if it never succeeded.
    """
    endpoints = Endpoints()

    def build_transport(
        table: str, url: Column, content_col: str, id_col: str | None = None
    ) -> ReplayTransport:
        log_df = read_table(spark, data_dir, table).withColumns(
            {"url": url, "content": F.col(content_col).cast("binary")}
        )
        if "fetched_at" not in log_df.columns:
            log_df = log_df.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
        if id_col:
            attempts_df = log_df.select(
                "url", "fetched_at", id_col, is_successful_fetch().alias("succeeded")
            )
            latest_df = latest_per_key(
                attempts_df, ["url"], ["succeeded", "fetched_at", id_col]
            )
            log_df = join_without_payload_shuffle(
                log_df, materialize(latest_df.select(id_col), "answers"), id_col
            )
        return ReplayTransport(log_df)

    log_specs = {
        "index_pages": (F.col("url"), "html", "page_id"),
        "price_files": (F.col("url"), "content"),
        "station_responses": (
            endpoints.station_request(F.col("area")),
            "body",
            "response_id",
        ),
        "geocode_responses": (
            endpoints.geocode_request(F.col("address")),
            "body",
            "lookup_id",
        ),
        "logo_searches": (endpoints.logo_request(F.col("brand")), "body"),
        "logo_images": (F.col("url"), "content"),
    }
    return Services(
        endpoints,
        {table: build_transport(table, *spec) for table, spec in log_specs.items()},
    )
