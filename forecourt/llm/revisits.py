"""Resolve "not modified" revisit records in web archives (WARC, ISO 28500) to their original content.

A crawler stores no body for a "304 Not Modified" response. The content is the body of the latest prior full
response for that URL, with that response's headers updated from the 304 as RFC 9111 specifies for caches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.skew import skew_aware_join
from forecourt.workspace import materialize

# Headers that a 304 must not update: those describing the stored body, followed by hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(utm_\w+|fbclid|gclid|msclkid|jsessionid|phpsessid)(=|$)"
)
_HOST_PATTERN = r"(?:[^/?#]*@)?(?:www\.)?([^/?#\s]+?)\.?(?::(?:80|443)?)?"
_URL_PATTERN = (
    rf"(?is)^\s*https?://{_HOST_PATTERN}(/[^?#]*?)?(?:\?([^#]*?))?(?:#.*|\s*)$"
)
_HEADER_TERMINATOR = "\r\n\r\n"


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL into a join key for captures of the same resource, or null if it is not HTTP or HTTPS.

    Strips the scheme, user info, ``www.``, default port, fragment and tracking parameters. Lowercases the host and
    sorts the remaining parameters. The path is unchanged.
    """
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    key = F.concat(
        F.nullif(F.lower(host), F.lit("")),
        F.lit("/"),
        F.substr(path, F.lit(2)),
        F.lit("?"),
        F.array_join(F.sort_array(parameters), "&"),
    )
    return F.regexp_replace(key, r"\?$", "")


def parse_warc_records(records: DataFrame) -> DataFrame:
    """Parse ``records (record)``, where each row holds the uncompressed bytes of one WARC record.

    Missing or malformed fields are null. Other columns are ignored.

    Returns:
        ``record_hash``, ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``refers_to``,
        ``is_truncated``, ``status``, ``headers`` (the HTTP ``name`` and ``value`` pairs in order) and ``payload``.
    """

    def extract_header_block(col_name: str) -> Column:
        return F.substring_index(F.col(col_name).cast("string"), _HEADER_TERMINATOR, 1)

    def body_offset(header_col: str) -> Column:
        return F.octet_length(header_col) + len(_HEADER_TERMINATOR) + 1

    def warc_field(name: str) -> Column:
        values = F.regexp_extract_all(
            "warc_head", F.lit(rf"(?im)\n{name}:\h*<?(\S.*?)>?\h*$")
        )
        return F.get(values, 0)

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.substr(line, F.instr(line, ":") + 1)
        return F.struct(
            F.trim(name).alias("name"), F.btrim(value, F.lit(" \t")).alias("value")
        )

    parts = (
        records.select(F.col("record").cast("binary"))
        .withColumn("warc_head", extract_header_block("record"))
        .withColumn("length", warc_field("Content-Length").try_cast("int"))
        .withColumn("block", F.substr("record", body_offset("warc_head"), "length"))
        .withColumn("http_head", extract_header_block("block"))
    )
    unfolded_headers = F.regexp_replace(
        F.make_valid_utf8("http_head"), r"\r\n[ \t]+", " "
    )
    return parts.select(
        F.md5("record").alias("record_hash"),
        warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(warc_field("WARC-Type")).alias("warc_type"),
        warc_field("WARC-Target-URI").alias("target_uri"),
        warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        warc_field("WARC-Profile").alias("profile"),
        warc_field("WARC-Refers-To").alias("refers_to"),
        (
            warc_field("WARC-Truncated").isNotNull()
            | (F.octet_length("block") < F.col("length"))
        ).alias("is_truncated"),
        F.regexp_extract("http_head", r"^HTTP/[\d.]+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(
            F.regexp_extract_all(unfolded_headers, F.lit(r"\n([^:\r\n]+:[^\r\n]*)")),
            parse_header,
        ).alias("headers"),
        F.substr("block", body_offset("http_head")).alias("payload"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve each revisit record in ``captures``, from :func:`parse_warc_records`, to its original content.

    The original is the latest complete, strictly earlier response with status 200 and the same :func:`canonical_url`.
    Timestamp ties go to the greatest record id. Duplicate revisits each produce a row; duplicate responses are
    deduplicated. Other columns are ignored.

    Returns:
        ``record_id``, ``target_uri``, ``url_key``, ``warc_date``, ``original_id``, ``original_date``, the
        ``validator`` that was compared (``etag``, ``last-modified`` or null) and the ``outcome``. The merged
        ``headers`` and the ``payload`` are populated only when the outcome is ``resolved``. The other outcomes are
        ``other_profile``, ``no_url_or_date``, ``no_earlier_response``, ``refers_elsewhere`` and
        ``validator_mismatch``.
    """
    is_full_response = "warc_type = 'response' AND status = 200 AND NOT is_truncated"
    metadata = captures.select(
        *(
            "record_hash",
            "record_id",
            "warc_type",
            "target_uri",
            "warc_date",
            "profile",
            "refers_to",
            "headers",
        ),
        canonical_url("target_uri").alias("url_key"),
        F.expr(f"({is_full_response}) IS TRUE").alias("is_full"),
    )
    events = materialize(metadata, "captures").filter(
        "is_full OR warc_type = 'revisit'"
    )
    revisits = _join_latest_prior_response(events)
    revisits = revisits.withColumn(
        "check", _compare_validators(F.col("headers"), F.col("original.headers"))
    )
    outcome = F.expr(
        """CASE WHEN (profile LIKE '%/server-not-modified') IS NOT TRUE THEN 'other_profile'
                WHEN url_key IS NULL OR warc_date IS NULL THEN 'no_url_or_date'
                WHEN original IS NULL THEN 'no_earlier_response'
                WHEN refers_to != original.record_id THEN 'refers_elsewhere'
                WHEN NOT check.agrees THEN 'validator_mismatch'
                ELSE 'resolved' END"""
    )
    classified = revisits.select(
        *("record_id", "target_uri", "url_key", "warc_date"),
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        "check.validator",
        outcome.alias("outcome"),
        F.when(
            outcome == "resolved",
            _merge_headers(F.col("original.headers"), F.col("headers")),
        ).alias("headers"),
        F.when(outcome == "resolved", F.col("original.record_hash")).alias(
            "record_hash"
        ),
    )
    # Join payloads last so they skip the sort above and are shuffled only once.
    payloads = (
        captures.filter("warc_type = 'response'")
        .select("record_hash", "payload")
        .dropDuplicates(["record_hash"])
    )
    classified = materialize(classified, "revisits")
    resolved = skew_aware_join(
        classified.filter("record_hash IS NOT NULL"), payloads, "record_hash"
    )
    return resolved.unionByName(
        classified.filter("record_hash IS NULL"), allowMissingColumns=True
    ).drop("record_hash")


def _join_latest_prior_response(events: DataFrame) -> DataFrame:
    """As-of join each revisit in ``events`` to its ``original`` response, or null if there is none.

    Range partitioning by URL and time gives evenly sized partitions even when URLs are skewed. Each partition is
    scanned independently, with the last response from the preceding partitions carried forward.
    """
    sort_cols = ["warc_date", "is_full", "record_id", "record_hash"]
    partitioned = materialize(
        events.repartitionByRange("url_key", *sort_cols).withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    )
    is_original = F.expr("is_full AND url_key IS NOT NULL AND warc_date IS NOT NULL")
    response = F.when(
        is_original, F.struct("warc_date", "record_id", "record_hash", "headers")
    )

    # Only a partition's first URL can have events in earlier partitions, so these tables have at most one row per
    # partition.
    first_urls = (
        partitioned.groupBy("slice")
        .agg(F.min("url_key").alias("url_key"))
        .select("url_key")
    )
    per_partition = partitioned.join(
        F.broadcast(first_urls), "url_key", "left_semi"
    ).groupBy("url_key", "slice")
    prior_partitions = (
        Window.partitionBy("url_key")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = per_partition.agg(F.max(response).alias("last")).select(
        "url_key",
        "slice",
        F.last("last", ignorenulls=True).over(prior_partitions).alias("carried"),
    )

    running_window = (
        Window.partitionBy("url_key", "slice")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    revisits = partitioned.withColumn(
        "original", F.last(response, ignorenulls=True).over(running_window)
    ).filter("NOT is_full")
    joined = revisits.join(
        F.broadcast(carryover.filter("carried IS NOT NULL")),
        ["url_key", "slice"],
        "left",
    )
    return joined.withColumn("original", F.coalesce("original", "carried"))


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _compare_validators(new_headers: Column, stored_headers: Column) -> Column:
    """Compare the best validator present in both header lists, returning a ``(validator, agrees)`` struct.

    A strong ETag must match the stored one exactly; a weak ETag matches either form. A revisit without validators
    passes, but one that has only validators missing from the response is treated as a different version.
    """
    new_etag, stored_etag, new_date, stored_date = (
        F.get(_header_values(headers, name), 0)
        for name in ("etag", "last-modified")
        for headers in (new_headers, stored_headers)
    )

    def build_result(validator: str | None, is_match: Column) -> Column:
        return F.struct(
            F.lit(validator).cast("string").alias("validator"), is_match.alias("agrees")
        )

    etag_matches = (new_etag == stored_etag) | (
        new_etag == F.concat(F.lit("W/"), stored_etag)
    )
    return (
        F.when(etag_matches.isNotNull(), build_result("etag", etag_matches))
        .when(
            (new_date == stored_date).isNotNull(),
            build_result("last-modified", new_date == stored_date),
        )
        .otherwise(build_result(None, new_etag.isNull() & new_date.isNull()))
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the new headers that a 304 may update."""
    new_headers = F.coalesce(new_headers, F.array())
    hop_by_hop_names = F.split(
        F.lower(F.array_join(_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(*PROTECTED_HEADERS) & ~F.array_contains(
            hop_by_hop_names, name
        )

    def merge(updates: Column) -> Column:
        names = F.transform(updates["name"], lambda name: F.lower(name))
        return F.concat(
            F.filter(
                stored_headers,
                lambda header: ~F.array_contains(names, F.lower(header["name"])),
            ),
            updates,
        )

    return F.transform(F.array(F.filter(new_headers, is_updatable)), merge)[0]
