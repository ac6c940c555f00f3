"""Tests for WARC revisit resolution. All records, including the malformed ones, are synthetic."""

import random

from forecourt.llm.revisits import canonical_url, parse_warc_records, resolve_revisits
from forecourt.session import session_settings
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, at, make_df

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    record_type: str,
    record_id: str,
    url: str,
    offset_seconds: int,
    http_lines: list[str],
    body: bytes,
    *fields: str,
) -> bytes:
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    warc_headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    warc_headers += [
        f"warc-date: {at(seconds=offset_seconds).isoformat()}Z",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.1", *warc_headers, "", ""]).encode() + block + b"\r\n\r\n"
    )


def make_response_record(
    record_id: str,
    path: str,
    offset_seconds: int,
    *headers: str,
    status=200,
    body=None,
    fields=(),
) -> bytes:
    http_lines = [f"HTTP/1.1 {status} OK", *headers]
    body = record_id.encode() if body is None else body
    return make_warc_record(
        "response",
        record_id,
        f"http://a.example/{path}",
        offset_seconds,
        http_lines,
        body,
        *fields,
    )


def make_revisit_record(
    record_id: str,
    path: str,
    offset_seconds: int,
    *headers: str,
    fields=(NOT_MODIFIED,),
) -> bytes:
    http_lines = ["HTTP/1.1 304 Not Modified", *headers]
    return make_warc_record(
        "revisit",
        record_id,
        f"https://WWW.a.example:443/{path}#top",
        offset_seconds,
        http_lines,
        b"",
        *fields,
    )


def parse_and_resolve_revisits(spark, records: list[bytes | None]):
    return resolve_revisits(
        with_conflicting_columns(
            parse_warc_records(
                with_conflicting_columns(make_df(spark, "record binary", zip(records)))
            )
        )
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://User:pw@WWW.Example.COM.:80": "example.com/",
        " https://example.com/A/b?z=1&utm_source=x&&a=2#part?x ": "example.com/A/b?a=2&z=1",
        "http://example.com:8080?gclid=1": "example.com:8080/",
        "dns:example.com": None,
        "": None,
        None: None,
    }
    assert_same_rows(
        make_df(spark, "url string", zip(cases)).select("url", canonical_url("url")),
        cases.items(),
    )


def test_revisit_resolution_outcomes(spark):
    etag = 'ETag: "1"'
    last_modified = "Last-Modified: Fri, 01 Mar 2024 00:00:00 GMT"
    binary_body = b"\xff\r\n\r\n\x00" * 500_000
    records = [
        *(
            make_response_record("old", "p", 1, etag),
            make_response_record(
                "new", "p", 5, 'etag: "2"', last_modified, body=binary_body
            ),
        )
        * 2,
        make_response_record("missing", "p", 6, status=404),
        make_response_record("truncated", "p", 7, fields=["WARC-Truncated: length"]),
        make_response_record("cut off", "p", 8)[:-7],
        make_response_record("tie-b", "q", 1, 'ETag: W/"1"', body=b""),
        make_response_record("tie-a", "q", 1),
        make_revisit_record("same second", "p", 1, etag),
        *[make_revisit_record("before new", "p", 5, 'ETag: W/"1"')] * 2,
        make_revisit_record("by date", "p", 9, last_modified),
        make_revisit_record("stale tag", "p", 9, etag, last_modified),
        make_revisit_record(
            "elsewhere", "p", 9, fields=[NOT_MODIFIED, "WARC-Refers-To: <old>"]
        ),
        make_revisit_record(
            "by digest", "p", 9, fields=["WARC-Profile: x/identical-payload-digest"]
        ),
        make_revisit_record("bare", "q", 2),
        make_revisit_record("strong for weak", "q", 2, etag),
        make_revisit_record("unknown date", "q", 2, last_modified),
        make_revisit_record("undated", "q", 2).replace(
            b"warc-date: 2", b"warc-date: x"
        ),
        b"not a record \xff",
        b"",
        None,
    ]
    assert_same_rows(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "original_id", "validator", "outcome", "payload"
        ),
        [
            ("same second", None, None, "no_earlier_response", None),
            *[("before new", "old", "etag", "resolved", b"old")] * 2,
            ("by date", "new", "last-modified", "resolved", binary_body),
            ("stale tag", "new", "etag", "validator_mismatch", None),
            ("elsewhere", "new", None, "refers_elsewhere", None),
            ("by digest", "new", None, "other_profile", None),
            ("bare", "tie-b", None, "resolved", b""),
            ("strong for weak", "tie-b", "etag", "validator_mismatch", None),
            ("unknown date", "tie-b", None, "validator_mismatch", None),
            ("undated", None, None, "no_url_or_date", None),
        ],
    )


def test_merges_only_allowed_headers(spark):
    stored_headers = [
        "Content-Length: 1",
        "Content-Type: text/html",
        "Set-Cookie: a",
        "set-cookie: b",
        "Age: 1",
        "X-Hop: 1",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "SET-COOKIE: c",
        "Set-Cookie: d",
        "Connection: close, X-Hop",
        "X-Hop: 2",
    ]
    revisit_headers.append("Link: <a:b>;\r\n\tx")
    headers = (
        parse_and_resolve_revisits(
            spark,
            [
                make_response_record("r", "", 1, *stored_headers),
                make_revisit_record("v", "", 2, *revisit_headers),
            ],
        )
        .first()
        .headers
    )
    expected = [
        *stored_headers[:2],
        *stored_headers[4:],
        "SET-COOKIE: c",
        "Set-Cookie: d",
        "Link: <a:b>; x",
    ]
    assert [f"{name}: {value}" for name, value in headers] == expected


def test_resolves_revisits_for_skewed_url(spark, as_if_large):
    rng = random.Random(1)
    records = []
    latest_payloads = {}
    expected = []
    for second in range(3_000):
        path = rng.choice(["hot", "hot", "hot", f"p{rng.randrange(5)}"])
        if rng.random() < 0.004:
            records.append(make_response_record(f"r{second}", path, second))
            latest_payloads[path] = f"r{second}".encode()
        else:
            records.append(make_revisit_record(f"v{second}", path, second))
            expected.append((f"v{second}", latest_payloads.get(path)))
    rng.shuffle(records)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            parse_and_resolve_revisits(spark, records).select("record_id", "payload"),
            expected,
        )


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []).count() == 0
