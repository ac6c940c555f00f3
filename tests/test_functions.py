"""Tests for column expressions, mostly using the Python standard library as the reference."""

import html
from datetime import date, datetime
from urllib.parse import quote, urlencode

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import documents, markup, numbers, text, times, urls
from tests import plain
from tests.support import make_df, collect_rows

hypothesis_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, function, values, data_type="string") -> list:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [
        row[0]
        for row in collect_rows(df.select(function(F.col("value")).alias("result")))
    ]


def assert_function_outputs(spark, function, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_anchor_hrefs(spark):
    # The nonstandard and malformed markup is synthetic.
    assert_function_outputs(
        spark,
        markup.anchor_hrefs,
        {
            """<A HREF="a"><a href='b'><a href=c><a\nhref = " d ">""": [
                "a",
                "b",
                "c",
                " d ",
            ],
            "<a href><a href=''><a href=><a name=x><a>": ["", "", ""],
            '<a title="x>y" href="a.csv"><a title=\'href="no"\' href=yes>': [
                "a.csv",
                "yes",
            ],
            '<a data-href="no"><a hreflang=en><link href="no"><area href="no"><abbr href="no">': [],
            '<!-- <a href="no"> --><a href="1"><!-- never closed <a href="no">': ["1"],
            '<script>"<a href=no> <!--"</script><a href=1><STYLE a=">"><a href=no></STYLE ><a href=2>': [
                "1",
                "2",
            ],
            '<img alt="<a href=no>"><p title="<!--"><a href=1>--> 3 < 4 <a href=2>': [
                "1",
                "2",
            ],
            "<p class=it's><a href=x/y/><a/href=z><a href=\"it's\"x=1>": [
                "x/y/",
                "z",
                "it's",
            ],
            '<a href="first" href="last"><a href="line\nbreak">': [
                "last",
                "line\nbreak",
            ],
            '<a href="$1\\2"><a href="cut': ["$1\\2"],
            "<p x=a='b><a href='c'>": ["c"],
            "": [],
            None: None,
        },
    )


def test_anchor_hrefs_parses_large_page_without_truncation(spark):
    page = (
        f'<a {"x=1 " * 50_000} href="{"y" * 200_000}"><!--{"-" * 200_000}-->'
        + "<a href=z>" * 20_000
    )
    assert evaluate(spark, markup.anchor_hrefs, [page]) == [plain.extract_hrefs(page)]


def test_decode_entities_follows_html_rules(spark):
    named_entities = [f"&{name}" for name in html.entities.html5]
    numeric_entities = [
        "&#46;",
        "&#x2E",
        "&#X0002e;x",
        "&#128512;",
        "&#150;",
        "&#129;",
        "&#0;",
        "&#xD800;",
        "&#x110000;",
        f"&#{10**30};",
    ]
    values = [
        *named_entities,
        *numeric_entities,
        "a&amp;amp;b",
        "&&",
        "&unknown;",
        "a&b=1&file=2",
        "&#;",
        "&",
    ]
    assert evaluate(spark, markup.decode_entities, values) == [
        html.unescape(value) for value in values
    ]
    assert evaluate(spark, markup.decode_entities, ["?a=1&copy=2&region=3"]) == [
        "?a=1&copy=2&region=3"
    ]


@hypothesis_settings
@given(st.lists(st.text(st.characters(codec="utf-8")), min_size=30))
def test_url_encoding_matches_urllib(spark, values):
    values = [*values, "a b+c*~_.-/%7E&=é"]
    assert evaluate(
        spark, lambda value: urls.url_with_segment("x/", value), values
    ) == [f"x/{quote(v, safe='')}" for v in values]
    query_urls = evaluate(
        spark,
        lambda value: urls.url_with_parameters("x", {"q": value, "f": F.lit("j")}),
        values,
    )
    assert query_urls == [f"x?{urlencode({'q': value, 'f': 'j'})}" for value in values]


@pytest.mark.parametrize(
    ("tokens", "kept"),
    [
        (plain.NARROW, ["m24.csv", "mar25.xlsx"]),
        (
            plain.WIDE,
            ["m24.csv", "mar25.xlsx", "jan24.csv", "feb2025.xlsx", "v24.1/dec19.csv"],
        ),
        ((), []),
    ],
)
def test_is_table_link_uses_literal_matching(spark, tokens, kept):
    links = ["m24.csv", "mar25.xlsx", "jan24.csv", "feb2025.xlsx", "v24.1/dec19.csv"]
    links += [
        "dec23.csv",
        "mar25.pdf",
        "mar25.CSV",
        "mar25.csv?dl=1",
        "m24.csv ",
        "m24xcsv",
        "",
    ]
    assert_function_outputs(
        spark,
        lambda url: urls.is_table_link(url, tokens),
        {link: link in kept for link in links},
    )


def test_asset_path(spark):
    assert_function_outputs(
        spark,
        lambda key: urls.asset_path(key, "./src"),
        {"A/B 100%": "./src/A/B 100%.jpg", None: None},
    )


def test_whitespace_and_case_normalization(spark):
    em_space_text = "a\N{EM SPACE}b"
    cases = {
        "  a\t\r\n b ": "a b",
        "a\N{NO-BREAK SPACE}b": "a b",
        em_space_text: em_space_text,
        " \t": None,
        "": None,
    }
    assert_function_outputs(spark, text.tidy, cases)
    assert_function_outputs(spark, text.fold, {"ÉNERVO  Bay": "énervo bay", None: None})


def test_number_and_boolean_parsing(spark):
    invalid_numbers = dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            " 1",
            "1\n",
            "1,5",
            "-",
            ".",
            "",
            None,
        ]
    )
    assert_function_outputs(
        spark,
        numbers.decimal_number,
        {"1.5": 1.5, "-.5": -0.5, "+2.": 2.0, "1e2": 100.0, **invalid_numbers},
    )
    assert_function_outputs(
        spark,
        numbers.whole_number,
        {"+7": 7, "007": 7, "1.0": None, "99999999999": None},
    )
    assert_function_outputs(
        spark, numbers.flag, {"TRUE": True, "false": False, "yes": None, "1": None}
    )


def test_parse_file_time(spark):
    invalid_timestamps = [
        "31/02/2024 1:00:00 PM",
        "7/03/2024 13:00:00 PM",
        "2024-02-30 00:00:00",
        "2024-03-07 24:00:00",
    ]
    assert_function_outputs(
        spark,
        times.parse_file_time,
        {
            "2024-03-07 15:04:05": datetime(2024, 3, 7, 15, 4, 5),
            "7/03/2024 3:04:05 PM": datetime(2024, 3, 7, 15, 4, 5),
            "12/12/2024 12:12:12 AM": datetime(2024, 12, 12, 0, 12, 12),
            "12/12/2024 12:12:12 PM": datetime(2024, 12, 12, 12, 12, 12),
            "6/10/2024 2:30:00 AM": datetime(2024, 10, 6, 2, 30),
            **dict.fromkeys(
                [
                    *invalid_timestamps,
                    "2024-03-07",
                    "7/03/2024 15:04:05",
                    "unknown",
                    None,
                ]
            ),
        },
    )


def test_ntz_timestamps_ignore_daylight_saving(spark):
    timestamps = [
        datetime(2024, 10, 6, 2, 30, 0, 1),
        datetime(2024, 4, 7, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    round_tripped = evaluate(
        spark,
        lambda ts: times.utc_timestamp_to_ntz(times.ntz_to_utc_timestamp(ts)),
        timestamps,
        "timestamp_ntz",
    )
    assert round_tripped == timestamps
    assert evaluate(spark, times.week_start, timestamps[:1], "timestamp_ntz") == [
        date(2024, 9, 30)
    ]


def test_hit_count_is_zero_unless_body_is_valid_json_array(spark):
    # The malformed bodies are synthetic.
    invalid_bodies = [
        "[1",
        "[1] junk",
        "[1]]",
        "[1],[2]",
        "['a']",
        '{"lat": 1}',
        '"[1]"',
        "null",
        "",
        None,
    ]
    cases = {' [{}, null, "x"] ': 3, "[]": 0, **dict.fromkeys(invalid_bodies, 0)}
    assert_function_outputs(
        spark, lambda body: documents.hit_count(documents.json_array(body)), cases
    )


def test_number_fields(spark):
    cases = {
        '[{"n": 1.5}]': 1.5,
        '[{"n": "-2"}]': -2.0,
        '[{"n": 1e-7}]': 1e-7,
        '[{"n": -33.123456789012345678}]': -33.123456789012345678,
    }
    null_cases = [
        '[{"n": true}]',
        '[{"n": "NaN"}]',
        '[{"n": 1e999}]',
        '[{"N": 1}]',
        '[{}, {"n": 1}]',
        "[5]",
        "[]",
    ]
    cases.update(dict.fromkeys(null_cases))
    assert_function_outputs(
        spark,
        lambda body: documents.number_field(
            documents.first_hit(documents.json_array(body)), "$.n"
        ),
        cases,
    )
