"""Tests for licence detection. The copyright holders and the custom licence used here are fictional."""

import textwrap

from forecourt.llm import jobs
from forecourt.llm.licence_texts import FULL_TEXTS
from forecourt.llm.licences import (
    load_builtin_licence_texts,
    canonical_text,
    build_licence_catalogue,
    read_licence_texts,
    scan_licences,
)
from tests.llm.support import make_documents, random_words, text
from tests.support import assert_same_rows, make_df, read_rows


def select_licence_results(scanned_df):
    return scanned_df.selectExpr(
        "doc_id", "digest IS NOT NULL", "is_licence", "array_join(licences, ' ')"
    )


def test_canonical_form(spark):
    cases = {
        "The LICENCE,  whilst sub-\nlicenced & Authorised": "thelicensewhilesublicensedandauthorized",
        " * Copyright (C) 2020 Ann\r\n * All rights reserved.\r\nÉ": "é",
        "© Bo\n(c) 1999 Cy\nCopyright [yyyy] [name]\nkept": "kept",
        "copyright\nowners be liable\ncopyright notice stays": "copyrightholdersbeliablecopyrightnoticestays",
        "1. one\n(c) two\n2.0 three": "onetwo20three",
        "": "",
        None: None,
    }
    assert_same_rows(
        make_df(spark, "text string", zip(cases)).select(
            "text", canonical_text("text")
        ),
        cases.items(),
    )


def test_matches_reformatted_licence_texts_but_not_modified_terms(spark):
    rows, expected = [], []
    for i, (licence, full_text) in enumerate(FULL_TEXTS.items()):
        lines = textwrap.wrap(
            full_text.replace("icense", "icence").replace('"', "”"),
            61,
            replace_whitespace=False,
        )
        comment_block = textwrap.indent(
            "\n".join([*lines, "", "Copyright 2021 Ann Example"]), " // "
        ).swapcase()
        rows += [
            (i, comment_block),
            (-1 - i, full_text.strip() + " Not for military use."),
        ]
        expected += [(i, True, True, licence), (-1 - i, True, False, "")]
    assert_same_rows(
        select_licence_results(scan_licences(make_documents(spark, rows))), expected
    )


def test_licence_digests_are_unique(spark):
    catalogue_df = build_licence_catalogue(load_builtin_licence_texts(spark))
    assert (
        catalogue_df.count() == catalogue_df.select("digest").distinct().count() > 500
    )


def test_detects_licence_notices_in_sample_data(spark, data_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }

    def get_expected_licences(doc_text: str) -> str | None:
        lines = {text(line.lower().split()) for line in doc_text.split("\n")}
        return (
            " AND ".join(
                licence
                for notice, licence in notices.items()
                if notice.lower() in lines
            )
            or None
        )

    expected = [
        (doc["doc_id"], get_expected_licences(doc["text"]))
        for doc in read_rows(data_dir, "documents")
    ]
    assert_same_rows(
        jobs.document_licences(spark, data_dir).select("doc_id", "licences"), expected
    )


def test_handles_edge_cases(spark, as_if_large):
    dual_licensed = (
        text(random_words(1, 200_000))
        + "\n# SPDX-License-Identifier: MIT\nlicence: GPLv3\nlicense: mit"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "© Ann\n---"),
        (4, dual_licensed),
        (4, dual_licensed),
        (None, "Not licensed under the MIT License."),
    ]
    assert_same_rows(
        select_licence_results(scan_licences(make_documents(spark, rows))),
        [(doc_id, False, False, "") for doc_id in (1, 2, 3)]
        + [(4, True, False, "GPL-3.0-only MIT"), (None, True, False, "")],
    )


def test_loads_custom_catalogue_from_folder(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Use this programme\nfor good.")
    (tmp_path / "Blank.txt").write_text("...")
    catalogue_df = build_licence_catalogue(read_licence_texts(spark, str(tmp_path)))
    scanned_df = scan_licences(
        make_documents(spark, [(1, "USE THIS PROGRAM FOR GOOD"), (2, "!")]),
        catalogue_df,
    )
    assert_same_rows(
        select_licence_results(scanned_df),
        [(1, True, True, "House-1.0"), (2, False, False, "")],
    )
