"""Tests for licence detection. The copyright holders in these tests are fictional."""

import hashlib
import textwrap
from collections import Counter

import pytest

from revwatch.llm.corpus import read_corpus
from revwatch.llm.license_catalogue import catalogue_texts
from revwatch.llm.licenses import (
    canonical_form,
    build_license_catalogue,
    load_builtin_catalogue,
    run_license_scan,
    scan_licenses,
)
from tests.compare import create_df, get_query_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows

CATALOGUE_SCHEMA = "license string, text string"


def get_license_text(license_id: str) -> str:
    return next(text for name, text in catalogue_texts() if name == license_id)


@pytest.fixture(scope="module")
def catalogue(spark):
    return load_builtin_catalogue(spark).cache()


def test_canonical_form_stays_compatible_with_stored_digests(spark):
    expected = {
        " * Copyright (C) 2020 Ann Example\r\n * All rights reserved.\n * Use it.": "use it",
        "© Ann Example\n(c) 1999 Bo\nCopyright <year> <owner>\nx": "x",
        "the\ncopyright notice\n(c) You\n 2. See 2.0": "the copyright notice you see 2 0",
        "Sub-Licence & Copyright\nOwner, https://a": "sublicense and copyright holder http a",
        "Grüße, 世界!": "grüße 世界",
    }
    texts = create_df(spark, [(text,) for text in expected], "text string")
    assert dict(texts.select("text", canonical_form("text")).collect()) == expected


def test_matching_ignores_formatting_and_spelling_variants_but_not_wording(
    spark, catalogue
):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    commented = textwrap.indent(textwrap.fill(mit, 37), "// ").replace(
        "sublicense", "sub-licence"
    )
    bulleted = bsd.replace("\n1.", "\n*").replace("\n2.", "\nb)")
    texts = [
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ann Example\n{commented.upper()}",
        f"Copyright 2020 Bo\nAll rights reserved.\n{bulleted}",
        get_license_text("BSD-2-Clause"),
        mit.replace("free of charge", "for a fee"),
        f"import os\n\n{get_license_text('MPL-2.0')}\nprint()\n# SPDX-License-Identifier: MIT",
        "This is not released under the MIT License.",
    ]
    scanned = scan_licenses(documents(spark, list(enumerate(texts))), catalogue)
    assert [row[2:] for row in sorted(scanned.collect())] == [
        ("MIT", ["MIT"]),
        ("BSD-3-Clause", ["BSD-3-Clause"]),
        ("BSD-2-Clause", ["BSD-2-Clause"]),
        (None, []),
        (None, ["MIT", "MPL-2.0"]),
        (None, []),
    ]


def test_each_digest_maps_to_one_license(catalogue):
    assert catalogue.distinct().groupBy("digest").count().filter("count > 1").isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_scan_handles_edge_cases_in_documents_and_catalogue(spark):
    catalogue_rows = [
        ("B", "One!"),
        ("A", "ONE"),
        ("Empty", "..."),
        ("Null", None),
        (None, "two words"),
    ]
    rows = make_edge_case_rows()
    docs = documents(spark, rows, "digest", "license", "key", "pos")
    scanned = scan_licenses(
        docs,
        build_license_catalogue(create_df(spark, catalogue_rows, CATALOGUE_SCHEMA)),
    ).collect()
    assert Counter(
        (row.doc_id, row.license, *row.notices) for row in scanned
    ) == Counter(
        (doc_id, "A", "A") if text == "one" else (doc_id, None) for doc_id, text in rows
    )
    assert [row.digest for row in scanned if row.license] == [
        hashlib.sha256(b"one").hexdigest()
    ]


def test_empty_input(spark, catalogue):
    assert scan_licenses(documents(spark, []), catalogue).collect() == []


def test_detects_sample_notices_without_python_udfs(spark, sample_dir):
    texts = dict(
        read_corpus(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    notice = "Licensed under the Apache License, Version 2.0."
    expected = [
        (doc_id,)
        for doc_id, text in sorted(texts.items())
        if notice in text.split("\n")
    ]
    result = run_license_scan(spark, sample_dir)
    assert "Python" not in get_query_plan(result) and result.cache().count() == len(
        texts
    )
    actual = result.filter("array_contains(notices, 'Apache-2.0')").select("doc_id")
    assert expected and collect_sorted_rows(actual) == expected
