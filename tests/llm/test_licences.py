"""Tests for licence detection. The copyright holders and the custom licence are fictional."""

from __future__ import annotations

import hashlib
import textwrap

from tapehouse.llm.jobs import run_licence_scan
from tapehouse.llm.licence_texts import LICENCE_TEXTS, read_licences
from tapehouse.llm.licences import scan_licences
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, random_text


def test_matches_variants_but_not_modified_terms(any_session):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    rewrapped_mit = "\r\n".join(f" * {line}" for line in textwrap.wrap(mit, 47))
    bsd_variant = bsd.replace("COPYRIGHT HOLDER OR", "Copyright Owner or").replace(
        "\n2.", "\n\n(b)"
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2021 A. Person\n{mit}": (["MIT"], True),
        rewrapped_mit.upper()
        .replace("SUBLICENSE", "sub-licence")
        .replace('"', "”"): (["MIT"], True),
        f"© 1999 Someone\n{bsd_variant}": (["BSD-3-Clause"], True),
        LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"): (["Apache-2.0"], True),
        f"{random_text(1, 100_000)}\n \n{mit}\nmore": (["MIT"], False),
        "intro\nLICENCED under cc-by-sa 4.0\nReleased under GPLv3": (
            ["CC-BY-SA-4.0", "GPL-3.0"],
            False,
        ),
        "Licensed under the GNU General Public License, version\n2.": (
            ["GPL-2.0"],
            True,
        ),
        mit.replace("free of charge", "for a fee"): ([], False),
        "This is not released under the MIT License.": ([], False),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], False)),
    }
    results = (
        scan_licences(make_documents_df(any_session, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licences, row.is_licence) for row in results] == list(cases.values())


def test_identifies_each_licence_in_comment_with_ampersands(spark):
    def format_as_comment(text: str) -> str:
        lines = [
            "Copyright (C) 2020 Someone",
            "",
            *textwrap.wrap(text.replace(" and ", " & "), 60),
        ]
        return "\n".join(f"// {line}" for line in lines)

    result_df = scan_licences(
        make_documents_df(
            spark, enumerate(map(format_as_comment, LICENCE_TEXTS.values()))
        )
    )
    results = [
        (row.licences, row.is_licence) for row in result_df.orderBy("doc_id").collect()
    ]
    assert results == [([name], True) for name in LICENCE_TEXTS]


def test_matches_licences_regardless_of_line_wrapping(spark):
    cases = [
        (name, textwrap.fill(text, width, break_long_words=False))
        for name, text in LICENCE_TEXTS.items()
        for width in range(10, 130)
    ]
    result_df = scan_licences(
        make_documents_df(spark, enumerate(text for _, text in cases))
    )
    rows = result_df.orderBy("doc_id").collect()
    unmatched_cases = [
        case
        for case, row in zip(cases, rows, strict=True)
        if case[0] not in row.licences
    ]
    assert not unmatched_cases and all(row.is_licence for row in rows)


def test_identifies_gnu_header_by_family_and_version(spark):
    header = """# Copyright 2004 Someone
#
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either version
# 2.1 of the License, or (at your option) any later version.
#
print("hello")
"""
    texts = [
        header,
        header.replace("2.1", "3").replace("Lesser", ""),
        header.replace("2.1", "9"),
    ]
    results = (
        scan_licences(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in results] == [["LGPL-2.1"], ["GPL-3.0"], []]


def test_detects_licence_after_all_rights_reserved_line(spark):
    text = (
        f"Copyright 2001 Someone\nAll rights reserved.\n{LICENCE_TEXTS['BSD-2-Clause']}"
    )
    (row,) = scan_licences(make_documents_df(spark, [(1, text)])).collect()
    assert row.is_licence and "BSD-2-Clause" in row.licences


def test_custom_catalogue_with_duplicate_and_null_ids(spark, tmp_path):
    custom_licences = {
        "Tea-1.0": "Use it, and buy me tea.",
        "Tea": "use it and buy me tea",
        "No": "-",
    }
    for name, text in custom_licences.items():
        (tmp_path / f"{name}.txt").write_text(text)
    rows = [(1, "USE IT - and buy me\ntea!")] * 2 + [(None, "")]
    result_df = scan_licences(
        make_documents_df(spark, rows), read_licences(spark, str(tmp_path))
    )
    assert list(map(tuple, result_df.orderBy("doc_id").collect())) == [
        (None, hashlib.sha256().hexdigest(), [], False),
        (1, hashlib.sha256(b"useitandbuymetea").hexdigest(), ["Tea", "Tea-1.0"], True),
    ]


def test_empty_table(spark):
    assert scan_licences(make_documents_df(spark, [])).collect() == []


def test_job_finds_every_notice_in_the_sample(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    has_notice_sql = r"text RLIKE '(?m)^(All rights reserved|(Released|(This work is l|L)icensed) under)'"
    scanned_df = run_licence_scan(spark, sample_dir).join(docs_df, "doc_id")
    results = (
        scanned_df.selectExpr(has_notice_sql, "licences != ''").distinct().collect()
    )
    assert sorted(map(tuple, results)) == [(False, False), (True, True)]
