import re

import pytest

from loanmart.llm.licence_catalog import LICENCE_NAMES, SENTENCE_PATTERNS, LicenceRule
from loanmart.llm.licences import with_licences
from loanmart.llm.queries import licence_scan
from loanmart.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)

# Opening excerpts of well-known licences, with a fictitious copyright holder.
BSD = """/* Copyright (c) 2001 Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. The name may not be used to endorse or promote products derived from
 *    this software without specific prior written permission.
"""
PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
RESERVED = "LicenseRef-All-Rights-Reserved"
LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": RESERVED,
}
CASES = [
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + ENDORSEMENT, ["BSD-3-Clause"], "permissive"),
    (ENDORSEMENT + BSD, ["BSD-2-Clause"], "permissive"),
    (PERMISSION + "Have fun. " + NOTICE, ["MIT"], "permissive"),
    (NOTICE + PERMISSION, [], None),
    (PERMISSION + "This licence ends on Mondays. " + NOTICE, [], None),
    ("This is not licensed under the MIT License.", [], None),
    ("She studied at MIT and has a driving licence.", [], None),
    (
        "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os",
        ["LGPL-2.1"],
        "share_alike",
    ),
    ("DISTRIBUTED UNDER THE GPLv2", ["GPL-2.0"], "share_alike"),
    (
        "It is subject to the Mozilla Public\n// License, v. 2.0.",
        ["MPL-2.0"],
        "share_alike",
    ),
    (
        "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 Licence",
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    (
        "All rights reserved. " + "Released under MIT. " * 2,
        ["MIT", RESERVED],
        "proprietary",
    ),
    ("no stop " * 100_000 + "\nReleased under the MIT License.", ["MIT"], "permissive"),
    ("Published under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Use is governed by BSD-3-Clause.", ["BSD-3-Clause"], "permissive"),
    ("Released\nunder MIT.", ["MIT"], "permissive"),
    (PERMISSION + "The cat sleeps under the table. " + NOTICE, ["MIT"], "permissive"),
    (PERMISSION + "Parts are released\nunder other rules. " + NOTICE, [], None),
    *((text, [], None) for text in [*EDGE_CASE_TEXTS, None]),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [case[0] for case in CASES]), "licences", "usage"
    )
    return {row.doc_id: row for row in with_licences(docs_df).collect()}


@pytest.mark.parametrize("place", range(len(CASES)))
def test_detects_licences_and_usage(scanned, place):
    assert (scanned[place].licences, scanned[place].usage) == CASES[place][1:]


def test_sentences_are_identified_in_order(scanned):
    assert scanned[0].licence_sentences[:3] == [
        "copyright",
        "rights-reserved",
        "bsd-preamble",
    ]
    assert scanned[5].licence_sentences == ["mit-permission", "unknown", "mit-notice"]


def test_all_sentence_patterns_match_regardless_of_line_wrapping(spark):
    examples = {
        "Never released under MIT.": "denial",
        PERMISSION.strip(): "mit-permission",
        NOTICE.strip(): "mit-notice",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee": "isc-permission",
        "Redistribution and use in source and binary forms": "bsd-preamble",
        "Redistributions of source code must retain it.": "bsd-source",
        "Redistributions in binary form must reproduce it.": "bsd-binary",
        "Not to endorse or promote products derived from this software without specific prior "
        "written permission.": "bsd-endorsement",
        "Free and unencumbered software released into the public domain.": "unencumbered",
        "Placed in the public domain.": "public-domain",
        "Without any warranty.": "no-warranty",
        "All rights reserved.": "rights-reserved",
        "© 2001": "copyright",
    }
    for grant in (
        "Put under",
        "Subject to",
        "Governed by",
        "SPDX-License-Identifier:",
        "Licence:",
    ):
        examples |= {f"{grant} {name}.": f"grant:{name}" for name in LICENCE_NAMES}
    assert set(examples.values()) == set(SENTENCE_PATTERNS)
    separators = (" ", "\n", "\r\n * ")
    expected = {
        text.replace(" ", sep): [name]
        for text, name in examples.items()
        for sep in separators
    }
    # A colon at the end of a line ends the sentence.
    expected = {
        text: names for text, names in expected.items() if not re.search(":\r?\n", text)
    }
    actual = with_licences(make_documents_df(spark, expected)).collect()
    assert {row.text: row.licence_sentences for row in actual} == expected


def test_supports_custom_catalog(spark):
    docs_df = make_documents_df(
        spark, ["Use it freely! Buy me a tea.", "Buy me a tea. Use it freely!"]
    )
    rules = [LicenceRule("Teaware", "permissive", ("free", "tea"))]
    licences_df = with_licences(
        docs_df, {"free": "use it freely", "tea": "a tea"}, rules, ["free", "tea"]
    )
    assert sorted(licences_df.select("doc_id", "licences").collect()) == [
        (0, ["Teaware"]),
        (1, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_licences(make_documents_df(spark, [])).collect() == []


def test_licence_scan_finds_declared_licences_without_python_udfs_or_shuffle(
    spark, medium_tables
):
    licences_df = licence_scan(spark, medium_tables)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(licences_df))
    for row in licences_df.join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    ).collect():
        assert set(row.licences) == {
            name for line, name in LINES.items() if line in row.text
        }
