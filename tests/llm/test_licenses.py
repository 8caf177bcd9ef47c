import pytest
from pyspark.sql import functions as F

from jobtide.llm.license_rules import SENTENCE_PATTERNS
from jobtide.llm.licenses import scan_licenses
from jobtide.llm.queries import Corpus, document_licenses
from tests.llm.support import DOCUMENT_SCHEMA, make_documents_df, uses_python
from tests.support.frames import physical_plan

# The notices use the published license text with fictional copyright holders.
BSD_PREAMBLE = """\
 * Copyright (c) 2019 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software.\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "menu | about\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0\nmore": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Distributed under the GNU GPL v. 2 only.": (["GPL-2.0"], "copyleft"),
    "It is licensed under the GNU General Public License (GPL).": (["GPL"], "copyleft"),
    "Licensed under the GNU Lesser General Public License, version 3.": (
        ["LGPL"],
        "weak_copyleft",
    ),
    "# SPDX-License-Identifier: MPL-2.0": (["MPL-2.0"], "weak_copyleft"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Available under a Creative Commons Attribution-ShareAlike 3.0 license": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under the MIT License or the GPLv3, at your option.": (
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    "Released under the MIT License.\nText.\nReleased under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "© 2021 Example Org. All rights reserved.": (
        ["all-rights-reserved"],
        "proprietary",
    ),
    BSD_PREAMBLE
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_PREAMBLE + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_PREAMBLE + BSD_BINARY + BSD_SOURCE: (["all-rights-reserved"], "proprietary"),
    MIT_PERMISSION + MIT_NOTICE + WARRANTY_DISCLAIMER: (["MIT"], "permissive"),
    MIT_PERMISSION + WARRANTY_DISCLAIMER: (["MIT-0"], "permissive"),
    "This file is not licensed under the MIT License.": ([], "unknown"),
    "They compared the MIT License with others.": ([], "unknown"),
    "You may modify it under the terms of the GNU GPL v3.": (["GPL-3.0"], "copyleft"),
    "This work is governed by CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "This file is subject to the terms\n * of the MPL 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "The town is governed by a council, which provided the hall.": ([], "none"),
    "Er kam mit dem Zug.": ([], "none"),
    "word " * 300_000 + "\nLicensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    "": ([], "none"),
    None: ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(make_documents_df(spark, CASES)).collect()
    }


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    text = list(CASES)[number]
    assert (scanned[text].licenses, scanned[text].license_category) == CASES[text]


def test_sentence_ids_follow_document_order(scanned):
    expected = [
        "copyright",
        "rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
    ]
    assert scanned[BSD_PREAMBLE + BSD_SOURCE + BSD_BINARY].sentence_ids == expected
    assert scanned["This file is not licensed under the MIT License."].sentence_ids == [
        "denied"
    ]


def test_each_pattern_matches_in_isolation_with_any_word_separator(spark):
    verbs = (
        "licensed",
        "released",
        "distributed",
        "available",
        "published",
        "provided",
        "offered",
        "shared",
    )
    grant_prefixes = [
        f"{verb} under" for verb in (*verbs, "modify it", "licenses this file to you")
    ]
    grant_prefixes += [
        "subject to the terms of",
        "governed by",
        "spdx license identifier",
        "license",
    ]
    dedications = ("released into", "dedicated to", "placed in", "placed into")
    examples = {
        name: [pattern]
        for name, pattern in SENTENCE_PATTERNS.items()
        if not name.startswith("grant:")
    } | {
        "grant:MIT": [f"{prefix} mit" for prefix in grant_prefixes],
        "copyright": ["copyright 1999", "copyright c 2020", "© 2020"],
        "isc-permission": [
            "permission to use copy modify and or distribute this software for any purpose"
        ],
        "public-domain": [
            f"{dedication} the public domain" for dedication in dedications
        ],
        "as-is": ["provided as is", "distributed on an as is basis"],
    }
    separators = (" ", "\n * ", "-", "_")
    expected = {
        text.replace(" ", sep): name
        for name, texts in examples.items()
        for text in texts
        for sep in separators
    }
    rows = scan_licenses(make_documents_df(spark, expected)).collect()
    assert [
        row.text for row in rows if expected[row.text] not in row.sentence_ids
    ] == []


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    df = spark.createDataFrame([(None, "All rights reserved.")] * 2, DOCUMENT_SCHEMA)
    result_df = scan_licenses(
        df.withColumns(
            {"licenses": F.lit(1), "sentence_ids": F.lit("x"), "note": F.lit("kept")}
        )
    )
    assert [(row.doc_id, row.licenses, row.note) for row in result_df.collect()] == [
        (None, ["all-rights-reserved"], "kept")
    ] * 2
    assert scan_licenses(df.limit(0)).collect() == []


def test_detects_sample_licenses_without_python_udfs_or_shuffle(spark, sample_data):
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    result_df = document_licenses(spark, sample_data)
    actual = {
        (row.doc_id, name)
        for row in result_df.collect()
        for name in row.licenses
        if name in notices.values()
    }
    documents = Corpus(spark, sample_data)["documents"].collect()
    assert actual == {
        (row.doc_id, name)
        for row in documents
        for notice, name in notices.items()
        if notice in row.text
    }
    assert (
        actual
        and not uses_python(result_df)
        and "Exchange" not in physical_plan(result_df)
    )
