"""Tests for licence detection. The notices are synthetic, based on public licence text with fictional holders."""

import textwrap

from cartsift.llm.license_rules import RULES, SENTENCE_PATTERNS
from cartsift.llm.licenses import scan_licenses
from tests.llm.corpus import uses_python_udf, table
from tests.support import assert_rows_equal, make_df, physical_plan

COPYRIGHT_HEADER = (
    "Copyright (c) 2020 Example Inc. and others.\nAll rights reserved.\n\n"
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in it, subject to the following conditions:\n\n'
    "The above copyright notice and this permission notice shall be included in all copies of the Software.\n\n"
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:\n\n"
)
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. The name of Example Inc. may not be used to endorse or promote products derived from this software."
GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version."
)
ZLIB = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, subject "
    "to the following restrictions:\n\n1. The origin of this software must not be misrepresented."
)
BOOST = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software to "
    "use it:\n\nThe copyright notices in the Software and this entire statement must be included in all copies."
)
PROSE = "The weather stayed pleasant all week. "


def as_comment(text: str) -> str:
    wrapped = "\n\n".join(
        textwrap.fill(paragraph, 30) for paragraph in text.split("\n\n")
    )
    return textwrap.indent(wrapped, " * ", lambda line: True)


CASES = [
    (COPYRIGHT_HEADER + MIT, ["MIT"], "permissive"),
    (as_comment(COPYRIGHT_HEADER + MIT).upper(), ["MIT"], "permissive"),
    (MIT + "The Software shall be used for Good, not Evil.", ["JSON"], "restricted"),
    (
        as_comment(
            COPYRIGHT_HEADER
            + BSD
            + BSD_SOURCE_CLAUSE
            + BSD_BINARY_CLAUSE
            + BSD_ENDORSEMENT_CLAUSE
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (BSD + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], "unknown"),
    (BSD + BSD_SOURCE_CLAUSE + PROSE + BSD_BINARY_CLAUSE, [], "unknown"),
    (as_comment(GNU), ["LGPL-2.1-or-later"], "share_alike"),
    (as_comment(COPYRIGHT_HEADER + ZLIB), ["Zlib"], "permissive"),
    (BOOST, ["BSL-1.0"], "permissive"),
    ("      Apache License\n  Version 2.0, January 2004", ["Apache-2.0"], "permissive"),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007",
        ["LGPL-3.0"],
        "share_alike",
    ),
    ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991", ["GPL-2.0"], "share_alike"),
    (
        "The talk compares the Apache License 2.0 with the GNU General Public License version 3.",
        [],
        "none",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "share_alike",
    ),
    ("Distributed under GPLv2 or later", ["GPL-2.0-or-later"], "share_alike"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("Licensed under the Apache Licence, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "This Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "share_alike",
    ),
    (
        "home\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0",
        ["CC-BY-NC-SA-3.0"],
        "restricted",
    ),
    (
        "See creativecommons.org/licenses/by/4.0/ for details",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("This photo is in the public domain.", ["Public-Domain"], "public_domain"),
    (COPYRIGHT_HEADER, ["All-Rights-Reserved"], "proprietary"),
    (COPYRIGHT_HEADER + PROSE + MIT, ["All-Rights-Reserved", "MIT"], "proprietary"),
    ("This file isn't licensed under the MIT License.", [], "unknown"),
    ("Licensed under the Example Terms.", [], "unknown"),
    (
        "They studied at MIT under a kind professor and got a driving licence.",
        [],
        "none",
    ),
    (PROSE * 30_000 + "Released under the ISC license", ["ISC"], "permissive"),
    ("under " * 200_000, [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_license_notices_without_false_positives(spark):
    rows = [*enumerate(CASES), (0, CASES[0]), (None, CASES[0])]
    results = scan_licenses(
        table(spark, [(doc_id, case[0]) for doc_id, case in rows])
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.licenses, row.category) for row in results],
        [(doc_id, *case[1:]) for doc_id, case in rows],
    )
    assert all(row.license in (row.licenses or [None]) for row in results)
    assert {tuple(row.sentences) for row in results if row.doc_id == 0} == {
        ("copyright", "rights_reserved", "mit_permission", "mit_notice")
    }


def test_scan_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark, tmp_path):
    make_df(spark, [], "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    result_df = scan_licenses(spark.read.parquet(str(tmp_path / "docs")))
    assert not uses_python_udf(result_df) and "Exchange" not in physical_plan(result_df)
    assert result_df.collect() == []


def test_rules_reference_known_sentences_and_are_not_shadowed():
    for index, rule in enumerate(RULES):
        assert set(rule.sentences.split()) <= SENTENCE_PATTERNS.keys()
        assert not any(
            f" {earlier_rule.sentences} " in f" {rule.sentences} "
            for earlier_rule in RULES[:index]
        )
