"""Test that notices are detected anywhere in a file and license files apply to their subtree."""

import pyarrow as pa

from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, make_prose
from tests.support import sorted_rows
from tillroll.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillroll.llm.licenses import UNRECOGNISED, scan_licenses

# The files and the names in their notices are fictional test data.
APACHE_HEADER = """# Copyright 2021 Example Ltd.
# All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this software except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os"""
GPL_HEADER = """/* Widget is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version. */"""


def make_files_df(spark, rows: list[tuple]):
    columns = ["doc_id", "path", "text", *CONFLICTING_COLUMNS]
    return spark.createDataFrame(
        pa.table([*zip(*rows), *[[0] * len(rows)] * len(CONFLICTING_COLUMNS)], columns)
    )


def test_detects_license_for_every_template(spark):
    rows = [
        (n, f"a/{n}.txt", f"{make_prose(n, 30)}\n{text}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = (
        scan_licenses(make_files_df(spark, rows))
        .orderBy("doc_id")
        .select("license", "similarity")
    )
    assert result_df.collect() == [(license, 1) for license, _ in TEMPLATES]


def test_separates_primary_license_from_bundled_licenses(spark):
    bundled_notices = (
        "SPDX-License-Identifier: GPL-3.0",
        "The MIT License",
        "SPDX-License-Identifier: MIT",
    )
    text = f"\n\n{make_prose('bundled', 12)}\n\n".join(
        [APACHE_HEADER, *bundled_notices]
    )
    rows = [
        (1, "a/LICENSE", text),
        (2, "a/x.c", ""),
        (3, "a/y.c", GPL_HEADER),
        (4, "b/x.c", ""),
    ]
    result_df = (
        scan_licenses(make_files_df(spark, rows))
        .orderBy("doc_id")
        .select("license", "other_licenses")
    )
    apache_with_bundled = ("Apache-2.0", ["GPL-3.0", "MIT"])
    assert result_df.collect() == [
        apache_with_bundled,
        apache_with_bundled,
        ("GPL-2.0", []),
        (None, None),
    ]


def test_detects_license_after_all_rights_reserved_notice(spark):
    template = max(
        (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    license_text = template.replace("This software", "\n\nThis software").replace(
        "holder", "owner"
    )
    result_df = scan_licenses(
        make_files_df(
            spark, [(1, "a/LICENSE", f"All rights reserved.\n\n{license_text}")]
        )
    )
    assert sorted_rows(result_df.select("license", "other_licenses")) == sorted_rows(
        [("BSD-3-Clause", [])]
    )


def test_inline_notice_takes_precedence_over_nearest_license_file(spark):
    expected = [
        ("a/LICENSE", "MIT License\n\nCopyright (c) Somebody", "MIT", "own"),
        ("a/LICENSE.old.txt", None, "MIT", "a/LICENSE"),
        (
            "a/src/license.py",
            "The license of the MIT museum shop ran out.",
            "MIT",
            "a/LICENSE",
        ),
        ("a/src/tool.py", APACHE_HEADER, "Apache-2.0", "own"),
        (
            "a/src/long.txt",
            EDGE_CASE_TEXTS[-1] + "\nAll rights reserved.",
            ALL_RIGHTS_RESERVED,
            "own",
        ),
        ("a/vendor/COPYING", GPL_HEADER, "GPL-2.0", "own"),
        ("a/vendor//deep/er/x.c", "", "GPL-2.0", "a/vendor/COPYING"),
        ("a/vendored/x.c", EDGE_CASE_TEXTS[-3], "MIT", "a/LICENSE"),
        ("a/secret/licence.md", "Ask us first.", UNRECOGNISED, "own"),
        ("a/secret/x.c", "", UNRECOGNISED, "a/secret/licence.md"),
        ("b/LICENSE-ISC", "The ISC License", "ISC", "own"),
        ("b/LICENSE-MIT", "The MIT License", "MIT", "own"),
        ("b/x.c", "", "ISC", "b/LICENSE-ISC"),
        ("b/x.c", "", "ISC", "b/LICENSE-ISC"),
        ("c/x.c", EDGE_CASE_TEXTS[-2], None, None),
        ("", "", None, None),
        (None, "", None, None),
        (None, "SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "own"),
    ]
    rows = [(len(path) if path else None, path, text) for path, text, *_ in expected]
    result_df = scan_licenses(make_files_df(spark, rows))
    result_df = result_df.selectExpr(
        "path", "license", "if(origin = 'own', origin, license_path)"
    )
    assert sorted_rows(result_df) == sorted_rows(
        (path, license, source) for path, _, license, source in expected
    )
