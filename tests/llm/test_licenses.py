"""Tests for license detection on a synthetic file tree, with hand-computed expected results."""

from __future__ import annotations

import math
import random
import re
from unittest import mock

import pytest
from pyspark.sql.functions import split, xxhash64

from macrofolio.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from macrofolio.llm.licenses import UNRECOGNIZED, scan_licenses
from macrofolio.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, plan_of

LICENSE_TEXTS = dict(TEMPLATES)
COPYRIGHT_NOTICE = "Copyright (c) 2020 Nobody In Particular. All rights reserved.\n\n"
GPL_HEADER = """# Frobnicator
# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU General Public
# License as published by the Free Software Foundation; either
# version 2 of the License, or (at your option) any later version.
import os
"""
NOTICES = {
    "Released under the MIT License.": "MIT",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under LGPLv2.1": "LGPL-2.1",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Creative Commons Attribution-ShareAlike 3.0 License": "CC-BY-SA-3.0",
    GPL_HEADER: "GPL-2.0",
    COPYRIGHT_NOTICE: ALL_RIGHTS_RESERVED,
    COPYRIGHT_NOTICE + LICENSE_TEXTS["BSD-2-Clause"]: "BSD-2-Clause",
    "They took their driving licence test near MIT last year.": None,
    "Ask for permission before you feed the apache trout.": None,
}


def make_files_df(spark, rows):
    return create_literal_df(spark, rows, "path string, text string")


def test_detects_notices_anywhere_and_ignores_incidental_mentions(spark):
    cases = {
        f"{generate_text(1, 40)}\n{notice}\n{generate_text(2, 40)}": name
        for notice, name in NOTICES.items()
    }
    cases |= dict.fromkeys(EDGE_CASE_TEXTS)
    cases[generate_text(3, 60_000) + ". Released under the ISC licence"] = "ISC"
    scanned = scan_licenses(
        make_files_df(spark, [(str(n), text) for n, text in enumerate(cases)])
    )
    expected = [(str(n), name) for n, name in enumerate(cases.values())]
    assert_rows_equal(scanned.select("path", "license"), expected)


def test_short_and_line_wrapped_notices_match_exactly(spark):
    notices = {
        "Released under Apache-2.0.": "Apache-2.0",
        "Distributed under BSD-3-Clause.": "BSD-3-Clause",
        "Available under MPL-2.0.": "MPL-2.0",
        "Released under MIT.": "MIT",
        "# This code is released under the MIT\n# License.": "MIT",
        "Distributed under the terms of the GNU General Public\nLicense, version 2.": "GPL-2.0",
        "GNU Lesser\nGeneral Public\nLicense, version 3.": "LGPL-3.0",
        "Apache\nLicense,\nversion\n2.0": "Apache-2.0",
    }
    rows = [
        (notice, f"{generate_text(1, 40)}\n{notice}\n{generate_text(2, 40)}")
        for notice in notices
    ]
    scanned = scan_licenses(make_files_df(spark, [*rows, *zip(notices, notices)]))
    expected = [(notice, name, 1.0) for notice, name in notices.items()]
    assert_rows_equal(scanned.select("path", "license", "cosine"), expected * 2)


def test_distinguishes_ordinary_words_from_license_acronyms(spark):
    cases = [
        ("order", "Mit oder ohne Zucker? Mit. Danke.", None),
        ("both", "Mit.\nReleased under Apache-2.0.", "Apache-2.0"),
        ("shout", "OHNE? NEIN!! MIT!!", None),
        ("capitals", "MIT", "MIT"),
        ("banner", "/*! MIT */", "MIT"),
        ("field", "license: mit", "MIT"),
        ("wrapped", "released under\nmit", "MIT"),
        ("apart/LICENSE", "mit", "MIT"),
    ]
    scanned = scan_licenses(make_files_df(spark, [case[:2] for case in cases]))
    assert_rows_equal(
        scanned.select("path", "license"), [(path, name) for path, _, name in cases]
    )


def test_detects_custom_template_on_any_line(spark):
    rows = [(str(n), "pass\n" * n + "keep\nout\nplease\npass") for n in range(260)]
    scanned = scan_licenses(
        make_files_df(spark, rows), [("Private", "Keep out, please.")]
    )
    assert_rows_equal(
        scanned.select("license", "cosine"), [("Private", 1.0)] * len(rows)
    )


@pytest.mark.parametrize("min_cosine", [0.3, 0.75, 1.0])
def test_matches_brute_force_scoring_of_line_windows(spark, min_cosine):
    def generate_line_windows(df, *_):
        windows = (
            df.select("content", split("text", "\n").alias("lines"))
            .selectExpr("*", "explode(sequence(1, size(lines))) as start")
            .selectExpr(
                "*", "explode(sequence(1, least(32, size(lines) - start + 1))) as count"
            )
            .selectExpr(
                "content", "array_join(slice(lines, start, count), ' ') as passage"
            )
        )
        return windows.distinct().withColumn("number", xxhash64("passage"))

    # Synthetic inputs: templates with random word deletions, repeats, insertions and line breaks.
    rng, rows = random.Random(0), []
    for index, (_, template_text) in enumerate(TEMPLATES * 3):
        noise_words, words = generate_text(index, 6).split(), []
        for word in re.split(r"[\s-]+", template_text):
            mutations = [[word], [], [word] * 3, [word, rng.choice(noise_words)]]
            words += rng.choices(mutations, [12, 1, 1, 2])[0]
        text = "".join(
            word + rng.choice("     \n")
            for word in [*noise_words, *words, *noise_words]
        )
        rows.append((str(index), text.lower()))
    files = make_files_df(spark, rows)
    with mock.patch("macrofolio.llm.licenses._passages", generate_line_windows):
        expected = scan_licenses(files, min_cosine=min_cosine).collect()
    assert any(row.license for row in expected)
    assert_rows_equal(scan_licenses(files, min_cosine=min_cosine), expected)


def test_detects_notice_among_many_candidate_lines(spark):
    credits = [f"Copyright {n} {generate_text(n, 2)}" for n in range(3000)]
    text = "\n".join(
        [*credits[:2000], "Released under the MIT License.", *credits[2000:]]
    )
    scanned = scan_licenses(
        make_files_df(spark, [("CREDITS", text), ("copy/CREDITS", text)])
    )
    assert_rows_equal(scanned.select("license", "cosine"), [("MIT", 1.0)] * 2)


def test_files_inherit_nearest_ancestor_license(spark):
    bsd_path = "a/lib/COPYING.txt"
    custom_path = "a/lib/secret/licence"
    tree = [
        (
            "a/LICENSE",
            COPYRIGHT_NOTICE + LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "a/LICENSE",
        ),
        (
            "a/LICENSE-art.md",
            "All rights reserved.",
            ALL_RIGHTS_RESERVED,
            "license_file",
            "a/LICENSE-art.md",
        ),
        (
            bsd_path,
            COPYRIGHT_NOTICE + LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
            bsd_path,
        ),
        (
            custom_path,
            "Do not pass this on.",
            UNRECOGNIZED,
            "license_file",
            custom_path,
        ),
        *[("a/main.c", "int main;", "MIT", "inherited", "a/LICENSE")] * 2,
        ("a/library/license.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/lib/x/y/z.c", "", "BSD-3-Clause", "inherited", bsd_path),
        ("a/lib/own.py", GPL_HEADER, "GPL-2.0", "notice", "a/lib/own.py"),
        ("a/lib/secret/key.c", "int key;", UNRECOGNIZED, "inherited", custom_path),
        ("ab/other.c", "int other;", None, None, None),
        ("top.c", "int top;", None, None, None),
        (None, "int lost;", None, None, None),
        (None, "MIT License", "MIT", "notice", None),
    ]
    files = make_files_df(spark, [row[:2] for row in tree])
    scanned = scan_licenses(
        with_conflicting_columns(files, "license directory content own")
    )
    expected = [(row[0], *row[2:], "extra") for row in tree]
    assert_rows_equal(
        scanned.select("path", "license", "origin", "license_path", "directory"),
        expected,
    )
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan_of(scanned))


def test_scores_by_tfidf_cosine_and_breaks_ties_by_name_descending(spark):
    templates = [("A", "red green"), ("B", "red green"), ("C", "red")]
    files = make_files_df(
        spark, [("LICENSE", "green red green"), ("deep/down/file", "text")]
    )
    idf_red = 1
    idf_green = 1 + math.log(4 / 3)
    idf_unseen = 1 + math.log(4)
    tf_green = 1 + math.log(2)
    # The terms are "red", "green", "red green" and "green red" (which appears only in the file).
    dot = idf_red * idf_red + tf_green * idf_green * idf_green + idf_green * idf_green
    cosine = (
        dot
        / math.hypot(idf_red, idf_green, idf_green)
        / math.hypot(idf_red, tf_green * idf_green, idf_green, idf_unseen)
    )
    for row in scan_licenses(files, templates, min_cosine=0.5).collect():
        assert (row.license, row.cosine) == ("B", pytest.approx(cosine, abs=1e-6))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
