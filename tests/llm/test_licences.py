"""Test licence scanning against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap

import pytest

from surveystar.llm.licence_templates import COMMON_TEMPLATES, Template
from surveystar.llm.licences import find_statements, scan_licences
from surveystar.llm.queries import stated_licences
from tests.helpers import assert_same_rows, executed_plan, as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_prose


def bigrams(text):
    words = re.findall("[a-z]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force_licence_matches(rows, templates, min_dice):
    for doc_id, text in rows:
        for passage in {
            text,
            *text.split("\n\n"),
            *text.split("\n"),
            *re.split(r"(?<=\.)\s", text),
        }:
            passage_bigrams = bigrams(passage)
            template_bigrams = [
                (licence, bigrams(template_text))
                for licence, template_text in templates
            ]
            neg_dice, licence = min(
                (
                    -2
                    * len(passage_bigrams & candidate)
                    / (len(passage_bigrams) + len(candidate)),
                    licence,
                )
                for licence, candidate in template_bigrams
            )
            if -neg_dice >= min_dice:
                yield doc_id, passage, licence, -neg_dice


@pytest.mark.parametrize("min_dice", [0.4, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(0)
    templates = [
        Template(f"L{n}", " ".join(re.findall("[a-z]+", random_prose(2 + 3 * n, n))))
        for n in range(12)
    ]

    def add_noise(text):
        words = [word for word in text.split() if rng.random() > 0.07]
        return " ".join([*words, *rng.sample("abcdefgh", rng.randint(0, 3))] or ["x"])

    def generate_text():
        return rng.choice([". ", "\n", "\n\n", " "]).join(
            add_noise(rng.choice(templates).text) for _ in range(3)
        )

    rows = [(n, generate_text()) for n in range(150)]
    expected = list(brute_force_licence_matches(rows, templates, min_dice))
    assert len(expected) > 10
    assert_same_rows(
        find_statements(documents(spark, rows), templates, min_dice), expected
    )


def test_detects_statements_regardless_of_formatting(spark):
    mit_grant = max(
        (text for licence, text in COMMON_TEMPLATES if licence == "MIT"), key=len
    )
    terms = f"Copyright 2020 Somebody\n\n{textwrap.fill(mit_grant, 60)}\n\nMore terms"
    header = textwrap.indent(terms, " * ", lambda _: True)
    texts = [
        f"/*\n{header}\n */\n{random_prose(300)}",
        f"{random_prose(40)}. RELEASED under the M.I.T.? No: sorry. Released under the MIT licence! {random_prose(40)}",
        f"{random_prose(99)}\nThis work is licensed under the GNU General Public License, version 2.\nAll rights reserved",
        "Licensed under CC BY-NC-SA 4.0.",
        "Nobody knows under which license the MIT released it.",
    ]
    scanned_df = scan_licences(documents(spark, enumerate(texts))).select(
        "doc_id", "licence", "dice", "licences"
    )
    assert sorted(as_tuples(scanned_df)) == [
        (0, "MIT", 1.0, ["MIT"]),
        (1, "MIT", 1.0, ["MIT"]),
        (2, "GPL-2.0-only", 1.0, ["GPL-2.0-only", "LicenseRef-all-rights-reserved"]),
        (3, "CC-BY-NC-SA-4.0", 1.0, ["CC-BY-NC-SA-4.0"]),
        (4, None, None, []),
    ]


def test_embedded_notices_match_only_expected_licences(spark):
    # These notices are synthetic test data.
    all_rights_reserved = "LicenseRef-all-rights-reserved"
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "Copyright 2020 Acme Inc, all rights reserved.": [all_rights_reserved],
        "Logos: all rights reserved, distributed under the ISC License is all else": [
            "ISC",
            all_rights_reserved,
        ],
        "We ship it released under the Apache License, Version two, as we always did": [
            "Apache-2.0"
        ],
        "This project is licensed under the Zlib License.": [],
        **{
            f"{'x ' * n}licensed under CC BY-NC-SA 4.0 {'y ' * (150 - n)}": [
                "CC-BY-NC-SA-4.0"
            ]
            for n in range(151)
        },
        **{
            f"a b c d {' '.join(text.split())} e f g h": [licence]
            for licence, text in COMMON_TEMPLATES
        },
    }
    scanned_df = scan_licences(documents(spark, enumerate(cases))).select(
        "doc_id", "licences"
    )
    assert sorted(as_tuples(scanned_df)) == list(enumerate(cases.values()))


def test_spdx_tags_and_full_texts_match_only_expected_licences(spark):
    bsd_2_clause = """Copyright (c) 2020 Example Works.

        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:

        1. Redistributions of source code must retain the above copyright notice."""
    third_clause = """3. Neither the name of Example Works nor the names of its
        contributors may be used to endorse or promote products derived from
        this software without specific prior written permission."""
    cases = {
        "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
        "#!/bin/sh\n# SPDX-License-Identifier: GPL-2.0-or-later\nexit": [
            "GPL-2.0-or-later"
        ],
        "/* SPDX-License-Identifier: GPL-2.0 */": ["GPL-2.0-only"],
        "SPDX-License-Identifier: Zlib\nSPDX-License-Identifier:": [],
        f"  GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n{random_prose(500)}": [
            "LGPL-3.0-only"
        ],
        f"  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n{random_prose(500)}": [
            "GPL-3.0-only"
        ],
        bsd_2_clause: ["BSD-2-Clause"],
        f"{bsd_2_clause}\n\n{third_clause}": ["BSD-3-Clause"],
    }
    scanned_df = scan_licences(documents(spark, enumerate(cases))).select(
        "doc_id", "licence", "licences"
    )
    assert sorted(as_tuples(scanned_df)) == [
        (n, next(iter(licences), None), licences)
        for n, licences in enumerate(cases.values())
    ]


def test_compound_spdx_expression_reports_each_licence(spark):
    cases = {
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "(GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause": [
            "BSD-3-Clause",
            "GPL-2.0-or-later",
        ],
        "(LGPL-2.1-or-later or MPL-2.0) AND (ISC OR Zlib)": [
            "ISC",
            "LGPL-2.1-or-later",
            "MPL-2.0",
        ],
        "GPL-2.0 OR MIT": ["GPL-2.0-only", "MIT"],
        "LGPL-2.1+": ["LGPL-2.1-or-later"],
        "Zlib\nor MIT": [],
    }
    texts = (
        f"/* SPDX-License-Identifier: {expression} */\n{random_prose(30)}"
        for expression in cases
    )
    scanned_df = scan_licences(documents(spark, enumerate(texts))).select(
        "doc_id", "licences"
    )
    assert sorted(as_tuples(scanned_df)) == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    "templates", [COMMON_TEMPLATES, [], [Template("L", "x"), Template("M", None)]]
)
def test_edge_case_documents_match_no_licences(spark, templates):
    expected = [(doc_id, None, None, None, []) for doc_id in dict(EDGE_CASE_ROWS)]
    assert_same_rows(
        scan_licences(documents(spark, EDGE_CASE_ROWS), templates), expected
    )


def test_scan_uses_broadcast_hash_join_and_no_python_udfs(spark, sample_dir):
    plan = executed_plan(stated_licences(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and not re.search(
        "NestedLoop|Cartesian|Python|Arrow|RDD", plan
    )
