"""Tests for licence detection. All notices and copyright holders are fictional."""

import random

import pytest

from legwork.llm.licences import classify_paragraphs, fit_licence_model, scan_licences
from legwork.llm.queries import licence_scan, table
from tests.llm.corpus import documents, prose
from tests.support import get_data_dir, rows

UNSEEN_LICENCE_SAMPLES = [
    (
        "MIT",
        "Copyright 2031 Example Ltd. All rights reserved. Shared under the MIT licence.",
    ),
    (
        "Apache",
        "# This module is provided under the Apache License, Version 2.0; see NOTICE.",
    ),
    (
        "GPL",
        "You may copy it under the GNU General Public License, version 2 or later.",
    ),
    (
        "LGPL",
        "The library comes under the terms of the GNU Lesser General Public License.",
    ),
    ("AGPL", "// SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY", "The photo is licensed under CC BY 4.0 by its author."),
    ("CC-BY-SA", "All content here is available under CC BY-SA 4.0 unless noted."),
    ("CC-BY-NC", "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!"),
    ("public-domain", "These tables are dedicated to the public domain."),
    ("proprietary", "(c) 2031 Example Ltd, all rights reserved"),
    ("unknown", "He lost his fishing license and was released."),
    ("unknown", "Sie kam mit dem Zug und mit der Fähre."),
    ("unknown", "This work is licensed under the Gadget License."),
    ("unknown", "Apache helicopters were shown to the general public."),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(documents(spark, []))


def test_classifies_unseen_licence_notices(spark, model):
    docs = documents(
        spark, [(n, text) for n, (_, text) in enumerate(UNSEEN_LICENCE_SAMPLES)]
    )
    result = rows(scan_licences(docs, model), "doc_id", "licence")
    assert result == [
        (n, family) for n, (family, _) in enumerate(UNSEEN_LICENCE_SAMPLES)
    ]


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    mit_prefix = "Permission is hereby granted, free of charge, to any person obtaining a copy of"
    text = f"intro\n{mit_prefix} this software, to frame it.\nLicense: ISC"
    result = classify_paragraphs(documents(spark, [(1, text)]), model)
    expected = [(1, 1, "MIT", False), (1, 2, "ISC", True)]
    assert rows(result, "doc_id", "paragraph", "family", "confirmed") == expected


def test_handles_edge_case_rows(spark, model):
    long_text = f"{prose(random.Random(0), 200_000)} Released under the MIT License."
    dual_licence = "Licensed under CC0 1.0 Universal.\n\nLicensed under CC0 1.0 Universal.\nLicense: MIT"
    edge_cases = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, dual_licence),
        (4, dual_licence),
        (4, "other"),
    ]
    result = scan_licences(
        documents(spark, [*edge_cases, (None, "All rights reserved.")]), model
    )
    assert rows(result, "doc_id", "families", "paragraphs") == [
        (None, ["proprietary"], [0]),
        (1, [], []),
        (2, [], []),
        (3, ["MIT"], [0]),
        (4, [], []),
        *[(4, ["MIT", "public-domain"], [0, 2, 3])] * 2,
    ]
    assert scan_licences(documents(spark, []), model).isEmpty()


def test_detects_exactly_the_declared_licences_in_sample_data(spark):
    notices = {
        "Apache": "Apache License, Version 2.0",
        "CC-BY-NC": "CC BY-NC 4.0",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    docs = rows(table(spark, get_data_dir("sf0.01"), "documents"), "doc_id", "text")
    expected = [
        (n, ",".join(name for name in notices if notices[name] in text))
        for n, text in docs
    ]
    assert (
        rows(licence_scan(spark, get_data_dir("sf0.01")), "doc_id", "families")
        == expected
    )
