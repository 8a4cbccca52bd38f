from dataclasses import replace

import numpy as np
import pytest

from hearthcast.llm import queries
from hearthcast.llm.license_texts import generate_training_paragraphs
from hearthcast.llm.licenses import (
    LicenseClassifier,
    scan_licenses,
    train_default_classifier,
    train_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, get_sample_dir


@pytest.fixture(scope="module")
def classifier(spark) -> LicenseClassifier:
    return train_default_classifier(
        documents(
            spark,
            [(doc_id, f"The {generate_text(doc_id, 20)} of a") for doc_id in range(50)],
        )
    )


def test_held_out_accuracy_and_calibration(classifier):
    texts, families = zip(
        *generate_training_paragraphs(
            [generate_text(seed, 30) for seed in range(50)], per_class=40, seed=1
        )
    )
    probabilities = classifier.probabilities([text.encode() for text in texts])
    accuracy = (
        np.array(classifier.classes)[probabilities.argmax(axis=0)] == families
    ).mean()
    assert accuracy > 0.97 and probabilities.max(axis=0).mean() == pytest.approx(
        accuracy, abs=0.06
    )


def test_classifies_wording_not_seen_in_training(spark, classifier):
    cases = {
        "These photos may be shared under CC BY-SA 4.0 with credit.": "cc-by-sa",
        "Our code is open source (MIT license).": "mit",
        "Made available to you under the Apache License 2.0": "apache",
        "It is covered by the GNU Lesser General Public License, v. 2.1": "lgpl",
        "© 2021 An Invented Company. ALL RIGHTS RESERVED": "proprietary",
        "Licensed under the Frobnicate Community License.": "unknown",
        "The public library has a general reading room that is free to use.": "none",
        "They studied at MIT and later lost their driving license.": "none",
        "This work is the best of its kind, and the file is available under the desk.": "none",
    }
    licenses_df = scan_licenses(documents(spark, enumerate(cases)), classifier)
    assert (
        dict(zip(cases, (row[1] for row in sorted(collect_rows(licenses_df))))) == cases
    )


def test_detects_line_wrapped_notices(spark, classifier):
    first_half = "This library may be redistributed under the terms of the GNU Lesser"
    second_half = "General Public License as published by the Free Software Foundation."
    texts = [
        "import os\r\n# Permission is hereby granted, free of charge, to any person\r\n"
        "# obtaining a copy of this software and associated documentation\r\n"
        '# files (the "Software"), to deal in the Software without restriction.',
        f"/*\n * {first_half}\n * {second_half}\n */",
        "- The parser is released under the MIT License\n- The icons are licensed under CC BY-SA 4.0",
        first_half,
        second_half,
    ]
    licenses_df = scan_licenses(
        documents(spark, enumerate(texts), 1).sortWithinPartitions("doc_id"), classifier
    )
    # A notice split across two documents must not match any license family.
    expected = [(0, ["mit"], [1]), (1, ["lgpl"], [1]), (2, ["cc-by-sa", "mit"], [0, 1])]
    assert_rows(
        licenses_df.filter("size(families) > 0").select(
            "doc_id", "families", "findings.line"
        ),
        expected,
    )


def test_license_family_requires_min_probability_and_template_match(spark, classifier):
    docs_df = documents(spark, [(1, "Released under the MIT License.")])
    for overrides, expected_family in (
        ({"min_probability": 1}, "unknown"),
        ({"templates": {}}, "mit"),
    ):
        [(_, license_label, families, [finding])] = collect_rows(
            scan_licenses(docs_df, replace(classifier, **overrides))
        )
        assert (license_label, families, finding["family"], finding["confirmed"]) == (
            "unknown",
            [],
            expected_family,
            False,
        )


def test_scan_handles_edge_case_rows(spark, classifier):
    long_text = (
        "Licensed under CC BY 4.0.\n"
        + "Some line.\n" * 100_000
        + "Released under the MIT License."
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, long_text)]
    licenses_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), classifier
    )
    expected = [(doc_id, [], []) for doc_id, _ in rows[:-1]] + [
        (None, ["cc-by", "mit"], [0, 100_001])
    ]
    assert_rows(licenses_df.select("doc_id", "families", "findings.line"), expected)


def test_empty_tables(spark):
    assert (
        scan_licenses(
            documents(spark, []), train_default_classifier(documents(spark, []))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="need more paragraphs"):
        train_classifier(create_df(spark, [], {"text": "string", "family": "string"}))


def test_license_report_on_sample_data(spark):
    license_markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    sample_dir = get_sample_dir("sf0.01")
    expected = []
    for doc_id, text, *_ in read_sample_rows(sample_dir, "documents"):
        families = ",".join(
            family for family, marker in license_markers.items() if marker in text
        )
        expected.append((doc_id, families, bool(families)))
    assert_rows(
        queries.license_report(spark, sample_dir).selectExpr(
            "doc_id", "families", "license != 'none'"
        ),
        expected,
    )
