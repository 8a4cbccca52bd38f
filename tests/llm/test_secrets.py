"""All credentials in these tests are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hearthcast.llm import queries
from hearthcast.llm.randomness import ENCODINGS, infer_encoding, with_randomness_tests
from hearthcast.llm.secrets import find_secrets, filter_not_rejected
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows, get_sample_dir

# Maps each secret kind to (regex, capture group to measure, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def find_expected_secret_spans(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def generate_random_token(encoding: str, length: int, seed: int = 0) -> str:
    return "".join(
        random.Random(f"{encoding}{length}{seed}").choices(
            "".join(ENCODINGS[encoding]), k=length
        )
    )


def test_detects_known_patterns_in_edge_case_texts(spark):
    key = generate_random_token("hex", 32)
    texts = [
        *EDGE_CASE_TEXTS,
        f"\U0001f600é API_KEY\" : '{key} and {key[1:]}, then {key}",
        "token=secret: abcdefghij passwd=1234567 Password =12345678 toKen=12345678 secret:\n12345678",
        f"AKIA{'A1' * 6} AKIA{'B' * 11} xAKIAAKIA{'0' * 32}",
        f"é token={key} " * 5_000,
    ]
    rows = [*enumerate(texts), (None, key), (7, texts[7]), (7, f" {key}")]
    secrets_df = find_secrets(with_conflicting_columns(documents(spark, rows)))
    pattern_matches_df = secrets_df.withColumn(
        "spans", F.filter("spans", lambda span: span["kind"] != "random")
    )
    assert sorted(map(repr, collect_rows(pattern_matches_df))) == sorted(
        repr((doc_id, find_expected_secret_spans(text))) for doc_id, text in rows
    )


def test_randomness_statistics_match_reference_formulas(spark):
    encoding_by_token = {
        generate_random_token(encoding, 120): encoding for encoding in ENCODINGS
    } | {"ab" * 12: "base62", "0123456789" * 3: "decimal"}
    tokens_df = create_df(
        spark, [(token,) for token in encoding_by_token], {"token": "string"}
    )
    for row in with_randomness_tests(
        tokens_df.withColumn("encoding", infer_encoding(F.col("token")))
    ).collect():
        assert row.encoding.name == encoding_by_token[row.token]
        char_classes, n = ENCODINGS[row.encoding.name], len(row.token)
        alphabet, counts = "".join(char_classes), Counter(row.token)
        k, class_masks = len(alphabet), [
            [char in char_class for char_class in char_classes] for char in row.token
        ]
        centred = [alphabet.index(char) - (k - 1) / 2 for char in row.token]
        correlation = (
            sum(a * b for a, b in zip(centred, centred[1:]))
            / (n - 1)
            / ((k * k - 1) / 12)
        )

        assert row.chi_squared == pytest.approx(
            sum((counts[char] - n / k) ** 2 / (n / k) for char in alphabet)
        )
        assert row.n_runs == 1 + sum(
            a != b for a, b in zip(class_masks, class_masks[1:])
        )
        assert row.serial_correlation == pytest.approx(correlation)
        assert row.p_serial == pytest.approx(
            math.erfc(abs(correlation) * math.sqrt((n - 1) / 2)), rel=0.005
        )


def test_detects_random_keys_and_ignores_non_random_strings(spark):
    keys = [
        generate_random_token(encoding, length, seed)
        for encoding in ENCODINGS
        for length in (30, 31, 200)
        for seed in range(15)
    ]
    non_random_strings = [
        "Donaudampfschifffahrtsgesellschaft",
        "internationalisations",
        "usr/share/documentation/index",
        "how-to-bake-bread-at-home-2024",
        "MAXIMUM_NUMBER_OF_RETRIES",
        "AbstractSingletonProxyFactoryBean",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "1" + "0" * 30,
        "-" * 40,
    ]
    secrets_df = find_secrets(
        documents(
            spark, enumerate(f"é {token}." for token in keys + non_random_strings)
        )
    )
    spans = [
        [(span["start"], span["end"]) for span in doc_spans]
        for _, doc_spans in sorted(collect_rows(secrets_df))
    ]
    assert sum(
        doc_spans == [(2, 2 + len(key))] for doc_spans, key in zip(spans, keys)
    ) >= 0.98 * len(keys)
    assert spans[len(keys) :] == [[]] * len(non_random_strings)


def test_false_discovery_rate_is_controlled_per_stratum(spark):
    # At an FDR of 0.1, the Benjamini-Hochberg thresholds for five hypotheses are 0.02, 0.04, 0.06, 0.08 and 0.1.
    p_values = {
        "short": [0.03, 0.05, 0.07, 0.5, 0.9],
        "long": [0.03, 0.05, 0.055, 0.5, 0.9],
    }
    rows = [
        (stratum, token, p)
        for stratum, stratum_p_values in p_values.items()
        for token, p in enumerate(stratum_p_values)
    ]
    p_values_df = create_df(
        spark,
        rows + rows[:1] * 20,
        {"stratum": "string", "token": "bigint", "p_value": "double"},
    )
    assert_rows(filter_not_rejected(p_values_df, 0.1).distinct(), rows[:5] + rows[8:])


def test_secret_spans_on_sample_data(spark):
    sample_dir = get_sample_dir("sf0.01")
    expected = []
    for doc_id, text, *_ in read_sample_rows(sample_dir, "documents"):
        spans = find_expected_secret_spans(text)
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = [
            sum(span["kind"] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_rows(queries.secret_spans(spark, sample_dir), expected)


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).count() == 0
