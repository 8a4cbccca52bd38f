import re
from collections import Counter

import numpy as np
import pytest

from hearthcast.llm import quality, queries
from hearthcast.llm.quality import (
    QualityRules,
    Rule,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows, collect_rows, get_sample_dir

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_quality_metrics(doc_id: int | None, text: str | None, *_) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return (
        doc_id,
        len(words),
        *counts,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def test_quality_metrics_for_edge_case_texts(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        "x <b>\n\n \n \nx <b>\nx <b>\r\n#*$%&|",
    ]
    texts += [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        generate_text(3, 200_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    quality_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        quality_df.select(BASE_COLUMNS),
        [compute_expected_quality_metrics(*row) for row in rows],
    )


def test_quality_report_matches_sample_labels(spark):
    sample_dir = get_sample_dir("sf0.01")
    report = queries.quality_report(spark, sample_dir).toArrow()
    assert_rows(
        report.select(BASE_COLUMNS),
        [
            compute_expected_quality_metrics(*row)
            for row in read_sample_rows(sample_dir, "documents")
        ],
    )

    expected_kept = {
        doc_id: label == 1
        for doc_id, label, _ in read_sample_rows(sample_dir, "labels")
    }
    labelled_rows = [
        row
        for row in report.to_pylist()
        if row["doc_id"] in expected_kept and not row["base_failed"]
    ]
    assert [row["kept"] for row in labelled_rows] == [
        expected_kept[row["doc_id"]] for row in labelled_rows
    ]


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def generate_markup_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", " #", 40)

    rows = [(doc_id, generate_text(doc_id, 80), "en", "news") for doc_id in range(60)]
    rows += [
        (doc_id, generate_markup_text(doc_id), "en", None) for doc_id in range(100, 112)
    ]
    rows += [
        (doc_id, generate_markup_text(doc_id), None, f"site{doc_id}")
        for doc_id in range(200, 212)
    ]
    rows += [
        (300, generate_markup_text(300), "en", "news"),
        (301, generate_markup_text(301), "en", "tiny"),
        (302, generate_markup_text(302), "xx", "a"),
    ]
    quality_df = evaluate_quality(
        documents(spark, rows), QualityRules(min_documents=10)
    )
    # Document 302 falls back to corpus-wide thresholds and passes because over a quarter of the corpus has markup.
    assert_rows(
        quality_df.filter("NOT kept").select("doc_id", "broken_rules"),
        [(300, ["symbols"]), (301, ["symbols"])],
    )


def test_merged_sketches_approximate_quartiles_of_combined_data(spark):
    texts = [
        " ".join(f"{word:0{3 + i % 37}}" for word in range(60)) for i in range(200)
    ]
    rules = QualityRules(
        rules=(Rule("word_length", "word_chars", "n_words", 0),), fence=0
    )
    batch_dfs = [
        documents(spark, enumerate(batch)) for batch in (texts[:20], texts[20:])
    ]
    first_sketch_df, second_sketch_df = (
        quality.build_sketch(quality.measure(batch_df), rules) for batch_df in batch_dfs
    )
    [(_, [thresholds])] = collect_rows(
        quality.compute_thresholds(first_sketch_df.union(second_sketch_df), rules)
    )
    quartiles = np.quantile(
        [3 + i % 37 for i in range(200)], [0.25, 0.75], method="inverted_cdf"
    )
    assert [thresholds["low"], thresholds["high"]] == pytest.approx(
        quartiles, rel=rules.accuracy
    )


def test_drop_low_quality_preserves_passing_rows(spark):
    passing_rows = [
        (1, generate_text(1, 60), "en", "a"),
        (1, generate_text(1, 60), "en", "a"),
        (None, generate_text(2, 60), None, None),
    ]
    failing_rows = [
        (1, "too short", "en", "a"),
        (None, None, None, None),
        (4, "spam and eggs " * 40, "en", "a"),
    ]
    assert_rows(
        drop_low_quality(
            with_conflicting_columns(documents(spark, passing_rows + failing_rows))
        ),
        [(*row, *CONFLICTING_COLUMNS) for row in passing_rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_only_input_keeps_no_rows(spark, rows):
    assert [row.kept for row in evaluate_quality(documents(spark, rows)).collect()] == [
        False
    ] * len(rows)
