import math

import pytest

from hearthcast.llm import queries
from hearthcast.llm.mixing import MixtureConfig, mix_sources, mixture_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows


def make_source_documents(**doc_counts: int) -> list[tuple]:
    """Return the given number of ten-word documents for each source."""
    sources = [
        None if source == "none" else source
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    return [
        (doc_id, "word " * 10, "en", source) for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # In code point order, Z, a, b, é and null get weights 5, 2, 1, 5 and 2. Z is capped at 30 of the 1,000 words.
    # Source a's 2/10 share of the remainder then exceeds its cap of 180, leaving 790 for weights 1, 5 and 2.
    plan_df = mixture_plan(
        documents(spark, make_source_documents(Z=1, a=6, b=43, é=30, none=20))
    )
    expected = [
        ("Z", 10, 30.0),
        ("a", 60, 180.0),
        ("b", 430, 98.75),
        ("é", 300, 493.75),
        (None, 200, 197.5),
    ]
    assert_rows(plan_df.select("source", "source_size", "target").distinct(), expected)


def test_sample_sources_are_within_one_document_of_target(spark, sample):
    plan_pdf = queries.source_mix(spark, sample).toPandas()
    word_counts = {
        row[0]: len(tokenize_words(row[1]))
        for row in read_sample_rows(sample, "documents")
    }
    assert dict(zip(plan_pdf.doc_id, plan_pdf["size"])) == word_counts
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        plan_pdf["size"].sum()
    )
    for _, source_pdf in plan_pdf.groupby("source"):
        target = source_pdf.target.iloc[0]
        expected_copies = source_pdf.target.iloc[0] / source_pdf["size"].sum()
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max()
        assert abs(source_pdf.copies.sum() - expected_copies * len(source_pdf)) < 1
        assert (
            set(source_pdf.copies)
            <= {math.floor(expected_copies), math.ceil(expected_copies)}
            and expected_copies <= 3
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, as_if_large, monkeypatch):
    rows = make_source_documents(hot=300, b=50, c=70)
    baseline_plan = sorted(mixture_plan(documents(spark, rows, partitions=1)).collect())
    monkeypatch.setattr("hearthcast.operators.skew.BROADCAST_BYTES", 0)
    assert (
        sorted(mixture_plan(documents(spark, rows[::-1], partitions=5)).collect())
        == baseline_plan
    )
    assert (
        sorted(mixture_plan(documents(spark, rows), MixtureConfig(seed=1)).collect())
        != baseline_plan
    )


def test_mix_sources_with_explicit_weights_and_edge_case_rows(spark):
    retained_rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "w " * 99_999, "en", None)]
    rows = [
        *retained_rows,
        retained_rows[3],
        (50, "left out", "en", "other"),
        (51, None, "en", "wordless"),
    ]
    config = MixtureConfig({None: 1, "wordless": 9}, budget=5, max_repeats=2)
    mixed_df = mix_sources(with_conflicting_columns(documents(spark, rows)), config)
    assert_rows(mixed_df, [(*row, *CONFLICTING_COLUMNS) for row in retained_rows] * 2)


def test_empty_table(spark):
    assert mixture_plan(documents(spark, [])).count() == 0
