import hashlib
import random

import pytest

from hearthcast.llm import decontamination, queries
from hearthcast.llm.decontamination import (
    MatchConfig,
    benchmark_overlap,
    drop_contaminated,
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
from tests.support import assert_rows, create_df

ITEM_COLUMNS = {"item_id": "bigint", "text": "string"}


def tokenize_without_punctuation(text: str | None) -> tuple[str, ...]:
    return tuple(tokenize_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower=True))


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_without_punctuation(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                "" if item_id is None else str(item_id)
            )
    results = []
    for doc_id, text, *_ in rows:
        words = tokenize_without_punctuation(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return results


def test_overlap_handles_edge_case_documents_and_items(spark):
    item_text = generate_text("item", 30)
    ten_words = " ".join(item_text.split()[5:15])
    nine_words = " ".join(item_text.split()[:9])
    items = [
        (10, item_text),
        (9, ten_words),
        (10, item_text),
        (2, "ONE"),
        (3, "Two, words"),
        (4, None),
        (5, "?!"),
        (None, "x y"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        item_text,
        ten_words,
        nine_words,
        ten_words.replace(" ", "-\n").replace("e", "E"),
        f"{item_text} two words {item_text}",
        "two",
    ]
    rows = [
        *enumerate(texts),
        (None, ten_words),
        (7, item_text),
        (7, "other"),
        (99, f"{generate_text(1, 200_000)} {ten_words}"),
    ]
    overlap_df = benchmark_overlap(
        with_conflicting_columns(documents(spark, rows)),
        with_conflicting_columns(create_df(spark, items, ITEM_COLUMNS)),
    )
    assert_rows(overlap_df, brute_force_contamination(rows, items))


def test_dense_overlaps_with_saturated_sieve_and_broadcast_disabled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", 64)
    monkeypatch.setattr("hearthcast.operators.skew.BROADCAST_BYTES", 0)
    rng = random.Random(0)
    items = [
        (item_id, " ".join(rng.choices("abc", k=4 + item_id))) for item_id in range(15)
    ]
    rows = [(doc_id, " ".join(rng.choices("abc", k=doc_id))) for doc_id in range(80)]
    overlap_df = benchmark_overlap(
        documents(spark, rows),
        create_df(spark, items, ITEM_COLUMNS),
        MatchConfig(window_words=6),
    )
    assert_rows(overlap_df, brute_force_contamination(rows, items, 6))


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    items_df = create_df(spark, [(1, "a b c d e f g h i j")], ITEM_COLUMNS)
    texts = [
        "x a b c d ? e f g h i j",
        "x a b c d Q f g h i j x",
        "a b Q d e f g Q i j",
        "c d e f g h i j",
    ]
    overlap_df = benchmark_overlap(
        documents(spark, enumerate(texts, start=1)), items_df, MatchConfig(percent=60)
    )
    assert_rows(
        overlap_df.select("doc_id", "n_hit"), [(1, 10), (2, 10), (3, 0), (4, 0)]
    )


def test_benchmark_leaks_matches_brute_force_on_sample_data(spark, sample):
    overlaps = brute_force_contamination(
        read_sample_rows(sample, "documents"), read_sample_rows(sample, "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in overlaps
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_leaks(spark, sample), expected)


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [(1, "fine"), (1, "fine"), (None, None), (2, "secret, but no answer")]
    docs_df = with_conflicting_columns(
        documents(
            spark, clean_rows + [(1, "The secret answer."), (None, "SECRET answer")]
        )
    )
    filtered_df = drop_contaminated(
        docs_df, create_df(spark, [(1, "secret answer")], ITEM_COLUMNS)
    )
    assert_rows(
        filtered_df, [(*row, "en", "web", *CONFLICTING_COLUMNS) for row in clean_rows]
    )


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    overlap_df = benchmark_overlap(
        documents(spark, rows), create_df(spark, items, ITEM_COLUMNS)
    )
    assert_rows(overlap_df, brute_force_contamination(rows, items))
