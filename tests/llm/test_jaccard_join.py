import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.llm import jaccard_join, postings, queries
from hearthcast.llm.cliques import is_near_centre
from hearthcast.llm.components import connected_components
from hearthcast.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from hearthcast.llm.partenum import BAND_BITS, PartEnum, ShingleSets
from hearthcast.storage import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows, create_df


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = tokenize_words(text, lower=True)
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, 1))
    } - {()}


def brute_force_jaccard_components(
    rows: list[tuple], scheme: PartEnum = PartEnum()
) -> list[tuple]:
    shingle_sets = {row[0]: shingles(row[1], scheme.shingle_words) for row in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = dict.fromkeys(shingle_sets, 0)
    for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2):
        if (n_common := len(a & b)) and 100 * n_common >= scheme.percent * (
            len(a) + len(b) - n_common
        ):
            degrees[left_id] += 1
            degrees[right_id] += 1
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingle_sets
    ]


def families() -> list[tuple]:
    """Return shuffled rows covering near-duplicates of varying length and similarity, a transitive chain, shared boilerplate and edge cases."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_text("long", 60_000),
        apply_random_edits(generate_text("long", 60_000), 1, 500),
    ]
    for size in (3, 5, 8, 9, 13, 20, 36, 68, 130, 260):
        texts += [
            apply_random_edits(generate_text(size, size), i, i % (2 + size // 20))
            for i in range(12)
        ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text('header', 40)} {generate_text(body_length, body_length)}"
        for body_length in range(40)
    ]
    random.Random(0).shuffle(texts)
    return [(i * 7 - 100, text) for i, text in enumerate(texts)]


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95]),
    st.integers(2, 4),
    st.integers(0),
)
def test_sets_at_threshold_share_guaranteed_number_of_signatures(
    n_common, left_fraction, percent, cells, seed
):
    n_different = n_common * (100 - percent) // percent
    elements = np.random.default_rng(seed).integers(
        1 << 64, size=n_common + n_different, dtype=np.uint64
    )
    n_left_only = round(n_different * left_fraction)
    scheme = PartEnum(percent=percent, cells=cells, spare=1 + seed % 3 / 4)
    pair = [
        np.sort(elements[: n_left_only + n_common]),
        np.sort(elements[n_left_only:]),
    ]
    left, right = (
        scheme.signatures(ShingleSets(hashes, np.array([len(hashes)])))
        for hashes in pair
    )

    band = min(map(len, pair)).bit_length()
    for signatures, other_signatures in ((left, right), (right, left)):
        in_band = signatures.owner % (1 << BAND_BITS) == band
        assert (
            np.isin(signatures.key[in_band], other_signatures.key).sum()
            >= signatures.value[in_band].max()
            >= 1
        )


@pytest.mark.parametrize(
    "scheme", [PartEnum(), PartEnum(shingle_words=2, percent=45, cells=4, spare=1)]
)
def test_components_and_degrees_match_brute_force(spark, scheme):
    assert_rows(
        near_duplicate_classes(documents(spark, families()), scheme),
        brute_force_jaccard_components(families(), scheme),
    )


def test_splitting_hot_signatures_and_neighbourhoods_preserves_results(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(postings, "PROBE_FRACTION", 0.5)
    monkeypatch.setattr(postings, "HOT_KEY_POSTINGS", 6)
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 7)
    monkeypatch.setattr(jaccard_join, "_MATRIX_CELLS", 500)
    monkeypatch.setattr("hearthcast.operators.skew.BROADCAST_BYTES", 0)
    rows = families() + [
        (10_000 + i, apply_random_edits(generate_text("hot", 90), i, i % 5))
        for i in range(100)
    ]
    assert_rows(
        near_duplicate_classes(documents(spark, rows)),
        brute_force_jaccard_components(rows),
    )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_sets_near_same_centre_meet_pairwise_jaccard_threshold(percent):
    centre = np.arange(60, dtype=np.uint64)
    extra_elements = np.arange(100, 300, dtype=np.uint64)

    def generate_sets_near_centre(base: np.ndarray, additions: np.ndarray) -> list[set]:
        variants = [
            np.append(base[n_removed:], additions[:n_added])
            for n_removed in range(30)
            for n_added in range(80)
        ]
        return [
            set(variant.tolist())
            for variant in variants
            if is_near_centre(np.isin(variant, centre).sum(), len(variant), 60, percent)
        ]

    left = generate_sets_near_centre(centre, extra_elements)
    right = generate_sets_near_centre(centre[::-1], extra_elements[::-1])
    assert (
        min(100 * len(a & b) - percent * len(a | b) for a in left for b in right) == 0
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of tile rows each join passes to verification, using ten sets per block."""
    row_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(tiles_df, scheme):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, scheme)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 10)
    return row_counts


def get_component_representatives(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id,)
        for doc_id, _, component_id, _ in brute_force_jaccard_components(rows)
        if doc_id == component_id
    ]


def test_dense_near_duplicate_cluster_avoids_all_pairs_comparison(spark, tile_rows):
    texts = [
        apply_random_edits(generate_text("hot", 200), i, 1 if i % 50 else 4)
        for i in range(300)
    ]
    rows = list(enumerate(texts + texts[:20]))
    assert_rows(
        near_duplicate_classes(documents(spark, rows + rows[:9])),
        brute_force_jaccard_components(rows),
    )
    assert tile_rows[0] < 3 * len(texts)


def test_deduplication_avoids_all_pairs_comparison_in_star_cluster(spark, tile_rows):
    original = generate_text("hot", 200)
    rows = list(
        enumerate(
            [
                *(
                    apply_random_edits(original, i, 4 if i % 50 else 8)
                    for i in range(300)
                ),
                original,
            ]
        )
    )
    assert_rows(
        drop_near_duplicates(documents(spark, rows + rows[-9:])).select("doc_id"),
        get_component_representatives(rows),
    )
    assert tile_rows[0] < 3 * len(rows)


def test_deduplication_finds_transitive_matches_beyond_star_cluster(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_BLOCK", 4)
    monkeypatch.setattr("hearthcast.operators.skew.BROADCAST_BYTES", 0)
    rows = families() + [
        (10_000 + i, apply_random_edits(generate_text("hot", 90), i % 20, i // 20))
        for i in range(140)
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id"),
        get_component_representatives(rows),
    )


def test_near_duplicates_matches_brute_force_on_sample_data(spark, sample):
    assert_rows(
        queries.near_duplicates(spark, sample),
        brute_force_jaccard_components(read_sample_rows(sample, "documents")),
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 44)
    other_text = generate_text(2, 30)
    # Sharing 40 of 50 shingles is exactly at the threshold. One more word drops the pair below it.
    at_threshold = f"{text} {generate_text(3, 10)}"
    below_threshold = f"{generate_text(4, 11)} {text}"
    retained_rows = [
        (1, text),
        (3, below_threshold),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            retained_rows
            + [(1, text), (2, at_threshold), (4, "shorter version"), (7, other_text)],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        [(*row, "en", "web", *CONFLICTING_COLUMNS) for row in retained_rows],
    )


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0


def test_connected_components_span_multiple_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    edges_df = materialize(
        create_df(spark, edges, {"a": "bigint", "b": "bigint"}).repartition(5)
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 140), 200]
    ]
    assert_rows(connected_components(edges_df, edges_per_task=20), expected)
