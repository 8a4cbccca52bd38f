import random
import re
from collections import defaultdict
from itertools import groupby

import pytest

from hearthcast.llm import postings, queries, suffix_dedup
from hearthcast.llm.suffix_dedup import PassageConfig, remove_repeated_passages
from hearthcast.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_rows


def positions_to_spans(positions: set[int]) -> list[dict]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]


def brute_force_duplicate_spans(rows: list[tuple], min_words: int = 50) -> list[tuple]:
    ngram_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for row in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words = tokenize_words(row[1])
        for start in range(len(words) - min_words + 1):
            ngram_index[tuple(words[start : start + min_words])].append(
                (row, range(start, start + min_words))
            )
    for occurrences in ngram_index.values():
        for occurrence_index, (row, positions) in enumerate(
            occurrences if len(occurrences) > 1 else ()
        ):
            repeated[row].update(positions)
            removed[row].update(positions if occurrence_index else ())

    def build_expected_row(row: tuple) -> tuple:
        word_positions = iter(range(len(row[1] or "")))
        deduplicated_text = row[1] and re.sub(
            r"(?a)\S+\s*",
            lambda match: "" if next(word_positions) in removed[row] else match[0],
            row[1],
        )
        return (
            row[0],
            len(repeated[row]),
            len(removed[row]),
            positions_to_spans(repeated[row]),
            positions_to_spans(removed[row]),
            deduplicated_text,
        )

    return [build_expected_row(row[:2]) for row in rows]


def test_removes_duplicate_passages_and_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "again " * 120,
        generate_text("long", 30_000),
        apply_random_edits(generate_text("long", 30_000), 0, 300),
    ]
    for size in (49, 50, 51, 200):
        for offset in (0, 20, 40):
            texts.append(
                f"{generate_text((size, offset), offset)} {generate_text(size, size)}\n{generate_text((offset, size), 40 - offset)}"
            )
    texts += [
        generate_text(50, 50).replace(" ", " \n"),
        generate_text(50, 50).upper(),
        f"{generate_text(7, 60)} and {generate_text(7, 60)}",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(200, 200)),
        (100, generate_text(8, 70)),
        (100, generate_text(8, 70)),
        (100, generate_text(51, 51)),
    ]
    assert_rows(
        remove_repeated_passages(with_conflicting_columns(documents(spark, rows))),
        brute_force_duplicate_spans(rows),
    )


@pytest.mark.parametrize("piece", [3, 10_000])
def test_finds_matches_between_non_adjacent_suffixes(
    spark, as_if_large, configure, monkeypatch, piece
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_PIECE", piece)
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_BATCH", 100)
    monkeypatch.setattr(postings, "PROBE_FRACTION", 0.5)
    monkeypatch.setattr(postings, "HOT_KEY_POSTINGS", 40)
    monkeypatch.setattr("hearthcast.operators.skew.BROADCAST_BYTES", 0)
    rng = random.Random(0)
    rows = [(doc_id, " ".join(rng.choices("ab", k=doc_id))) for doc_id in range(120)]
    assert_rows(
        remove_repeated_passages(documents(spark, rows), PassageConfig(min_words=16)),
        brute_force_duplicate_spans(rows, 16),
    )


def test_minimisers_sample_suffixes_at_expected_density():
    start_positions, _, _ = PassageConfig().minimisers(
        Words([generate_text(0, 33_000).encode()])
    )
    assert len(start_positions) == pytest.approx(2_000, rel=0.1)


def test_repeated_passages_matches_brute_force_on_sample_data(spark, sample):
    expected = [
        (row[0], row[1] > 0, row[1], row[2], row[5])
        for row in brute_force_duplicate_spans(read_sample_rows(sample, "documents"))
    ]
    assert_rows(
        queries.repeated_passages(spark, sample).drop(
            "repeated_spans", "removed_spans"
        ),
        expected,
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
