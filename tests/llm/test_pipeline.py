from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from hearthcast.storage import materialize
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, to_arrow

QUESTION = generate_text("question", 20)


def write_pipeline_inputs(input_dir: Path) -> str:
    pq.write_table(
        to_arrow([(1, QUESTION)], {"item_id": "bigint", "text": "string"}),
        input_dir / "benchmark.parquet",
    )
    pq.write_table(to_arrow([], COLUMNS), input_dir / "documents.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), None, "a" if doc_id < 2 else None)
        for doc_id in range(20)
    ]
    clean_rows += [
        (20, generate_text("long", 50_000), "en", None),
        (None, generate_text("no id", 200), "en", "a"),
    ]
    low_quality_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text("junk", 100).replace(" ", " | ")],
            start=100,
        )
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1]),
        (201, apply_random_edits(clean_rows[2][1], 0, 2)),
    ]
    contaminated_rows = [(300, f"{generate_text('leak', 100)} {QUESTION}")]
    docs_df, stage_id_counts = (
        with_conflicting_columns(
            documents(
                spark,
                clean_rows + low_quality_rows + duplicate_rows + contaminated_rows,
            )
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == with_conflicting_columns(documents(spark, [])).columns
        docs_df = materialize(stage(spark, docs_df, write_pipeline_inputs(tmp_path)))
        stage_id_counts.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id")))
        )

    assert stage_id_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (
            clean_rows + duplicate_rows + contaminated_rows,
            clean_rows + contaminated_rows,
            clean_rows,
        )
    ]
    assert stage_id_counts[3][0] == stage_id_counts[3][1] == stage_id_counts[3][
        None
    ] == 3 and set(stage_id_counts[3]) <= set(stage_id_counts[2])
    assert stage_id_counts[4] == stage_id_counts[3]


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_pipeline_inputs(tmp_path))
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.count() == 0
    )
