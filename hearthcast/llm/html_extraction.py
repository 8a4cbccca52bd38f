"""Extract the main text of web pages using a conditional random field (CRF) over their leaf blocks."""

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.arrays import as_bytes, iter_chunks
from hearthcast.llm.crf import LabelledSequence, LinearChainCRF
from hearthcast.llm.documents import bounded_sample, use_small_batches
from hearthcast.llm.html_blocks import (
    N_RELATIONS,
    extract_block_traits,
    features,
    parse_leaf_blocks,
)
from hearthcast.llm.html_layouts import generate_training_pages

MAX_TRAINING_PAGES = 2_000


def _label_blocks(html: str, main_text: str) -> LabelledSequence:
    """Label a page's blocks by aligning them with the lines of its main text."""
    blocks = parse_leaf_blocks(html)
    labels = [False] * len(blocks)
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], main_text.split("\n"), autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    block_traits, relations = extract_block_traits(blocks)
    return LabelledSequence(
        [features(traits) for traits in block_traits], relations, labels
    )


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> LinearChainCRF:
    """Train the CRF on labelled pages with columns ``html`` and ``text`` (the main text, one line per block).

    Rows with a null in either column are dropped, and up to ``max_pages`` are sampled by content hash.
    Raises ValueError if no blocks remain.
    """

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = map(
                _label_blocks, batch["html"].to_pylist(), batch["text"].to_pylist()
            )
            if rows := [
                sequence._asdict() for sequence in sequences if sequence.labels
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    sampled_pages = bounded_sample(
        labelled_pages.select("html", "text").dropna(), max_pages
    )
    sequences = sampled_pages.mapInArrow(
        build_sequences,
        "features array<array<string>>, links array<bigint>, labels array<boolean>",
    )
    return LinearChainCRF.fit(
        [LabelledSequence(**row) for row in sequences.toArrow().to_pylist()],
        N_RELATIONS,
    )


def train_default_extractor(spark: SparkSession) -> LinearChainCRF:
    """Train a CRF on synthetic pages with common layouts, for users without their own labelled data."""
    html, text = zip(*generate_training_pages())
    return train_extractor(
        spark.createDataFrame(pa.table({"html": html, "text": text}))
    )


def extract_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Extract the main text from the full HTML of each row (``page_id``, ``url``, ``html``) without a shuffle.

    Blocks classified as content are joined with newlines, and ``<br>`` is treated as whitespace.
    Null or empty HTML yields an empty string. Ids and URLs may be null, duplicate rows are
    preserved, and other columns are ignored.

    Returns:
        ``page_id``, ``url``, ``text``, and ``n_chars``, the text length in code points.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            score_cache, texts = {}, []
            for html in as_bytes(chunk["text"]):
                blocks = parse_leaf_blocks(html.decode(errors="replace"))
                block_traits, relations = extract_block_traits(blocks)
                score_cache |= {
                    traits: model.score(features(traits))
                    for traits in set(block_traits).difference(score_cache)
                }
                labels = model.decode(
                    [score_cache[traits] for traits in block_traits], relations
                )
                texts.append(
                    "\n".join(
                        block.text
                        for block, is_content in zip(blocks, labels)
                        if is_content
                    )
                )
            yield chunk.drop_columns("text").append_column(
                "text", pa.array(texts, pa.string())
            )

    use_small_batches(pages.sparkSession)
    html_df = pages.select("page_id", "url", F.col("html").cast("string").alias("text"))
    return html_df.mapInArrow(extract_batches, html_df.schema).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
