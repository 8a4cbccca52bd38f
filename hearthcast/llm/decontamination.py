"""Detect benchmark contamination in a corpus using a set-similarity join with prefix filtering.

Each benchmark item is split into windows, each represented as a set of shingles with their offsets.
If a document span contains r of a window's n shingles, it contains at least one of any n - r + 1
(Chaudhuri, Ganti and Kaushik, ICDE 2006), so only the n - r + 1 rarest in the corpus are joined.
Each match determines a candidate window position. Length and positional filters drop candidates
that do not fit in the document, and the rest are verified against the actual words.

Full texts are never shuffled. Documents are prefiltered with a bounded-size bitmap, and only the
few context words around each candidate match enter the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm import documents
from hearthcast.llm.arrays import (
    as_bytes,
    iter_chunks,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from hearthcast.llm.documents import KEY, KEY_TYPE
from hearthcast.llm.words import BARE_WORD_PATTERN, Words
from hearthcast.operators.skew import materialize_and_join
from hearthcast.storage import materialize

# Bitmap filter bits per token, capped at 16 MB in total. A denser bitmap only adds false positives to the join.
BITMAP_BITS_PER_TOKEN = 4_096
MAX_SIEVE_BITS = 1 << 27


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document span to part of a benchmark item.

    Attributes:
        window_words: words per window. A shorter item forms a single window.
        shingle_words: words per shingle. A shorter window forms a single shingle.
        percent: minimum percentage of a window's shingles that must match at the same offsets.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"need 1 <= shingle_words <= window_words and 0 < percent <= 100: {self}"
            )


def _words(chunk: pa.RecordBatch) -> Words:
    return Words(as_bytes(chunk["text"]), BARE_WORD_PATTERN, lower=True)


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct windows with their ``words``, shingle ``width`` and shingle hashes (``tokens``)."""

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _words(chunk)
            starts, lengths = words.windows(config.window_words)
            widths = np.minimum(lengths, config.shingle_words)
            n_tokens = lengths - widths + 1
            tokens = words.run_hashes(
                concat_ranges(starts, n_tokens), widths.repeat(n_tokens)
            ).view(np.int64)
            columns = {
                "item_id": chunk["item_id"].take(words.text_of[starts]),
                "words": to_list_array(
                    words.spelling(concat_ranges(starts, lengths)), lengths
                ),
                "width": widths.astype(np.int32),
                "tokens": to_list_array(tokens, n_tokens),
            }
            yield pa.record_batch(columns)

    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        documents.text(),
    )
    windows = items.mapInArrow(
        split_into_windows,
        "item_id string, words array<binary>, width int, tokens array<bigint>",
    )
    return materialize(windows.distinct())


def _build_bitmap_filter(tokens: DataFrame, n_tokens: int) -> Broadcast:
    """Build and broadcast a bitmap with the bit for each ``token`` set."""
    n_bits = min(
        1 << (max(n_tokens, 1) * BITMAP_BITS_PER_TOKEN - 1).bit_length(), MAX_SIEVE_BITS
    )
    bits = tokens.select(F.col("token").bitwiseAND(n_bits - 1).cast("int").alias("bit"))
    bitmasks = (
        bits.groupBy(F.shiftright("bit", 6))
        .agg(F.expr("bit_or(shiftleft(1L, bit & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return tokens.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _filter_shingles(
    words: Words, widths: list[int], bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and tokens of shingles that pass the bitmap filter, in text order."""
    positions = [np.empty(0, np.int64)]
    tokens = [np.empty(0, np.int64)]
    for width in widths:
        starts, hashes = words.ngrams(width)
        bits = hashes.view(np.int64) & (8 * len(bitmap) - 1)
        candidates = np.flatnonzero(bitmap[bits >> 3])
        matches = candidates[
            bitmap[bits[candidates] >> 3] >> (bits[candidates] & 7) & 1 == 1
        ]
        positions.append(starts[matches])
        tokens.append(hashes[matches].view(np.int64))
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(tokens)[order]


def _count_token_frequencies(
    texts: DataFrame, widths: list[int], bitmap: Broadcast
) -> DataFrame:
    """Count corpus-wide occurrences of each ``token`` that passes the bitmap filter."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens, counts = np.unique(
                _filter_shingles(_words(chunk), widths, bitmap.value)[1],
                return_counts=True,
            )
            yield pa.record_batch({"token": tokens, "n": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token bigint, n bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return a row for each of a window's rarest shingles, omitting those absent from the corpus, which cannot match."""
    with_frequency = materialize_and_join(
        shingles, frequencies, ["token"], "left"
    ).fillna(0, ["frequency"])
    by_frequency = F.array_sort(
        F.collect_list(F.struct("frequency", "token", "offset"))
    )
    windows = with_frequency.groupBy("item_id", "words", "width").agg(
        by_frequency.alias("shingles")
    )
    windows = windows.withColumn(
        "required", F.expr(f"int((size(shingles) * {config.percent} + 99) div 100)")
    )
    prefix = F.slice("shingles", 1, F.size("shingles") - F.col("required") + 1)
    tokens = windows.select("item_id", "words", "width", "required", F.inline(prefix))
    return materialize(tokens.filter("frequency > 0").drop("frequency"))


def _find_candidate_matches(
    texts: DataFrame, widths: list[int], bitmap: Broadcast, context_words: int
) -> DataFrame:
    """Materialize one row per input row, listing its candidate matches with up to ``context_words`` words on each side."""

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = _words(chunk)
            starts, tokens = _filter_shingles(words, widths, bitmap.value)
            doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            positions = starts - words.bounds[doc_indices]
            n_before = np.minimum(positions, context_words)
            lengths = n_before + np.minimum(words.remaining[starts], context_words + 1)
            context = to_list_array(
                words.spelling(concat_ranges(starts - n_before, lengths)), lengths
            )
            probes = to_struct_array(
                token=tokens,
                position=positions,
                n_before=n_before.astype(np.int32),
                context=context,
            )
            probes_per_doc = to_list_array(
                probes, np.bincount(doc_indices, minlength=len(chunk))
            )
            yield pa.record_batch(
                {KEY: chunk[KEY], "n_words": words.counts, "probes": probes_per_doc}
            )

    probe_type = (
        "struct<token: bigint, position: bigint, n_before: int, context: array<binary>>"
    )
    return materialize(
        texts.mapInArrow(
            build_probes,
            f"{KEY} {KEY_TYPE}, n_words bigint, probes array<{probe_type}>",
        )
    )


def _find_window_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts, and the ``item_id``, ``start`` and ``end`` of every window occurrence."""
    documents.use_small_batches(docs.sparkSession)
    texts = docs.select(documents.key(), documents.text())
    windows = _build_benchmark_windows(benchmark, config)
    shingles = windows.select(
        "item_id", "words", "width", F.posexplode("tokens").alias("offset", "token")
    )
    widths, n_tokens = shingles.agg(
        F.collect_set("width"), F.approx_count_distinct("token")
    ).first()
    prefixes = _select_prefix_shingles(
        shingles,
        _count_token_frequencies(
            texts, widths, _build_bitmap_filter(shingles, n_tokens)
        ),
        config,
    )
    doc_probes = _find_candidate_matches(
        texts, widths, _build_bitmap_filter(prefixes, n_tokens), config.window_words - 1
    )

    candidates = materialize_and_join(
        doc_probes.select(KEY, "n_words", F.inline("probes")), prefixes, ["token"]
    )
    length = F.size("words")
    start = F.col("position") - F.col("offset")
    in_bounds = (
        (length <= F.col("n_words"))
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )

    def shingle_matches_at(index: Column) -> Column:
        doc_shingle = F.slice(
            "context", index + F.col("n_before") - F.col("offset"), "width"
        )
        return doc_shingle == F.slice("words", index, "width")

    overlap = F.size(
        F.filter(F.sequence(F.lit(1), length - F.col("width") + 1), shingle_matches_at)
    )
    verified = candidates.filter(F.when(in_bounds, overlap >= F.col("required")))
    spans = verified.select(
        KEY, "item_id", start.alias("start"), (start + length).alias("end")
    )
    return doc_probes.select(KEY, "n_words"), spans


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], span["start"])).alias("n"),
            end.alias("end"),
        )

    return F.aggregate(
        F.array_sort(spans), F.expr("named_struct('n', 0L, 'end', 0L)"), merge_span
    )["n"]


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Measure the overlap between each document and the benchmark items (``item_id``, ``text``).

    A-Z is lowercased and ASCII punctuation separates words. Null text is treated as empty in both inputs.
    A null item id is reported as the empty string, and duplicate items count once. Duplicate document
    rows are preserved, and their ids may be null. Texts are not truncated, and other columns are
    ignored.

    Returns:
        ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by any matched window; and
        ``items``, the sorted string ids of the matched benchmark items.
    """
    word_counts, spans = _find_window_occurrences(docs, benchmark, config)
    hits = spans.groupBy(KEY).agg(
        _count_covered_words(F.collect_set(F.struct("start", "end"))).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    return documents.join_on_doc_key(word_counts, hits, "left").selectExpr(
        f"{KEY}.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``benchmark_overlap`` finds a match, leaving the rest unchanged."""
    return documents.without(
        docs,
        _find_window_occurrences(docs, benchmark, config)[1].select(KEY).distinct(),
    )
