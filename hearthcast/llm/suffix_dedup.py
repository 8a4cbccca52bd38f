"""Substring deduplication: find and remove long repeated passages with a sparse suffix array.

Only suffixes that start at a minimiser are sampled (Grabowski and Raniszewski, 2015). The minimiser
of a window of ``min_words`` words is its seed (word n-gram) with the smallest hash. It depends only
on the window's content, so every occurrence of a passage samples the same suffixes.

1. Suffixes with a unique seed are filtered out before any text is attached to them.
2. Spark sorts the remaining suffixes, each truncated to one window and paired with its left context.
3. Common prefixes of adjacent suffixes give the match lengths to the right, and sorting the left
   contexts gives those to the left. A window is repeated if both matches with one other suffix cover it.
4. Hot seeds are salted into several pieces, whose distinct windows are then compared across pieces.

The result is equivalent to comparing all windows. Words are compared by their 32-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm import documents
from hearthcast.llm.arrays import (
    as_bytes,
    iter_chunks,
    mark_first_seen,
    to_list_array,
    owners,
    mark_run_starts,
    mix64,
    to_struct_array,
)
from hearthcast.llm.documents import KEY, KEY_TYPE
from hearthcast.llm.postings import Postings, find_shared_postings
from hearthcast.llm.words import Words
from hearthcast.operators.skew import materialize_and_join
from hearthcast.session import get_shuffle_partitions
from hearthcast.storage import materialize

SUFFIXES_PER_PIECE = 256

_SUFFIXES_PER_BATCH = 20_000
_BYTES_PER_WORD = 6
_PIECE_KEY = ["seed", "piece"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class PassageConfig:
    """Configuration for repeated passage detection.

    Attributes:
        min_words: the minimum passage length in words.
        sparsity: the number of seeds per window, up to 63. About ``2 / sparsity`` of all suffixes are
            sampled. It affects only performance.
    """

    min_words: int = 50
    sparsity: int = 32

    def __post_init__(self):
        if self.min_words < 1 or not 1 <= self.sparsity <= 63:
            raise ValueError(f"need min_words >= 1 and a sparsity from 1 to 63: {self}")

    @property
    def n_seeds(self) -> int:
        return min(self.sparsity, self.min_words - self.min_words // 3)

    def minimisers(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sampled suffix's start index, seed hash, and bitmask of the windows that selected it.

        Bit b of a mask represents the window that starts b words before the suffix.
        """
        seed_length = self.min_words - self.n_seeds + 1
        seed_starts = np.arange(max(len(words) - seed_length + 1, 0))
        seed_hashes = words.run_hashes(seed_starts, seed_length)
        rolling_min = seed_hashes >> 32 << 32 | seed_starts.view(np.uint64)
        span = 1
        while span < self.n_seeds:
            step = min(span, self.n_seeds - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step

        window_starts = np.flatnonzero(words.remaining >= self.min_words)
        selected = (rolling_min[window_starts] & 0xFFFFFFFF).view(np.int64)
        run_starts = np.flatnonzero(mark_run_starts(selected))
        return (
            selected[run_starts],
            seed_hashes[selected[run_starts]],
            np.bitwise_or.reduceat(1 << selected - window_starts, run_starts),
        )


def _iter_unseen_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Yield each chunk and its words, deduplicating rows by digest within the task."""
    seen = set()
    for chunk in iter_chunks(batches):
        chunk = chunk.filter(
            mark_first_seen(chunk[KEY].field("digest").to_pylist(), seen)
        )
        yield chunk, Words(as_bytes(chunk["text"]))


def _find_shared_seeds(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Return the ``anchors`` of each ``digest``: the position and number of pieces of each shared seed."""

    def iter_seed_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for chunk, words in _iter_unseen_documents(batches):
            starts, seed_hashes, _ = config.minimisers(words)
            doc_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            yield Postings(
                mix64(seed_hashes),
                chunk[KEY].field("digest").to_numpy()[doc_idx],
                starts - words.bounds[doc_idx],
            )

    estimated_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    shared_seeds = find_shared_postings(
        texts, iter_seed_postings, 2 * estimated_words // (config.n_seeds + 1)
    )
    n_pieces = F.ceil(F.col("holders") / SUFFIXES_PER_PIECE).cast("int")
    anchors = F.array_sort(
        F.collect_list(
            F.struct(F.col("value").alias("position"), n_pieces.alias("n_pieces"))
        )
    )
    return materialize(
        shared_seeds.groupBy(F.col("owner").alias("digest")).agg(
            anchors.alias("anchors")
        )
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _binary_to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.uint32).reshape(len(rows), -1)


def _build_suffix_array(
    texts: DataFrame, anchors: DataFrame, config: PassageConfig
) -> DataFrame:
    """Extract the suffix at each anchor and sort the suffixes within each (seed, piece) group."""
    right_offsets = np.arange(config.min_words)
    left_offsets = np.arange(1, config.n_seeds + 1)

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _iter_unseen_documents(batches):
            position, n_pieces = (
                field.to_numpy() for field in chunk["anchors"].flatten().flatten()
            )
            doc_idx = owners(chunk["anchors"].value_lengths().to_numpy())
            starts, seed_hashes, window_masks = config.minimisers(words)
            starts, minimiser_idx, anchor_idx = np.intersect1d(
                starts, words.bounds[doc_idx] + position, return_indices=True
            )
            window_masks = window_masks[minimiser_idx]
            doc_idx = doc_idx[anchor_idx]
            n_pieces = n_pieces[anchor_idx]

            # Zero out words outside all of a suffix's windows. This also excludes words from adjacent documents.
            word_hashes = words.hashes.astype(np.uint32)
            min_offset = np.bitwise_count((window_masks & -window_masks) - 1).astype(
                np.int64
            )
            right = word_hashes.take(starts[:, None] + right_offsets, mode="clip") * (
                right_offsets < config.min_words - min_offset[:, None]
            )
            left = word_hashes.take(starts[:, None] - left_offsets, mode="clip") * (
                window_masks[:, None] >> left_offsets > 0
            )
            salt = mix64(
                chunk[KEY].field("digest").to_numpy()[doc_idx] + position[anchor_idx]
            ).view(np.int64)
            columns = {
                "seed": seed_hashes[minimiser_idx].view(np.int64),
                "piece": np.where(n_pieces > 1, 1 + salt % n_pieces, 0),
                KEY: chunk[KEY].take(doc_idx),
                "position": position[anchor_idx],
                "windows": window_masks,
            }
            yield pa.record_batch(
                columns
                | {
                    "suffix": _matrix_to_binary(right),
                    "before": _matrix_to_binary(left),
                }
            )

    with_digest = texts.withColumn("digest", F.col(f"{KEY}.digest"))
    candidate_docs = materialize_and_join(
        with_digest, anchors.select("digest"), ["digest"], "left_semi", hot_keys=False
    )
    schema = f"seed bigint, piece bigint, {KEY} {KEY_TYPE}, position int, windows bigint, suffix binary, before binary"
    suffixes = candidate_docs.join(anchors, "digest").mapInArrow(
        extract_suffixes, schema
    )
    return suffixes.repartition(
        get_shuffle_partitions(texts.sparkSession), *_PIECE_KEY
    ).sortWithinPartitions(*_PIECE_KEY, "suffix")


def _rebatch_by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted suffixes into tables of about ``_SUFFIXES_PER_BATCH`` rows without splitting a piece."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _SUFFIXES_PER_BATCH:
            table = pa.Table.from_batches(pending)
            if last_piece_start := np.flatnonzero(
                mark_run_starts(*(table[name].to_numpy() for name in _PIECE_KEY))
            )[-1]:
                yield table[:last_piece_start]
                pending = table[last_piece_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _common_prefix_lengths(rows: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) with the previous row in words, or -1 at the start of a piece."""
    lcp = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    return np.where(mark_run_starts(piece), -1, np.append(0, lcp))


def _mask_repeated_windows(suffixes: pa.Table, config: PassageConfig) -> pa.Table:
    """Build bitmasks of the duplicate windows in each piece: all occurrences (``repeated``) and all but the first (``later``).

    For salted seeds, also emit the first occurrence of each distinct window with its hash, to compare across pieces.
    """
    piece = np.cumsum(
        mark_run_starts(*(suffixes[name].to_numpy() for name in _PIECE_KEY))
    )
    right = _binary_to_matrix(suffixes["suffix"])
    left = _binary_to_matrix(suffixes["before"])
    left_order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in (*_PIECE_KEY, "before")]
    ).to_numpy()
    right_lcp = _common_prefix_lengths(right, piece)
    left_lcp = _common_prefix_lengths(left[left_order], piece[left_order])
    left_rank = np.argsort(left_order)

    locations = suffixes.select([KEY, "position"])
    sort_keys = locations.flatten().rename_columns(["doc_id", "digest", "position"])
    corpus_order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    corpus_rank = np.cumsum(
        mark_run_starts(
            *(
                sort_keys[name].to_numpy()[corpus_order]
                for name in ("digest", "position")
            )
        )
    )
    window_masks = suffixes["windows"].to_numpy()[corpus_order]
    is_salted = suffixes["piece"].to_numpy() > 0

    repeated, later = np.zeros((2, len(suffixes)), np.int64)
    hash_coefficients = mix64(np.arange(1, config.min_words + 1))
    mask_tables = []

    def append_masks(rows: np.ndarray, **columns: np.ndarray | pa.Array) -> None:
        mask_tables.append(
            pa.table(
                dict(zip(locations.column_names, locations.take(rows).columns))
                | columns
            )
        )

    for offset in range(config.n_seeds):
        # Two windows are equal if every LCP between them is long enough, in both the left and right sort orders.
        candidate_idx = np.flatnonzero(window_masks >> offset & 1)
        rows = corpus_order[candidate_idx]
        right_class = np.cumsum(right_lcp < config.min_words - offset)[rows]
        window_key = right_class << 32 | np.cumsum(left_lcp < offset)[left_rank[rows]]
        order = np.argsort(window_key, kind="stable")
        rows, is_first, row_rank = (
            rows[order],
            mark_run_starts(window_key[order]),
            corpus_rank[candidate_idx[order]],
        )
        group_id = np.cumsum(is_first) - 1
        is_later = row_rank > row_rank[is_first][group_id]
        later[rows[is_later]] |= 1 << offset
        repeated[rows[np.bincount(group_id, is_later)[group_id] > 0]] |= 1 << offset

        first_rows = rows[is_first & is_salted[rows]]
        word_hashes = np.hstack(
            [
                left[first_rows, :offset][:, ::-1],
                right[first_rows, : config.min_words - offset],
            ]
        )
        bit = np.full(len(first_rows), 1 << offset)
        append_masks(
            first_rows,
            repeated=bit,
            later=bit,
            window=(word_hashes.astype(np.uint64) @ hash_coefficients).view(np.int64),
        )

    repeated_rows = np.flatnonzero(repeated)
    append_masks(
        repeated_rows,
        repeated=repeated[repeated_rows],
        later=later[repeated_rows],
        window=pa.nulls(len(repeated_rows), pa.int64()),
    )
    return pa.concat_tables(mask_tables).combine_chunks()


def _compute_repeat_masks(suffix_array: DataFrame, config: PassageConfig) -> DataFrame:
    """Return one or more rows of window bitmasks for each suffix that has repeated windows."""

    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _rebatch_by_piece(batches):
            yield from _mask_repeated_windows(suffixes, config).to_batches()

    schema = (
        f"{KEY} {KEY_TYPE}, position int, repeated bigint, later bigint, window bigint"
    )
    masks = materialize(suffix_array.mapInArrow(compare_suffixes, schema))

    sort_key = F.struct(F.col(f"{KEY}.doc_id").isNull(), KEY, "position")
    first_per_piece = masks.filter("window IS NOT NULL").withColumn("place", sort_key)
    cross_piece_repeats = (
        first_per_piece.groupBy("window")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    cross_piece_masks = materialize_and_join(
        first_per_piece, cross_piece_repeats, ["window"]
    ).withColumn("later", F.expr("IF(place = first, 0, later)"))
    columns = [KEY, "position", "repeated", "later"]
    return (
        masks.filter("window IS NULL")
        .select(columns)
        .union(cross_piece_masks.select(columns))
    )


def _spans(marks: DataFrame, config: PassageConfig) -> DataFrame:
    """Merge the ``repeated`` and ``later`` windows of each document in ``marks`` into word spans."""
    window_offsets = np.arange(config.n_seeds)

    def merge_windows(batch: pa.RecordBatch, mask_name: str) -> pa.ListArray:
        flat_marks = batch["marks"].flatten()
        packed_positions = (
            owners(batch["marks"].value_lengths().to_numpy()) << 32
            | flat_marks.field("position").to_numpy()
        )
        window_starts = np.sort(
            (packed_positions[:, None] - window_offsets)[
                flat_marks.field(mask_name).to_numpy()[:, None] >> window_offsets & 1
                == 1
            ]
        )
        is_span_start = np.diff(window_starts, prepend=-(1 << 32)) > config.min_words
        span_starts = window_starts[is_span_start]
        span_ends = window_starts[np.roll(is_span_start, -1)] + config.min_words
        spans = to_struct_array(
            start=span_starts.astype(np.int32), end=span_ends.astype(np.int32)
        )
        return to_list_array(
            spans, np.bincount(span_starts >> 32, minlength=len(batch))
        )

    def build_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_starts = np.flatnonzero(
                mark_run_starts(
                    batch["marks"].offsets.to_numpy()[:-1] // _SUFFIXES_PER_BATCH
                )
            )
            for chunk in (
                batch[start:end]
                for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)])
            ):
                yield pa.record_batch(
                    {KEY: chunk[KEY]}
                    | {
                        mask_name: merge_windows(chunk, mask_name)
                        for mask_name in ("repeated", "later")
                    }
                )

    per_document = marks.groupBy(KEY).agg(
        F.collect_list(F.struct("position", "repeated", "later")).alias("marks")
    )
    return per_document.mapInArrow(
        build_spans, f"{KEY} {KEY_TYPE}, repeated {_SPANS_TYPE}, later {_SPANS_TYPE}"
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove each word span and its trailing whitespace."""
    word_starts = np.append(Words([text]).byte_starts(), len(text))
    bounds = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def remove_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Deduplicate sequences of ``min_words`` words within and across documents, keeping the first occurrence.

    Words are compared exactly, ignoring the whitespace between them. The first occurrence is the one
    with the lowest id and position, with null ids last. A null text has no words and stays null. Rows
    with the same id and text count as one document: all are returned, and they are not deduplicated
    against each other. Texts are not truncated, and other columns are ignored.

    Returns:
        ``doc_id``; ``n_repeated_words`` and ``n_removed_words``; the spans ``repeated`` (including first
        occurrences) and ``removed``, as zero-based, end-exclusive word offsets; and the remaining ``text``.
    """

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            pairs = zip(
                chunk["text"].cast(pa.binary()).to_pylist(),
                chunk["removed"].to_pylist(),
            )
            deduplicated = pa.array(
                [
                    _remove_spans(text, spans) if spans else text
                    for text, spans in pairs
                ],
                pa.binary(),
            )
            yield chunk.drop_columns("text").append_column(
                "text", deduplicated.view(pa.string())
            )

    documents.use_small_batches(docs.sparkSession)
    texts = docs.select(documents.key(), F.col("text").cast("string"))
    spans = _spans(
        _compute_repeat_masks(
            _build_suffix_array(texts, _find_shared_seeds(texts, config), config),
            config,
        ),
        config,
    )
    with_spans = documents.join_on_doc_key(texts, spans, "left").selectExpr(
        f"{KEY}.doc_id",
        "coalesce(aggregate(repeated, 0L, (n, span) -> n + span.end - span.start), 0) AS n_repeated_words",
        "coalesce(aggregate(later, 0L, (n, span) -> n + span.end - span.start), 0) AS n_removed_words",
        "coalesce(repeated, array()) AS repeated",
        "coalesce(later, array()) AS removed",
        "text",
    )
    return with_spans.mapInArrow(remove_duplicate_spans, with_spans.schema)
