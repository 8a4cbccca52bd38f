"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no downstream cost.
2. Match the sets' PartEnum signatures in a single shuffle.
3. Apply prefix filtering: keep only as many of each set's rarest shared signatures as are needed
   to find every link. Signatures with the same minimum owner (the leader) form one neighbourhood,
   in which every two members are a candidate pair.
4. In large neighbourhoods, group the sets near the centre into a clique. Its links are counted
   without pairwise comparison, so a large group of near-duplicates has linear cost.
   ``drop_near_duplicates`` needs no counts, and uses the larger star of all sets linked to the
   most central one.
5. Partition the remaining candidates into bounded-size tiles and compute exact overlaps in each.
   A tile emits link counts and a spanning forest, never individual pairs.
6. Merge the cores (cliques or stars) and the forests into connected components.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.llm import documents
from hearthcast.llm.arrays import (
    as_bytes,
    iter_chunks,
    mark_first_seen,
    offsets,
    owners,
    mark_run_starts,
)
from hearthcast.llm.cliques import find_cliques, find_stars
from hearthcast.llm.components import connected_components, find_component_roots
from hearthcast.llm.documents import KEY, KEY_TYPE
from hearthcast.llm.partenum import BAND_BITS, PartEnum, ShingleSets
from hearthcast.llm.postings import Postings, find_shared_postings
from hearthcast.operators.skew import materialize_and_join
from hearthcast.session import get_shuffle_partitions
from hearthcast.storage import materialize

# Approximate size limits per block. A tile compares two blocks of a neighbourhood.
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 500_000

# Approximate number of sets sampled to choose a large neighbourhood's centre, capped at one block.
_CENTRE_SAMPLE_SIZE = 32

_MATRIX_CELLS = 4_000_000
_ROWS_PER_BATCH = 10_000
_SET_KEY = ["tag", "check"]
_TILE_KEY = ["leader", "low_block", "high_block"]


class _TileMember(NamedTuple):
    """A shingle set assigned to a tile."""

    tile: tuple[int, int, int]
    block: int
    node: int
    copies: int
    clique: int
    leaders: list[int]
    shingles: bytes


def _summarise_shingle_sets(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Materialize one row per id with its key, row count, and shingle set size and hashes."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = ShingleSets.of(as_bytes(chunk["text"]), scheme.shingle_words)
            columns = {
                "n_shingles": sets.sizes,
                KEY: chunk[KEY],
                "tag": sets.tags(),
                "check": sets.checks(),
            }
            yield pa.record_batch(columns)

    rows = texts.mapInArrow(
        summarise_batches,
        f"n_shingles bigint, {KEY} {KEY_TYPE}, tag bigint, check bigint",
    )
    per_id = rows.groupBy(f"{KEY}.doc_id").agg(
        F.max(F.struct("*")).alias("fullest"), F.count("*").alias("n_rows")
    )
    return materialize(per_id.select("fullest.*", "n_rows"))


def _find_neighbourhoods(
    texts: DataFrame, n_shingles: int, scheme: PartEnum
) -> DataFrame:
    """Return the neighbourhood ``leaders`` for each ``tag`` that has candidates."""

    def generate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        seen = set()
        for chunk in iter_chunks(batches):
            sets = ShingleSets.of(as_bytes(chunk["text"]), scheme.shingle_words)
            keep_mask = mark_first_seen(
                zip(sets.tags().tolist(), sets.sizes.tolist()), seen
            ) & (sets.sizes > 0)
            if keep_mask.any():
                yield scheme.signatures(sets.only(keep_mask))

    shared_postings = find_shared_postings(
        texts.select("text"), generate_signatures, n_shingles
    )
    # Prefix filter: similar sets share at least `value` signatures, so the `value - 1` most frequent can be dropped.
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("holders"), "leader")
    rarest = shared_postings.withColumn(
        "place", F.row_number().over(frequency_window)
    ).filter("place >= value")
    tag, leader = (F.shiftright(name, BAND_BITS) for name in ("owner", "leader"))
    leaders_by_tag = materialize(
        rarest.groupBy(tag.alias("tag")).agg(F.collect_set(leader).alias("leaders"))
    )

    # Near-duplicates share several neighbourhoods. Map each leader to its own minimum leader to reduce comparisons.
    leader_mapping = leaders_by_tag.select(
        F.col("tag").alias("leader"), F.array_min("leaders").alias("merged")
    )
    memberships = materialize_and_join(
        leaders_by_tag.select("tag", F.explode("leaders").alias("leader")),
        leader_mapping,
        ["leader"],
        "left",
    )
    return memberships.groupBy("tag").agg(
        F.collect_set(F.coalesce("merged", "leader")).alias("leaders")
    )


def _with_shingles(
    texts: DataFrame, node_metadata: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Add packed ``shingles`` to the metadata of each ``node`` and drop its ``KEY``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for chunk in iter_chunks(batches):
            chunk = chunk.filter(mark_first_seen(chunk["node"].to_pylist(), seen))
            sets = ShingleSets.of(as_bytes(chunk["text"]), scheme.shingle_words)
            packed = [
                hashes.tobytes()
                for hashes in np.split(sets.hashes, offsets(sets.sizes))[1:-1]
            ]
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(packed, pa.binary())
            )

    members = documents.join_on_doc_key(texts, node_metadata).select(
        *node_metadata.drop(KEY).columns, "text"
    )
    return members.mapInArrow(
        shingle_batches, members.drop("text").schema.toDDL() + ", shingles binary"
    )


def _count_blocks(n_sets: Column, n_shingles: Column) -> Column:
    return F.ceil(F.greatest(n_sets / SETS_PER_BLOCK, n_shingles / SHINGLES_PER_BLOCK))


def _assign_large_neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Assign sets to their largest multi-block neighbourhood (``crowd``) and flag the centre sample (``votes``)."""
    memberships = candidates.withColumn("crowd", F.explode("leaders"))
    sizes = memberships.groupBy("crowd").agg(
        F.count("*").alias("n_sets"),
        _count_blocks(F.count("*"), F.sum("n_shingles")).alias("n_blocks"),
    )
    large_memberships = materialize_and_join(
        memberships, sizes.filter("n_sets > 1 AND n_blocks > 1"), ["crowd"]
    )
    assignments = large_memberships.groupBy(KEY, "node", "copies").agg(
        F.max(F.struct("n_sets", "n_blocks", "crowd")).alias("largest")
    )
    sample_interval = F.greatest(
        "largest.n_blocks", F.ceil(F.col("largest.n_sets") / _CENTRE_SAMPLE_SIZE)
    )
    is_sampled = F.pmod(F.xxhash64("node"), sample_interval) == 0
    return assignments.select(
        KEY, "node", "copies", "largest.crowd", is_sampled.alias("votes")
    )


def _plan_block_layouts(memberships: DataFrame) -> DataFrame:
    """Compute the block layout of each neighbourhood that has pairs to compare.

    The largest clique is the ``core`` and spans ``n_core`` blocks. The remaining sets span ``n_rim`` blocks.
    """
    size_cols = ["n_sets", "n_shingles"]
    clique_sizes = memberships.groupBy("leader", "clique").agg(
        F.count("*").alias("n_sets"), F.sum("n_shingles").alias("n_shingles")
    )
    core = F.max(F.when(F.col("clique").isNotNull(), F.struct(*size_cols, "clique")))
    sizes = clique_sizes.groupBy("leader").agg(
        core.alias("core"), *[F.sum(name).alias(name) for name in size_cols]
    )
    core_sizes = [F.coalesce(f"core.{name}", F.lit(0)) for name in size_cols]
    non_core_sizes = [
        F.col(name) - core_size for name, core_size in zip(size_cols, core_sizes)
    ]
    block_counts = _count_blocks(*core_sizes).alias("n_core"), _count_blocks(
        *non_core_sizes
    ).alias("n_rim")
    return (
        sizes.filter("n_sets > 1")
        .select("leader", F.col("core.clique").alias("core"), *block_counts)
        .filter("n_rim > 0")
    )


def _assign_blocks(candidates: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign each set a ``clique`` (its own node by default) and a block per neighbourhood (``seats``).

    Each block is compared with the first ``n_others`` blocks. Non-core blocks are numbered first,
    so core blocks are never compared with each other.
    """
    with_cliques = candidates.join(
        cliques.selectExpr("node", "root AS clique"), "node", "left"
    )
    memberships = with_cliques.withColumn("leader", F.explode("leaders"))
    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    n_non_core = F.col("n_rim")
    n_blocks = n_non_core + F.col("n_core")
    block_assignment = F.struct(
        "leader",
        n_blocks.alias("n_blocks"),
        F.when(in_core, n_non_core + F.pmod(node_hash, "n_core"))
        .otherwise(F.pmod(node_hash, n_non_core))
        .alias("block"),
        F.when(in_core, n_non_core).otherwise(n_blocks).alias("n_others"),
    )
    assignments = materialize_and_join(
        memberships, _plan_block_layouts(memberships), ["leader"]
    ).withColumn("seat", block_assignment)
    per_set = assignments.groupBy(
        KEY, "node", "copies", F.coalesce("clique", "node").alias("clique")
    )
    return per_set.agg(F.collect_list("seat").alias("seats"))


def _replicate_to_tiles(sets: DataFrame) -> DataFrame:
    """Replicate each set to every tile that includes its block, keeping each tile's rows contiguous.

    A neighbourhood's tiles are partitioned round-robin. Hash partitioning would cause skew, giving
    some tasks several tiles and others none.
    """
    assignments = sets.select(
        "*", F.col("seats.leader").alias("leaders"), F.inline("seats")
    )
    block_pairs = assignments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1))
    )
    tiled = block_pairs.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )
    round_robin_index = F.hash("leader") + F.expr(
        "low_block * n_blocks - low_block * (low_block + 1) div 2 + high_block"
    )
    n_partitions = get_shuffle_partitions(sets.sparkSession)
    rows = tiled.select(
        *_TILE_KEY,
        *_TileMember._fields[1:],
        F.pmod(round_robin_index, n_partitions).cast("int").alias("task"),
    )
    return (
        rows.repartitionById(n_partitions, "task")
        .drop("task")
        .sortWithinPartitions(*_TILE_KEY, "node")
    )


def _count_pairwise_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    is_run_start = mark_run_starts(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row = owners([len(members) for members in sets])[order[is_shared]]
    column = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = max(_MATRIX_CELLS // len(sets), 1)
    for chunk in np.split(
        np.arange(len(column)), np.flatnonzero(mark_run_starts(column // chunk_width))
    )[1:]:
        incidence = np.zeros(
            (len(sets), column[chunk[-1]] % chunk_width + 1), np.float32
        )
        incidence[row[chunk], column[chunk] % chunk_width] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _verify_tile(members: list[_TileMember], scheme: PartEnum) -> np.ndarray:
    """Return each linked set's node, its root in the tile and its count of linked documents outside its clique."""
    leader, low_block, high_block = members[0].tile
    sets = [np.frombuffer(member.shingles, np.uint64) for member in members]
    sizes = np.array([len(hashes) for hashes in sets])
    block, node, copies, clique = np.array(
        [
            (member.block, member.node, member.copies, member.clique)
            for member in members
        ]
    ).T

    adjacency = scheme.links(_count_pairwise_overlaps(sets), sizes[:, None], sizes) & (
        clique[:, None] != clique
    )
    if low_block != high_block:
        adjacency &= block[:, None] != block
    if adjacency.any():
        # A pair can occur in several neighbourhoods. Count it only in the one with the smallest leader.
        smaller_leaders = [
            np.array([other for other in member.leaders if other < leader], np.int64)
            for member in members
        ]
        adjacency &= _count_pairwise_overlaps(smaller_leaders) == 0
    root = node[find_component_roots(len(node), *np.nonzero(np.triu(adjacency)))]
    return np.column_stack([node, root, adjacency @ copies])[adjacency.any(axis=1)]


def _verify(tiles: DataFrame, scheme: PartEnum) -> DataFrame:
    output_cols = ["node", "root", "n_links"]

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                yield _TileMember(row[: len(_TILE_KEY)], *row[len(_TILE_KEY) :])

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for _, tile in groupby(iter_members(batches), lambda member: member.tile):
            unique_members = list({member.node: member for member in tile}.values())
            buffer.extend(_verify_tile(unique_members, scheme))
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(np.array(buffer).T), names=output_cols)
                buffer = []
        if buffer:
            yield pa.record_batch(list(np.array(buffer).T), names=output_cols)

    return materialize(
        tiles.mapInArrow(
            verify_batches, ", ".join(f"{name} bigint" for name in output_cols)
        )
    )


def _build_duplicate_classes(
    docs: DataFrame,
    scheme: PartEnum,
    find_cores: Callable[[DataFrame, PartEnum], DataFrame],
) -> DataFrame:
    """Compute ``near_duplicate_classes``, with each document's ``KEY`` and ``n_rows`` instead of its id.

    Groups returned by ``find_cores`` are treated as cliques, so ``n_links`` is exact only for true cliques.
    """
    documents.use_small_batches(docs.sparkSession)
    texts = docs.filter(documents.doc_id().isNotNull()).select(
        documents.key(), documents.text()
    )
    summaries = _summarise_shingle_sets(texts, scheme)
    grouped_by_set = summaries.filter("n_shingles > 0").groupBy(*_SET_KEY, "n_shingles")
    sets = materialize(
        grouped_by_set.agg(F.min(KEY).alias(KEY), F.count("*").alias("copies"))
    )
    sets = sets.withColumn("node", F.col(f"{KEY}.doc_id"))

    neighbourhoods = _find_neighbourhoods(
        texts, sets.agg(F.sum("n_shingles")).first()[0] or 0, scheme
    )
    candidates = materialize(sets.join(neighbourhoods, "tag"))
    cliques = find_cores(
        materialize(
            _with_shingles(texts, _assign_large_neighbourhoods(candidates), scheme)
        ),
        scheme,
    )
    links = _verify(
        _replicate_to_tiles(
            _with_shingles(texts, _assign_blocks(candidates, cliques), scheme)
        ),
        scheme,
    ).unionByName(cliques)

    roots = connected_components(links.select("node", "root"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "node", "left")
    )
    duplicate_sets = (
        sets.join(link_counts, "node", "left")
        .selectExpr(
            *_SET_KEY,
            "coalesce(root, node) AS root",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    )
    return materialize_and_join(summaries, duplicate_sets, _SET_KEY, "left").selectExpr(
        KEY,
        "n_rows",
        "n_shingles",
        f"coalesce(root, {KEY}.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def near_duplicate_classes(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by similar shingle sets.

    Text that is null or has no words has no shingles and no links. Rows with the same ``doc_id`` are
    one document, represented by the text with the most shingles. Rows with a null id cannot be
    referenced by a link and are excluded. Texts are read in full, and other columns are ignored.

    Returns:
        One row per document: ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in its
        cluster; and ``n_links``, the number of other documents it is directly linked to.
    """
    return _build_duplicate_classes(docs, scheme, find_cliques).select(
        f"{KEY}.doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row for the smallest id in each cluster.

    Rows with a null id or no words have no links, so they are kept.
    """
    clusters = _build_duplicate_classes(docs, scheme, find_stars).withColumn(
        "doc_id", F.col(f"{KEY}.doc_id")
    )
    duplicates = materialize(
        clusters.filter("component_id != doc_id OR n_rows > 1").select(
            KEY, "doc_id", "component_id"
        )
    )
    rows = documents.nest_rows_with_key(docs, documents.doc_id())
    deduplicated = materialize_and_join(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti", hot_keys=False
    ).select("row")
    repeated_root_keys = duplicates.filter("component_id = doc_id").select(KEY)
    if not repeated_root_keys.isEmpty():
        deduplicated = deduplicated.union(
            documents.join_on_doc_key(rows, repeated_root_keys, "left_semi")
            .dropDuplicates([KEY])
            .select("row")
        )
    return deduplicated.select("row.*")
