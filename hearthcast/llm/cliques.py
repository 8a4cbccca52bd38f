"""Find near duplicates within a candidate group (``crowd``) in linear time, without pairwise comparison.

Take any set of n shingles as a centre. Two sets that lack m1 and m2 of them, and have e1 and e2 extra
shingles, have an intersection of at least n - m1 - m2 and a union of at most n + e1 + e2. They therefore
meet the Jaccard threshold t if each has m + t e <= (1 - t) n / 2. Such sets form a clique, whose edges
can be counted without enumerating them.

When only connected components are needed, a star is enough: the sets that match one member, the hub. They
share a component whether or not they match each other, and a star has about twice the radius of a clique.

Both results hold for any centre. A poor centre only leaves more sets for pairwise comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.partenum import PartEnum
from hearthcast.operators.skew import materialize_and_join
from hearthcast.storage import materialize

_OVERLAP_COLUMNS = ["common", "size", "centre_size"]


def _majority_vote_centre(voters: pa.Table) -> pa.Table:
    hashes, votes = np.unique(
        np.frombuffer(b"".join(voters["shingles"].to_pylist()), np.uint64),
        return_counts=True,
    )
    centre = hashes[2 * votes > len(voters)].tobytes()
    return pa.table(
        {"crowd": voters["crowd"][:1], "centre": pa.array([centre], pa.binary())}
    )


def _compute_centres(sets: DataFrame) -> DataFrame:
    """Compute the centre of each ``crowd``: the shingles found in a majority of its sets flagged by ``votes``."""
    voters = sets.filter("votes").select("crowd", "shingles")
    return voters.groupBy("crowd").applyInArrow(
        _majority_vote_centre, "crowd bigint, centre binary"
    )


def _compare_to_centres(sets: DataFrame, centres: DataFrame) -> DataFrame:
    """Replace each set's shingles with ``_OVERLAP_COLUMNS`` computed against its group's ``centre``."""

    def count_overlap(*buffers: bytes) -> tuple[int, int, int]:
        hashes, centre = (np.frombuffer(buffer, np.uint64) for buffer in buffers)
        return (
            len(np.intersect1d(hashes, centre, assume_unique=True)),
            len(hashes),
            len(centre),
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            overlap_columns = zip(
                *map(
                    count_overlap,
                    batch["shingles"].to_pylist(),
                    batch["centre"].to_pylist(),
                )
            )
            passthrough_columns = {
                name: batch[name] for name in ("crowd", "node", "copies")
            }
            yield pa.record_batch(
                passthrough_columns | dict(zip(_OVERLAP_COLUMNS, overlap_columns))
            )

    schema = ", ".join(
        f"{name} bigint" for name in ("crowd", "node", "copies", *_OVERLAP_COLUMNS)
    )
    return materialize_and_join(sets, centres, ["crowd"]).mapInArrow(
        compare_batches, schema
    )


def _build_core_cliques(members: DataFrame) -> DataFrame:
    core = materialize(members.select("crowd", "node", "copies").distinct())
    totals = core.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return materialize(
        materialize_and_join(core, totals, ["crowd"]).selectExpr(
            "node", "root", "total - copies AS n_links"
        )
    )


def is_near_centre(
    overlap: Column | int,
    size: Column | int,
    centre_size: Column | int,
    threshold_pct: int,
) -> Column | bool:
    """Check whether a set is close enough to the centre to be guaranteed to match every other such set."""
    missing = centre_size - overlap
    extra = size - overlap
    return (
        2 * (100 * missing + threshold_pct * extra)
        <= (100 - threshold_pct) * centre_size
    )


def find_cliques(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Find at most one clique per candidate group.

    ``sets`` is a materialized table of ``node``, its number of ``copies``, its packed ``shingles``, its single
    group (``crowd``), and a ``votes`` flag marking the bounded sample used to compute that group's centre.

    Returns:
        One row per ``node`` in a clique, with the clique's minimum node id as ``root`` and the total copies
        of its other nodes as ``n_links``.
    """
    return _build_core_cliques(
        _compare_to_centres(sets, _compute_centres(sets)).filter(
            is_near_centre(*map(F.col, _OVERLAP_COLUMNS), scheme.percent)
        )
    )


def find_stars(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Like ``find_cliques``, but find the star whose hub is the set most similar to each group's centre.

    Here ``n_links`` also counts documents that are connected to a node only through the hub.
    """
    similarity_key = F.struct(F.expr("common / (size + centre_size - common)"), "node")
    nearest = (
        _compare_to_centres(sets, _compute_centres(sets))
        .groupBy("crowd")
        .agg(F.max_by("node", similarity_key).alias("node"))
    )
    hubs = materialize_and_join(
        sets, nearest.select("node"), ["node"], "left_semi", hot_keys=False
    )
    centres = hubs.groupBy("crowd").agg(F.first("shingles").alias("centre"))
    return _build_core_cliques(
        _compare_to_centres(sets, centres).filter(
            scheme.links(*map(F.col, _OVERLAP_COLUMNS))
        )
    )
