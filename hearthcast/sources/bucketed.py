"""A versioned table hash-bucketed by area, so that a batch reads only the affected buckets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast import storage
from hearthcast.schema import AREA, PANEL_KEY
from hearthcast.session import get_shuffle_partitions
from hearthcast.sources.versioned import VersionedTable

BUCKET = "bucket"

_LAYOUT_PREFIX = "buckets-"


@dataclass(frozen=True)
class BucketedPanel:
    """A bucketed, versioned table with one row per area, dwelling type and year."""

    versions: VersionedTable
    n_buckets: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str, columns: dict[str, str]) -> Self:
        """Open the table in ``folder``. A new table's bucket count is fixed at the current shuffle partition count."""
        layout_dirs = storage.glob(spark, f"{folder}/{_LAYOUT_PREFIX}*")
        n_buckets = (
            int(layout_dirs[0].name.removeprefix(_LAYOUT_PREFIX))
            if layout_dirs
            else get_shuffle_partitions(spark)
        )
        table_path = f"{folder}/{_LAYOUT_PREFIX}{n_buckets}"
        versioned_table = VersionedTable(
            spark,
            table_path,
            columns | {BUCKET: "int"},
            (*PANEL_KEY, BUCKET),
            partition_by=(BUCKET,),
        )
        return cls(versioned_table, n_buckets)

    def bucket(self) -> Column:
        """Return an expression that hashes a row's area to its bucket ID."""
        return F.pmod(F.hash(AREA), self.n_buckets).alias(BUCKET)

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of the areas in ``rows``."""
        return [bucket for (bucket,) in rows.select(self.bucket()).distinct().collect()]

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return self.versions.latest_version()

    def read(
        self, buckets: Sequence[int] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given buckets, or the whole table if ``buckets`` is None."""
        snapshot = self.versions.read(as_of)
        return (
            snapshot
            if buckets is None
            else snapshot.filter(F.col(BUCKET).isin(buckets))
        ).drop(BUCKET)

    def changes_since(self, number: int, buckets: Sequence[int]) -> DataFrame | None:
        """Return the result of ``VersionedTable.changes_since``, filtered to the given buckets."""
        changes = self.versions.changes_since(number)
        return (
            None
            if changes is None
            else changes.filter(F.col(BUCKET).isin(buckets)).drop(BUCKET)
        )

    def commit(self, rows: DataFrame, number: int | None = None) -> None:
        """Upsert rows via ``VersionedTable.commit``, writing one file per affected bucket."""
        self.versions.commit(
            rows.repartition(self.n_buckets, AREA).select("*", self.bucket()), number
        )
