"""A versioned Parquet table with batch upserts, for clusters without a table format.

Each batch is written to a new folder and is committed once Spark writes the success marker.
Existing files are immutable, so a batch writes only its own rows, an interrupted write leaves the
previous version readable, and a stream can detect that a replayed batch is already committed.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast import storage
from hearthcast.functions.columns import to_ddl, quoted

# Version kinds: a single batch, all batches since the last full snapshot, or a full snapshot.
_BATCH, _MERGED, _FULL = "batch", "merged", "full"

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/v(?P<number>[0-9]+)-(?P<kind>[a-z]+)-\w+)/_SUCCESS"
)


class _Version(NamedTuple):
    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table.

    Attributes:
        columns: column names mapped to their types.
        key: upsert key. A later row replaces an earlier one with the same key. Without a key, rows are appended.
        compact_every: a keyed table is compacted when a read would have to merge this many delta versions.
        partition_by: key columns to partition by, so that filters on them benefit from partition pruning.
    """

    spark: SparkSession
    folder: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    compact_every: int = 16
    partition_by: tuple[str, ...] = ()

    def _in_force(self, as_of: int | None = None) -> list[_Version]:
        """Return the committed versions that make up the table, oldest first."""
        markers = storage.glob(self.spark, f"{self.folder}/v*/{storage.SUCCESS_MARKER}")
        matches = filter(
            None, (_SUCCESS_MARKER_PATTERN.fullmatch(marker.path) for marker in markers)
        )
        versions = [
            _Version(int(match["number"]), match["kind"], match["folder"])
            for match in matches
        ]
        active_versions = []
        for version in sorted(
            versions, key=lambda version: (version.number, version.kind != _BATCH)
        ):
            if as_of is not None and version.number > as_of:
                break
            if version.kind != _BATCH:
                active_versions = active_versions[:1] if version.kind == _MERGED else []
            active_versions.append(version)
        return active_versions

    def _scan(self, *versions: _Version) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns))
        if self.partition_by and versions:
            return reduce(
                DataFrame.unionByName,
                [reader.parquet(version.folder) for version in versions],
            )
        return reader.parquet(*[version.folder for version in versions])

    def _write(self, df: DataFrame, version_number: int, kind: str) -> None:
        folder = f"{self.folder}/v{version_number:010d}-{kind}-{uuid.uuid4().hex}"
        cast_exprs = [
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in self.columns.items()
        ]
        storage.create_writer(df.selectExpr(*cast_exprs), folder).parquet(
            folder, partitionBy=self.partition_by
        )

    def _latest_changes(self, versions: list[_Version]) -> DataFrame:
        if len(versions) == 1:
            return self._scan(*versions)
        versioned_dfs = [
            self._scan(version).withColumn("_version", F.lit(version.number))
            for version in versions
        ]
        latest_values = [
            F.max_by(quoted(name), "_version").alias(name)
            for name in self.columns
            if name not in self.key
        ]
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .groupBy(*self.key)
            .agg(*latest_values)
        )

    def _compact(self) -> None:
        """Merge the deltas, rewriting the whole table only once their total size reaches that of the base."""
        base, *deltas = self._in_force()
        base_bytes, *delta_bytes = (
            storage.folder_bytes(self.spark, version.folder)
            for version in (base, *deltas)
        )
        if sum(delta_bytes) < base_bytes:
            self._write(self._latest_changes(deltas), deltas[-1].number, _MERGED)
        else:
            self._write(self.read(), deltas[-1].number, _FULL)

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self._in_force()), default=-1)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest committed version, or as of an earlier one."""
        versions = self._in_force(as_of)
        if not self.key or len(versions) < 2:
            return self._scan(*versions)
        base, *deltas = versions
        unchanged_df = self._scan(base).join(
            self._scan(*deltas), list(self.key), "left_anti"
        )
        return unchanged_df.select(*map(quoted, self.columns)).unionByName(
            self._latest_changes(deltas)
        )

    def changes_since(self, version_number: int) -> DataFrame | None:
        """Return the latest row for each key upserted after a version, without scanning that version.

        Return None unless it is the latest full snapshot, since only then are the later changes stored separately.
        """
        versions = self._in_force()
        if not versions or versions[0].number != version_number:
            return None
        return self._latest_changes(versions[1:]) if versions[1:] else self._scan()

    def commit(self, df: DataFrame, version_number: int | None = None) -> None:
        """Upsert rows with unique keys as the next version, or as ``version_number`` if it is newer than the latest."""
        versions = self._in_force()
        latest_number = versions[-1].number if versions else -1
        version_number = latest_number + 1 if version_number is None else version_number
        if version_number <= latest_number:
            return
        self._write(df, version_number, _BATCH if versions else _FULL)
        if self.key and len(versions) >= self.compact_every:
            self._compact()
