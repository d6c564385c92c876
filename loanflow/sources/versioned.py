"""Versioned Parquet tables that let an interrupted job be rerun safely.

Plain Parquet has no upsert or atomic overwrite, and Spark ships no table format that does.
Each write therefore goes to its own directory and is committed with a marker file. Readers see
only committed versions, and writes never modify a version that is in use, so an interrupted
write cannot lose or duplicate data. Each table supports a single writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, spark_partition_id

from loanflow.operators.keyed import first_per_key, join_null_safe
from loanflow.sources import filesystem
from loanflow.sources.files import create_empty_df, overwrite_parquet, write_parquet

Check = Callable[[DataFrame], None]

_COMPLETE = "_COMPLETE-"
_ON_TOP_OF = "_ON_TOP_OF-"
# A snapshot is rewritten only once newer data reaches this fraction of its size.
_REWRITE_THRESHOLD = 0.25
# Parquet skips data at page granularity, so small pages reduce read amplification for lookups.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered versions of a Parquet dataset under one root directory.

    If ``keep`` is set, only that many directories are used and a new version overwrites the oldest.
    Versions passed as ``in_use`` do not count toward the limit and are never evicted.
    """

    spark: SparkSession
    root: str
    schema: str
    keep: int | None = None
    options: Mapping[str, str] | None = None

    def folders(self) -> dict[int, str]:
        """Map each committed version to its directory."""
        markers = filesystem.glob_paths(self.spark, f"{self.root}/*/{_COMPLETE}*")
        marker_parts = (marker.rpartition(f"/{_COMPLETE}") for marker in markers)
        return {int(version): path for path, _, version in marker_parts}

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below ``before``."""
        return sorted(
            version for version in self.folders() if before is None or version < before
        )

    def next_version(self) -> int:
        """Return the version number following the latest committed version."""
        return max(self.folders(), default=-1) + 1

    def folder_for(self, version: int, in_use: Collection[int] = ()) -> str:
        """Return the output directory for a version."""
        if self.keep is None:
            return f"{self.root}/version={version}"
        slots = {v: path.rpartition("/")[2] for v, path in self.folders().items()}
        slot_names = (f"slot={index}" for index in range(self.keep + len(in_use)))
        available_slots = [name for name in slot_names if name not in slots.values()]
        available_slots += [slots[v] for v in sorted(slots) if v not in in_use]
        return f"{self.root}/{slots.get(version) or available_slots[0]}"

    def write(
        self,
        df: DataFrame,
        version: int,
        verify: Check | None = None,
        on_top_of: Sequence[int] = (),
        in_use: Collection[int] = (),
    ) -> DataFrame:
        """Write a version, overwriting any previous attempt, and return the stored data.

        ``verify`` runs on the stored data before the commit. If it raises, the version never
        becomes visible.
        """
        path = self.folder_for(version, in_use)
        stored_df = overwrite_parquet(df, path, options=self.options)
        if verify:
            verify(stored_df)
        for base_version in on_top_of:
            filesystem.touch(self.spark, f"{path}/{_ON_TOP_OF}{base_version}")
        self.mark_complete(path, version)
        return stored_df

    def add(
        self, df: DataFrame, version: int, verify: Check | None = None
    ) -> DataFrame:
        """Write a new version like ``write``, but to a unique directory, overwriting nothing."""
        path = f"{self.root}/{version}-{uuid.uuid4().hex}"
        df.write.options(**self.options or {}).parquet(path)
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        if verify:
            verify(stored_df)
        self.mark_complete(path, version)
        return stored_df

    def bases(self, version: int) -> list[int]:
        """Return a version's base versions (its ``on_top_of``) in ascending order."""
        markers = filesystem.glob_paths(
            self.spark, f"{self.folders()[version]}/{_ON_TOP_OF}*"
        )
        return sorted(int(marker.rpartition(_ON_TOP_OF)[2]) for marker in markers)

    def size(self, versions: Sequence[int]) -> int:
        """Return the total size of the given versions in bytes."""
        version_paths = self.folders()
        return sum(
            filesystem.size(self.spark, version_paths[version]) for version in versions
        )

    def mark_complete(self, path: str, version: int) -> None:
        """Commit a fully written version, making it visible to readers."""
        filesystem.touch(self.spark, f"{path}/{_COMPLETE}{version}")

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        version_paths = self.folders()
        paths = [
            version_paths[v] for v in (version_paths if versions is None else versions)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as snapshots plus subsequent upserts.

    An upsert writes only its own rows, regardless of table size. After ``compact_after`` upserts,
    they are compacted into a snapshot, along with any earlier snapshots that are not much larger.
    Both the directory count and write amplification therefore grow logarithmically with table size.
    Without keys, rows are not deduplicated. ``sort_by`` enables data skipping on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 25,
        sort_by: str | None = None,
    ):
        self._keys = list(keys)
        self._compact_after = compact_after
        self._sort_by = sort_by
        options = _SMALL_PAGE_OPTIONS if sort_by else None
        versioned_schema = f"{schema}, _version BIGINT"
        self._snapshots = VersionedFolder(
            spark, f"{root}/snapshots", schema, 1, options
        )
        self._upserts = VersionedFolder(
            spark, f"{root}/upserts", versioned_schema, 2 * compact_after, options
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._next_version() > 0

    def was_begun(self) -> bool:
        """Return whether any write to the table was started, even if none was committed."""
        stores = (self._snapshots, self._upserts)
        return any(filesystem.exists(store.spark, store.root) for store in stores)

    def replace(self, df: DataFrame, verify: Check | None = None) -> DataFrame:
        """Overwrite the table with ``df`` (one row per key), unless ``verify`` raises."""
        live_snapshots, _ = self._live_versions(None)
        return self._snapshots.write(
            df, self._next_version(), verify, in_use=live_snapshots
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``df`` (one row per key) and return the rows as stored.

        Streaming jobs pass the batch ID as ``version``, which makes replays idempotent.
        """
        version = self._next_version() if version is None else version
        snapshots, upserts = self._live_versions(version)
        if len(upserts) >= self._compact_after:
            self._fold(snapshots, upserts)
        if self._sort_by:
            df = df.sortWithinPartitions(self._sort_by)
        return self._upserts.write(_with_version(df, version), version).drop("_version")

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        If ``only`` is given, return just the rows whose keys appear in it.
        """
        snapshots, upserts = self._live_versions(before)
        if only is None:
            return self._combine(snapshots, upserts)
        can_prune = self._sort_by in self._keys and (snapshots or upserts)
        range_filter = (
            _build_range_filter(only, self._sort_by) if can_prune else lit(True)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return join_null_safe(
                df.filter(range_filter), only, self._keys, "left_semi"
            )

        return self._combine(snapshots, upserts, filter_by_keys)

    def _fold(self, snapshots: list[int], upserts: list[int]) -> None:
        retained = list(snapshots)
        merge_size = self._upserts.size(upserts)
        while retained and merge_size >= _REWRITE_THRESHOLD * self._snapshots.size(
            retained[-1:]
        ):
            merge_size += self._snapshots.size([retained.pop()])
        compacted_df = self._combine(snapshots[len(retained) :], upserts)
        if self._sort_by:
            compacted_df = compacted_df.orderBy(self._sort_by)
        self._snapshots.write(
            compacted_df, upserts[-1], on_top_of=retained, in_use=snapshots
        )

    def _combine(
        self,
        snapshots: list[int],
        upserts: list[int],
        apply_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Merge snapshots and upserts, keeping the latest row per key.

        The oldest snapshot is by far the largest, so it is only anti-joined.
        """
        later_dfs = (
            _with_version(self._snapshots.read([version]), version)
            for version in snapshots[1:]
        )
        updates_df = apply_filter(
            reduce(DataFrame.unionByName, later_dfs, self._upserts.read(upserts))
        )
        base_df = apply_filter(self._snapshots.read(snapshots[:1]))
        if self._keys:
            base_df = join_null_safe(base_df, updates_df, self._keys, "left_anti")
            if len(snapshots[1:] + upserts) > 1:
                updates_df = first_per_key(updates_df, self._keys, [desc("_version")])
        return base_df.unionByName(updates_df.drop("_version"))

    def _live_versions(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the table's live snapshot versions and the upsert versions that follow them."""
        latest = max(self._snapshots.versions(before), default=-1)
        snapshots = [*self._snapshots.bases(latest), latest] if latest >= 0 else []
        return snapshots, [v for v in self._upserts.versions(before) if v > latest]

    def _next_version(self) -> int:
        return max(self._snapshots.next_version(), self._upserts.next_version())


def _with_version(df: DataFrame, version: int) -> DataFrame:
    return df.withColumn("_version", lit(version).cast("long"))


def _build_range_filter(df: DataFrame, column: str, num_ranges: int = 32) -> Column:
    """Build a Parquet pushdown predicate from a few ranges covering all values of ``column``."""
    partitioned_df = df.select(column).dropna().repartitionByRange(num_ranges, column)
    bounds = (
        partitioned_df.groupBy(spark_partition_id())
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return reduce(
        or_, (col(column).between(low, high) for _, low, high in bounds), isnull(column)
    )


class PartitionedTable:
    """A table partitioned by a string column, with atomic multi-partition overwrites.

    A version contains only the partitions it overwrites, with marker files for those left empty.
    Partition values may contain letters, digits and hyphens.
    A version's directory is reused once all of its partitions have been superseded.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_column: str
    ):
        self._column = partition_column
        self._folder = VersionedFolder(spark, root, schema, keep=2)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(df, list(self.locations()))

    def replace(self, df: DataFrame, partitions: Sequence[str]) -> None:
        """Overwrite the given partitions, and any others present in ``df``."""
        version = self._folder.next_version()
        in_use = {v for v, _ in self._newest().values()}
        path = self._folder.folder_for(version, in_use)
        write_parquet(df, path, [self._column])
        written_partitions = {partition for partition, _ in self._entries(path)}
        for partition in set(partitions) - written_partitions:
            filesystem.touch(self._folder.spark, f"{path}/_EMPTIED-{partition}")
        self._folder.mark_complete(path, version)

    def locations(self) -> dict[str, int]:
        """Map each non-empty partition to the version that contains its data."""
        return {
            partition: v
            for partition, (v, has_rows) in self._newest().items()
            if has_rows
        }

    def read(self) -> DataFrame:
        """Read the current table. Filters on the partition column use partition pruning."""
        spark = self._folder.spark
        schema = self._folder.schema
        paths_by_base: dict[str, list[str]] = {}
        version_paths = self._folder.folders()
        for partition, version in self.locations().items():
            base_path = version_paths[version]
            paths_by_base.setdefault(base_path, []).append(
                f"{base_path}/{self._column}={partition}"
            )
        version_dfs = (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
            for base_path, partition_paths in paths_by_base.items()
        )
        return reduce(
            DataFrame.unionByName, version_dfs, create_empty_df(spark, schema)
        )

    def _newest(self) -> dict[str, tuple[int, bool]]:
        """Map each partition to its latest version and whether it has rows in that version."""
        return {
            partition: (version, has_rows)
            for version, path in sorted(self._folder.folders().items())
            for partition, has_rows in self._entries(path)
        }

    def _entries(self, path: str) -> list[tuple[str, bool]]:
        pattern = re.compile(rf"/(?:({self._column}=)|_EMPTIED-)([^/]+)$")
        matches = filter(
            None,
            map(pattern.search, filesystem.glob_paths(self._folder.spark, f"{path}/*")),
        )
        return [(match[2], bool(match[1])) for match in matches]
