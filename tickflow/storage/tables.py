"""Parquet tables with idempotent writes. Each table supports one writer at a time.

A write to a partitioned table creates new directories and then commits a manifest that references
them. Writes are therefore atomic for readers, a failure at any point leaves the table unchanged,
and other partitions are never modified.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_add,
    greatest,
    least,
    lit,
    lpad,
    unix_millis,
)

from tickflow.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    in_time_range,
    epoch_millis,
    floor_datetime,
    from_millis,
)
from tickflow.schemas import Schema, to_ddl, create_empty_df
from tickflow.storage import files
from tickflow.storage.manifest import Manifest, Partitions

# Partition column name and value format for each supported partition granularity.
_PARTITION_FORMATS = {DAY: ("day", "%Y-%m-%d"), HOUR: ("hour", "%Y-%m-%dT%H")}

# Out-of-range timestamps go to the first or last partition, so every partition value is a valid date.
_EARLIEST = datetime(1900, 1, 1, tzinfo=UTC)
_LATEST = datetime(9000, 1, 1, tzinfo=UTC)

# Placeholder batch ID in the manifest for a partition that was written in full.
_UNPARTITIONED_KEY = ""

Transform = Callable[[DataFrame], DataFrame]
CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a fixed schema. Reads as empty until the first write."""

    spark: SparkSession
    path: str
    schema: Schema

    @property
    def name(self) -> str:
        """The last component of the table path."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._read_folders([self.path] if self.exists() else [])

    def _read_folders(self, paths: Iterable[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*sorted(paths))

    def _write_folders(self, df: DataFrame, *partition_cols: str) -> None:
        """Overwrite the partitions in ``df``. Spark stages them until all tasks have succeeded."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_cols).parquet(self.path)


class AppendTable(Table):
    """A plain directory with one ``delivery`` partition per batch, usable as a streaming source."""

    def deliveries(self) -> list[str]:
        """Return the IDs of all stored batches."""
        names = files.list_child_names(self.spark, self.path)
        return [
            name.partition("=")[2] for name in names if name.startswith("delivery=")
        ]

    def has(self, batch_id: str) -> bool:
        """Return whether the given batch has been stored."""
        return files.exists(self.spark, f"{self.path}/delivery={batch_id}")

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append rows without a shuffle. A replayed batch overwrites its earlier output."""
        batch_df = df.select(*self.schema, lit(batch_id).alias("delivery"))
        self._write_folders(batch_df, "delivery")


class VersionedTable(Table):
    """A table whose data directories are tracked by a manifest.

    Reads have snapshot isolation: a DataFrame read from the table is unaffected by later writes.
    """

    def manifest(self) -> Manifest:
        """Return the latest manifest."""
        return Manifest.current(self.spark, self.path)

    def read(self) -> DataFrame:
        return self._read_folders(self.manifest().folders())

    def _write_version(
        self, df: DataFrame, partition_col: str, *sort_cols: str
    ) -> dict[str, str]:
        """Write an uncommitted version and return the new directory of each partition written."""
        version_id = uuid.uuid4().hex
        versioned_df = df.withColumn("version", lit(version_id))
        sorted_df = versioned_df.sortWithinPartitions(
            partition_col, "version", *sort_cols
        )
        self._write_folders(sorted_df, partition_col, "version")
        new_dirs = files.glob_modification_times(
            self.spark, self.path, f"{partition_col}=*/version={version_id}"
        )
        return dict(path.split("/") for path in new_dirs)


class ReplaceableTable(VersionedTable):
    """A table that is fully overwritten on each write, such as a snapshot or a report."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table. ``df`` may be derived from its current contents."""
        manifest = self.manifest()
        labelled_df = df.select(*self.schema, lit("current").alias("edition"))
        versions = self._write_version(labelled_df, "edition")
        manifest.commit(
            {name: {_UNPARTITIONED_KEY: version} for name, version in versions.items()}
        )


@dataclass(frozen=True)
class TimePartitionedTable(VersionedTable):
    """A table partitioned by the UTC day or hour of its ``time`` column.

    The column holds timestamps or epoch milliseconds. Each period is identified by its start time.
    """

    time: str
    period: timedelta

    def __post_init__(self) -> None:
        if self.period not in _PARTITION_FORMATS:
            raise ValueError(
                f"a table is partitioned by day or by hour, not by {self.period}"
            )

    @property
    def instant(self) -> Column:
        """The time column as a timestamp."""
        return (
            col(self.time)
            if self.schema[self.time] == "timestamp"
            else from_millis(self.time)
        )

    def is_in(self, periods: Iterable[datetime]) -> Column:
        """Return a predicate that matches rows in any of the given periods."""
        indices = [(start - _EARLIEST) // self.period for start in periods]
        return self._count_of(self.period).isin(indices)

    def folder(self, period: datetime) -> str:
        """Return the partition directory that holds all versions of a period."""
        return f"{self.path}/{self._folder_name(period)}"

    def stored_periods(self) -> list[datetime]:
        """List the non-empty periods without opening any data files."""
        partition_col, date_format = _PARTITION_FORMATS[self.period]
        names = sorted(self.manifest().partitions)
        if not all(name.startswith(f"{partition_col}=") for name in names):
            raise ValueError(f"{self.path} is not partitioned by {partition_col}")
        return [
            datetime.strptime(name, f"{partition_col}={date_format}").replace(
                tzinfo=UTC
            )
            for name in names
        ]

    def periods_changed_since(self, previous: Partitions) -> list[datetime]:
        """Return the stored periods that have changed relative to an earlier manifest's partitions."""
        current = self.manifest().partitions
        unchanged = {
            name for name, versions in previous.items() if current.get(name) == versions
        }
        return [
            start
            for start in self.stored_periods()
            if self._folder_name(start) not in unchanged
        ]

    def periods_ended_by(self, cutoff_ms: int) -> list[datetime]:
        """Return the stored periods that cannot contain rows at or after the cutoff (epoch ms)."""
        bounded_periods = [start for start in self.stored_periods() if start < _LATEST]
        return [
            start
            for start in bounded_periods
            if epoch_millis(start + self.period) <= cutoff_ms
        ]

    def periods_of(self, df: DataFrame) -> list[datetime]:
        """Collect the distinct periods in ``df``. The supported date range bounds the result size."""
        indices = df.select(self._count_of(self.period)).distinct().collect()
        return sorted(_EARLIEST + index * self.period for (index,) in indices)

    def around(
        self,
        periods: Iterable[datetime],
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> list[datetime]:
        """Expand ``periods`` to include all periods within the ``before`` and ``after`` margins."""
        offsets = range(-before // self.period, 1 - (-after // self.period))
        return sorted(
            {start + offset * self.period for start in periods for offset in offsets}
        )

    def read_periods(self, periods: Iterable[datetime]) -> DataFrame:
        """Read the given periods without listing or opening files in other partitions."""
        return self._read_folders(
            self.manifest().folders(map(self._folder_name, periods))
        )

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in the time range ``[start, end)``."""
        return self._read_overlapping(start, end).filter(
            in_time_range(self.instant, start, end)
        )

    def read_until(self, end: datetime) -> DataFrame:
        """Read all rows before ``end``, with no lower bound."""
        return self._read_overlapping(_EARLIEST, end).filter(
            self._millis < epoch_millis(end)
        )

    def forget_before(self, cutoff_ms: int) -> None:
        """Expire rows before the cutoff, which must be a period start. Files are deleted later.

        Only the two partitions for out-of-range timestamps can span the cutoff and need a rewrite.
        """
        min_ms = epoch_millis(_EARLIEST)
        max_ms = epoch_millis(_LATEST)
        spans_cutoff = {_EARLIEST: cutoff_ms <= min_ms, _LATEST: cutoff_ms > max_ms}
        to_rewrite = [
            start for start in self.stored_periods() if spans_cutoff.get(start)
        ]
        to_drop = {
            self._folder_name(start)
            for start in self.periods_ended_by(cutoff_ms) + to_rewrite
        }
        manifest = self.manifest()
        retained = {
            name: versions
            for name, versions in manifest.partitions.items()
            if name not in to_drop
        }
        if to_rewrite:
            retained |= self._write_whole(
                self.read_periods(to_rewrite).filter(self._millis >= cutoff_ms), ()
            )
        if retained != manifest.partitions:
            manifest.commit(retained)

    def _folder_name(self, period: datetime) -> str:
        partition_col, date_format = _PARTITION_FORMATS[self.period]
        return f"{partition_col}={period.astimezone(UTC):{date_format}}"

    def _read_overlapping(self, start: datetime, end: datetime) -> DataFrame:
        first, last = (
            floor_datetime(min(max(bound, _EARLIEST), _LATEST), self.period)
            for bound in (start, end - MICROSECOND)
        )
        return self.read_periods(
            period for period in self.stored_periods() if first <= period <= last
        )

    @property
    def _millis(self) -> Column:
        is_timestamp = self.schema[self.time] == "timestamp"
        return unix_millis(self.time) if is_timestamp else col(self.time)

    def _count_of(self, unit: timedelta) -> Column:
        """Return the number of whole units from ``_EARLIEST`` to each row's clamped time."""
        min_ms = lit(epoch_millis(_EARLIEST))
        max_ms = lit(epoch_millis(_LATEST))
        elapsed_ms = least(greatest(self._millis, min_ms), max_ms) - min_ms
        return call_function("div", elapsed_ms, lit(unit // MILLISECOND)).cast("int")

    def _labelled(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Add the partition column and return the DataFrame along with that column's name."""
        partition_col, _ = _PARTITION_FORMATS[self.period]
        partition_value = date_add(
            lit(_EARLIEST.date().isoformat()), self._count_of(DAY)
        )
        if self.period == HOUR:
            partition_value = concat_ws(
                "T", partition_value, lpad(self._count_of(HOUR) % 24, 2, "0")
            )
        return (
            df.select(*self.schema, partition_value.alias(partition_col)),
            partition_col,
        )

    def _write_whole(
        self, df: DataFrame, sort_cols: Iterable[str]
    ) -> dict[str, dict[str, str]]:
        # Rebalancing splits skewed partitions across tasks and coalesces small ones into few files.
        # Sorting lets Parquet statistics skip most of a partition when filtering on one symbol.
        labelled_df, partition_col = self._labelled(df)
        versions = self._write_version(
            labelled_df.hint("rebalance", partition_col), partition_col, *sort_cols
        )
        return {
            name: {_UNPARTITIONED_KEY: version} for name, version in versions.items()
        }

    def _replace(
        self,
        df: DataFrame,
        sort_cols: Iterable[str],
        metadata: CommitMetadata | None = None,
    ) -> None:
        new_partitions = self._write_whole(df, sort_cols)
        if new_partitions or metadata:
            manifest = self.manifest()
            manifest.commit({**manifest.partitions, **new_partitions}, metadata)


class TimePartitionedLog(TimePartitionedTable):
    """A time-partitioned log of per-symbol records, appended in batches identified by ID."""

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append rows without a shuffle. A replayed batch overwrites its earlier output."""
        versions = self._write_version(*self._labelled(df))
        manifest = self.manifest()
        existing = manifest.partitions
        updated = {
            name: {**existing.get(name, {}), batch_id: version}
            for name, version in versions.items()
        }
        if updated:
            manifest.commit({**existing, **updated})

    def compact(self, cutoff_ms: int) -> list[datetime]:
        """Compact the periods that ended by the cutoff into a few files sorted by symbol.

        Compacted rows lose their batch ID, so choose a cutoff that excludes periods an in-flight
        batch still writes to. Returns the rewritten periods; a second run is a no-op.
        """
        ended = self.periods_ended_by(cutoff_ms)
        partitions = self.manifest().partitions
        to_compact = [
            start
            for start in ended
            if partitions[self._folder_name(start)].keys() != {_UNPARTITIONED_KEY}
        ]
        if to_compact:
            self._replace(self.read_periods(to_compact), ("symbol", self.time))
        return to_compact


@dataclass(frozen=True)
class KeyedTable(TimePartitionedTable):
    """A time-partitioned table sorted by ``key``, which includes the ``time`` column.

    ``merge``, ``upsert`` and ``accumulate`` rewrite only the periods present in their input and
    return those periods. They evaluate the input more than once, so pass a cached or materialized
    DataFrame. Any ``metadata`` is committed atomically with the rows.
    """

    key: tuple[str, ...]

    def replace_periods(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Overwrite each partition that has rows in ``df``."""
        self._replace(df, self.key, metadata)

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> None:
        """Replace the rows in ``[start, end)``. A partition that would become empty is left unchanged."""
        retained_df = self._read_overlapping(start, end).filter(
            ~in_time_range(self.instant, start, end)
        )
        self.replace_periods(retained_df.unionByName(df.select(*self.schema)))

    def merge(
        self, df: DataFrame, merge_fn: Transform, metadata: CommitMetadata | None = None
    ) -> list[datetime]:
        """Overwrite the periods in ``df`` with the result of ``merge_fn`` on their existing rows."""
        if not self.stored_periods():
            self.replace_periods(
                merge_fn(create_empty_df(self.spark, self.schema)), metadata
            )
            return self.stored_periods()
        periods = self.periods_of(df)
        if periods:
            self.replace_periods(merge_fn(self.read_periods(periods)), metadata)
        return periods

    def upsert(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> list[datetime]:
        """Insert rows, replacing existing rows with the same key. ``df`` must be unique by key."""
        return self.merge(
            df, lambda existing_df: self.overlaid(existing_df, df), metadata
        )

    def overlaid(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the result of upserting ``updates_df`` into ``existing_df``, without writing it."""
        retained_df = existing_df.join(
            updates_df.select(*self.key), list(self.key), "left_anti"
        )
        return retained_df.unionByName(updates_df.select(*self.schema))

    def accumulate(
        self, df: DataFrame, batch_id: str, combine_fn: Transform
    ) -> list[datetime]:
        """Update running totals by applying ``combine_fn`` to the union of existing and new rows.

        The latest batch ID is recorded in the commit metadata, so replaying that batch is a no-op.
        """
        metadata = {"delivery": batch_id}
        if self.manifest().note == metadata:
            return self.periods_of(df)
        return self.merge(
            df, lambda existing_df: combine_fn(existing_df.unionByName(df)), metadata
        )
