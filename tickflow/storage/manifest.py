"""Manifests that list a table's data directories. Writing one atomically commits a new version.

Data directories are immutable. Those replaced by a commit are retained for ``READER_GRACE`` so that
in-flight reads can finish. After that, the process deletes the ones it wrote itself, and
``find_expired_paths`` lists the rest.
"""

import json
import threading
import time
from collections import deque
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import SparkSession

from tickflow.functions.clock import MINUTE
from tickflow.storage import files

READER_GRACE = 15 * MINUTE

_MANIFEST_DIR = "_manifests"

# Partition directory -> delivery ID -> version subdirectory holding that delivery's data.
Partitions = Mapping[str, Mapping[str, str]]


@dataclass(frozen=True)
class Manifest:
    """A committed version of the table at ``path``. Jobs may store commit metadata in ``note``."""

    spark: SparkSession
    path: str
    number: int = 0
    partitions: Partitions = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def current(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest manifest, or return an empty one if the table has no commits."""
        names = [
            name
            for name in files.list_child_names(spark, f"{path}/{_MANIFEST_DIR}")
            if name[0] != "."
        ]
        if names:
            return cls._read(spark, path, f"{_MANIFEST_DIR}/{names[-1]}")
        if files.glob_modification_times(spark, path, "*=*/{part-,delivery=}*"):
            raise ValueError(
                f"{path} holds data but no manifest; load it into a new store"
            )
        return cls(spark, path)

    @classmethod
    def _read(cls, spark: SparkSession, path: str, name: str) -> Self:
        return cls(spark, path, **json.loads(files.read_text(spark, f"{path}/{name}")))

    def folders(self, partitions: Iterable[str] | None = None) -> set[str]:
        """Return the data directories of the given partitions (all partitions by default)."""
        return {
            f"{self.path}/{name}/{version}"
            for name in (self.partitions if partitions is None else partitions)
            for version in self.partitions.get(name, {}).values()
        }

    def commit(
        self, partitions: Partitions, note: Mapping[str, Any] | None = None
    ) -> None:
        """Commit the next table version. Fails if another writer has committed since this one."""
        state = {
            "number": self.number + 1,
            "partitions": partitions,
            "note": note or self.note,
        }
        next_manifest = Manifest(self.spark, self.path, **state)
        files.publish_text(self.spark, next_manifest._file, json.dumps(state))
        _OWN_FILES.turn_over(
            self.spark,
            self.folders() | {self._file},
            next_manifest.folders() | {next_manifest._file},
        )

    @property
    def _file(self) -> str:
        return f"{self.path}/{_MANIFEST_DIR}/{self.number:012d}.json"


def find_expired_paths(spark: SparkSession, path: str, now: float) -> list[str]:
    """List manifests and data directories no version used within ``READER_GRACE`` of ``now``."""
    retention_cutoff = now - READER_GRACE.total_seconds()
    manifest_mtimes = files.glob_modification_times(
        spark, path, f"{_MANIFEST_DIR}/[0-9]*"
    )
    expired_manifests = sorted(
        name for name, mtime in manifest_mtimes.items() if mtime < retention_cutoff
    )[:-1]
    referenced_dirs = set()
    for name in manifest_mtimes.keys() - expired_manifests:
        referenced_dirs |= Manifest._read(spark, path, name).folders()
    version_mtimes = files.glob_modification_times(spark, path, "*=*/version=*")
    # A write that started after the latest commit may still be in progress, regardless of its age.
    data_cutoff = min(retention_cutoff, max(manifest_mtimes.values(), default=0))
    candidates = expired_manifests + sorted(
        name for name, mtime in version_mtimes.items() if mtime <= data_cutoff
    )
    return [
        f"{path}/{name}"
        for name in candidates
        if f"{path}/{name}" not in referenced_dirs
    ]


class _CommittedFileRegistry:
    """Tracks the paths committed by this process, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._in_use: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    def turn_over(self, spark: SparkSession, before: set[str], after: set[str]) -> None:
        now = time.monotonic()
        with self._lock:
            replaced_paths = (before - after) & self._in_use
            self._in_use -= replaced_paths
            self._in_use |= after - before
            self._retired.extend((now, path) for path in replaced_paths)
            while (
                self._retired
                and now - self._retired[0][0] >= READER_GRACE.total_seconds()
            ):
                fs, hadoop_path = files.get_fs_and_path(
                    spark, self._retired.popleft()[1]
                )
                fs.delete(hadoop_path, True)


_OWN_FILES = _CommittedFileRegistry()
