"""Atomically publish new versions of a set of outputs without deleting earlier ones."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import SparkSession

from gatebook.sources import storage

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_GLOB = "edition-[0-9]*-*"

PINNED_VERSION = "current"


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory of numbered versions in which only complete versions are visible to readers.

    Each run writes a new version and marks it complete as its last step, superseding the previous
    one. An interrupted run leaves the previous version current, and publishing never affects
    readers that are still using an earlier version.
    """

    spark: SparkSession
    folder: str

    def complete(self) -> dict[int, str]:
        """Return the paths of all complete versions, keyed by version number."""
        markers = storage.find(
            self.spark,
            self.folder,
            f"{{{_VERSION_GLOB},{PINNED_VERSION}}}/{_COMPLETION_MARKER}",
        )
        return {
            _parse_version_number(self.name(path)): path
            for path in map(dirname, markers)
        }

    def name(self, path: str) -> str:
        """Return a version's original unique name, even if it is pinned."""
        if basename(path) == PINNED_VERSION:
            return storage.read_text(self.spark, f"{path}/{_COMPLETION_MARKER}")
        return basename(path)

    def latest(self) -> str | None:
        """Return the path of the latest complete version, or None if there is none."""
        versions = self.complete()
        return versions[max(versions)] if versions else None

    def current(self) -> str:
        """Return the path of the latest complete version, or raise FileNotFoundError."""
        if path := self.latest():
            return path
        raise FileNotFoundError(f"Nothing has been published in {self.folder}")

    def next_number(self) -> int:
        """Return the next version number, accounting for incomplete versions too."""
        paths = storage.find(self.spark, self.folder, _VERSION_GLOB)
        pinned_paths = map(
            dirname,
            storage.find(
                self.spark, self.folder, f"{PINNED_VERSION}/{_COMPLETION_MARKER}"
            ),
        )
        return (
            max(
                map(_parse_version_number, [*paths, *map(self.name, pinned_paths)]),
                default=0,
            )
            + 1
        )

    @contextmanager
    def draft(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for a new version, and mark it complete if the block succeeds."""
        version = self.next_number() if version is None else version
        path = f"{self.folder}/edition-{version:06d}-{uuid.uuid4().hex[:8]}"
        yield path
        storage.write_text(self.spark, f"{path}/{_COMPLETION_MARKER}", basename(path))

    def pin(self) -> str:
        """Move the latest version to the fixed path ``<folder>/current`` for non-Spark readers.

        The previously pinned version reverts to its original name, so nothing is copied or lost.
        Unlike publishing, this takes two renames and disrupts active readers of either version.
        """
        latest_path = self.current()
        pinned_path = f"{self.folder}/{PINNED_VERSION}"
        if basename(latest_path) != PINNED_VERSION:
            if storage.exists(self.spark, f"{pinned_path}/{_COMPLETION_MARKER}"):
                storage.move(
                    self.spark, pinned_path, f"{self.folder}/{self.name(pinned_path)}"
                )
            storage.move(self.spark, latest_path, pinned_path)
        return pinned_path

    def before(self, version: int) -> list[str]:
        """Return the paths of unpinned versions older than ``version``, complete or not."""
        paths = storage.find(self.spark, self.folder, _VERSION_GLOB)
        return [path for path in paths if _parse_version_number(path) < version]


def _parse_version_number(path: str) -> int:
    return int(basename(path).split("-")[1])
