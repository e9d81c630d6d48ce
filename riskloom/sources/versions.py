"""Versioned output folders with atomic commits.

Overwriting in place deletes the last good output before the new one exists, and lets a reader
pair new lines with a stale index mapping. Instead, each run writes to its own folder and then
commits a small numbered manifest that points to it::

    <output>/_versions/0000000002.json     the highest number is the current version
    <output>/data-<id>/...                 the data written by that run

A run that fails midway commits nothing, so readers never see partial output. Each output folder
supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from riskloom.sources.files import Folder

_DATA_PREFIX = "data-"


@dataclass(frozen=True)
class Version:
    """A committed snapshot: its data folders and the writer's metadata."""

    number: int = 0
    folders: Sequence[str] = ()
    notes: dict = field(default_factory=dict)


class VersionedFolder:
    """An output folder whose versions are tracked in a commit log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Folder(spark, path)
        self._log = Folder(spark, self._root.child("_versions"))

    def latest(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been committed."""
        manifest_name = self._log.last_name("*.json")
        if manifest_name is None:
            return Version()
        manifest = self._log.read_json(manifest_name)
        folders = [self._root.child(folder) for folder in manifest["folders"]]
        return Version(
            int(manifest_name.removesuffix(".json")), folders, manifest["notes"]
        )

    def current(self) -> str:
        """Return the data folder of the last successful ``publish``."""
        version = self.latest()
        if not version.folders:
            raise FileNotFoundError(f"Nothing has been published in {self._root.path}.")
        return version.folders[-1]

    def new_folder(self) -> str:
        """Return a unique data folder path that the next version can include."""
        return self._root.child(_DATA_PREFIX + uuid.uuid4().hex)

    def commit(
        self,
        base_version: Version,
        folders: Sequence[str],
        metadata: dict | None = None,
    ) -> None:
        """Commit ``folders`` as the version after ``base_version``.

        Fails if another writer has already committed that version.
        """
        manifest = {
            "folders": [folder.rpartition("/")[2] for folder in folders],
            "notes": metadata or {},
        }
        self._log.write_json(f"{base_version.number + 1:010d}.json", manifest)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new data folder that replaces the previous output if the block succeeds."""
        base_version = self.latest()
        folder = self.new_folder()
        yield folder
        self.commit(base_version, [folder])

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data folders.

        A retention job may delete them while no writer is running.
        """
        active_folders = self.latest().folders
        data_folders = (
            self._root.child(name)
            for name in self._root.names()
            if name.startswith(_DATA_PREFIX)
        )
        return sorted(folder for folder in data_folders if folder not in active_folders)
