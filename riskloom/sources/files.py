"""Small-file I/O and folder listings via the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by path or URI. Existing entries are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return all entry names, or an empty list if the folder does not exist."""
        if not self.has("."):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._entry("."))
        ]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._files.globStatus(self._entry(pattern)) or ())

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, if any."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically, so that readers never see a partial write."""
        temp_name = self.draft_name()
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.promote(temp_name, name)

    def new_temporary(self) -> str:
        """Create an empty, uniquely named folder that is deleted when the application exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self.child(name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique temporary name for an in-progress write. Spark's readers ignore it."""
        return f"_draft-{uuid.uuid4().hex}"

    def promote(self, temp_name: str, name: str) -> None:
        """Rename a completed temporary entry to its final name, which must not already exist."""
        if self.has(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.child(name)} already exists.")

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self.child(name))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path has a ``.parquet`` extension or is a folder of Parquet files."""
    folder = Folder(spark, path)
    return folder.path.lower().endswith(".parquet") or folder.count("*.parquet") > 0
