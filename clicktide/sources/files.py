"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop FileSystem."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path)

    def names(self, subdir: str | None = None) -> list[str]:
        """List the entry names in this directory or in ``subdir``. Return an empty list if it does not exist."""
        directory = self._child(subdir) if subdir else self._path
        if not self._files.exists(directory):
            return []
        # Concatenate the paths in the JVM: one Py4J call per entry would slow the job down as batches accumulate.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(directory)
        )
        entries = getattr(
            self._jvm, "org.apache.commons.collections4.IteratorUtils"
        ).getIterator(paths)
        listing = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join(
            entries, "\r\n"
        )
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._files.exists(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file in this directory if it does not already exist."""
        self._files.createNewFile(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory. Raise ``OSError`` if the target exists or the rename fails."""
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise OSError(
                f"Cannot publish {target.toString()}. Is another job writing to the same output?"
            )

    def date_back(self, age_s: int) -> None:
        """Set the modification time of each entry in this directory to ``age_s`` seconds ago."""
        for name in self.names():
            self._files.setTimes(
                self._child(name), round((time.time() - age_s) * 1000), -1
            )

    def remove(self, name: str) -> None:
        """Recursively delete an entry in this directory."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
