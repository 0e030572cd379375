"""Small-file operations through the Hadoop FileSystem API, using the session's configuration."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import SparkSession

_NO_CHECKSUM_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._jvm = spark._jvm

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def parquet_options(self) -> dict[str, str]:
        """Return the Parquet write options for this location.

        Disables Hadoop's checksum sidecar files on `file:` paths, as Parquet has its own checksums.
        """
        return _NO_CHECKSUM_SETTINGS if str(self).startswith("file:") else {}

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM: one Py4J call per entry would cost far more than the listing.
        statuses = self._system.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("/./")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("/./") if path
        )

    def partition_paths(self, columns: Sequence[str]) -> list[str]:
        """Return the partition paths for the given columns, relative to this directory."""
        first_column, *remaining_columns = columns
        names = [
            name for name in self.child_names() if name.startswith(f"{first_column}=")
        ]
        if not remaining_columns:
            return names
        return [
            f"{name}/{subpath}"
            for name in names
            for subpath in (self / name).partition_paths(remaining_columns)
        ]

    def entries_changed_at(self) -> int:
        """Return when a directory entry was last added or removed, in epoch milliseconds.

        Returns 0 for a missing directory and on object stores, which do not track this time.
        """
        has_mtime = str(self).startswith(("file:", "hdfs:")) and self.exists()
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if has_mtime
            else 0
        )

    def file_paths(self, suffix: str) -> list[str]:
        """Recursively list the files ending in `suffix`, as paths relative to this directory."""
        paths = []
        for status in self._system.listStatus(self._path):
            name = status.getPath().getName()
            if status.isDirectory():
                paths += [
                    f"{name}/{subpath}" for subpath in (self / name).file_paths(suffix)
                ]
            elif name.endswith(suffix):
                paths.append(name)
        return paths

    def move_to(self, target: "Location") -> None:
        """Move to `target`, raising if it already exists. No-op if the source is missing."""
        if not self.exists():
            return
        self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(str(target))
        self._rename(target)

    def take_place_of(self, target: "Location", aside: "Location") -> None:
        """Move to `target`, first backing up its current contents to `aside`. Idempotent."""
        if self.exists():
            target.move_to(aside)
            self.move_to(target)

    def merge_into(self, target: "Location") -> None:
        """Move this directory's partitions and data files into `target`. Idempotent."""
        existing_names = set(target.child_names())
        for name in self.child_names():
            if "=" in name and name in existing_names:
                (self / name).merge_into(target / name)
            elif not name.startswith(("_", ".")):
                (self / name)._rename(target / name)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Write a new file, raising if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_temporary_child(self, name: str) -> "Location":
        """Create a new subdirectory that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(str(child))
        self._system.mkdirs(child._path)
        self._system.deleteOnExit(child._path)
        return child

    def _rename(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")
