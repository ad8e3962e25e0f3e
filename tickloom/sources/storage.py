"""Path utilities for any Hadoop-compatible file system available to Spark."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._new_path = (
            parent._new_path
            if parent
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._path = self._new_path(path)
        self._files = (
            parent._files
            if parent
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self)

    def parent(self) -> "Location":
        return Location(self.spark, self._path.getParent().toString(), self)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def children(self, hidden: bool = False) -> list[str]:
        """List the sorted entry names visible to Spark, or only ``hidden`` ones; empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(("_", ".")) == hidden)

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, without fetching the others."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[-1].getPath().getName() if matches else None

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``. This is atomic on HDFS and local disks, but a copy on most object stores."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> "OwnLocation":
        """Atomically create a file in this directory; the file must not already exist."""
        target = OwnLocation(self.spark, f"{self.path}/{name}", self)
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        if target.exists():
            raise FileExistsError(target.path)
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(target)
        return target

    def new_folder(self, prefix: str) -> "OwnLocation":
        """Return a unique subdirectory path that the caller may write to and delete."""
        return OwnLocation(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}", self)


class OwnLocation(Location):
    """A file or directory created by this process. The library never deletes any other location."""

    def remove(self, subdir: str = "") -> None:
        """Recursively delete this location, or only its subdirectory ``subdir``."""
        self._files.delete((self / subdir)._path, True)
