"""Directory operations and small metadata files on any filesystem that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow filesystem and path for use on executors."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


class Folder:
    """A directory on HDFS, an object store or the local disk. It may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(location)
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self._made: set[str] = set()
        self.uri: str = self._path.toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path ``name``."""
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether this location is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in this directory or ``subdir``; empty if it is missing."""
        if not self.holds(subdir):
            return []
        entries = self._files.listStatus(self._child(subdir))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def make(self, name: str) -> str:
        """Create a new subdirectory and return its URI."""
        if self.holds(name):
            raise FileExistsError(f"{self.uri}/{name}")
        self._files.mkdirs(self._child(name))
        self._made.add(name)
        return f"{self.uri}/{name}"

    @contextmanager
    def drafted(self, name: str) -> Iterator[str]:
        """Yield the name of a hidden staging subdirectory and rename it to ``name`` on success.

        The commit is atomic wherever directory renames are, such as on HDFS or a mounted filesystem.
        """
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        self.make(staging_dir)
        try:
            yield staging_dir
            has_conflict = self.holds(name) or not self._files.rename(
                *map(self._child, (staging_dir, name))
            )
            # If the target was created concurrently, Hadoop moves the staging directory inside it.
            if has_conflict or self.holds(f"{name}/{staging_dir}"):
                raise FileExistsError(f"{self.uri}/{name}")
        finally:
            self.discard_own(keep=self._made - {staging_dir})

    def discard_own(self, keep: set[str]) -> None:
        """Delete the subdirectories created by this instance, except those in ``keep``."""
        for name in self._made - keep:
            self._files.delete(self._child(name), True)
        self._made &= keep

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._files.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create this as a new temporary directory that is deleted when the application exits."""
        if self._files.exists(self._path):
            raise FileExistsError(self.uri)
        self.create()
        self._files.deleteOnExit(self._path)

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)
