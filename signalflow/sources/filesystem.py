"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._new_path(self.path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._at(""))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """Return sorted entry names visible to Spark readers; empty if the directory is missing."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = (
            self._fs.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new text file, so readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising FileExistsError if the target exists."""
        target = self._at(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self / new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._at(name), target):
            raise OSError(f"cannot move {self / name} to {self / new_name}")
        if name.partition("/")[0] in self._made:
            self._made.add(new_name)

    def temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        self._made.add(name)
        return name

    def discard(self, name: str) -> bool:
        """Delete a subdirectory only if this instance created it."""
        if name not in self._made:
            return False
        self._fs.delete(self._at(name), True)
        self._fs.cancelDeleteOnExit(self._at(name))
        self._made.remove(name)
        return True

    @contextmanager
    def staging(self, prefix: str = "_staging") -> Iterator[str]:
        """Yield a unique staging directory name, and delete anything left there on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        try:
            yield name
        finally:
            self.discard(name)

    def _at(self, name: str):
        return self._new_path(self / name)
