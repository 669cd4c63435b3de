"""File operations that Spark's readers and writers lack, implemented with the Hadoop FileSystem API."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._root = self._path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether anything exists at the path, which may be a glob."""
        return bool(self._files.globStatus(self._root))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def full_path(self) -> str:
        """Return the fully qualified path, in the form Spark uses for file paths."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._path(self._root, name))

    def matching(self, pattern: str) -> list[str]:
        """List the full paths matching a glob relative to the directory, including hidden entries."""
        statuses = self._files.globStatus(self._path(self._root, pattern))
        # Fetch all paths as one string: a Py4J call per entry would take seconds once a stream has run for a day.
        listing = self._apache.commons.lang3.ArrayUtils.toString(
            self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        scheme = f"{self._files.getUri().getScheme()}:/"
        return [scheme + path for path in f",{listing[1:-1]}".split(f",{scheme}")[1:]]

    def numbered(self, label: str) -> list[int]:
        """Return N for each entry named ``label=N``, in ascending order."""
        values = [path.rpartition("=")[2] for path in self.matching(f"{label}=*")]
        return sorted(int(value) for value in values if value.isdigit())

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry. Raise ``OSError`` if the destination exists or the rename fails."""
        if self.has(dst) or not self._files.rename(
            self._path(self._root, src), self._path(self._root, dst)
        ):
            raise OSError(
                f"Could not commit {dst} in {self._root.toString()}. Is another job writing there?"
            )

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes(name))

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path(self._root, name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def write_json(self, name: str, value: dict) -> None:
        """Create a small JSON file atomically."""
        self.write_bytes(name, json.dumps(value).encode())

    def write_bytes(self, name: str, contents: bytes) -> None:
        """Create a small file atomically."""
        staging_name = generate_staging_name()
        stream = self._files.create(self._path(self._root, staging_name), False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        self.rename(staging_name, name)


def generate_staging_name() -> str:
    """Generate a unique staging name that Spark's readers treat as hidden."""
    return f"_staged-{uuid.uuid4().hex}"
