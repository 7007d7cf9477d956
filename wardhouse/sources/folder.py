"""File and folder operations on any filesystem accessible to the Spark session."""

from uuid import uuid4

from pyspark.sql import SparkSession

# By default a file stream ignores files that are a week older than the newest one it has seen.
NEVER_IGNORE_OLD_FILES = {"maxFileAge": "3650000d"}


def generate_staging_name() -> str:
    """Return a unique staging path to write to before calling `Folder.publish`."""
    return f"_drafts/{uuid4().hex}"


class Folder:
    """A folder on a Hadoop filesystem. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(location)
        self._filesystem = path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        qualified_path = self._filesystem.makeQualified(path)
        self.location: str = qualified_path.toString().rstrip("/")
        self.uri: str = qualified_path.toUri().toASCIIString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def awaiting(self, name: str) -> str:
        """Return a subfolder's path as a glob so a stream can start before the subfolder exists."""
        return self / f"{{{name}}}"

    def exists(self, name: str = "") -> bool:
        return self._filesystem.exists(self._path(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the basename of every path that matches a glob pattern."""
        statuses = self._filesystem.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the basename of the last path, in sort order, that matches a glob pattern."""
        statuses = self._filesystem.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._filesystem.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_name = generate_staging_name()
        stream = self._filesystem.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or folder, failing if the target already exists."""
        target = self._path(name)
        if self._filesystem.exists(target):
            raise FileExistsError(self / name)
        self._filesystem.mkdirs(target.getParent())
        if not self._filesystem.rename(self._path(staging_name), target):
            raise OSError(f"could not publish {self / staging_name} as {self / name}")

    def remove(self, name: str) -> None:
        """Delete a file or subfolder. Callers must pass only paths they created in this run."""
        self._filesystem.delete(self._path(name), True)

    def _path(self, name: str):
        return self._hadoop_path(self / name)
