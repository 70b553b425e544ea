"""Directory operations for stored tables, on any file system that Spark is configured to use."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. Patterns and names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists."""
        return self._files.exists(self._to_path(self.child(name)))

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern, in ascending order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._glob(pattern))

    def empty_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the full path and modification time (epoch millis) of each non-hidden zero-byte file."""
        pending_paths = [
            status.getPath()
            for status in self._files.globStatus(self._to_path(self.path)) or []
        ]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                is_dir = status.isDirectory()
                if (
                    is_dir or not status.getLen()
                ) and not status.getPath().getName().startswith(("_", ".")):
                    if is_dir:
                        pending_paths.append(status.getPath())
                    else:
                        yield status.getPath().toUri().toString(), status.getModificationTime()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None if nothing matches."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self) -> int:
        """Return the total size in bytes under the path, which may itself be a glob pattern."""
        statuses = self._files.globStatus(self._to_path(self.path)) or []
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        path = self._to_path(self.path)
        if self._files.exists(path) or not self._files.mkdirs(path):
            raise FileExistsError(f"could not create {self.path} anew")
        self._files.deleteOnExit(path)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.createNewFile(self._to_path(self.child(name)))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a subdirectory. The target must not already exist."""
        source = self._to_path(self.child(name))
        target = self._to_path(self.child(new_name))
        self._files.mkdirs(target.getParent())
        # If a concurrent writer has just created the target, the rename moves the source inside it instead of failing.
        if (
            self.has(new_name)
            or not self._files.rename(source, target)
            or self.has(f"{new_name}/{source.getName()}")
        ):
            raise FileExistsError(
                f"could not publish {self.child(new_name)}; is another job writing there?"
            )

    def _glob(self, pattern: str):
        return self._files.globStatus(self._to_path(self.child(pattern))) or []
