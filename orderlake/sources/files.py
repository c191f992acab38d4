"""Directory listings and renames through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file system wrapper for ``location``. Handles metadata only; Spark does data I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def holds_data(self, directory: str) -> bool:
        """Return whether a directory has any entries besides the hidden ones that Spark ignores."""
        return bool(self._system.globStatus(self._path(f"{directory}/[!._]*")))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        entries = self._system.globStatus(self._path(pattern)) or ()
        return [entry.getPath().toString() for entry in entries]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        destination = self._path(target_path)
        if self._system.exists(destination):
            raise FileExistsError(target_path)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(staging_path), destination):
            raise OSError(f"could not rename {staging_path} to {target_path}")
