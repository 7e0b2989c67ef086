"""File system operations not provided by Spark's readers and writers."""

from pyspark.sql import SparkSession

from zonewatt.errors import UnsafeOverwriteError

# Entries Spark writes to an output folder: data files, partitions, metadata and staging files.
_OUTPUT_ENTRY_GLOB = "{part-*,*=*,_*,.spark-staging-*,.*.crc}"


class SharedPath:
    """A Hadoop file system path, resolved using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._path)

    def count_matches(self) -> int:
        """Count the files and folders that the path matches as a glob pattern."""
        return len(self._fs.globStatus(self._path) or ())

    def matching_names(self) -> list[str]:
        """List the file and folder names matching this glob. Intended for small result sets."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def has_content(self) -> bool:
        """Return whether the path is a non-empty file."""
        return (
            self._fs.isFile(self._path)
            and self._fs.getFileStatus(self._path).getLen() > 0
        )

    def size(self) -> int:
        """Return the total size of the file or folder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def write_text(self, text: str) -> None:
        """Create or overwrite a small marker file with the given text."""
        stream = self._fs.create(self._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. Raise if the path already exists."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def is_complete(spark: SparkSession, output_path: str) -> bool:
    """Return whether Spark fully committed an output folder, based on its ``_SUCCESS`` marker."""
    return SharedPath(spark, f"{output_path}/_SUCCESS").exists()


def validate_overwrite_path(spark: SparkSession, output_path: str) -> str:
    """Return the output path, raising if it contains anything other than a previous output.

    Spark deletes everything under a path it overwrites, so a typo could destroy unrelated files.
    """
    n_entries = SharedPath(spark, f"{output_path}/*").count_matches()
    n_expected = SharedPath(
        spark, f"{output_path}/{_OUTPUT_ENTRY_GLOB}"
    ).count_matches()
    if n_entries > n_expected or SharedPath(spark, output_path).has_content():
        raise UnsafeOverwriteError(
            f"{output_path} holds files that are not an earlier output"
        )
    return output_path
