"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Schema of Spark's binaryFile source, which streaming reads must specify explicitly.
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Streams skip files older than their newest file by more than maxFileAge (default: one week). This disables the limit.
_UNLIMITED_FILE_AGE = f"{100_000 * 366}d"

# HDFS rejects a rename onto an existing file, but a local file system does not, so threads also need a lock.
_claim_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession, pattern: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    """Stream the files under a glob pattern as they appear, regardless of modification time."""
    return spark.readStream.load(
        pattern, file_format, schema, maxFileAge=_UNLIMITED_FILE_AGE, **options
    )


def stream_new_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream the `path` and `modificationTime` of new files under a glob pattern."""
    listing_df = read_file_stream(
        spark, pattern, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup="true"
    )
    return listing_df.select("path", "modificationTime")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of every input file, including zero-byte files. The list stays in the JVM."""
    spark = df.sparkSession
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jsparkSession.createDataset(
        _to_java_list(spark, df._jdf.inputFiles()), string_encoder
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def _to_java_list(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Convert a Java array to a Java list via an `Object[]` copy, since Py4J passes arrays only as their exact type."""
    java = spark._jvm.java
    object_array = spark.sparkContext._gateway.new_array(java.lang.Object, len(array))
    java.lang.System.arraycopy(array, 0, object_array, 0, len(array))
    return java.util.Arrays.asList(object_array)


class Folder:
    """A folder of immutable entries, each created atomically and only once."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._root = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str) -> JavaObject:
        return self._root.suffix(f"/{name}")

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without scheme or host."""
        return self._files.makeQualified(self._root).toUri().getPath()

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which is the same on every machine."""
        return self._files.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last entry in sort order that matches a glob pattern, or None."""
        statuses = self._files.globStatus(self._entry(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """List the URIs of the entries that match a glob pattern, fetching them from the JVM in one call."""
        statuses = self._files.globStatus(self._entry(pattern))
        if not statuses:
            return []
        apache = self._spark._jvm.org.apache
        paths = _to_java_list(
            self._spark, apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return apache.commons.lang3.StringUtils.join(paths.toArray(), "\0\0").split(
            "\0\0"
        )

    def remove(self, name: str) -> None:
        """Delete an entry. Callers must only delete entries they created."""
        if not self._files.delete(self._entry(name), True):
            raise OSError(f"Could not delete {name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @staticmethod
    def draft_name() -> str:
        """Generate a unique staging name that is hidden from readers."""
        return f"_drafts/{uuid.uuid4().hex}"

    def claim(self, staging_name: str, name: str) -> bool:
        """Atomically rename a staged entry to `name`. Return False if `name` already exists."""
        with _claim_lock:
            if not self.has(name) and self._files.rename(
                self._entry(staging_name), self._entry(name)
            ):
                return True
            if self.has(name):
                return False
        raise OSError(f"Could not rename {staging_name} to {name} in {self.path}")

    def create_text(self, name: str, text: str) -> bool:
        return self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> bool:
        """Atomically write a small file. Return False if `name` already exists."""
        staging_name = self.draft_name()
        stream = self._files.create(self._entry(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.claim(staging_name, name)
