"""An append-only log of Parquet files, written by one streaming query and consumed by the next."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.frames import empty_frame
from tiffin.storage.files import Folder, read_file_stream, escape_glob


class Journal:
    """An append-only log stored as Parquet files in `<root>/<entry>/rows/`.

    Each entry is written to a staging path and atomically renamed, so readers see all of its files or none.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark, self._schema = spark, schema
        self._folder = Folder(spark, root)

    def append(self, entry_name: str, df: DataFrame) -> None:
        """Write the rows as a named entry. Do nothing if the entry already exists."""
        if not self._folder.has(entry_name):
            staging_name = self._folder.draft_name()
            df.write.parquet(f"{self._folder.path}/{staging_name}/rows")
            self._folder.claim(staging_name, entry_name)

    def entries(self, pattern: str = "*") -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [uri.split("/")[-2] for uri in self._folder.matches(f"{pattern}/rows")]

    def read(self, pattern: str = "*") -> DataFrame:
        """Read one entry by name, or all entries that match a glob pattern."""
        if self._folder.last_match(f"{pattern}/rows") is None:
            return empty_frame(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._pattern(pattern))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream rows as entries are appended, using the given session."""
        return read_file_stream(spark, self._pattern("*"), "parquet", self._schema)

    def _pattern(self, entry_pattern: str) -> str:
        return f"{escape_glob(self._folder.path)}/{entry_pattern}/rows"
