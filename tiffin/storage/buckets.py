"""Bucketing for tables used in key lookups on every run, to avoid shuffling their historical data.

Spark reads bucketing metadata only from its catalog, so the folders are registered as external tables.
These tables do not own the data and are registered again by any session that needs them.
"""

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.storage.files import Folder

KEY_HASH = "key_hash"
BUCKETS_SETTING = "spark.tiffin.keys.buckets"

_BUCKET_COUNT_FILE = "_buckets"


class BucketedFolder:
    """The `part=<name>` partitions of one table, each bucketed by the KEY_HASH column.

    The bucket count is fixed on first write to BUCKETS_SETTING, defaulting to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        if not self._folder.has(_BUCKET_COUNT_FILE):
            bucket_count = spark.conf.get(BUCKETS_SETTING, None) or spark.conf.get(
                "spark.sql.shuffle.partitions"
            )
            self._folder.create_text(_BUCKET_COUNT_FILE, bucket_count)
        self.buckets = int(self._folder.read_text(_BUCKET_COUNT_FILE))

    def write(self, df: DataFrame, part: str) -> None:
        table_name = f"tiffin_{uuid.uuid4().hex}"
        path = f"{self._folder.uri()}/part={part}"
        df.write.bucketBy(self.buckets, KEY_HASH).saveAsTable(
            table_name, "parquet", path=path
        )
        self._spark.sql(f"DROP TABLE {table_name}")

    def read(self, schema: str, parts: Sequence[str]) -> DataFrame:
        location = self._folder.uri().replace("\\", "\\\\").replace("'", "\\'")
        table_ddl = f"""({schema}, {KEY_HASH} bigint, part string) USING parquet PARTITIONED BY (part)
            CLUSTERED BY ({KEY_HASH}) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        table_name = f"tiffin_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        partition_specs = " ".join(f"PARTITION (part = '{part}')" for part in parts)
        self._spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        return (
            self._spark.table(table_name)
            .filter(F.col("part").isin(*parts))
            .drop("part")
        )
