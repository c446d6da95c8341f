"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.session import make_scratch_path


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns. Unpack with `row.*`."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the `row` struct and add `columns`, replacing any existing columns with the same names."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def text_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one so that every row has a nonzero size."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spilled(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise wide rows as Parquet in the shared scratch folder to avoid recomputation and allow column pruning."""
    spark = rows.sparkSession
    path = make_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
