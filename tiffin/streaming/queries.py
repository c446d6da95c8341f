"""Helpers for starting streaming queries with an available-now or processing-time trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiffin.model.tables import Table
from tiffin.storage.upserts import upsert
from tiffin.storage.warehouse import Progress, Warehouse

STATE_PARTITIONS_SETTING = "spark.tiffin.state.partitions"


def get_stateful_session(spark: SparkSession) -> SparkSession:
    """Return the session to use for a stateful streaming query.

    The state store's partition count is fixed at the first run, and each partition writes a file per micro-batch.
    The count defaults to the session's shuffle partitions and can be overridden with STATE_PARTITIONS_SETTING.
    """
    num_partitions = spark.conf.get(STATE_PARTITIONS_SETTING, None)
    if num_partitions is None:
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def get_active_query(warehouse: Warehouse, name: str) -> StreamingQuery | None:
    """Return the query that `start_query` started under `name` in this session, or None if it is not running."""
    return {query.name: query for query in warehouse.spark.streams.active}.get(
        warehouse.stream_checkpoint(name)
    )


def start_query(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Progress], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, checkpointed in the warehouse under `name`.

    If `every` is set, e.g. to "1 minute", the query triggers at that interval until it is
    stopped. Otherwise, it processes all available input and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, Progress(name, batch_id))
        )
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .queryName(warehouse.stream_checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def start_upsert_query(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into a keyed table."""

    def upsert_batch(updates_df: DataFrame, _: Progress) -> None:
        upsert(warehouse, table, updates_df)

    return start_query(
        aggregated_df, warehouse, table.name, upsert_batch, every, output_mode="update"
    )
