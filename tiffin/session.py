"""Helpers for Spark session setup, checkpointing and running independent Spark actions concurrently."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run the same few hundred stages every hour, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_setup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` take precedence."""
    builder = SparkSession.builder.appName("tiffin").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by `spark.checkpoint.dir`.

    If none is configured, local mode falls back to a temporary directory that is removed at process exit.
    On a cluster this raises an error instead, because a temporary directory would be visible to only one host.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tiffin-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not active_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result is reused and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def iter_concurrent_results(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> Iterator[Result]:
    """Submit independent Spark actions concurrently, and yield their results in input order.

    An exception propagates when iteration reaches the failed action, and only after all other actions finish.
    """
    actions = list(actions)
    if len(actions) < 2:
        yield from (action() for action in actions)
        return
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield from (future.result() for future in futures)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    return list(iter_concurrent_results(spark, actions))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `action` to each item concurrently. Intended for small collections, such as the sources."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
