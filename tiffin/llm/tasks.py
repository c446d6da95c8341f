"""Utilities for running Arrow and NumPy code in Spark tasks with bounded memory."""

import gc
import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tiffin.session import make_scratch_path
from tiffin.storage.files import Folder

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)
State = TypeVar("State")

SLICE_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_ship_lock = threading.Lock()
_shipped_to: set[str] = set()
_worker_states: dict[Hashable, object] = {}


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive and is already available there.

    Also caps Arrow batches at about `SLICE_BYTES` unless the user has configured a size. Spark's default is much
    larger, and both the JVM and the Python worker retain the buffers of the largest batch they have processed.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        # Leave headroom: a batch includes the row that exceeds the limit and should still fit in one slice.
        spark.conf.set(_BATCH_SETTING, SLICE_BYTES * 15 // 16)
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", strict_timestamps=False
        ) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        folder = Folder(spark, make_scratch_path(spark, "code"))
        zip_name = f"{_PACKAGE_DIR.name}-modules.zip"
        folder.create(zip_name, buffer.getvalue())
        sc.addPyFile(f"{folder.uri()}/{zip_name}")
        _shipped_to.add(sc.applicationId)


def slice_by_bytes(
    values: Sliceable, max_bytes: int = SLICE_BYTES
) -> Iterator[Sliceable]:
    """Split rows into slices of at most `max_bytes`. An oversized row gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        mid = len(values) // 2
        yield from slice_by_bytes(values.slice(0, mid), max_bytes)
        yield from slice_by_bytes(values.slice(mid), max_bytes)
    elif len(values):
        yield values


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key value, rows) groups from batches sorted by an integer key. The caller must bound the group size."""

    def iter_key_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            for value, start, count in zip(
                *np.unique(batch[key].to_numpy(), return_index=True, return_counts=True)
            ):
                yield int(value), batch.slice(start, count)

    for value, slices in groupby(iter_key_slices(), itemgetter(0)):
        yield value, pa.concat_batches([rows for _, rows in slices])


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    input_col: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a column as an Arrow UDF, one slice of rows at a time."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slice_by_bytes(batch, slice_bytes))

    prepare_session(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter and expression that uses it.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(input_col)


class WorkerCache(Generic[State]):
    """Per-worker cache for one expensive object, built lazily and reused across tasks until another key evicts it."""

    def __init__(self, factory: Callable[[], State], key: Hashable = None):
        self._key = key or uuid.uuid4().hex
        self._build = factory

    def get(self) -> State:
        if self._key not in _worker_states:
            _worker_states.clear()
            gc.collect()
            _worker_states[self._key] = self._build()
        # The allocators retain memory freed by earlier slices and jobs, so release it explicitly.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return _worker_states[self._key]
