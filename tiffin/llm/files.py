"""Task-side file I/O for formats that Spark does not support. Requires a file system shared by all tasks."""

import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tiffin.llm.frames import get_shuffle_partitions


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path. Hadoop URIs are unescaped and use `s3a` for S3."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, inferring compression from its extension."""
    fs, path = _resolve_uri(uri)
    return fs.open_input_stream(path)


def open_seekable(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def publish(folder_uri: str, stem: str, extension: str, chunks: Iterable[bytes]) -> str:
    """Write a file atomically and return its name.

    The name includes a content hash, which makes task retries idempotent: a retry can only overwrite a file
    with identical content, so it never corrupts a file that another attempt has reported.
    """
    fs, folder = _resolve_uri(folder_uri)
    fs.create_dir(f"{folder}/_drafts")
    temp_path = f"{folder}/_drafts/{uuid.uuid4().hex}"
    hasher = xxhash.xxh3_64()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            hasher.update(chunk)
    file_name = f"{stem}-{hasher.hexdigest()}{extension}"
    fs.move(temp_path, f"{folder}/{file_name}")
    return file_name


def repartition_file_listing(listing: DataFrame) -> DataFrame:
    """Repartition a listing with one row per file. The rows are so small that Spark would otherwise use one task."""
    spark = listing.sparkSession
    return listing.repartition(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
