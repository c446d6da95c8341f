"""Storage for a corpus as one array of token ids in doc_id order, split into files that a trainer can memory-map.

Layout of a `.tokens` file (all little-endian):

    ids         concatenated token ids of all documents in the file
    boundaries  Elias-Fano encoded document start offsets, plus the final end offset
    doc_ids     Elias-Fano encoded doc_ids, relative to the minimum doc_id
    footer      bytes per token id (2 or 4), null doc_id count, minimum doc_id, token count, magic

A Parquet table `index` in the same folder lists each file with its offset in the global array. It is written
last, and unlisted files are not part of the store.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiffin.llm.arrays import to_list_array, from_lists, lengths_to_offsets
from tiffin.llm.elias_fano import EliasFano
from tiffin.llm.files import repartition_file_listing, open_seekable, publish
from tiffin.llm.tasks import SLICE_BYTES, prepare_session, slice_by_bytes
from tiffin.llm.tokens import as_uint32_bytes, make_cached_encoder
from tiffin.operators.ordering import sum_before, with_running_aggregates
from tiffin.session import materialize
from tiffin.storage.files import Folder

_MAGIC = b"TOKENS01"
_FOOTER = struct.Struct("<IIqQ8s")
_INDEX_SCHEMA = (
    "part bigint, piece bigint, file string, documents bigint, tokens bigint"
)
_DOCUMENTS_PER_FILE = 1 << 19
_DOCUMENTS_PER_READ = 4096
_TOKENS_PER_READ = 1 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each full text, append `end_id`, and write the token store to a new folder.

    Null texts are treated as empty and encode to just `end_id`. Null doc_ids sort first. Rows with duplicate
    doc_ids are all written, ordered by text hash. Files roll over after the batch that reaches `file_tokens`,
    so documents are never split. Other columns are ignored, and empty input produces an empty index.
    """
    prepare_session(docs.sparkSession)
    store_uri = Folder(docs.sparkSession, path).uri()
    encoder = make_cached_encoder(tokenizer_path, end_id)
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 1 << 16
        else 4
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encode = encoder.get()
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_by_bytes(batch, min(SLICE_BYTES, file_tokens))
        )
        encoded = (
            pa.record_batch(
                {"doc_id": chunk["doc_id"], "token_ids": encode(chunk["text"])}
            )
            for chunk in chunks
        )
        for file_number, first_batch in enumerate(encoded):
            stream = TokenFileStream(
                chain([first_batch], encoded), id_bytes, file_tokens
            )
            file_name = publish(
                store_uri,
                f"part-{partition_id:06d}-{file_number:04d}",
                ".tokens",
                stream,
            )
            counts = {"documents": [stream.documents], "tokens": [stream.tokens]}
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "piece": [file_number],
                    "file": [file_name],
                    **counts,
                }
            )

    # The input partition id acts as a salt, letting range partitioning split large groups of identical rows.
    keyed = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("tie"),
        F.spark_partition_id().alias("origin"),
        "text",
    )
    sorted_docs = keyed.repartitionByRange(
        "doc_id", "tie", "origin"
    ).sortWithinPartitions("doc_id", "tie")
    files = materialize(
        sorted_docs.select("doc_id", "text").mapInArrow(write_partition, _INDEX_SCHEMA)
    )
    index = with_running_aggregates(
        files, [], ["part", "piece"], start=sum_before(F.col("tokens"))
    ).fillna({"start": 0})
    index.drop("part", "piece").write.parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's doc_id, global `start` offset and `token_ids`, as a list or packed by `as_uint32_bytes`."""
    prepare_session(spark)
    store_uri = Folder(spark, path).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_seekable(f"{store_uri}/{entry['file']}") as source:
                for rows in TokenFileReader(source, entry["start"]).batches():
                    yield (
                        rows.set_column(
                            2, "token_ids", as_uint32_bytes(rows["token_ids"])
                        )
                        if as_bytes
                        else rows
                    )

    index = spark.read.parquet(f"{path}/index").select("file", "start")
    output_schema = f"doc_id bigint, start bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return repartition_file_listing(index).mapInArrow(read_files, output_schema)


class TokenFileStream:
    """Byte stream for one token file. Consumes batches of `doc_id` and `token_ids` until it reaches `most_tokens`.

    Documents must be sorted by ascending doc_id, nulls first.
    """

    def __init__(
        self, batches: Iterable[pa.RecordBatch], id_bytes: int, most_tokens: int
    ):
        self._batches = batches
        self._id_bytes = id_bytes
        self._most_tokens = most_tokens
        self.documents = self.tokens = 0

    def __iter__(self) -> Iterator[bytes]:
        lengths, doc_id_chunks = [], []
        for batch in self._batches:
            token_ids, offsets = from_lists(batch["token_ids"])
            yield token_ids.astype(f"<u{self._id_bytes}").tobytes()
            lengths.append(np.diff(offsets))
            doc_id_chunks.append(np.array(batch["doc_id"].drop_null()))
            self.documents, self.tokens = self.documents + len(
                batch
            ), self.tokens + len(token_ids)
            if (
                self.tokens >= self._most_tokens
                or self.documents >= _DOCUMENTS_PER_FILE
            ):
                break
        doc_ids = np.concatenate(doc_id_chunks)
        min_doc_id = doc_ids[0] if len(doc_ids) else 0
        yield EliasFano.of(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        yield EliasFano.of((doc_ids - min_doc_id).view(np.uint64)).to_bytes()
        yield _FOOTER.pack(
            self._id_bytes,
            self.documents - len(doc_ids),
            min_doc_id,
            self.tokens,
            _MAGIC,
        )


class TokenFileReader:
    """Random-access reader for one token file. `start` is the global offset of the file's first token."""

    def __init__(self, source: pa.NativeFile, start: int = 0):
        footer = source.read_at(_FOOTER.size, source.size() - _FOOTER.size)
        self._width, self._unnamed, self._least_id, num_tokens, magic = _FOOTER.unpack(
            footer
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file")
        source.seek(num_tokens * self._width)
        self._boundaries = EliasFano.read(source)
        self._doc_ids = EliasFano.read(source)
        self._source, self._start = source, start

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def documents(self, start_row: int, end_row: int) -> pa.RecordBatch:
        """Return the documents in the range [start_row, end_row), reading only their token ids."""
        offsets = self._boundaries.select(np.arange(start_row, end_row + 1)).astype(
            np.int64
        )
        data = self._source.read_at(
            (offsets[-1] - offsets[0]) * self._width, offsets[0] * self._width
        )
        token_ids = np.frombuffer(data, f"<u{self._width}").astype(np.int32)
        relative_doc_ids = self._doc_ids.select(
            np.arange(max(start_row, self._unnamed), end_row) - self._unnamed
        ).view(np.int64)
        doc_ids = pa.concat_arrays(
            [
                pa.nulls(end_row - start_row - len(relative_doc_ids), pa.int64()),
                pa.array(relative_doc_ids + self._least_id),
            ]
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": self._start + offsets[:-1],
                "token_ids": to_list_array(token_ids, offsets - offsets[0]),
            }
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches bounded by both row count and token count."""
        for start_row in range(0, len(self), _DOCUMENTS_PER_READ):
            positions = np.arange(
                start_row, min(start_row + _DOCUMENTS_PER_READ, len(self))
            )
            chunk_ids = self._boundaries.select(positions) // _TOKENS_PER_READ
            for chunk in np.split(positions, np.flatnonzero(np.diff(chunk_ids)) + 1):
                yield self.documents(chunk[0], chunk[-1] + 1)
