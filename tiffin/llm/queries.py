"""Queries that run each corpus operator on a full table in a data directory, using production settings.

Large texts and token id lists are replaced with digests so results can be stored and compared across runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    bpe,
    exact_dedup,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    revisits,
    sharding,
    warc,
)
from tiffin.llm.frames import text_size
from tiffin.llm.token_store import read_token_store, write_token_store
from tiffin.llm.tokens import resolve_tokenizer_path
from tiffin.operators.frames import repartition_if_small
from tiffin.session import make_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SHARDS = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and its peer group's bounds."""
    report = quality.build_quality_report(read_documents(spark, data_dir))
    base_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reasons = F.array_join("out_of_bounds", ",").alias("out_of_bounds")
    return report.select("doc_id", *base_counts, "base_failed", "kept", reasons)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    docs = repartition_if_small(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return docs.select(
        "doc_id", bpe.round_trip("text", tokenizer_path).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(
            F.array_join(F.col("trip.token_ids").cast("array<string>"), " "), 256
        ).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    return exact_dedup.build_exact_duplicate_report(read_documents(spark, data_dir))


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then read it back and report each document's position."""
    path = path or make_scratch_path(spark, "token-store")
    write_token_store(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_token_store(spark, path, as_bytes=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines from each document and count the removed lines."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.strip_boilerplate(docs, count_as="n_removed_lines")


def shuffled_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Shuffle the documents into shards of equal row count, then read back each document's shard and slot."""
    sharded = sharding.write_shards(
        read_documents(spark, data_dir),
        path or make_scratch_path(spark, "shards"),
        SHARDS,
    )
    return sharded.select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate cluster."""
    return near_dedup.build_near_duplicate_report(read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and report the position of each piece."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    sequences = packing.pack_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, as_bytes=True
    )
    return packing.explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from model training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = language.identify_language(
        F.col("text"), language.train(docs.filter(~is_held_out))
    )
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored.select("doc_id", "held_out", "verdict.*")


def warc_round_trip(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, then read them back and report how each page is stored."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = revisits.archive_pages(
        pages, path or make_scratch_path(spark, "archives")
    )
    records = revisits.resolve_revisits(warc.read_records(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
