"""Small test corpora. All texts and URLs are synthetic, and some are deliberately malformed."""

import random
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

SYLLABLES = {
    "north": "sk ald vin tor hel gri mur fjo rd ing".split(),
    "south": "ma lo ña pi ca dé zu be qui ro".split(),
    "east": "shi ko yu wa tsu ne ji ge ky ō".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "one",
    "One  two\tTHREE four",
    "one two three four",
    "12 345 ... 6!",
    "a a a a a a a a",
    "same line\nsame line\n\n\nsame line\r\n same line\nsame line",
    "nul\x00inside and #*$%&|<> symbols",
    "ÉCOLE İstanbul ΟΔΟΣ ǅ ß é ́x ﬁ",
    "école İstanbul ΟΔΟΣ ǅ ß é ́x ﬁ",
    "no break   wide　   next\u0085 line  \x1c x",
    "日本語のテキスト 🙂🙂 ١٢٣ ²½ \U0010ffff",
    "it's we'll THEY'RE '' 's  'd\n'm",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "  leading and trailing   ",
]
# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row number size own record copies hash kept keep_id counts bounds n_words base_failed verdict host boilerplate "
    "stays line draw bucket copy text_hash node label best one_stays _parent_host _first a.b"
).split()


def generate_text(seed: object, num_words: int = 120, lang: str = "north") -> str:
    """Generate seeded random text in a synthetic language, with 12 words per line."""
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if i % 12 == 11 else " ") for i, word in enumerate(words)
    ).strip()


def mutate_text(text: str, seed: object, num_changes: int) -> str:
    words = split_on_whitespace(text)
    for i in random.Random(f"{seed}").sample(range(len(words)), num_changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def with_checksums(df: DataFrame) -> list[Row]:
    """Collect the rows, adding the length and checksum of each `token_ids` array."""
    return [
        Row(
            **row.asDict(),
            n_tokens=len(row.token_ids),
            ids_crc32=token_checksum(row.token_ids),
        )
        for row in df.collect()
    ]


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "north",
    source: str | None = "a",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def edge_case_documents() -> list[dict]:
    """Return ordinary documents plus edge cases: nulls, empty and very long texts, ties, duplicate rows and ids."""
    languages = list(SYLLABLES)
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    for doc_id in range(100, 220):
        lang = languages[doc_id % 3]
        source = "a" if doc_id % 5 else "b"
        rows.append(
            make_document(
                doc_id,
                generate_text(doc_id, lang=lang)
                + "\nall rights reserved" * (doc_id % 2),
                lang,
                source,
            )
        )
    duplicate_doc = make_document(300, generate_text("twice"))
    long_text = generate_text("long", 30_000)
    return [
        *rows,
        *[duplicate_doc] * 3,
        make_document(301, duplicate_doc["text"].upper()),
        make_document(302, mutate_text(duplicate_doc["text"], 1, 1)),
        *(make_document(303, generate_text(f"shared id {i}")) for i in range(2)),
        make_document(None, generate_text("no id")),
        make_document(None, duplicate_doc["text"]),
        make_document(None, None, None, None),
        make_document(304, generate_text("no lang"), None),
        make_document(305, generate_text("no source"), source=None),
        make_document(306, long_text),
        make_document(307, f"{long_text} and a different end"),
        make_document(308, "ab" * 20_000),
        make_document(
            309,
            " ".join(
                f"{word}###" for word in split_on_whitespace(generate_text("junk"))
            ),
        ),
        make_document(-(2**63), generate_text("least")),
        make_document(2**63 - 1, generate_text("greatest")),
    ]


def edge_case_pages() -> list[dict]:
    large_html, other_html = (
        f"<p>{generate_text(seed, 400)}</p>" for seed in ("large", "other")
    )
    rows = [
        *(
            (page_id, f"http://site.example/{page_id}", large_html)
            for page_id in (5, 9, 2, None)
        ),
        *[(20, "http://site.example/tie", other_html)] * 2,
        *((page_id, None, "é" * 500) for page_id in (30, 31)),
        *((page_id, "", "x" * 999) for page_id in (32, 33)),
        (40, "http://site.example/a b\r\nWARC-Type: revisit", None),
        (41, "http://site.example/ü", ""),
        (
            42,
            "http://site.example/trap",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 50,
        ),
        (43, "http://site.example/long", generate_text("page", 300_000)),
    ]
    return [dict(zip(PAGES_SCHEMA.names, row)) for row in rows]


def write_tables(
    data_dir: Path,
    documents: Sequence[dict] = (),
    pages: Sequence[dict] = (),
    files: int = 3,
) -> str:
    """Write rows round-robin across Parquet files so that duplicates land in different partitions."""
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("pages", pages, PAGES_SCHEMA),
    ):
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                pa.Table.from_pylist(rows[part::files], schema),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def read_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def create_documents_df(
    spark: SparkSession, documents: Iterable[dict], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(documents), DOCUMENTS_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_cols = (F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        "*", *extra_cols, F.create_map(F.lit("key"), F.col("doc_id")).alias("tags")
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, baseline_df: DataFrame
) -> None:
    """Assert that the columns added by `with_conflicting_columns` are unchanged and the rest match `baseline_df`."""
    rows = [row.asDict() for row in result_df.collect()]
    for row in rows:
        assert row.pop("tags") == {"key": row["doc_id"]}
        assert [row.pop(name) for name in CONFLICTING_COLUMNS] == [
            f"my {name}" for name in CONFLICTING_COLUMNS
        ]
    assert rows and sorted(map(str, rows)) == sorted(
        str(row.asDict()) for row in baseline_df.collect()
    )
