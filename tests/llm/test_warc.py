import base64
import hashlib
import zlib
from pathlib import Path

import pytest

from tests.llm.corpus import edge_case_pages
from tests.support.compare import assert_same_rows
from tiffin.llm import revisits, warc


def reference_parse_warc(archive_dir: Path) -> list[tuple[dict[str, str], bytes]]:
    """Return the headers and content block of each WARC record, requiring one gzip member per record."""
    records = []
    for file in archive_dir.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            records.append((dict(line.split(": ", 1) for line in lines), block[:-4]))
            remaining = decompressor.unused_data
    return records


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_pages_round_trip_through_valid_warc_records(spark, odd_dir, tmp_path):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").selectExpr(
        "*", "1 AS payload", "2 AS archive"
    )
    revisits.archive_pages(pages, str(tmp_path / "my archives"))
    records = reference_parse_warc(tmp_path / "my archives")
    records_by_id = {
        headers["WARC-Record-ID"]: (headers, block) for headers, block in records
    }
    assert len(records_by_id) == len(records)

    restored = []
    for headers, block in records:
        assert (headers["Content-Length"], headers["WARC-Block-Digest"]) == (
            str(len(block)),
            digest(block),
        )
        if headers["WARC-Type"] == "revisit":
            assert block.endswith(b"\r\n\r\n") and headers["WARC-Profile"].endswith(
                "identical-payload-digest"
            )
            original, block = records_by_id[headers["WARC-Refers-To"]]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]
        payload = block.partition(b"\r\n\r\n")[2]
        assert headers["WARC-Payload-Digest"] == digest(payload)
        restored.append((headers.get("WARC-Page-ID", "None"), payload.decode()))
    assert_same_rows(
        restored,
        [(str(row["page_id"]), row["html"] or "") for row in edge_case_pages()],
    )


def test_deduplication_repoints_existing_revisits_to_newer_crawl(spark, tmp_path):
    def create_pages_df(*ids):
        return spark.createDataFrame(
            [(n, f"http://site.example/{n}", "x" * 1000) for n in ids],
            list(edge_case_pages()[0]),
        )

    old_archives = revisits.archive_pages(
        create_pages_df(1, 2), str(tmp_path / "older")
    )
    new_archives = warc.write_pages(
        create_pages_df(3, 4, 5).coalesce(1),
        str(tmp_path / "newer"),
        archive_bytes=1500,
    )
    assert new_archives.count() == 2
    revisits.deduplicate(old_archives.union(new_archives), str(tmp_path / "both"))

    records = warc.read_records(
        warc.list_archives(spark, str(tmp_path / "both")), payloads=True
    )
    *duplicates, original = (
        revisits.resolve_revisits(records).orderBy("page_id").collect()
    )
    assert (original.record_type, original.payload) == ("response", b"x" * 1000)
    actual = [
        (row.refers_to, row.refers_to_record, row.payload_bytes, row.payload)
        for row in duplicates
    ]
    assert actual == [(5, original.record_id, 1000, None)] * 4


# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:x:1>\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Refers-To: <urn:x:elsewhere>\r\n"
    b"WARC-Warcinfo-ID: <urn:x:1>\r\nX-Note: folded\r\n\tline\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def test_deduplication_preserves_other_record_types_and_dangling_revisits(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    revisits.deduplicate(
        warc.list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    (warcinfo, block), (revisit, _) = reference_parse_warc(tmp_path / "out")
    assert (
        block == b"info"
        and revisit["WARC-Warcinfo-ID"] == warcinfo["WARC-Record-ID"] != "<urn:x:1>"
    )
    assert (revisit["WARC-Refers-To"], revisit["X-Note"]) == (
        "<urn:x:elsewhere>",
        "folded line",
    )


def test_revisit_without_sha1_resolves_by_record_id(spark, tmp_path):
    def make_record(record_type, record_id, extra_headers="", block=""):
        """A record that is made up for the test."""
        headers = f"WARC-Type: {record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nWARC-Page-ID: {record_id}\r\n{extra_headers}"
        return f"WARC/1.1\r\n{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    profile = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
    refers_to_header = "WARC-Refers-To: <urn:x:3>\r\n"
    crawl = [
        make_record("revisit", 1, f"{refers_to_header}WARC-Profile: {profile}\r\n"),
        make_record(
            "revisit",
            2,
            f"{refers_to_header}WARC-Payload-Digest: sha256:{hashlib.sha256(b'x' * 1000).hexdigest()}\r\n",
        ),
        *(make_record("response", record_id, block="x" * 1000) for record_id in (3, 4)),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(crawl))
    revisits.deduplicate(
        warc.list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )

    *duplicates, original = (
        headers for headers, _ in reference_parse_warc(tmp_path / "out")
    )
    assert [headers["WARC-Refers-To"] for headers in duplicates] == [
        original["WARC-Record-ID"]
    ] * 3
    assert duplicates[0]["WARC-Profile"] == profile


@pytest.mark.parametrize(
    "content", [THIRD_PARTY_WARC[:82], THIRD_PARTY_WARC[:30], b"not an archive"]
)
def test_corrupt_archive_raises_value_error(tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(ValueError, match="broken.warc"):
        list(warc.iter_records(f"file:{tmp_path}/broken.warc"))
