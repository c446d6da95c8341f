"""Tests comparing the CSV and JSON readers with a pure-Python reference parser on synthetic, corrupted files."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import landing_by_hand
from tests.support.archives import VALID_ROWS
from tests.support.compare import assert_same_rows
from tiffin.model.registry import TICKETS, get_source
from tiffin.plans.landing import queries
from tiffin.sources.directory import LandingDirectory

CSV = '\ufeffticket_id,"status",status,x\r\n"a,""b""\nc",N/A,2\n\n"NULL",q"r\nt3,"",,\n'
JSON = (
    '[{"order_id": "a\\"NaN\\u00e9, ", "customer_id": -1.50e1, "total_amount": NaN, "order_id": "b"},\n'
    ' {"order_status": true, "payment_method": "", "order_amount": 1.005, "x": null}, {}]'
)
FORMATS = {
    "tickets.csv": (
        CSV,
        ["", '"', ",", "\n", "\r\n", " ", "nan"],
        "read_ticket_csv_files",
    ),
    "orders.json": (
        JSON,
        ["", *'"\\,:{}[] \n0.e-', "NaN", "null"],
        "read_order_json_files",
    ),
}


def add_landing_files(archive, file_name, contents):
    files = (
        {
            "path": f"s{i}/stream/2026-03-01/10/{file_name}",
            "modified_at": datetime(2026, 3, 1),
            "content": content,
        }
        for i, content in enumerate(contents)
    )
    archive.add_to("landing_files", files)


def assert_matches_reference_parser(spark, archive, *plan_names):
    for name in plan_names:
        assert_same_rows(
            getattr(queries, name)(spark, archive.path),
            getattr(landing_by_hand, name)(archive.path),
        )


def generate_corrupted_copies(
    original: str, fuzz_tokens: list[str], count: int
) -> list[str]:
    rng = random.Random(3)

    def mutate(text: str) -> str:
        offset = rng.randrange(len(text) + 1)
        return (
            text[:offset]
            + rng.choice(fuzz_tokens)
            + text[offset + rng.choice((0, 1, 1, 4)) :]
        )

    contents = [original, *(original[:end] for end in range(len(original)))]
    return (
        contents
        + [mutate(original) for _ in range(count)]
        + [mutate(mutate(original)) for _ in range(count)]
    )


@pytest.mark.parametrize("file_name", FORMATS)
def test_corrupt_file_handling_matches_reference_parser(spark, archive, file_name):
    original, fuzz_tokens, reader_name = FORMATS[file_name]
    add_landing_files(
        archive, file_name, generate_corrupted_copies(original, fuzz_tokens, 1500)
    )
    assert_matches_reference_parser(spark, archive, "triage_landing_files", reader_name)


def write_and_read_files(spark, root, file_name, contents, split_bytes):
    """Write one file per site. Return the delivery read in `split_bytes` splits and the reference parser's results."""
    files = [
        landing_by_hand.File(f"s{i}/stream/2026-03-01/10/{file_name}", text)
        for i, text in enumerate(contents)
    ]
    for file in files:
        (root / file.path).parent.mkdir(parents=True)
        (root / file.path).write_bytes(file.content.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 16)
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.threshold", len(files)
    )
    directory = LandingDirectory(session, str(root))
    return directory.open_hours(directory.hour_folders(date(2026, 3, 1))), files


@pytest.mark.parametrize("file_name", FORMATS)
def test_parse_results_are_independent_of_split_boundaries(spark, tmp_path, file_name):
    (original, fuzz_tokens, _), source = FORMATS[file_name], get_source(
        file_name.partition(".")[0]
    )
    # Add the required columns after corrupting the content, so files that still parse are usable.
    marker, replacement = {
        "csv": (",x", ",x," + ",".join(source.columns)),
        "json": ("{}", json.dumps(VALID_ROWS["orders"] | {"order_id": "}a}"})),
    }[source.file_format]
    contents = generate_corrupted_copies(original, fuzz_tokens, 120)
    contents += [f"{original}}}", f"\ufeff{original}", " [ ] ", f'{original}"\n\n,"\n']
    delivery, files = write_and_read_files(
        spark,
        tmp_path,
        file_name,
        [text.replace(marker, replacement) for text in contents],
        64,
    )

    rejected_df = delivery.unusable.filter(F.col("source") == source.name).select(
        "site", "outcome", "rows_in"
    )
    assert_same_rows(
        rejected_df,
        [(f.site, f.file_class, len(f.records)) for f in files if f.file_class != "OK"],
    )
    expected_bad_files = [(f.path, f.content) for f in files if f.file_class != "OK"]
    assert_same_rows(delivery.bad_files.select("path", "content"), expected_bad_files)
    records = (
        (f.site, *entry)
        for f in files
        if f.file_class == "OK"
        for entry in enumerate(f.records, 1)
    )
    expected = [
        (site, seq_no, *map(record.get, source.columns))
        for site, seq_no, record in records
    ]
    assert_same_rows(delivery.rows(source).drop("folder_hour"), expected)


def test_large_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    _, *non_key_values = map(str, VALID_ROWS["tickets"].values())
    row_suffix = ",".join(non_key_values)
    row_count = 400_000
    content = "\n".join(
        [
            ",".join(VALID_ROWS["tickets"]),
            *(f"t{i},{row_suffix}" for i in range(1, row_count + 1)),
        ]
    )
    delivery, _ = write_and_read_files(spark, tmp_path, "tickets.csv", [""], 8 << 20)
    assert len(content) > 50_000_000 and not delivery.sources

    next(tmp_path.rglob("tickets.csv")).write_text(content)
    tickets_df = (
        LandingDirectory(spark, str(tmp_path))
        .open_hours(["s0/stream/2026-03-01/10"])
        .rows(TICKETS)
    )
    matched_counts_df = (
        tickets_df.filter("ticket_id = concat('t', seq_no)")
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_counts = [record["count"] for record in matched_counts_df.collect()]
    assert sum(partition_counts) == row_count and len(partition_counts) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_long_files_and_values_are_not_truncated(spark, archive):
    long_value = 'line "one"\n' * 20_000
    ticket_lines = "".join(f"t{i},Resolved\n" for i in range(20_000))
    add_landing_files(
        archive,
        "tickets.csv",
        [
            "ticket_id,status\n"
            + ticket_lines
            + '"'
            + long_value.replace('"', '""')
            + '"'
        ],
    )
    add_landing_files(
        archive,
        "orders.json",
        [json.dumps([*[VALID_ROWS["orders"]] * 20_000, {"order_id": long_value}])],
    )
    assert_matches_reference_parser(
        spark, archive, "read_ticket_csv_files", "read_order_json_files"
    )
