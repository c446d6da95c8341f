"""Edge-case tests for column expressions. All contact data is synthetic."""

import hashlib
import hmac
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tiffin.functions import parsing, times
from tiffin.functions.masking import hmac_sha256
from tiffin.marts.people import mask_free_text


def apply(spark, column_fn, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_timestamp_parsing_rejects_invalid_values_and_extra_characters(spark):
    expected = {
        "2026-03-01": datetime(2026, 3, 1),
        "2024-02-29T23:59:59.123456": datetime(2024, 2, 29, 23, 59, 59, 123456),
        "9999-12-31 00:00:00": datetime(9999, 12, 31),
        **dict.fromkeys(
            [
                "",
                "N/A",
                "2026-02-30",
                "2026-3-1",
                "0000-01-01",
                "2026-03-01\n",
                " 2026-03-01",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-03-01 24:00:00",
                "2026-03-01 10:00",
                "2026-03-01 10:00:00Z",
                "٢٠٢٦-03-01",
                None,
            ]
        ),
    }
    assert apply(spark, parsing.read_time, expected) == expected


def test_number_parsing_is_stricter_than_cast(spark):
    expected = {" 5 ": 5.0, "1e3": 1000.0, "-.5": -0.5, "+2.": 2.0}
    expected |= dict.fromkeys(["5d", "0x10", "abc", "", ".", "NaN", "inf", "1\n", "1e"])
    assert apply(spark, parsing.read_number, expected) == expected


def test_integer_parsing_is_exact_up_to_64_bits(spark):
    expected = {
        "1017.0": 1017,
        "-1.9": -1,
        "1e-999": 0,
        "1.5e1": 15,
        "9007199254740993.5": 2**53 + 1,
    }
    expected |= {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e999": None,
        "5d": None,
    }
    assert apply(spark, parsing.read_whole, expected) == expected


def test_boolean_parsing_is_ascii_case_insensitive(spark):
    expected = {
        "true": True,
        "YES": True,
        "1": True,
        "FALSE": False,
        "No": False,
        "0": False,
    }
    expected |= dict.fromkeys(["1.0", "maybe", " true", "t", "yeſ"])
    assert apply(spark, parsing.read_flag, expected) == expected


def test_minutes_between_truncates_toward_zero(spark):
    expected = {
        "10:45:59.999999": 45,
        "10:46:00": 46,
        "09:49:01": -10,
        "09:59:00.000001": 0,
    }

    def minutes_since_ten(time_col):
        timestamp = F.concat(F.lit("2026-03-01 "), time_col).cast("timestamp_ntz")
        return times.minutes_between(
            times.timestamp_literal(datetime(2026, 3, 1, 10)), timestamp
        )

    assert apply(spark, minutes_since_ten, expected) == expected


def test_time_arithmetic_ignores_dst_transitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    before_dst, in_dst_gap = (
        times.timestamp_literal(datetime(2026, 3, 29, hour_num, 30))
        for hour_num in (1, 2)
    )
    expressions = [
        times.start_of_hour(in_dst_gap),
        times.ceil_to_hour(before_dst),
        times.minutes_between(before_dst, before_dst + times.hours_interval(2)),
        times.start_of_week(in_dst_gap),
        times.effective_batch_date(in_dst_gap),
    ]
    two_am = datetime(2026, 3, 29, 2)
    assert tuple(session.range(1).select(expressions).first()) == (
        two_am,
        two_am,
        120,
        date(2026, 3, 23),
        date(2026, 3, 28),
    )


@pytest.mark.parametrize("secret", ["short", "longer than one block " * 4])
def test_hmac_matches_standard_library(spark, secret):
    expected = {
        text: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
        for text in ("", "zoë")
    }
    assert apply(spark, lambda text: hmac_sha256(text, secret), expected) == expected


def test_masking_handles_long_text_without_truncation(spark):
    padding = "a" * 500_000
    notes_df = spark.createDataFrame(
        [(f"{padding} a@mail.example. {padding} 01012345678",)], "notes string"
    )
    assert tuple(mask_free_text(notes_df, "notes").first()) == (
        f"{padding} [EMAIL]. {padding} [PHONE]",
        1,
        1,
    )
