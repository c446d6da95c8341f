"""Test the order and wording of rejection reasons, and custom validation rules."""

import math

import pytest

from tests.support.archives import day, hour, row
from tests.support.compare import assert_same_rows, physical_plan
from tiffin.model.registry import CUSTOMERS, DRIVERS, ORDERS, get_source
from tiffin.operators.rules import (
    RELAXED_RULES,
    STRICT_RULES,
    RuleSet,
    Settings,
    must_match,
)
from tiffin.operators.validation import split, validate
from tiffin.sources.raw import RawTables


def reasons(validated_df):
    return [record.reasons for record in validated_df.orderBy("seq_no").collect()]


def test_reports_all_reasons_from_first_failing_tier(archive, raw):
    overrides = [
        {"payment_method": None, "total_amount": math.nan, "order_created_at": "N/A"},
        {"order_created_at": "N/A", "delivered_at": "", "total_amount": -1.0},
        {"discount_amount": -1.0, "total_amount": -0.001},
        {"total_amount": 0.0, "payment_method": ""},
    ]
    archive.add(
        orders=[
            row("orders", hour(1, 10), order_id=str(i), **fields)
            for i, fields in enumerate(overrides)
        ]
    )
    assert reasons(raw.checked(ORDERS)) == [
        "Null: total_amount; Null: payment_method",
        "dtype_fail:order_created_at(datetime64[ns]); dtype_fail:delivered_at(datetime64[ns])",
        "negative_amount:total_amount; negative_amount:discount_amount",
        None,
    ]


def test_flags_duplicate_even_when_first_occurrence_is_invalid(archive, raw):
    same_key_rows = [
        row("customers", day(1), email=None),
        row("customers", day(1)),
        row("customers", day(2)),
    ]
    archive.add(
        customers=[
            *same_key_rows,
            *(row("customers", day(2), customer_id=None) for _ in range(2)),
        ]
    )
    assert reasons(raw.checked(CUSTOMERS)) == [
        "Null: email",
        "duplicate:customer_id",
        None,
        "Null: customer_id",
        "Null: customer_id; duplicate:customer_id",
    ]
    assert raw.accepted(CUSTOMERS).first().batch_date == day(2)


def test_relaxed_rules_apply_only_explicit_exemptions(archive, raw):
    cases = [("Cancelled", None), ("cancelled", None), ("Refunded", "N/A")]
    archive.add(
        orders=[
            row(
                "orders",
                hour(1, 10),
                order_id=status,
                order_status=status,
                delivered_at=delivered_at,
            )
            for status, delivered_at in cases
        ]
    )
    expected = [None, "Null: delivered_at", "dtype_fail:delivered_at(datetime64[ns])"]
    assert reasons(raw.checked(ORDERS, RELAXED_RULES)) == expected


def test_custom_rule_is_applied_by_column_name(archive, raw):
    rules = RuleSet(
        (*STRICT_RULES.rules, must_match("id_invalid", ("national_id",), "[0-9]{14}"))
    )
    archive.add(
        drivers=[
            row("drivers", day(1)),
            row("drivers", day(2), national_id="junk", rating_avg=6.0),
        ]
    )
    expected = [None, "rating_out_of_range:rating_avg(0.0-5.0); id_invalid:national_id"]
    assert reasons(raw.checked(DRIVERS, rules)) == expected


def test_settings_missing_from_config_file_use_defaults(archive, raw, tmp_path):
    (tmp_path / "rules.toml").write_text("max_rating = 10.0")
    archive.add(
        drivers=[
            row("drivers", day(1), rating_avg=9.0),
            row("drivers", day(2), rating_avg=-1.0),
        ]
    )
    rules = Settings.read(str(tmp_path / "rules.toml")).rule_set()
    assert reasons(raw.checked(DRIVERS, rules)) == [
        None,
        "rating_out_of_range:rating_avg(0.0-10.0)",
    ]


def test_split_matches_clean_output_and_loses_no_rows(spark, awkward_dir):
    raw = RawTables(spark, awkward_dir)
    valid_df, rejected_df = (df.select("seq_no") for df in split(raw.checked(ORDERS)))
    assert_same_rows(valid_df, raw.clean(ORDERS).select("seq_no"))
    assert_same_rows(valid_df.union(rejected_df), raw.rows(ORDERS).select("seq_no"))


def test_rejects_unknown_sources_and_missing_columns(raw):
    with pytest.raises(LookupError, match="Schema not found: menus"):
        get_source("menus")
    with pytest.raises(ValueError, match="Missing required columns: email, phone"):
        validate(raw.rows(CUSTOMERS).drop("phone", "email"), CUSTOMERS)


def test_batch_date_filter_is_pushed_down_to_scan(raw):
    filtered_df = raw.clean(CUSTOMERS).filter("batch_date = '2026-03-01'")
    assert "EqualTo(batch_date,2026-03-01)" in physical_plan(filtered_df)
