from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from rowferry.functions.lsn import lsn_to_binary, lsn_to_hex, normalize_lsn
from rowferry.functions.numbers import floor_div, row_hash
from rowferry.functions.times import (
    hour_start,
    millis_between,
    round_to_millis,
    timestamp_literal,
    time_text,
)
from rowferry.functions.values import convert_value, parse_value, utf16_length
from rowferry.layouts import Field, Layout, group_by_dependency_level, stacked_fields
from rowferry.sales import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SALES
from rowferry.sources.frames import create_small_df

# The test session's time zone skips from 2:00 to 3:00 on this date for DST.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


@pytest.fixture
def check(spark):
    def check(column_fn, input_type, cases):
        df = create_small_df(spark, [[value] for value in cases], f"value {input_type}")
        results = [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
        assert dict(zip(cases, results)) == cases

    return check


def test_normalize_lsn_pads_and_never_truncates(check):
    padded = "0x" + "1F".rjust(20, "0")
    cases = {
        "0x1f": padded,
        " 0X1F ": padded,
        "1f": padded,
        "0x": None,
        "1" * 21: None,
        "1f\n": None,
    }
    check(normalize_lsn, "string", cases)


def test_lsn_above_64_bits_round_trips_through_binary(check):
    hex_lsn = "0x" + "F" * 20
    check(lambda value: lsn_to_hex(lsn_to_binary(value)), "string", {hex_lsn: hex_lsn})


def test_time_functions_ignore_session_time_zone(check):
    check(
        time_text,
        "timestamp_ntz",
        {DST_GAP_TIME: "2025-03-09 02:30:00.000", None: None},
    )
    check(hour_start, "timestamp_ntz", {DST_GAP_TIME: datetime(2025, 3, 9, 2)})
    midnight = timestamp_literal(datetime(2025, 3, 9))
    check(
        lambda time: millis_between(midnight, time),
        "timestamp_ntz",
        {DST_GAP_TIME: 9_000_000},
    )


def test_round_to_millis_rounds_ties_to_later_timestamp(check):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_500): datetime(1970, 1, 1),
        DST_GAP_TIME.replace(microsecond=1499): DST_GAP_TIME.replace(microsecond=1000),
    }
    check(round_to_millis, "timestamp_ntz", cases)


def test_utf16_length_counts_code_units(check):
    check(utf16_length, "string", {"": 0, "é ": 2, "😀": 2, None: None})


def test_parse_value_accepts_only_well_formed_strings(check):
    def make_parser(column):
        return lambda text: parse_value(text, ORDER_ITEMS.field(column))

    check(
        make_parser("quantity"),
        "string",
        {"007": 7, "-1": -1, " 1": None, "+1": None, "2147483648": None},
    )
    check(
        make_parser("unit_price"),
        "string",
        {"1.5": Decimal("1.50"), "1.005": None, "1e2": None, "1.": None},
    )
    cases = {
        "2025-03-09 02:30:00": DST_GAP_TIME,
        "2025-02-29 00:00:00": None,
        "2025-03-09": None,
    }
    check(make_parser("modified_date"), "string", cases)


def test_doubles_round_to_cents_using_decimal_representation(check):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e12: None,
        float("inf"): None,
    }
    check(
        lambda value: convert_value(value, ORDERS.field("total_amount")),
        "double",
        cases,
    )


def test_floor_division_is_exact_for_all_longs(check):
    values = [-(2**63), -101, -100, -1, 0, 99, 2**63 - 1]
    check(
        lambda value: floor_div(value, 100),
        "bigint",
        {value: value // 100 for value in values},
    )


def test_row_hash_depends_on_column_position(spark):
    df = create_small_df(
        spark, [("a", None), (None, "a"), ("a", ""), ("", "a")], "x string, y string"
    )
    assert df.select(row_hash(["x", "y"], 1)).distinct().count() == 4


def test_tables_are_grouped_in_dependency_order():
    levels = group_by_dependency_level(reversed(SALES))
    assert list(map(set, levels)) == [{CUSTOMERS, PRODUCTS}, {ORDERS}, {ORDER_ITEMS}]


@pytest.mark.parametrize(
    "key", [Field("note id", LongType()), Field("note_id", StringType())]
)
def test_layout_rejects_invalid_key_name_or_type(key):
    with pytest.raises(ValueError):
        Layout("Notes", (key, ORDERS.fields[-1]))


def test_stacked_fields_rejects_conflicting_column_types():
    notes_layout = Layout(
        "Notes",
        (
            Field("note_id", LongType()),
            Field("order_id", StringType()),
            ORDERS.fields[-1],
        ),
    )
    with pytest.raises(ValueError, match="order_id"):
        stacked_fields([ORDERS, notes_layout])
