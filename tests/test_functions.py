"""Test the column expressions for string parsing, object keys and notification messages."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from loadbay.functions import object_keys, parsing, times
from loadbay.functions.messages import format_outcome_message
from tests.support.compare import collect_sorted_rows
from tests.support.rows import create_jvm_df


def assert_maps(spark, column_func, expected: dict) -> None:
    input_df = create_jvm_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(collect_sorted_rows(input_df.select("text", column_func(F.col("text")))))
        == expected
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-4-1",
        "2025-02-30",
        "04/01/2025",
        " 2025-04-01",
    ]
    invalid_inputs += [
        "2025-04-01 00:00:00",
        "2025-04-01\n",
        "0000-01-01",
        "２０２５-04-01",
    ]
    valid_cases = {"2024-02-29": date(2024, 2, 29), "1970-01-01": date(1970, 1, 1)}
    assert_maps(spark, parsing.parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_timestamp_assumes_utc_without_offset(spark):
    valid_cases = {
        "2025-04-01": datetime(2025, 4, 1),
        "2025-04-01 09:05": datetime(2025, 4, 1, 9, 5),
        " 2025-04-01T09:05:06 ": datetime(2025, 4, 1, 9, 5, 6),
        "2025-04-01T09:05:06.5Z": datetime(2025, 4, 1, 9, 5, 6, 500_000),
        "2025-04-01T01:00:00+02:30": datetime(2025, 3, 31, 22, 30),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "epoch",
        "2025-04-01T24:00:00",
        "2025-04-31T10:00",
        "1743465600",
    ]
    assert_maps(
        spark, parsing.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_numeric_parsers_accept_only_valid_decimal_strings(spark):
    doubles = {"7": 7.0, " -.5 ": -0.5, "+1.5E2": 150.0, "3.": 3.0}
    assert_maps(
        spark,
        parsing.parse_double,
        doubles | dict.fromkeys(["", "30+", "7,5", "1d", "."]),
    )
    integers = {"007": 7, " -3 ": -3, "+2147483647": 2**31 - 1}
    assert_maps(
        spark,
        parsing.parse_int,
        integers | dict.fromkeys(["7.0", "2147483648", "1e2", "-"]),
    )


def test_object_key_routes_to_first_dataset_matching_a_path_segment(spark):
    expected = {
        "raw/order-items/a.csv": "order-items",
        "raw/orders/products/a.csv": "products",
        "archived/raw/orders/a.csv": "orders",
        "orders/a.csv": None,
        "raw/Orders/a.csv": None,
    }
    assert_maps(spark, object_keys.dataset_of, expected)


def test_file_format_is_inferred_from_extension(spark):
    expected = {"a.csv": "csv", "a.csv.xlsx": "xlsx"}
    expected |= dict.fromkeys(["a.XLSX", "a.csv.bak", "csv"])
    assert_maps(spark, object_keys.format_of, expected)


def test_zone_key_uses_full_key_for_archive_and_filename_for_quarantine(spark):
    expected = {
        "loaded": "archived/raw/orders/a b.csv",
        "invalid_schema": "rejected/invalid_schema/a b.csv",
        "processing_error": "rejected/processing_error/a b.csv",
        "failed": "raw/orders/a b.csv",
    }
    assert_maps(
        spark,
        lambda outcome: object_keys.build_zone_key(
            F.lit("raw/orders/a b.csv"), outcome
        ),
        expected,
    )


def test_object_uri_round_trip(spark):
    def round_trip(key):
        return object_keys.split_uri(object_keys.build_object_uri(F.lit("drop"), key))

    keys = ["raw/orders/100% a+b?#.csv", "/leading//slashes", ""]
    assert_maps(
        spark, round_trip, {key: {"bucket": "drop", "object_key": key} for key in keys}
    )
    assert_maps(spark, object_keys.split_uri, {"file:/elsewhere/a.csv": None})


def test_outcome_message_is_text_on_success_and_json_on_failure(spark):
    def build_message(cause):
        return format_outcome_message(
            F.lit("drop"), F.lit('a"b'), F.lit(cause).cast("string")
        )

    success, failure = (
        spark.range(1).select(build_message(None), build_message("torn")).first()
    )
    assert success == 'Successfully processed file: s3://drop/a"b'
    assert json.loads(failure) == {"bucket": "drop", "key": 'a"b', "cause": "torn"}


def test_date_and_hour_use_utc_before_and_after_epoch(spark):
    def extract_date_and_hour(text):
        timestamp = parsing.parse_timestamp(text)
        return F.struct(
            times.to_utc_date(timestamp).alias("day"),
            times.get_utc_hour(timestamp).alias("hour"),
        )

    expected = {
        "2025-04-01T23:30:00": {"day": date(2025, 4, 1), "hour": 23},
        "1969-12-31T23:59:59.5": {"day": date(1969, 12, 31), "hour": 23},
    }
    assert_maps(spark, extract_date_and_hour, expected)
