"""Tests for parsing strings into typed values. The malformed inputs are synthetic."""

from datetime import date

from pyspark.sql.functions import col, struct

from gurney.functions import layout, text
from tests.building import table


def assert_text_mapping(spark, column_fn, expected: dict) -> None:
    input_df = table(spark, "text string", [(value,) for value in expected])
    assert dict(input_df.select("text", column_fn(col("text"))).collect()) == expected


def test_trimming_removes_newlines_and_no_break_spaces(spark):
    assert_text_mapping(
        spark, text.trimmed, {"  a  b\n ": "a  b", " \t": "", None: None}
    )


def test_integer_parsing_accepts_optional_sign_and_up_to_nine_ascii_digits(spark):
    valid_cases = {
        "12": 12,
        " 12 ": 12,
        " -1\n": -1,
        "+007": 7,
        "999999999": 999_999_999,
    }
    invalid_inputs = (
        "",
        None,
        "N/D",
        "12.5",
        "1 234",
        "85%",
        "1000000000",
        "٣",
        "1e3",
        "--1",
        "1\n2",
    )
    assert_text_mapping(
        spark, text.integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_date_parsing_requires_strict_iso_format_and_valid_calendar_date(spark):
    invalid_inputs = (
        "2025-02-29",
        "2025-00-08",
        "2025-6-02",
        "2025-06-02\n",
        "2025-06-02T00",
        "0000-01-01",
    )
    assert_text_mapping(
        spark,
        text.real_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_zero_padding_and_unpadding_apply_only_to_single_digit_codes(spark):
    assert_text_mapping(
        spark, text.padded_code, {"7": "07", "07": "07", "x": "x", "": "", "123": "123"}
    )
    assert_text_mapping(
        spark, text.unpadded_code, {"07": "7", "00": "0", "10": "10", "007": "007"}
    )


def test_totals_are_identified_by_name_prefix(spark):
    expected = {
        "TOTAL (01) X": True,
        "total": True,
        "Sous-total": False,
        " Total": False,
    }
    assert_text_mapping(spark, text.is_total_name, expected)


def test_flag_parsing_requires_exact_match(spark):
    assert_text_mapping(
        spark, text.flag_number, {"True": 1, "TRUE": 0, "False": 0, None: 0}
    )


def test_report_date_is_parsed_from_first_complete_update_stamp(spark):
    def parse_date_and_year(page_text):
        stamp = layout.extract_update_stamp(page_text)
        return struct(layout.parse_stamp_date(stamp), layout.parse_stamp_year(stamp))

    expected = {
        "Mise à jour : 3 Février 2025": (date(2025, 2, 3), "2025"),
        "x\nMise à jour :16 AOÛT\n2024 à 9 h": (date(2024, 8, 16), "2024"),
        "Mise à jour : 1 mai 2025, Mise à jour : 2 mai 2025": (
            date(2025, 5, 1),
            "2025",
        ),
        "Mise à jour : hier. Mise à jour : 2 décembre 2025": (
            date(2025, 12, 2),
            "2025",
        ),
        "Mise à jour : 3 brumaire 2025, Mise à jour : 2 mai 2024": (None, "2025"),
        "Mise à jour : 31 avril 2025": (None, "2025"),
        "mise à jour : 3 mai 2025": (None, "2026"),
        None: (None, "2026"),
    }
    assert_text_mapping(spark, parse_date_and_year, expected)


def test_cell_is_invalid_unless_missing_or_integer(spark):
    valid_cases = dict.fromkeys((None, "", " ", "N/D", " N/D\n", " 12 ", "-1"), False)
    invalid_cases = dict.fromkeys(("12.5", "1 234", "85%", "n/d"), True)
    assert_text_mapping(spark, layout.is_bad_cell, valid_cases | invalid_cases)
