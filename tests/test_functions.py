"""Test column functions. The malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sqrt

from meterhouse.functions import dates, geo, values
from meterhouse.functions.delimited import join_fields, split_fields
from meterhouse.sources.literals import create_literal_table


def apply(spark, func, inputs, dtype="string"):
    df = create_literal_table(spark, [(value,) for value in inputs], f"value {dtype}")
    return [row[0] for row in df.select(func(col("value"))).collect()]


def assert_maps_cases(spark, func, cases, dtype="string"):
    assert dict(zip(cases, apply(spark, func, cases, dtype))) == cases


def test_day_first_dates_accept_any_separator(spark):
    cases = {
        "01/02/2010": date(2010, 2, 1),
        "02-03-2011": date(2011, 3, 2),
        "03.04.2012": date(2012, 4, 3),
        "04052013": date(2013, 5, 4),
        "5/6/14": date(2014, 6, 5),
        "010210": date(2010, 2, 1),
        "1😀2😀2019": date(2019, 2, 1),
        "στις 4.12.21, 10:30": date(2021, 12, 4),
    }
    assert_maps_cases(spark, dates.read_day_first_date, cases)


def test_ambiguous_dates_parse_day_first_with_short_years_in_2000s(spark):
    cases = {
        "5/6/99": date(2099, 6, 5),
        "5/6/0014": date(2014, 6, 5),
        "2010-02-01": date(2002, 10, 20),
        "1985-1-1": date(2085, 9, 1),
        "1-1-1985": date(1985, 1, 1),
    }
    assert_maps_cases(spark, dates.read_day_first_date, cases)


def test_unparseable_day_first_dates_are_null(spark):
    texts = [
        None,
        "",
        "abc",
        "2014-03-04",
        "1122010",
        "1 / 2 / 2010",
        "31/02/2010",
        "1/1/999",
    ]
    assert_maps_cases(
        spark,
        dates.read_day_first_date,
        dict.fromkeys([*texts, "1/1/2262", "١/٢/٢٠١٩"]),
    )


def test_masking_non_digits_preserves_length(spark):
    assert_maps_cases(
        spark,
        dates.mask_non_digits,
        {"1 / 2": "1---2", "😀7": "-7", "": "", None: None},
    )
    assert_maps_cases(
        spark, lambda text: dates.mask_non_digits(text, "$"), {"1/2": "1$2"}
    )


def test_iso_dates_must_be_well_formed_valid_and_in_range(spark):
    invalid = [
        "1677-12-31",
        "2262-01-01",
        "2019-02-29",
        " 2019-01-01",
        "2019-01-01\n",
        "2019-01",
        "",
    ]
    valid = {"1678-1-1": date(1678, 1, 1), "2261-12-31": date(2261, 12, 31)}
    assert_maps_cases(spark, dates.read_iso_date, valid | dict.fromkeys(invalid))


def test_epoch_month_converts_back_to_first_day_of_month(spark):
    cases = {date(1969, 12, 31): date(1969, 12, 1), date(2020, 2, 29): date(2020, 2, 1)}
    assert_maps_cases(
        spark,
        lambda day: dates.first_day_of_month(dates.epoch_month(day)),
        cases,
        "date",
    )


def test_integers_must_be_ascii_digits_within_int64_range(spark):
    valid = {"+7": 7, "007": 7, "-9223372036854775808": -(2**63)}
    invalid = ["9223372036854775808", "1.0", " 1", "1\n", "1L", "٣", ""]
    assert_maps_cases(spark, values.read_integer, valid | dict.fromkeys(invalid))


def test_numbers_accept_only_decimal_and_scientific_notation(spark):
    valid = {"5.": 5.0, "-.5": -0.5, "1E+3": 1000.0}
    invalid = ["1,5", "NaN", "Infinity", "12d", "0x10", "1e", ".", "3 kWh"]
    assert_maps_cases(spark, values.read_number, valid | dict.fromkeys(invalid))


def test_nan_and_infinity_become_null(spark):
    actual = apply(
        spark, values.finite, [-1.5, math.nan, math.inf, -math.inf, None], "double"
    )
    assert actual == [-1.5, None, None, None, None]


def test_labels_require_exact_match(spark):
    unmatched = dict.fromkeys(["ΠΑ", "Π ", "", None])
    assert_maps_cases(
        spark, lambda c: values.map_labels(c, {"Π": "pi"}), {"Π": "pi"} | unmatched
    )
    assert_maps_cases(
        spark, lambda c: values.restrict_to_domain(c, ["Π"]), {"Π": "Π"} | unmatched
    )
    assert_maps_cases(
        spark,
        lambda c: values.replace_values(c, {"Π": "π"}),
        {"Π": "π", "ΠΑ": "ΠΑ", None: None},
    )


def test_sql_string_literal_escapes_special_characters(spark):
    text = "it's a \\n, not a ${spark.app.name}"
    assert spark.range(1).selectExpr(values.sql_string_literal(text)).first()[0] == text


def test_split_fields_preserves_whitespace_and_stray_quotes(spark):
    cases = {
        "": [""],
        " a||b |": [" a", "", "b ", ""],
        '"a|b"|"say ""hi"""|""': ["a|b", 'say "hi"', ""],
        'a"b|"c"d|"': ['a"b', '"c"d', '"'],
    }
    assert_maps_cases(spark, split_fields, cases)


def test_split_fields_handles_very_long_quoted_field(spark):
    assert apply(spark, split_fields, ['"' + 'a|""' * 200_000 + '"|b']) == [
        ['a|"' * 200_000, "b"]
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text('|" α\\,'), min_size=3, max_size=3), min_size=20))
def test_join_and_split_fields_match_csv_module(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()

    def join_record(record):
        return join_fields(record[index] for index in range(3))

    assert apply(spark, join_record, records, "array<string>") == lines
    assert apply(spark, split_fields, lines) == records


def test_chord_and_great_circle_lengths_round_trip(spark):
    endpoints = [
        geo.to_cartesian(lit(longitude), lit(0.0)) for longitude in (179.5, -179.5)
    ]
    chord = sqrt(sum((a - b) ** 2 for a, b in zip(*endpoints)))
    chord_length, arc_length = (
        spark.range(1).select(chord, geo.great_circle_length(chord)).first()
    )
    assert arc_length == pytest.approx(math.radians(1) * geo.EARTH_RADIUS_M)
    assert geo.chord_length(arc_length) == pytest.approx(chord_length)
