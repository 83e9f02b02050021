"""Unit tests for column expressions."""

import csv
import io
import math
import re
import statistics
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from wattledger.functions import cells, csv_text, filenames, headers, months
from wattledger.functions.statistics import array_median
from wattledger.functions.text import trigrams

# Each example triggers a Spark job, so test a batch of values per example.
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, values):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"value": list(values)}))
        .select(function(col("value")))
        .collect()
    ]


def assert_maps(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parses_only_finite_decimals(spark, session_settings, ansi):
    session_settings({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "10": 10.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "4.549E+05": 454900.0,
        "1e308": 1e308,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "W",
        "1,234",
        "NaN",
        "Infinity",
        "1e999",
        "12d",
        "1f",
        "0x1p3",
        "\t1",
        "1\n",
        "1 2",
        "٣",
    ]
    assert_maps(spark, cells.number, valid_cases | dict.fromkeys(invalid_inputs))


def test_number_normalises_negative_zero(spark):
    assert math.copysign(1, *evaluate(spark, cells.number, ["-0.0"])) == 1


def test_whole_number_parses_without_precision_loss(spark):
    assert_maps(
        spark,
        cells.whole_number,
        {
            "12": 12,
            " 12.0 ": 12,
            "1.2e1": 12,
            "-7": -7,
            "9007199254740993.0": 9007199254740993,
            "12.5": None,
            "99999999999999999999": None,
            "1e30": None,
            "Plant ID": None,
            None: None,
        },
    )


def test_years_and_months_are_range_checked(spark):
    assert_maps(
        spark,
        cells.valid_year,
        {
            "1900": 1900,
            "2100.0": 2100,
            "1899": None,
            "2101": None,
            "2024.5": None,
            "1e20": None,
            "FY21": None,
        },
    )
    assert_maps(
        spark, cells.valid_month, {"1": 1, "012": 12, "0": None, "88": None, " ": None}
    )


def test_sentinel_handling_is_null_safe(spark):
    assert_maps(
        spark,
        lambda cell: cells.is_distinct_from(cell, "."),
        {".": False, None: True, " .": True},
    )
    assert_maps(spark, cells.text_or_empty, {".": "", None: "", "2": "2", " ": " "})


def test_report_date_is_parsed_from_basename(spark):
    assert_maps(
        spark,
        filenames.report_date,
        {
            "/a.b/october_generator2025.xlsx_op": date(2025, 10, 1),
            "DEC_generator1900": date(1900, 12, 1),
            "May_generator2100.old.xlsx": date(2100, 5, 1),
            "/may_generator2025/draft.xlsx": None,
            "sept_generator2025.xlsx": None,
            "may_generator2101.xlsx": None,
            "may_generator2025_v2.xlsx": None,
            "may_x_generator2025.xlsx": None,
            "jan,feb_generator2025.xlsx": None,
        },
    )


def test_life_stage_is_parsed_from_suffix(spark):
    assert_maps(
        spark,
        filenames.life_stage,
        {
            "x_op": "operating",
            "x_op_pr": "operating",
            "x_planned_pr": "planned",
            "x_cancel": "canceled",
            "x_retired": "retired",
            "x_op.xlsx": "unknown",
            "xop": "unknown",
        },
    )


def test_release_number_is_extracted_for_given_year(spark):
    assert_maps(
        spark,
        lambda filename: filenames.extract_release_number(filename, lit(2025)),
        {
            "a_M_09_2025.xlsx": 9,
            "M_12_2024_M_10_2025_M_11_2025": 10,
            "m_9_2025": None,
            "M_9_2024": None,
        },
    )


def test_production_headers_are_normalised(spark):
    assert_maps(
        spark,
        lambda header: headers.rewrite_header(headers.clean_production_header(header)),
        {
            "Netgen\nJanuary": "NETGEN JAN",
            "Elec_MMBtuSeptember": "ELEC MMBTU SEP",
            "ELEC_MMBTUS_SEP": "ELEC MMBTU SEP",
            "Electric_MMBtuMay": "ELEC MMBTU MAY",
            "Combined Heat & Power Plant": "COMBINED HEAT AND POWER PLANT",
            "AER\nFuel Type Code": "MER FUEL TYPE CODE",
            "Reserved\n": "RESERVED",
            "Year ": "YEAR ",
        },
    )
    assert_maps(
        spark,
        headers.header_role,
        {"NETGEN MWH JAN": "measure", "NETGEN JAN ": "undated", "OLD YEAR": "other"},
    )


def test_clean_register_header_strips_line_breaks_and_leading_whitespace(spark):
    assert_maps(
        spark,
        headers.clean_register_header,
        {
            "\n Nameplate Capacity (MW)": "Nameplate Capacity (MW)",
            "Plant\nName": "PlantName",
            "\xa0\n\tSector ": "Sector ",
        },
    )


def test_metric_label_uses_last_listed_match(spark):
    assert_maps(
        spark,
        headers.metric_label,
        {
            "NETGEN JAN": "generation",
            "NETGEN TOT MMBTU": "total-fuel-consumed",
            "QUANTITY JAN": None,
        },
    )


def test_hours_in_month_uses_calendar_length(spark):
    assert_maps(
        spark,
        months.hours_in_month,
        {date(2024, 2, 1): 696, date(2023, 2, 1): 672, date(2024, 3, 1): 744},
    )


def test_trigrams_use_code_points_of_normalised_text(spark):
    assert_maps(
        spark,
        trigrams,
        {
            " Cô--TE!": ["cô ", "ô t", " te"],
            "aaaa": ["aaa"],
            "a𝒳b": ["a𝒳b"],
            "ab.": [],
            None: None,
        },
    )


@batch_settings
@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e9, 1e9), max_size=7), min_size=20, max_size=40
    )
)
def test_array_median(spark, arrays):
    arrays = [[1.0], *arrays]
    non_null_values = [
        [value for value in array if value is not None] for array in arrays
    ]
    assert evaluate(spark, array_median, arrays) == [
        statistics.median(values) if values else None for values in non_null_values
    ]


@batch_settings
@given(st.lists(st.text('a,"\\ \r\n', max_size=30), min_size=50, max_size=100))
def test_csv_splitting_matches_csv_module(spark, texts):
    parsed = evaluate(
        spark,
        lambda text: transform(csv_text.split_records(text), csv_text.split_fields),
        texts,
    )
    assert parsed == [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    ]


def test_very_long_csv_fields_round_trip(spark):
    field = 'x"\n,' * 100_000
    assert evaluate(
        spark,
        lambda text: csv_text.split_fields(csv_text.quote_if_needed(text)),
        [field],
    ) == [[field]]


@batch_settings
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=100
    )
)
def test_plain_decimal_round_trips_exactly(spark, values):
    texts = evaluate(spark, csv_text.plain_decimal, values)
    assert all(re.fullmatch(r"-?\d+\.\d+", text) for text in texts)
    assert list(map(float, texts)) == values
