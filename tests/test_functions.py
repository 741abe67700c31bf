"""Test column expressions with boundary and edge-case values."""

import random
import uuid
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import dates, numbers, text, times
from tallyhouse.functions.fingerprint import fingerprint, name_based_uuid
from tests.support.odd_tables import EDGE_CASE_NUMERIC_VALUES
from tests.support.plain_loader import compute_md5, parse_number


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(expression, cases):
        assert dict(zip(cases, evaluate(expression, cases), strict=True)) == cases

    return assert_cases


@pytest.mark.parametrize(
    ("reader", "type_name", "style"),
    [
        (numbers.truncated_integer, "int", "lenient"),
        (numbers.rounded_integer, "int", "rounded"),
        (numbers.whole_integer, "int", "strict"),
        (numbers.finite_double, "double", "strict"),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsers_match_python(check, configure, reader, type_name, style, ansi):
    def parse_or_none(value):
        try:
            return parse_number(value, type_name, style)
        except ValueError:
            return None

    configure({"spark.sql.ansi.enabled": ansi})
    values = [
        *EDGE_CASE_NUMERIC_VALUES,
        None,
        "9" * 5000,
        "0." + "3" * 5000,
        "1e-999",
        "1e99999999999",
    ]
    check(reader(col("value")), {value: parse_or_none(value) for value in values})


def test_integer_parsers_truncate_or_round_half_up(check):
    check(
        numbers.truncated_integer(col("value")), {"58.9": 58, "-2.7": -2, " 1e3 ": 1000}
    )
    check(
        numbers.rounded_integer(col("value")),
        {"58.9": 59, "2.5": 3, "-2.5": -3, "2.49": 2},
    )


def test_percentage_rounds_half_up_for_small_and_large_values(check):
    check(
        numbers.percentage(col("value"), lit(32)),
        {1: Decimal("3.13"), 32: Decimal(100)},
    )
    large_value = 10**17
    cases = {large_value: Decimal("3.13"), large_value - 1: Decimal("3.12")}
    check(numbers.percentage(col("value"), lit(32 * large_value)), cases)


def test_us_timestamp_parsing_and_validation(check):
    valid_cases = {
        "1/2/2018 3:04": datetime(2018, 1, 2, 3, 4),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/11/2018 2:30": datetime(2018, 3, 11, 2, 30),
        "1/1/0001 0:00": datetime(1, 1, 1),
        "10/10/1582 0:00": datetime(1582, 10, 10),
    }
    check(times.parse_us_timestamp("value"), valid_cases)
    expected_errors = {
        **dict.fromkeys(valid_cases),
        **dict.fromkeys([None, ""], "missing"),
        **dict.fromkeys(
            ["2/30/2018 1:00", "1/1/2018 24:00", "1/1/0000 0:00"], "impossible"
        ),
        **dict.fromkeys(
            ["1/2/2018 3:04\n", "1/2/2018 3:04:05", "2018-01-02 03:04"], "bad_shape"
        ),
    }
    check(times.us_timestamp_error("value"), expected_errors)


def test_iso_timestamp_parsing_and_validation(check):
    check(
        times.parse_iso_timestamp("value"),
        {"2018-03-11 02:30:05": datetime(2018, 3, 11, 2, 30, 5)},
    )
    expected_errors = {
        "": "missing",
        "2018-01-01 00:00:60": "impossible",
        "0000-01-01 00:00:00": "impossible",
        "2018-01-01T00:00:00": "bad_shape",
        "2018-01-01 00:00:00.5": "bad_shape",
    }
    check(times.iso_timestamp_error("value"), expected_errors)


def test_epoch_minutes_ignores_daylight_saving_time(evaluate):
    dst_day_bounds = [datetime(2018, 3, 11), datetime(2018, 3, 12)]
    before, after = evaluate(times.epoch_minutes("value"), dst_day_bounds)
    assert after - before == times.MINUTES_PER_DAY


def test_calendar_attributes(check):
    sunday = date(2018, 1, 7)
    check(dates.day_of_week(col("value")), {sunday: 0, date(2018, 1, 6): 6})
    check(dates.date_key(col("value")), {sunday: 20180107})
    first_day = dates.month_start(dates.month_index(col("value")))
    check(first_day, {date(2018, 12, 31): date(2018, 12, 1)})
    seasons = {
        12: "Winter",
        2: "Winter",
        3: "Spring",
        8: "Summer",
        11: "Fall",
        None: "Fall",
    }
    check(dates.season(col("value")), seasons)


def test_text_cleaning_functions(check):
    check(text.fill_missing_label(col("value")), {None: "N/A", "": "", "NULL": "NULL"})
    check(text.underscores_to_spaces(col("value")), {"a__b_": "a  b ", None: None})
    check(
        text.parse_flag(col("value")), {"True": 1, "FALSE": 0, "TRUE ": None, "": None}
    )
    check(text.is_blank(col("value")), {"": True, " \t\n\r\v\f": True, "\u00a0": False})


def test_fingerprint_matches_md5_of_json_array(evaluate):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x100)), *'\\"u/%+$\u2028\ufeff\uffff📦\U0010ffff' * 8]
    values = [
        None,
        *alphabet,
        *("".join(rng.choices(alphabet, k=size)) for size in range(300)),
    ]
    hash_col = fingerprint([(col("value"), True), (lit(-4), False), (lit(None), False)])
    assert evaluate(hash_col, values) == [
        compute_md5([value, -4, None]) for value in values
    ]


def test_name_based_uuids_are_valid_and_deterministic(evaluate):
    uuid_a, uuid_b, repeated_uuid_a = evaluate(
        name_based_uuid(col("value")), ["a", "b", "a"]
    )
    assert uuid_a == repeated_uuid_a != uuid_b
    assert str(uuid.UUID(uuid_a)) == uuid_a
    assert uuid.UUID(uuid_a).version == 3
