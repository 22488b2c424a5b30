from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Row
from pyspark.sql.functions import col

from tallyhouse.functions.dates import month_start, parse_us_date, week_start
from tallyhouse.functions.json_arrays import parse_json_array
from tallyhouse.functions.labels import compact_label, count_label, format_percent
from tallyhouse.functions.measures import (
    change_direction,
    mean,
    relative_change,
    sum_or_zero,
)
from tallyhouse.functions.money import round_to_cents, parse_money_columns
from tests.helpers import make_df, rows, settings


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, request):
    """Assert that an expression maps each input to its expected output, with ANSI mode on and off."""

    def assert_outputs(expression, data_type, cases):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        outputs = [
            row[0] for row in input_df.select(expression(col("value"))).collect()
        ]
        assert dict(zip(cases, outputs, strict=True)) == cases

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_outputs


def test_two_digit_years_pivot_at_1970(check):
    valid = {
        "1/2/23": date(2023, 1, 2),
        "01/02/95": date(1995, 1, 2),
        "12/31/69": date(2069, 12, 31),
        "1/1/70": date(1970, 1, 1),
        "2/29/00": date(2000, 2, 29),
    }
    invalid = [
        None,
        "",
        "2/29/23",
        "13/1/24",
        "0/0/00",
        "1/2/2023",
        "2023-01-02",
        " 1/2/23",
        "1/2/23\n",
    ]
    check(lambda text: parse_us_date(text, 2), "string", valid | dict.fromkeys(invalid))


def test_parses_four_digit_years_and_custom_pivot_year(check):
    check(
        lambda text: parse_us_date(text, 4),
        "string",
        {"1/2/2022": date(2022, 1, 2), "1/2/22": None},
    )
    check(
        lambda text: parse_us_date(text, 2, 1900),
        "string",
        {"3/1/00": date(1900, 3, 1), "2/29/00": None},
    )


def test_weeks_start_on_sunday(check):
    saturday = date(2022, 1, 1)
    sunday = date(2022, 1, 2)
    check(
        week_start, "date", {saturday: date(2021, 12, 26), sunday: sunday, None: None}
    )
    check(month_start, "date", {sunday: saturday, None: None})


def test_parses_money_as_plain_decimal_ignoring_dollar_signs_and_spaces(spark, check):
    valid = {
        "$12.45 ": Decimal("12.45"),
        "$ 1 000": Decimal(1000),
        "-$0.125": Decimal("-0.125"),
    }
    invalid = [None, "", "$", "ask staff", "$4,20 ", "1e3", "5.", ".5", "+5", "5\n"]
    cases = valid | dict.fromkeys(invalid)
    prices_df = make_df(
        spark, "text string, amount string", [(text, text) for text in cases]
    )
    assert dict(parse_money_columns(prices_df, ["amount"]).collect()) == cases


def test_cents_round_half_up(check):
    cases = {
        1.005: Decimal("1.01"),
        -0.125: Decimal("-0.13"),
        float("inf"): None,
        float("nan"): None,
    }
    check(round_to_cents, "double", cases | {1e25: Decimal(10**25)})
    with pytest.raises(SparkRuntimeException, match="the price 1.0E30 is too large"):
        check(round_to_cents, "double", {1e30: None})


def test_compact_labels(check):
    cases = {
        0: "0.0",
        999: "999.0",
        1250: "1.3K",
        999_999: "1000.0K",
        -2_450_000: "-2.5M",
        10**12: "1.0T",
    }
    check(
        compact_label,
        "bigint",
        cases | {10**15 - 1: "1000.0T", 10**15: None, None: None},
    )
    check(
        lambda value: compact_label(value, 2),
        "bigint",
        {1005: "1.01K", 1_004_999_999_999: "1.00T"},
    )
    check(compact_label, "double", {-0.04: "0.0", -0.05: "-0.1"})


def test_percent_labels_round_half_up_without_precision_loss(check):
    def make_formatter(decimals):
        return lambda pair: format_percent(pair[0], pair[1], decimals)

    just_below_half = (10**13 - 1, 8 * 10**13)
    check(
        make_formatter(0),
        "array<bigint>",
        {(1, 8): "13%", just_below_half: "12%", (1, 0): None, (5, 5): "100%"},
    )
    check(
        make_formatter(1),
        "array<bigint>",
        {(-71, 2000): "-3.6%", (-1, 10_000): "0.0%", (30, -2): "-1500.0%"},
    )


def test_count_labels(check):
    check(count_label, "bigint", {0: "0", 999: "999", 1_234_567: "1,234,567"})


def test_no_change_counts_as_a_decrease(check):
    cases = {
        (3, 2): "increase",
        (2, 2): "decrease",
        (1, 2): "decrease",
        (1, 0): None,
        (1, None): None,
    }
    check(
        lambda pair: change_direction(relative_change(pair[0], pair[1])),
        "array<bigint>",
        cases,
    )


def test_json_arrays_are_parsed_strictly(check):
    valid = {"[]": [], ' [null, {"x": 1},\n{"n": 2}] ': [None, Row(n=None), Row(n=2)]}
    # Deliberately malformed synthetic input.
    malformed = [
        "",
        "null",
        '{"n": 1}',
        '[{"n": 1}',
        "[] tail",
        "[]}",
        "[{'n': 1}]",
        '[{"n": "1"}]',
        "[1]",
    ]
    check(
        lambda text: parse_json_array(text, "struct<n: bigint>"),
        "string",
        valid | dict.fromkeys(malformed),
    )


def test_json_array_rejects_trailing_content(check):
    # Deliberately malformed synthetic input.
    suffixes = [
        ',"x":1',
        ',"x":[]',
        ',"":[]',
        ',"elements":[{}]',
        ',"closed":true} junk',
        "}} junk",
        ",[]",
    ]
    malformed = ['[{"n": 1}]' + suffix for suffix in [*suffixes, '},"x":{"":[]']]
    check(
        lambda text: parse_json_array(text, "struct<n: bigint>"),
        "string",
        dict.fromkeys(malformed),
    )


def test_json_values_are_not_coerced_to_strings(check):
    valid = {'["a\\n", "17", "", null]': ["a\n", "17", "", None]}
    invalid = ["[1]", '["a", {"a": 2}]', '[["x"]]', "[true]", '["Wifi"],"x":1']
    check(
        lambda text: parse_json_array(text, "string"),
        "string",
        valid | dict.fromkeys(invalid),
    )
    valid_nested = {
        '[{"p": {"name": "a"}}, {"p": {"name": null}}, {}]': [
            (("a",),),
            ((None,),),
            (None,),
        ]
    }
    invalid = ['[{"p": {"name": 17}}]', '[{"p": {"name": {"k": 1}}}]', '[{"p": "a"}]']
    check(
        lambda text: parse_json_array(text, "struct<p: struct<name: string>>"),
        "string",
        valid_nested | dict.fromkeys(invalid),
    )


def test_all_null_group_has_zero_sum_and_null_mean(spark):
    df = make_df(
        spark, "key string, value int", [("a", None), ("b", 1), ("b", 2), ("b", None)]
    )
    assert rows(df.groupBy("key").agg(sum_or_zero("value"), mean("value"))) == [
        ("a", 0, None),
        ("b", 3, 1.5),
    ]
