"""Tests for column expressions and schema-driven cleaning."""

import pytest
from pyspark.sql import functions as F

from staycast.functions.scalars import (
    bucketize,
    bucket_sort_order,
    array_literal,
    flag,
    lookup,
    parse_int,
    parse_key,
)
from staycast.functions.scores import score_bin, sigmoid
from staycast.operators.cleaning import (
    conform_to_schema,
    normalize_column_names,
    trim_string_columns,
)
from staycast.plans.kpis import INCOME_BANDS, TENURE_BANDS
from staycast.sources.schemas import DOUBLE, INT, schema_of


@pytest.fixture
def check(table):
    """Assert that an expression over one column maps each input to its expected output."""

    def assert_outputs(data_type, expression, cases):
        input_df = table(f"x {data_type}", [(value,) for value in cases])
        assert dict(input_df.select("x", expression(F.col("x"))).collect()) == cases

    return assert_outputs


def test_parse_int_truncates_decimals_and_nulls_invalid_input(check):
    valid = {
        "4": 4,
        " 04 ": 4,
        "3.7": 3,
        "-1.5": -1,
        "+2": 2,
        "2.99999999999999999999": 2,
    }
    invalid = [
        "",
        " ",
        "3,5",
        "4.",
        ".5",
        "1e1",
        "NaN",
        "４",
        "4\n",
        "\t4",
        "1234567890",
        None,
    ]
    check("string", parse_int, valid | dict.fromkeys(invalid))


def test_parse_key_accepts_up_to_18_digits(check):
    invalid = dict.fromkeys(["9" * 19, "-1", "1.0", "", None])
    check("string", parse_key, {" 007 ": 7, "9" * 18: 10**18 - 1} | invalid)


def test_flag_requires_exact_match(check):
    check("string", flag, {"Yes": 1, "yes": 0, "Yes\t": 0, "": 0, None: None})


def test_bucketize_excludes_upper_bounds_and_puts_nulls_in_last_bucket(check):
    incomes = {39_999: "<40k", 40_000: "40–60k", 100_000: ">=100k", None: ">=100k"}
    check("int", lambda x: bucketize(x, *INCOME_BANDS), incomes)
    check(
        "int",
        lambda x: bucketize(x, *TENURE_BANDS),
        {-1: "0–2", 2: "2–5", 5: "5–10", 10: ">=10"},
    )


def test_buckets_support_null_label_and_sort_order(check):
    incomes = {0: "<40k", 100_000: ">=100k", None: "unknown"}
    check("int", lambda x: bucketize(x, *INCOME_BANDS, null_label="unknown"), incomes)
    check(
        "int",
        lambda x: bucket_sort_order(x, INCOME_BANDS[0]),
        {0: 1, 40_000: 2, 10**6: 5, None: None},
    )


@pytest.mark.parametrize("further_keys", [0, 5000])
def test_lookup_distinguishes_null_from_unknown_keys(check, further_keys):
    mapping = {"a": 1.0, "": 2.0, None: 3.0, '"\\😀': 4.0, "long" * 15_000: 5.0}
    mapping |= {f"é{i}": i / 3 for i in range(further_keys)}
    check("string", lambda x: lookup(x, mapping, 0.0), mapping | {"A": 0.0})


def test_score_of_one_falls_in_last_bin(check):
    check("double", score_bin, {0.0: 0, 0.0999: 0, 0.1: 1, 0.99: 9, 1.0: 9})


def test_sigmoid_saturates_at_extreme_margins(check):
    check("double", sigmoid, {-1e12: 0.0, 0.0: 0.5, 1e12: 1.0})


def test_trim_strips_only_spaces_and_handles_dotted_column_names(table):
    df = table("`cost.center` string, n int", [(" \ta b\t ", 1), ("  ", 2)])
    assert trim_string_columns(df).collect() == [("\ta b\t", 1), ("", 2)]


def test_normalize_column_names_prefers_exact_match(table):
    df = table("JobRole string, Over_Time string, overtime string, other int", [])
    normalized = normalize_column_names(df, ["job_role", "overtime"])
    assert normalized.columns == ["job_role", "Over_Time", "overtime", "other"]


def test_conform_to_schema_nulls_missing_columns_and_invalid_values(table):
    df = table("b string, a string, extra int", [("1.5", "3.7", 0), ("many", "old", 0)])
    conformed = conform_to_schema(df, schema_of(a=INT, b=DOUBLE, c=INT))
    assert conformed.collect() == [(3, 1.5, None), (None, None, None)]


def test_conform_to_schema_parses_full_int_range(table):
    texts = ["1500000000", " -2147483648.9 ", "0000000000007", "2147483648"]
    conformed = conform_to_schema(
        table("a string", [(text,) for text in texts]), schema_of(a=INT)
    )
    assert [row.a for row in conformed.collect()] == [1_500_000_000, -(2**31), 7, None]


def test_array_literal_raises_on_type_mismatch(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        spark.range(1).select(array_literal(["text"], "array<int>")).collect()
