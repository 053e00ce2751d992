import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from legwork.functions import clock, figures, parsing
from legwork.sources.tables import create_small_dataframe
from tests.support import rows, values

DECIMAL_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def apply_parser(spark, parser, cases):
    df = create_small_dataframe(spark, ([text] for text in cases), "text string")
    return dict(values(df.select("text", parser(col("text")).alias("value"))))


def test_to_number_accepts_only_finite_decimal_literals(spark):
    cases = {
        "-3.00": -3.0,
        " 1.5\t": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "1e308": 1e308,
    }
    invalid_inputs = [
        "",
        "NA",
        "NaN",
        "inf",
        "1e999",
        "1,204.00",
        "1d",
        "0x1p3",
        "\x011.00",
        "１",
        "1 2",
        None,
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert apply_parser(spark, parsing.to_number, cases) == cases


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789+-.eEdfx \t\x01", max_size=5), min_size=150, max_size=200
    )
)
def test_to_number_matches_python_float(spark, prefixes):
    texts = [prefix + suffix for prefix in prefixes for suffix in ("", ".00")]
    numbers = {text: float(text) for text in texts if DECIMAL_PATTERN.fullmatch(text)}
    expected = dict.fromkeys(texts) | {
        t: n for t, n in numbers.items() if math.isfinite(n)
    }
    assert apply_parser(spark, parsing.to_number, texts) == expected


def test_to_integer_truncates_and_rejects_int32_overflow(spark):
    cases = {"1.00": 1, "0.00": 0, "0005": 5, "-1.9": -1, "2147483647.9": 2**31 - 1}
    cases |= dict.fromkeys(["2147483648", "1e999", "14:30", ""])
    assert apply_parser(spark, parsing.to_integer, cases) == cases


def test_to_whole_number_rejects_fractional_values(spark):
    cases = {
        "6.0": 6,
        "-2": -2,
        "1e2": 100,
        "6.5": None,
        "3000000000": None,
        "six": None,
    }
    assert apply_parser(spark, parsing.to_whole_number, cases) == cases


def test_to_date_requires_valid_date_in_strict_format(spark):
    invalid_inputs = [
        "2021-02-30",
        "2023-6-1",
        "20230615",
        " 2023-06-15",
        "2023-06-15\n",
        "0000-01-01",
        "2023",
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs)
    assert apply_parser(spark, parsing.to_date, cases) == cases


def test_parses_observation_timestamps_as_utc(spark):
    cases = {
        "2019/1/1 0:51": datetime(2019, 1, 1, 0, 51),
        "2019-01-01 5:00": datetime(2019, 1, 1, 5),
        "2023/10/01 02:30:07": datetime(2023, 10, 1, 2, 30, 7),
    }
    invalid_inputs = [
        "2019/1-1 0:51",
        "2019-01-01 24:00",
        "2019-01-01 1:00:60",
        "2019-01-01",
        "44927.0354",
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert apply_parser(spark, parsing.to_utc_instant, cases) == cases


def test_utc_date_and_hour_handle_pre_epoch_timestamps(spark):
    instant = parsing.to_utc_instant(lit("1969-12-31 23:30"))
    parts_df = spark.range(1).select(clock.utc_date(instant), clock.utc_hour(instant))
    assert values(parts_df) == [(date(1969, 12, 31), 23)]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-9999, 9999), min_size=2, max_size=6),
        min_size=80,
        max_size=99,
    )
)
def test_rounded_mean_matches_decimal_half_up_rounding(spark, groups):
    records = [
        (n, hundredths / 100) for n, group in enumerate(groups) for hundredths in group
    ]
    means_df = (
        create_small_dataframe(spark, records, "n int, x double")
        .groupBy("n")
        .agg(figures.rounded_mean("x"))
    )
    exact_means = (Decimal(sum(group)) / len(group) / 100 for group in groups)
    expected = [
        float(mean.quantize(Decimal("0.01"), ROUND_HALF_UP)) for mean in exact_means
    ]
    assert rows(means_df) == list(enumerate(expected))


def test_rounded_mean_preserves_input_precision(spark):
    df = create_small_dataframe(spark, [[1.0049999], [None]], "x double")
    assert values(df.agg(figures.rounded_mean("x"))) == [(1.0,)]


def test_bucketize_lower_bounds_are_inclusive(spark):
    df = create_small_dataframe(
        spark, ([x] for x in (2.99, 3.0, 8.0, 15.0, None)), "x double"
    )
    bucketed_df = df.withColumn("band", figures.bucketize("x", (3, 8, 15)))
    assert values(bucketed_df, "band") == [0, 1, 2, 3, None]
