import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, lit

from haulwatch.errors import SchemaError
from haulwatch.functions import numbers, times
from haulwatch.schemas import conform_to_schema
from haulwatch.session import create_local_frame
from tests.builders import make_log_df, transfer
from tests.comparison import collect_rows


@pytest.fixture
def evaluate(spark):
    def apply_to_values(function, data_type, values):
        df = create_local_frame(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return dict(
            zip(
                values,
                (result for (result,) in collect_rows(df.select(function(df.value)))),
            )
        )

    return apply_to_values


def test_time_labels_are_unpadded_utc_seconds_and_round_trip(evaluate):
    expected = {
        datetime(2016, 1, 7, 9, 5, 3, 999_999): "2016-1-7 9:5:3",
        datetime(2024, 12, 31, 23, 59, 59): "2024-12-31 23:59:59",
        datetime(2024, 10, 6, 2, 15): "2024-10-6 2:15:0",
        datetime(1969, 12, 31, 23, 59, 59, 500_000): "1969-12-31 23:59:59",
        datetime(1, 1, 3): "1-1-3 0:0:0",
    }
    expected_parsed = {
        label: time.replace(microsecond=0) for time, label in expected.items()
    }
    assert evaluate(times.time_label, "timestamp", expected) == expected
    assert evaluate(times.parse_label, "string", expected_parsed) == expected_parsed


def test_parse_time_accepts_only_valid_timestamps(evaluate):
    expected = {
        "2016-1-7 9:5:3": datetime(2016, 1, 7, 9, 5, 3),
        "2024-02-29 23:59:59.999": datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            ["2023-02-29 0:0:0", "2024-1-1 24:0:0", "2024-1-1 0:0:60", "2024-1-1"]
        ),
        **dict.fromkeys(
            ["2024-1-1 0:0:0\n", " 2024-1-1 0:0:0", "0000-1-1 0:0:0", "", None]
        ),
    }
    assert evaluate(times.parse_time, "string", expected) == expected


def test_period_includes_start_and_excludes_end(evaluate):
    expected = {
        datetime(2024, 1, 1, 0, 0, 4, 999_999): datetime(2024, 1, 1, 0, 0, 5),
        datetime(2024, 1, 1, 0, 0, 5): datetime(2024, 1, 1, 0, 0, 10),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1970, 1, 1),
    }
    assert (
        evaluate(lambda time: times.period_end(time, 5), "timestamp", expected)
        == expected
    )


def test_weeks_start_on_monday_in_utc(evaluate):
    expected = {
        datetime(2024, 10, 6, 23, 59): date(2024, 9, 30),
        datetime(2024, 10, 7): date(2024, 10, 7),
    }
    assert evaluate(times.week_start, "timestamp", expected) == expected


def test_power_of_two_floor_is_exact_at_boundaries(evaluate):
    values = {
        2**power + offset for power in range(1, 63) for offset in (-1, 0, 1)
    } | {2**63 - 1}
    expected = {value: 1 << value.bit_length() - 1 for value in values} | {
        0: 0,
        -1: 0,
        None: None,
    }
    assert evaluate(numbers.power_of_two_floor, "bigint", expected) == expected


def test_numeric_parsers_accept_only_standard_formats(evaluate):
    invalid = dict.fromkeys(
        ["", " 1", "1 ", "1.", ".5", "1d", "nan", "inf", "1e999", "0x1", "４"]
    )
    decimals = {"+1": 1.0, "-0.25": -0.25, "1E3": 1000.0, **invalid}
    integers = {
        "+007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        **invalid,
    }
    assert evaluate(numbers.parse_number, "string", decimals) == decimals
    assert evaluate(numbers.parse_integer, "string", integers) == integers


def test_is_finite_is_false_for_nan_and_infinity(evaluate):
    expected = {
        -1e308: True,
        0.0: True,
        math.nan: False,
        math.inf: False,
        -math.inf: False,
        None: None,
    }
    assert evaluate(numbers.is_finite, "double", expected) == expected


def test_constant_column_has_zero_stdev_across_partitions(spark):
    constant_df = spark.range(0, 1_001, numPartitions=7).select(lit(0.1).alias("x"))
    assert collect_rows(
        constant_df.agg(numbers.stable_mean("x"), numbers.stable_stdev("x"))
    ) == [(0.1, 0.0)]


def test_deterministic_draws_are_uniform_and_uncorrelated_across_salts(spark):
    draw_a, draw_b = (
        numbers.deterministic_uniform("id", salt, 0) for salt in ("one", "other")
    )
    stats_df = spark.range(100_000).agg(
        F.min(draw_a), F.max(draw_a), avg(draw_a), corr(draw_a, draw_b)
    )
    low, high, mean, correlation = stats_df.first()
    assert 0 <= low < high < 1
    assert abs(mean - 0.5) < 0.005 and abs(correlation) < 0.02


def test_conform_to_schema_widens_types_and_treats_ntz_as_utc(spark):
    input_df = create_local_frame(
        spark, [(1, 2, datetime(2024, 10, 6, 2, 15))], "a int, b int, c timestamp_ntz"
    )
    conformed_df = conform_to_schema(
        input_df, {"a": "bigint", "b": "double", "c": "timestamp"}
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "timestamp")]
    assert collect_rows(conformed_df) == [(1, 2.0, datetime(2024, 10, 6, 2, 15))]


def test_schema_error_reports_all_mismatches(spark):
    log = make_log_df(spark, transfer()).drop("api").withColumn("file_size", lit("big"))
    with pytest.raises(SchemaError, match="file_size is string.*api is missing"):
        conform_to_schema(log)
