"""Column expressions. The malformed texts are made up for the tests."""

import csv
import io
import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import array, col, lit

from gustline.functions import angles, csv_text, parsing, stats
from tests.building import make_df


def evaluate(spark, expression, inputs, data_type="string") -> dict:
    input_df = make_df(spark, f"input {data_type}", [(value,) for value in inputs])
    return dict(input_df.select("input", expression(col("input"))).collect())


def test_parse_timestamp_requires_valid_datetime_in_exact_format(spark):
    malformed = [
        *(None, "", "2024-02-29", "2024-2-29 23:00:00", "2024-02-29T23:00:00"),
        *("2023-02-29 23:00:00", "2024-02-29 24:00:00", "2024-02-29 23:00:60"),
        *(" 2024-02-29 23:00:00", "2024-02-29 23:00:00\n", "2024-02-29 23:00:00.0"),
    ]
    expected = {
        "2024-02-29 23:00:59": datetime(2024, 2, 29, 23, 0, 59)
    } | dict.fromkeys(malformed)
    assert evaluate(spark, parsing.parse_timestamp, expected) == expected


def test_parse_integer_allows_padding_and_sign_but_rejects_overflow(spark):
    malformed = [None, " ", "7.0", "7e0", "+-7", "\t7", "7 7", "٧", str(2**63)]
    expected = {" 007 ": 7, "+7": 7, str(-(2**63)): -(2**63)} | dict.fromkeys(malformed)
    assert evaluate(spark, parsing.parse_integer, expected) == expected


def test_parse_number_accepts_decimals_without_units_or_suffixes(spark):
    malformed = [
        None,
        "",
        ".",
        "1e",
        "2,5",
        "2.5 MW",
        "2d",
        "2f",
        "0x1p1",
        "\t2",
        "-NaN",
        "1.2.3",
    ]
    expected = {
        " 2. ": 2.0,
        "-.5": -0.5,
        "25E-1": 2.5,
        "-inf": -math.inf,
        "+INFINITY": math.inf,
    }
    expected |= dict.fromkeys(malformed)
    parsed = evaluate(spark, parsing.parse_number, [*expected, "nAn"])
    assert math.isnan(parsed.pop("nAn"))
    assert parsed == expected


@pytest.mark.parametrize("likely", [3, 13, -3, None])
def test_trailing_number_is_independent_of_hint(spark, likely):
    expected = {
        "a/part_3.csv": 3,
        "old_part_013.csv": 13,
        "part_-3.csv": None,
        None: None,
    }
    expected |= dict.fromkeys(
        ["part_3.csv/", "part_3.csv\n", "part_3xcsv", "PART_3.csv"]
    )

    def parse_part_number(path):
        return parsing.trailing_number(
            path, "part_", ".csv", likely=lit(likely).cast("bigint")
        )

    assert evaluate(spark, parse_part_number, expected) == expected


def test_object_keys_requires_single_valid_json_object(spark):
    expected = {' {"b": {"c": 1}, "a": null, "b": []} ': ["b", "a"], "{}": []}
    expected |= dict.fromkeys(
        ['{"a": 1', '{"a": 1} {}', '{"a": 1}, {}', "{'a': 1}", "[{}]", "1"]
    )
    assert evaluate(spark, parsing.object_keys, expected) == expected


def test_csv_round_trip_preserves_fields(spark):
    rng, expected = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a1 ,"é😀', k=rng.randrange(4))) for _ in range(2, 9)
        ]
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(line, quoting=quoting, lineterminator="").writerow(fields)
        expected[line.getvalue()] = fields
    assert evaluate(spark, csv_text.split_fields, expected) == expected


def test_split_fields_preserves_long_quoted_field(spark):
    field = 'x,"' * 100_000
    line = '1,"' + field.replace('"', '""') + '"'
    assert evaluate(spark, csv_text.split_fields, [line]) == {line: ["1", field]}


def test_header_parsing_strips_bom_and_line_ending(spark):
    expected = {'﻿"a", b\r\n1,2': ["a", " b"], "a": ["a"], "\na": [], "": []}

    def parse_header(content):
        return csv_text.header_names(csv_text.first_line(content))

    assert evaluate(spark, parse_header, expected) == expected


def test_first_compass_sector_is_centred_on_north(spark):
    expected = {0.0: 0, 11.24: 0, 11.25: 1, 348.74: 15, 348.75: 0, 359.0: 0}
    sectors = evaluate(
        spark, lambda angle: angles.compass_sector(angle, 16), expected, "double"
    )
    assert sectors == expected


def test_angular_distance_and_interpolation_wrap_at_360_degrees(spark):
    def distance_and_midpoint(angle):
        start = lit(350.0)
        return array(
            angles.angular_distance(start, angle),
            angles.interpolate_angle(start, angle, lit(0.5)),
        )

    expected = {10.0: [20.0, 0.0], 30.0: [40.0, 10.0], 250.0: [100.0, 300.0]}
    assert evaluate(spark, distance_and_midpoint, expected, "double") == expected


def test_ceil_div_rounds_up_across_bigint_range(spark):
    expected = {n: -(-n // 5) for n in (-(2**63), -6, -5, -4, 0, 1, 5, 6, 2**63 - 1)}
    assert (
        evaluate(spark, lambda n: stats.ceil_div(n, 5), expected, "bigint") == expected
    )


def test_constant_column_has_exact_mean_and_zero_stddev(spark):
    constant_df = spark.range(0, 1001, 1, 7).select(lit(0.1).alias("value"))
    assert tuple(
        constant_df.agg(stats.mean("value"), stats.stddev("value")).first()
    ) == (0.1, 0.0)
